"""Ranks within a group that stay bounded when one group holds most of the rows.

``rank().over(Window.partitionBy(g).orderBy(v))`` sends every row of a group to one
task and sorts it there; with release years skewed towards recent films, one year can
hold a large share of all rows. Both ranks only depend on how many rows (``rank``) or
how many distinct values (``dense_rank``) come before a value in its group, so they
are computed on the per-(group, value) counts instead:

1. aggregate rows to one count per group and value (map-side combined, so a value
   shared by a third of the rows costs no more than any other);
2. cut the values into ranges that each hold a small share of all counts, rank within
   each group's ranges, and add what the group's earlier ranges hold, so that a group of
   mostly distinct values is ranked by many tasks;
3. join the ranks back on (group, value), NULL matching NULL.

Step 3 is an equi-join on the value; a hot value is split by adaptive execution's
skew-join handling rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


RANGES = 64


def _order(value: str, descending: bool, nulls_first: bool) -> Column:
    c = F.col(value)
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def value_ranges(counts: DataFrame, value: str, ranges: int = RANGES) -> Column:
    """The range of ``value``, in ascending order; NULL is a range of its own.

    The cuts are approximate quantiles over all rows of ``counts``, so no group has more
    than about ``1 / ranges`` of all rows in one range.
    """
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(counts.agg(F.percentile_approx(value, shares)).first()[0] or []))
    below = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(value))
    return F.when(F.col(value).isNotNull(), F.size(below) if cuts else F.lit(0))


def value_ranks(
    df: DataFrame,
    group: str,
    value: str,
    *,
    descending: bool = False,
    nulls_first: bool = True,
) -> DataFrame:
    """One row per (group, value) with its ``rank`` and ``dense_rank`` within the group.

    ``value`` is a number, a date or a time.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("_range", value_ranges(counts, value))

    def before(name: str, *within: str) -> Window:
        ordered = Window.partitionBy(*within).orderBy(_order(name, descending, nulls_first))
        return ordered.rowsBetween(Window.unboundedPreceding, -1)

    def earlier(name: str, window: Window) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    ranges = counts.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_of")).agg(
        F.sum("_rows").alias("_rows_in"), F.count(F.lit(1)).alias("_values_in")
    )
    ranges = ranges.select(
        "_group", "_of",
        earlier("_rows_in", before("_of", "_group")).alias("_rows_before"),
        earlier("_values_in", before("_of", "_group")).alias("_values_before"),
    )
    window = before(value, group, "_range")
    same = F.col(group).eqNullSafe(F.col("_group")) & F.col("_range").eqNullSafe(F.col("_of"))
    return (
        counts.withColumn("_rank", earlier("_rows", window) + 1)
        .withColumn("_dense", F.count(F.lit(1)).over(window) + 1)
        .join(ranges, same)
        .select(
            group,
            value,
            (F.col("_rows_before") + F.col("_rank")).cast("int").alias("rank"),
            (F.col("_values_before") + F.col("_dense")).cast("int").alias("dense_rank"),
        )
    )


def rank_within(
    df: DataFrame,
    group: str,
    value: str,
    *,
    descending: bool = False,
    nulls_first: bool = True,
) -> DataFrame:
    """``df`` with ``rank`` and ``dense_rank`` of ``value`` within ``group`` added."""
    ranks = value_ranks(
        df, group, value, descending=descending, nulls_first=nulls_first
    ).withColumnRenamed(group, "_g").withColumnRenamed(value, "_v")
    cond = F.col(group).eqNullSafe(F.col("_g")) & F.col(value).eqNullSafe(F.col("_v"))
    return df.join(ranks, cond, "inner").drop("_g", "_v")
