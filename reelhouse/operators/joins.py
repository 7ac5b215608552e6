"""Joins against a reference list that stay balanced when one key holds a large share of rows.

Spark can broadcast the list, or split a hot key's partition, for inner, left outer, semi
and anti joins. Right and full outer joins that keep every row of the list allow neither: a
sort-merge join sends every row of a hot key to one task. They are planned here as

* right outer: large joined to list, plus list rows whose key no large row has;
* full outer: large left-joined to list, plus list rows whose key no large row has.

The unmatched rows are found with an anti join against the distinct keys of the large
side, which are aggregated map-side first. Spark picks each join by the actual sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(large: DataFrame, small: DataFrame, large_key: str, small_key: str, how: str) -> DataFrame:
    """``large`` joined to ``small`` on ``large_key = small_key`` (NULL never matches)."""
    how = {"full_outer": "full", "outer": "full", "right_outer": "right", "left_outer": "left"}.get(how, how)
    cond = large[large_key] == small[small_key]
    if how in ("inner", "left", "left_semi", "left_anti"):
        return large.join(small, cond, how)
    if how not in ("right", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    matched = large.join(small, cond, "inner" if how == "right" else "left")
    seen = large.select(F.col(large_key).alias("_seen_key")).where(F.col("_seen_key").isNotNull()).distinct()
    unmatched = small.join(seen, small[small_key] == seen["_seen_key"], "left_anti")
    filler = unmatched.select(
        *[F.lit(None).cast(t).alias(c) for c, t in large.dtypes], *small.columns
    )
    return matched.unionByName(filler)
