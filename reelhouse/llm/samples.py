"""Which documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, folds: int) -> Column:
    """Whether a row is kept back for testing: one of ``folds`` parts, by its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, chosen by a hash of their key; all, if fewer.

    The sizes sent to every worker are one row per label.
    """
    sizes = rows.groupBy(F.col(label).alias("sampled_label")).agg(F.count("*").alias("sampled_rows"))
    chance = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = rows.join(F.broadcast(sizes), F.col(label) == F.col("sampled_label"))
    return chosen.where(chance * F.col("sampled_rows") < most).drop("sampled_label", "sampled_rows")
