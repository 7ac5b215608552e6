"""Checksums of partitions: whether new rows are the stored ones, without comparing them.

The sum of row fingerprints doesn't depend on the order of rows, so one aggregate tells two
sets of rows apart. A partition's checksum is kept together with the names of the files that it
was computed from. Any rewrite gives files new names, so an outdated checksum is never used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.columns import row_fingerprint
from reelhouse.tables.table import ParquetTable

KEPT = "value string, files string, checksum string"


def checksums(rows: DataFrame, partition_by: str, ignore: Sequence[str] = ()) -> dict[str, str]:
    """A checksum of the rows of each partition; columns in ``ignore`` don't count."""
    schema = T.StructType([f for f in rows.schema if f.name not in ignore])
    sums = [F.sum(x.cast("decimal(38,0)")) for x in row_fingerprint(schema)]
    parts = [x.cast("string") for x in (F.count(F.lit(1)), *sums)]
    found = rows.groupBy(partition_by).agg(F.concat_ws(" ", *parts)).collect()
    return {str(value): checksum for value, checksum in found}


class PartitionChecksums:
    """The checksums of a partitioned table, kept in a small table of their own at ``path``."""

    def __init__(self, table: ParquetTable, path: str, ignore: Sequence[str] = ()) -> None:
        self.table, self.path, self.ignore = table, path, ignore

    def _files(self, value: str) -> str | None:
        names = sorted(f.rsplit("/", 1)[-1] for f in self.table.partition_files(value))
        return hashlib.sha256("\n".join(names).encode()).hexdigest() if names else None

    def stored(self, values: Iterable[str]) -> dict[str, str]:
        """The checksum of each stored partition among ``values``; computed where none is kept."""
        spark, files = self.table.spark, {v: self._files(v) for v in values}
        try:
            kept = spark.read.schema(KEPT).parquet(self.path).where(F.col("value").isin(list(files))).collect()
        except AnalysisException:  # none yet
            kept = []
        found = {r["value"]: r["checksum"] for r in kept if files[r["value"]] == r["files"]}
        missing = [v for v, names in files.items() if names and v not in found]
        if missing:
            column = self.table.partition_by
            new = checksums(self.table.read().where(F.col(column).isin(missing)), column, self.ignore)
            rows = [(v, files[v], new[v]) for v in missing if v in new]
            if rows:
                spark.createDataFrame(rows, KEPT).coalesce(1).write.mode("append").parquet(self.path)
                spark.catalog.refreshByPath(self.path)
            found |= new
        return found

    def unchanged(self, rows: DataFrame, values: Iterable[str]) -> set[str]:
        """The partitions among ``values`` that hold exactly ``rows``."""
        old = self.stored(values)
        new = checksums(rows, self.table.partition_by, self.ignore) if old else {}
        return {v for v, checksum in new.items() if old.get(v) == checksum}
