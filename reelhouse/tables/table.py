"""A Parquet table addressed by path, with the write-back rules plain Parquet needs.

Plain Parquet has no transaction log, so every change is expressed as one of three
Spark writes:

* ``replace``: a full overwrite, for first loads and full-refresh tables;
* ``write_partitions``: dynamic partition overwrite, which replaces only the
  partitions present in the new rows (Spark writes them to a staging folder and swaps
  them in at job commit, so the new rows may be computed from the table itself);
* ``remove_partitions``: a static partition overwrite with no rows, through a
  temporary external catalog entry, for partitions a change leaves empty.

An unpartitioned table that is rewritten from itself is first written to a staging
folder under the lakehouse root, which cuts the lineage to the files being replaced.
One writer per table is supported; readers may see a partition swap mid-query.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class ParquetTable:
    """One table: its folder, its declared schema and its partition column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        partition_by: str | None = None,
        staging: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.staging = (staging or f"{self.path}_staging").rstrip("/")
        if partition_by is not None and schema.fieldNames()[-1] != partition_by:
            raise ValueError("the partition column must be the last column of the schema")

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def exists(self) -> bool:
        """Whether the table folder exists (a file listing on the driver, no Spark job)."""
        try:
            self.spark.read.schema(self.schema).parquet(self.path)
            return True
        except AnalysisException:
            return False

    def partition_files(self, value) -> list[str]:
        """The data files of a partition, from the file listing alone."""
        if self.partition_by is None:
            raise ValueError("the table is not partitioned")
        folder = f"{self.path}/{self.partition_by}={value}"
        try:
            df = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(folder)
        except AnalysisException:
            return []
        return [f for f in df.inputFiles() if f.endswith(".parquet")]

    def has_partition(self, value) -> bool:
        """Whether a partition holds data files."""
        return bool(self.partition_files(value))

    def has_any_partition(self, values: Iterable) -> bool:
        """Whether any of the partitions ``values`` holds data files."""
        return self.exists() and any(self.has_partition(v) for v in values)

    def read(self) -> DataFrame:
        """The table's rows; the declared schema keeps a text partition column as text."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in order, cast to the declared types."""
        return df.select(
            [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        )

    def _writer(self, df: DataFrame):
        writer = self.conform(df).write
        if self.partition_by is not None:
            writer = writer.partitionBy(self.partition_by)
        return writer

    def replace(self, df: DataFrame, *, reads_self: bool = False) -> None:
        """Overwrite the whole table (first load or full refresh).

        With ``reads_self`` the rows are written to the staging folder first, since a
        static overwrite deletes the files the plan is about to read.
        """
        if reads_self:
            df = self.stage(df)
        self._writer(df).mode("overwrite").parquet(self.path)
        self.refresh()

    def refresh(self) -> None:
        """Drop cached file listings of this folder (catalog tables over it included)."""
        self.spark.catalog.refreshByPath(self.path)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise rows in the staging folder and return a scan of them."""
        self._writer(df).mode("overwrite").parquet(self.staging)
        return self.staged()

    def staged(self) -> DataFrame:
        """The rows in the staging folder."""
        return self.spark.read.schema(self.schema).parquet(self.staging)

    def _clustered(self, df: DataFrame, cluster_by) -> DataFrame:
        """Range-partition rows by (partition column, ``cluster_by``) before a write.

        Rows of many partitions otherwise reach every task, and each task writes one
        file per partition it holds. With contiguous ranges each task holds a slice of
        one or two partitions, and a large partition is still split over many tasks.
        ``cluster_by`` should be close to unique so that ranges stay balanced.
        """
        if not cluster_by or self.partition_by is None:
            return df
        return df.repartitionByRange(self.partition_by, *cluster_by)

    def append(self, df: DataFrame, cluster_by=None) -> None:
        """Add rows; existing files stay."""
        self._writer(self._clustered(df, cluster_by)).mode("append").parquet(self.path)
        self.refresh()

    def write_partitions(self, df: DataFrame, cluster_by=None) -> None:
        """Replace exactly the partitions that occur in ``df``; others stay untouched."""
        if self.partition_by is None:
            raise ValueError("write_partitions needs a partitioned table")
        (
            self._writer(self._clustered(df, cluster_by))
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path)
        )
        self.refresh()

    def partition_values(self, df: DataFrame | None = None) -> list:
        """Distinct partition values of the table (or of ``df``), sorted.

        Only partition values reach the driver; their number is the number of
        deliveries, not the number of rows.
        """
        if self.partition_by is None:
            raise ValueError("the table is not partitioned")
        source = self.read() if df is None else df
        rows = source.select(self.partition_by).distinct().collect()
        return sorted((r[0] for r in rows), key=lambda v: (v is None, v))

    def remove_partitions(self, values: Iterable) -> None:
        """Drop the rows of whole partitions, leaving every other partition intact."""
        values = list(values)
        if not values or not self.exists():
            return
        if self.partition_by is None:
            raise ValueError("remove_partitions needs a partitioned table")
        name = f"reelhouse_drop_{uuid.uuid4().hex[:12]}"
        data_fields = [f for f in self.schema.fields if f.name != self.partition_by]
        part_type = self.schema[self.partition_by].dataType.simpleString()
        ddl = ", ".join(
            [f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields]
            + [f"`{self.partition_by}` {part_type}"]
        )
        empty = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_fields
        )
        location = self.path.replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE `{name}` ({ddl}) USING parquet "
            f"PARTITIONED BY (`{self.partition_by}`) LOCATION '{location}'"
        )
        try:
            for value in values:
                self.spark.sql(
                    f"INSERT OVERWRITE `{name}` PARTITION "
                    f"(`{self.partition_by}` = {sql_literal(value)}) SELECT {empty} WHERE false"
                )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        self.refresh()


    # ------------------------------------------------------------ row-level changes

    def _touched(self, hit) -> list:
        """Partition values holding at least one row where ``hit`` is true."""
        return self.partition_values(self.read().where(hit))

    def update(self, condition, assignments) -> list:
        """UPDATE in place: rewrite only partitions holding a matching row; return them."""
        from reelhouse.operators.merge import update_where

        cond = F.expr(condition) if isinstance(condition, str) else condition
        hit = F.coalesce(cond, F.lit(False))
        if self.partition_by is None:
            self.replace(update_where(self.read(), cond, assignments), reads_self=True)
            return []
        touched = self._touched(hit)
        if touched:
            rows = self.read().where(F.col(self.partition_by).isin(touched))
            self.write_partitions(update_where(rows, cond, assignments))
        return touched

    def delete(self, condition) -> list:
        """DELETE in place: rewrite partitions holding a matching row, drop emptied ones."""
        from reelhouse.operators.merge import delete_where

        cond = F.expr(condition) if isinstance(condition, str) else condition
        hit = F.coalesce(cond, F.lit(False))
        if self.partition_by is None:
            self.replace(delete_where(self.read(), cond), reads_self=True)
            return []
        touched = self._touched(hit)
        if touched:
            rows = delete_where(self.read().where(F.col(self.partition_by).isin(touched)), cond)
            remaining = set(self.partition_values(rows))
            if remaining:
                self.write_partitions(rows.where(F.col(self.partition_by).isin(sorted(remaining))))
            self.remove_partitions([v for v in touched if v not in remaining])
        return touched

    def replace_partitions(self, rows: DataFrame, values: Iterable) -> None:
        """Make partitions ``values`` hold exactly ``rows``: a reload, not an upsert."""
        values = list(values)
        rows = rows.where(F.col(self.partition_by).isin(values))
        present = set(self.partition_values(rows))
        if present:
            self.write_partitions(rows)
        self.remove_partitions([v for v in values if v not in present])
