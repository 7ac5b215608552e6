"""Versioned tables on plain Parquet: row history, time travel, expiry.

A versioned table keeps every row version, type-2 style, in three folders:

* ``current/``: the rows of the newest version, each with ``_valid_from`` (the version
  that wrote it); partitioned like the payload if the table is partitioned;
* ``closed/``: superseded rows with ``_valid_from`` and ``_valid_to`` (the version that
  removed or replaced them), partitioned by ``_valid_to`` so a change only appends one
  new partition and an expiry drops whole partitions;
* ``log/``: one row per version (``version``, ``changed_at``, ``operation``,
  ``row_count``), append-only and small: it grows with commits, not with data.

A fourth folder, ``begun/``, names the versions whose rows are about to replace current ones.

A change is computed as rows kept, rows removed and rows added, so only the current
rows are rewritten; history is never rewritten. The table at version ``v`` is the
current rows with ``_valid_from <= v`` plus the closed rows with
``_valid_from <= v < _valid_to``. Bags are kept: identical rows stay separate rows.

One writer per table is supported. A commit is several writes, not one atomic step. One that
stops before its version has begun leaves the table as it was, and can be run again. One
that stops later leaves a version that has begun and isn't in the log: further changes are
refused until :meth:`VersionedTable.finish` has completed it from the staged rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators import merge as ops
from reelhouse.tables.table import ParquetTable

FROM, TO = "_valid_from", "_valid_to"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)
EXPIRY_SCHEMA = T.StructType(
    [
        T.StructField("expired_before", T.IntegerType()),
        T.StructField("expired_at", T.TimestampType()),
    ]
)
BEGUN_SCHEMA = T.StructType(
    [T.StructField("version", T.IntegerType()), T.StructField("operation", T.StringType())]
)
MIN_RETENTION_HOURS = 168


def _instant(ts: dt.datetime | None = None) -> dt.datetime:
    """``ts`` (default: now) in UTC; a time without a time zone is local."""
    return dt.datetime.now(dt.timezone.utc) if ts is None else ts.astimezone(dt.timezone.utc)


class VersionError(LookupError):
    """A version that was never written, or whose rows have been expired."""


class UnfinishedChangeError(RuntimeError):
    """An earlier change stopped while it was replacing the current rows."""


class RetentionError(ValueError):
    """An expiry with a retention shorter than the safe minimum and no override."""


class VersionedTable:
    """A Parquet table with row history, time travel and expiry."""
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        fields = list(schema.fields)
        current_fields = fields + [T.StructField(FROM, T.IntegerType())]
        if partition_by is not None:
            # Spark stores the partition column last
            current_fields = [f for f in current_fields if f.name != partition_by] + [
                schema[partition_by]
            ]
        self.current = ParquetTable(
            spark, f"{self.root}/current", T.StructType(current_fields),
            partition_by=partition_by, staging=f"{self.root}/_staging/current",
        )
        self.closed = ParquetTable(
            spark, f"{self.root}/closed",
            T.StructType(
                fields + [T.StructField(FROM, T.IntegerType()), T.StructField(TO, T.IntegerType())]
            ),
            partition_by=TO,
        )
        self.log = ParquetTable(spark, f"{self.root}/log", LOG_SCHEMA)
        self.expiry = ParquetTable(spark, f"{self.root}/expiry", EXPIRY_SCHEMA)
        self.begun = ParquetTable(spark, f"{self.root}/begun", BEGUN_SCHEMA)

    # ------------------------------------------------------------ creation

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def create(self, now: dt.datetime | None = None) -> int:
        """Version 0: an empty table."""
        self.current.replace(self.spark.createDataFrame([], self.current.schema))
        self.closed.replace(self.spark.createDataFrame([], self.closed.schema))
        self._log(0, "CREATE", 0, now)
        return 0

    def adopt(self, df: DataFrame, now: dt.datetime | None = None) -> int:
        """Version 0 (CONVERT): start versioning existing rows, kept as they are."""
        self.current.replace(df.select(self.columns).withColumn(FROM, F.lit(0)))
        self.closed.replace(self.spark.createDataFrame([], self.closed.schema))
        self._log(0, "CONVERT", self.current.read().count(), now)
        return 0

    # ------------------------------------------------------------ reading

    def history(self) -> DataFrame:
        """The change log: version, commit time, operation and rows, by version."""
        return self.log.read().orderBy("version")

    def latest_version(self) -> int:
        """The newest committed version number."""
        return int(self.log.read().agg(F.max("version")).first()[0])

    def _expired_before(self) -> int:
        if not self.expiry.exists():
            return 0
        value = self.expiry.read().agg(F.max("expired_before")).first()[0]
        return int(value) if value is not None else 0

    def read(self) -> DataFrame:
        """The current rows."""
        return self.current.read().select(self.columns)

    def as_of_version(self, version: int) -> DataFrame:
        """The table as it was right after ``version`` was committed."""
        versions = self.log.read().where(F.col("version") == version).limit(1).count()
        if versions == 0:
            raise VersionError(f"version {version} does not exist")
        if version < self._expired_before():
            raise VersionError(f"version {version} has been expired")
        latest = self.latest_version()
        live = self.current.read().where(F.col(FROM) <= version).select(self.columns)
        if version >= latest:
            return live
        # history closed by a change that never reached the log is not part of any version
        old = self.closed.read().where(
            (F.col(TO) > version) & (F.col(TO) <= latest) & (F.col(FROM) <= version)
        ).select(self.columns)
        return live.unionByName(old)

    def version_at(self, ts: dt.datetime) -> int:
        """The last version committed at or before ``ts``."""
        v = self.log.read().where(F.col("changed_at") <= F.lit(_instant(ts))).agg(F.max("version")).first()[0]
        if v is None:
            raise VersionError(f"no version was committed at or before {ts}")
        return int(v)

    def as_of_timestamp(self, ts: dt.datetime) -> DataFrame:
        """The table at the last version committed at or before ``ts``."""
        return self.as_of_version(self.version_at(ts))

    # ------------------------------------------------------------ changes

    def _commit(
        self,
        kept: DataFrame,
        added: DataFrame | None,
        removed: DataFrame | None,
        operation: str,
        now: dt.datetime | None = None,
    ) -> int:
        version = self.latest_version() + 1
        if self._unfinished(version):
            raise UnfinishedChangeError(
                f"version {version} of {self.root} stopped while it replaced current rows; call "
                "finish() to complete it, then see history() before repeating the change"
            )
        opened = None if added is None else added.select(self.columns).withColumn(FROM, F.lit(version))
        part = self.partition_by
        if part is not None:
            # only partitions holding a removed or added row are rewritten
            changed = [
                df.select(part) for df in (opened, removed) if df is not None
            ]
            touched = {r[0] for d in changed for r in d.distinct().collect()}
            within = F.col(part).isin([v for v in touched if v is not None])
            kept = kept.where(within | F.col(part).isNull() if None in touched else within)
        rows = kept.select(*self.columns, FROM)
        if opened is not None:
            rows = rows.unionByName(opened)
        self.current.stage(rows if part is None else rows.hint("rebalance", F.col(part)))
        if self.closed.has_partition(version):  # from a change that never began
            self.closed.remove_partitions([version])
        if removed is not None:
            self.closed.append(removed.select(*self.columns, FROM).withColumn(TO, F.lit(version)))
        self.begun.append(self.spark.createDataFrame([(version, operation)], BEGUN_SCHEMA).coalesce(1))
        return self._replace_current(version, operation, now)

    def _replace_current(self, version: int, operation: str, now: dt.datetime | None) -> int:
        """Put the staged rows in place and log the version; doing it again does no harm."""
        staged = self.current.staged()
        if self.partition_by is None:
            self.current.replace(staged)
        else:
            present = self.current.partition_values(staged)
            if present:
                self.current.write_partitions(staged)
            lost = self.closed.read().where(F.col(TO) == version).select(self.partition_by).distinct()
            self.current.remove_partitions([r[0] for r in lost.collect() if r[0] not in present])
        # a row count over Parquet reads only file footers
        self._log(version, operation, self.current.read().count(), now, self._last_entry().changed_at)
        return version

    def _unfinished(self, version: int) -> str | None:
        """The operation of ``version`` if it has begun."""
        if not self.begun.exists():
            return None
        found = self.begun.read().where(F.col("version") == version).first()
        return found and found.operation

    def finish(self, now: dt.datetime | None = None) -> int:
        """Complete a change that stopped while it replaced current rows; the newest version."""
        version = self.latest_version() + 1
        operation = self._unfinished(version)
        return self._replace_current(version, operation, now) if operation else version - 1

    def _last_entry(self):
        """The newest log row (one small read)."""
        return self.log.read().orderBy(F.col("version").desc()).limit(1).first()

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        *,
        update: Mapping[str, Column | str] | None = None,
        insert: Mapping[str, Column | str] | None = None,
        null_safe: bool = False,
        now: dt.datetime | None = None,
    ) -> int:
        """MERGE (see ``operators.merge.merge``): matched rows are replaced, the rest inserted."""
        current = self.current.read()
        if update is not None:
            ops.check_unambiguous(current, source, keys, null_safe)
            matched = ops.semi_join(current, source, keys, null_safe)
            kept = ops.anti_join(current, source, keys, null_safe)
            added = ops.merge(
                matched.select(self.columns), source, keys,
                update=update, insert=insert, null_safe=null_safe, check=False,
            )
            return self._commit(kept, added, matched, "MERGE", now)
        added = ops.merge(
            self.spark.createDataFrame([], self.schema),
            ops.anti_join(source, current, keys, null_safe),
            keys, update=None, insert=insert, null_safe=null_safe, check=False,
        )
        return self._commit(current, added, None, "MERGE", now)

    def update(
        self,
        condition: Column | str,
        assignments: Mapping[str, Column | str],
        now: dt.datetime | None = None,
    ) -> int:
        """UPDATE: rows where ``condition`` is true get new values; NULL conditions keep rows."""
        current = self.current.read()
        cond = F.expr(condition) if isinstance(condition, str) else condition
        hit = F.coalesce(cond, F.lit(False))
        changed = current.where(hit)
        added = ops.update_where(changed.select(self.columns), F.lit(True), assignments)
        return self._commit(current.where(~hit), added, changed, "UPDATE", now)

    def delete(self, condition: Column | str, now: dt.datetime | None = None) -> int:
        """DELETE: rows where ``condition`` is true are removed; NULL conditions keep rows."""
        current = self.current.read()
        cond = F.expr(condition) if isinstance(condition, str) else condition
        hit = F.coalesce(cond, F.lit(False))
        return self._commit(current.where(~hit), None, current.where(hit), "DELETE", now)

    def insert(self, df: DataFrame, now: dt.datetime | None = None) -> int:
        """Append rows, binding columns by position and keeping duplicates."""
        if len(df.columns) != len(self.columns):
            raise ValueError(f"expected {len(self.columns)} columns, got {len(df.columns)}")
        rows = df.select(
            [F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, self.schema.fields)]
        )
        return self._commit(self.current.read(), rows, None, "WRITE", now)

    def restore_missing(self, version: int, keys: Sequence[str], now: dt.datetime | None = None) -> int:
        """Insert the rows of ``version`` whose key is missing now, leaving present rows as they are."""
        old = self.as_of_version(version)
        return self.merge(old, keys, update=None, insert={c: ops.src(c) for c in self.columns}, now=now)

    def expire(
        self,
        retention_hours: float = MIN_RETENTION_HOURS,
        *,
        force: bool = False,
        now: dt.datetime | None = None,
    ) -> int:
        """Purge row versions superseded before ``now - retention``; current rows stay.

        Every version committed before the newest version older than the retention
        can no longer be read. A retention under 168 hours needs ``force=True``.
        Returns the oldest version still readable.
        """
        if retention_hours < MIN_RETENTION_HOURS and not force:
            raise RetentionError(
                f"retention {retention_hours}h is under {MIN_RETENTION_HOURS}h; pass force=True"
            )
        now = _instant(now)
        cutoff = now - dt.timedelta(hours=retention_hours)
        oldest = self.log.read().where(F.col("changed_at") <= F.lit(cutoff)).agg(
            F.max("version")
        ).first()[0]
        if oldest is None:
            return self._expired_before()
        oldest = int(oldest)
        gone = [
            r[0]
            for r in self.closed.read().where(F.col(TO) <= oldest).select(TO).distinct().collect()
        ]
        self.closed.remove_partitions(gone)
        self.spark.createDataFrame(
            [(oldest, now)], EXPIRY_SCHEMA
        ).write.mode("append").parquet(self.expiry.path)
        return oldest

    # ------------------------------------------------------------ log

    def _log(
        self,
        version: int,
        operation: str,
        row_count: int,
        now: dt.datetime | None,
        last: dt.datetime | None = None,
    ) -> None:
        """Append one version to the log; commit times strictly increase."""
        stamp = _instant(now)
        if last is not None and stamp <= _instant(last):
            stamp = _instant(last) + dt.timedelta(milliseconds=1)
        row = self.spark.createDataFrame([(version, stamp, operation, int(row_count))], LOG_SCHEMA)
        mode = "overwrite" if version == 0 else "append"
        row.coalesce(1).write.mode(mode).parquet(self.log.path)

