"""Loading jobs: raw deliveries into the silver layer.

One function, :func:`ingest_feed`, runs any of the twelve feeds declared in
``sources.feeds``; :func:`ingest_batch` loads all twelve feeds of one delivery and
:func:`load_deliveries` loads many deliveries oldest first.

Growing feeds are partitioned by ``file_date`` and upserted on their key plus
``file_date``. Because the delivery is part of the key, a load only ever reads and
rewrites its own partitions: a first load appends new partitions without a join, and
a replay merges only against the partitions it touches, so loading several
deliveries at once gives the same table as loading them one after another.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.merge import anti_join, semi_join, upsert
from reelhouse.sources.feeds import FEED_ORDER, FEEDS, Feed
from reelhouse.tables.checksums import PartitionChecksums, checksums
from reelhouse.tables.table import ParquetTable
from reelhouse.workspace import Lakehouse

AUDIT = ("ingestion_date", "environment")


class MissingDeliveryError(RuntimeError):
    """A delivery has no film rows, so nothing of it may be loaded."""


def silver_table(lake: Lakehouse, feed: Feed | str) -> ParquetTable:
    """The silver table a feed loads into."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    lake.need("silver", feed.silver_table)
    return ParquetTable(
        lake.spark,
        lake.path("silver", feed.silver_table),
        feed.silver_schema,
        partition_by=None if feed.full_refresh else "file_date",
        staging=lake.staging("silver", feed.silver_table),
    )


def shape(lake: Lakehouse, feed: Feed, raw: DataFrame) -> DataFrame:
    """Raw rows to silver rows: rename, drop, de-duplicate, add the audit columns.

    Dropped raw columns are removed before rows are compared, so rows differing only
    there count once.
    """
    rows = raw.select(*feed.shape(), F.col("file_date").cast("string")).distinct()
    return rows.select(
        *feed.payload,
        lake.load_time().alias("ingestion_date"),
        F.lit(lake.environment).alias("environment"),
        "file_date",
    )


def ingest_feed(lake: Lakehouse, source, feed: Feed | str, deliveries: Sequence[str]) -> DataFrame:
    """Load ``deliveries`` of one feed into its silver table; return rows per delivery."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    deliveries = sorted(deliveries)
    table = silver_table(lake, feed)
    if feed.full_refresh:
        # reference lists arrive whole: the newest delivery replaces the table
        latest = deliveries[-1]
        rows = shape(lake, feed, source.read(feed, [latest]))
        if not (table.exists() and checksums(rows, "file_date", AUDIT) == checksums(table.read(), "file_date", AUDIT)):
            table.replace(rows)
    else:
        upsert_rows(lake, feed, shape(lake, feed, source.read(feed, deliveries)), deliveries, whole=True)
    return table.read().groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count"))


def upsert_rows(
    lake: Lakehouse,
    feed: Feed | str,
    rows: DataFrame,
    deliveries: Sequence[str],
    whole: bool = False,
) -> None:
    """Upsert shaped silver rows of ``deliveries`` into a growing feed's table.

    Only the partitions of ``deliveries`` are read and rewritten, and of these only those
    whose checksum says that they hold other rows: a replayed delivery writes nothing. Rows
    already stored with the same values keep their load time. With ``whole`` the rows are
    all that the deliveries hold: stored rows of an entity that comes again go, unless they
    come again as they are. So a corrected part or company name replaces the old one.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    table = silver_table(lake, feed)
    # several deliveries at once: cluster rows by delivery so each task writes few files
    cluster = list(feed.key) if len(deliveries) > 1 else None
    if not table.has_any_partition(deliveries):
        # first load of these deliveries: nothing to merge with
        table.write_partitions(rows, cluster)
        return
    deliveries = changed_partitions(lake, "silver", table, rows, deliveries)
    if not deliveries:
        return
    rows = rows.where(F.col("file_date").isin(deliveries))
    target = table.read().where(F.col("file_date").isin(list(deliveries)))
    if whole and feed.entity:
        target = _without_corrected(target, rows, [*feed.entity, "file_date"], [*feed.key, "file_date"])
    merged = upsert(
        target,
        rows,
        [*feed.key, "file_date"],
        null_safe=True,
        keep_unchanged=AUDIT,
        # rows are distinct, so a key covering every column cannot repeat
        check=set(feed.key) != set(feed.payload),
    )
    table.write_partitions(merged, cluster)


def changed_partitions(
    lake: Lakehouse, layer: str, table: ParquetTable, rows: DataFrame, deliveries: Sequence[str]
) -> list[str]:
    """The ``deliveries`` whose partition doesn't already hold exactly ``rows``, load times aside."""
    kept = PartitionChecksums(table, lake.path("checksums", f"{layer}_{table.path.rsplit('/', 1)[-1]}"), AUDIT)
    same = kept.unchanged(rows, deliveries)
    return [d for d in deliveries if d not in same]


def add_rows(lake: Lakehouse, feed: Feed | str, rows: DataFrame, deliveries: Sequence[str]) -> None:
    """Append the shaped rows of ``deliveries`` that a growing feed's table lacks.

    Stored files stay as they are, so a delivery that arrives in many parts costs no more
    than its rows. Only if a row brings new values for a stored key are the partitions
    rewritten, as :func:`upsert_rows` does. Adding the same rows again changes nothing.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    table = silver_table(lake, feed)
    if not table.has_any_partition(deliveries):
        table.append(rows)
        return
    # a broadcast would send the stored rows through the driver again for every part
    stored = table.read().where(F.col("file_date").isin(list(deliveries))).hint("merge")
    new = anti_join(rows, stored, [*feed.payload, "file_date"], null_safe=True)
    if set(feed.key) != set(feed.payload):
        corrected = semi_join(new, stored, [*feed.key, "file_date"], null_safe=True)
        if not corrected.isEmpty():
            upsert_rows(lake, feed, rows, deliveries)
            return
    table.append(new)


def _without_corrected(target: DataFrame, rows: DataFrame, entity: list[str], key: list[str]) -> DataFrame:
    """``target`` without the rows whose entity is in ``rows`` while their key isn't."""

    def known(columns: list[str], name: str) -> DataFrame:
        renamed = [F.col(c).alias(f"_{name}_{c}") for c in columns]
        return rows.select(*renamed).distinct().withColumn(f"_{name}", F.lit(True))

    out = target
    for columns, name in ((entity, "entity"), (key, "key")):
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{name}_{c}")) for c in columns))
        out = out.join(known(columns, name), same, "left")
    return out.where(F.col("_entity").isNull() | F.col("_key").isNotNull()).select(target.columns)


def require_films(source, delivery: str) -> None:
    """Stop before any write when a delivery has no film rows (or was never landed)."""
    try:
        empty = source.read("movies", [delivery]).limit(1).count() == 0
    except AnalysisException as exc:
        raise MissingDeliveryError(f"delivery {delivery} has no film file") from exc
    if empty:
        raise MissingDeliveryError(f"delivery {delivery} has no film rows")


def ingest_batch(lake: Lakehouse, source, delivery: str) -> DataFrame:
    """Load all twelve feeds of one delivery; rows per silver table and delivery."""
    require_films(source, delivery)
    return _load(lake, source, [delivery])


def load_deliveries(lake: Lakehouse, source, deliveries: Sequence[str] | None = None) -> DataFrame:
    """Load several deliveries (default: every delivery of the source), oldest first."""
    present = source.deliveries()
    deliveries = sorted(deliveries if deliveries is not None else present)
    missing = sorted(set(deliveries) - set(present))
    if missing:
        raise MissingDeliveryError(f"deliveries without film rows: {missing}")
    return _load(lake, source, deliveries)


def run_together(tasks, max_workers: int = 4) -> list:
    """Submit independent Spark jobs from a few threads so small ones overlap.

    Spark schedules jobs from several threads of one session side by side; each task
    here is one table's load, so they never write the same folder. The first failure
    is raised once every task has finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(task) for task in tasks]
        wait(futures)
    return [f.result() for f in futures]


def _load(lake: Lakehouse, source, deliveries: list[str]) -> DataFrame:
    def load(name: str):
        return lambda: ingest_feed(lake, source, FEEDS[name], deliveries).select(
            F.lit(FEEDS[name].silver_table).alias("table_name"), "file_date", "row_count"
        )

    counts = run_together([load(name) for name in FEED_ORDER])
    return reduce(DataFrame.unionByName, counts)


def silver(lake: Lakehouse, name: str) -> DataFrame:
    """Read a silver table by its feed name (``movies``, ``movies_casts`` ...)."""
    return silver_table(lake, name).read()
