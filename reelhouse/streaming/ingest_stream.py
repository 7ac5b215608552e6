"""Growing feeds read as streams of landed delivery files, kept current in silver.

A file stream picks up new files as they land; each micro-batch is shaped like a batch
load (renamed, de-duplicated, stamped with the micro-batch's load time), and the rows that
silver doesn't hold yet are appended with :func:`plans.ingest.add_rows`. That write is
idempotent, so a micro-batch re-run after a failure or restart changes nothing, and
rows repeated across micro-batches are stored once. Progress (which files are done)
lives in the checkpoint folder, on shared storage, so a restarted query resumes where
it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelhouse.plans.ingest import add_rows, shape
from reelhouse.sources.deliveries import DATE_IN_PATH
from reelhouse.sources.feeds import FEEDS, Feed
from reelhouse.sources.readers import CSV_TEXT
from reelhouse.workspace import Lakehouse


def _feed(feed: Feed | str) -> Feed:
    return FEEDS[feed] if isinstance(feed, str) else feed


def table_files_stream(
    spark: SparkSession, folder: str, feed: Feed | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of raw rows landed as Parquet files that carry their ``file_date``."""
    feed = _feed(feed)
    schema = T.StructType(feed.raw_schema.fields + [T.StructField("file_date", T.StringType())])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landing_stream(
    spark: SparkSession, root: str, feed: Feed | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of raw rows landed in the delivery layout ``<root>/<file_date>/<feed file>``."""
    feed = _feed(feed)
    reader = spark.readStream.schema(feed.raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{root.rstrip('/')}/*/{feed.file}"
    if feed.fmt == "csv":
        df = reader.option("header", feed.header).options(**CSV_TEXT).csv(path)
    else:
        df = reader.option("multiLine", feed.multiline).json(path)
    return df.withColumn(
        "file_date", F.regexp_extract(F.col("_metadata.file_path"), DATE_IN_PATH, 1)
    )


def write_batch(lake: Lakehouse, feed: Feed, batch: DataFrame) -> None:
    """Add one micro-batch's new rows to its deliveries' partitions."""
    rows = shape(lake, feed, batch)
    deliveries = [r[0] for r in batch.select("file_date").distinct().collect() if r[0] is not None]
    if deliveries:
        add_rows(lake, feed, rows, deliveries)


def start_ingest(
    lake: Lakehouse,
    feed: Feed | str,
    stream: DataFrame,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing a raw stream into its silver table.

    ``available_now`` processes every file present at start, in as many micro-batches
    as the source allows, then stops; otherwise the query runs on ``processing_time``.
    """
    feed = _feed(feed)
    if feed.full_refresh:
        raise ValueError(f"{feed.silver_table} is replaced whole; stream only growing feeds")
    writer = (
        stream.writeStream.queryName(f"ingest_{feed.silver_table}")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _batch_id: write_batch(lake, feed, batch))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def catch_up(lake: Lakehouse, feed: Feed | str, stream: DataFrame, checkpoint: str) -> None:
    """Process everything landed so far, then stop (one scheduled run of the stream)."""
    query = start_ingest(lake, feed, stream, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
