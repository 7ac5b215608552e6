"""Landed delivery files with broken records set apart.

A record that can't be read as its feed declares would otherwise load with silent NULLs. Here it
is kept as it stands in the file, with the column that can't be read, so that it can be repaired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources.deliveries import DATE_IN_PATH
from reelhouse.sources.feeds import FEEDS, Feed
from reelhouse.sources.readers import CSV_TEXT
from reelhouse.workspace import stored

RECORD = "_record"


def _as_text(feed: Feed, record: Column) -> Column:
    """The record's values as delivered; NULL where it ends too early."""
    schema = T.StructType([T.StructField(f.name, T.StringType()) for f in feed.raw_schema])
    if feed.fmt == "csv":
        return F.from_csv(record, schema.simpleString()[7:-1].replace(":", " "), CSV_TEXT)
    return F.from_json(record, schema)


def _unreadable_column(feed: Feed) -> Column:
    """The first column that has a text but no value."""
    names = feed.raw_schema.fieldNames()
    return F.coalesce(*(F.when(F.col(f"_text.{n}").isNotNull() & F.col(n).isNull(), n) for n in names))


class CheckedFolders:
    """CSV and JSON files in one folder per delivery, each record either sound or rejected.

    Values may hold line breaks, so a CSV file is read by one task: land large feeds as folders of
    many files. Each feed is parsed once and written to shared storage with all its columns, since
    a record is only known to be broken once every column has been looked at.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.parsed: dict[tuple, DataFrame] = {}

    def _records(self, feed: Feed, deliveries: Sequence[str]) -> DataFrame:
        key = (feed.name, *deliveries)
        if key not in self.parsed:
            schema = T.StructType([*feed.raw_schema.fields, T.StructField(RECORD, T.StringType())])
            reader = self.spark.read.schema(schema).option("columnNameOfCorruptRecord", RECORD)
            paths = [f"{self.root}/{d}/{feed.file}" for d in deliveries]
            if feed.fmt == "csv":
                rows = reader.options(header=feed.header, multiLine=True, **CSV_TEXT).csv(paths)
            else:
                rows = reader.option("multiLine", feed.multiline).json(paths)
            date = F.regexp_extract(F.col("_metadata.file_path"), DATE_IN_PATH, 1)
            self.parsed[key] = stored(rows.withColumn("file_date", date), f"parsed-{feed.name}")
        return self.parsed[key]

    def read(self, feed: Feed | str, deliveries: Sequence[str]) -> DataFrame:
        """The sound records of a feed."""
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        return self._records(feed, deliveries).where(F.col(RECORD).isNull()).drop(RECORD)

    def rejected(self, feed: Feed | str, deliveries: Sequence[str]) -> DataFrame:
        """``(feed, entity_id, column_name, record, file_date)`` of a feed's broken records.

        ``column_name`` is NULL if the record is cut short. The id is looked for in the text if the
        record can't be read at all.
        """
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        key = feed.raw_schema.fieldNames()[0]
        rows = self._records(feed, deliveries).where(F.col(RECORD).isNotNull())
        found = F.regexp_extract(RECORD, rf'"{key}"\s*:\s*(-?\d+)', 1).try_cast("bigint")
        return rows.withColumn("_text", _as_text(feed, F.col(RECORD))).select(
            F.lit(feed.raw_table).alias("feed"),
            F.coalesce(F.col(key), found).alias("entity_id"),
            _unreadable_column(feed).alias("column_name"),
            F.regexp_replace(RECORD, r"[\r\n]+\z", "").alias("record"),
            "file_date",
        )
