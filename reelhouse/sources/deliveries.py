"""Where raw deliveries come from.

Two layouts are supported, both giving each feed's raw rows plus a ``file_date``:

* :class:`RawTables`: one Parquet table per feed holding every delivery, with a text
  ``file_date`` column (``<folder>/raw_movie.parquet`` ...). A delivery is a filter on
  ``file_date``, pushed down to the scan.
* :class:`BronzeFolders`: the landing layout, one folder per delivery
  (``<root>/<file_date>/movie.csv``, ``.../production_company/`` ...), read with each
  feed's declared schema and format. Several deliveries are read in one scan and the
  delivery date is taken from each file's path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources import readers
from reelhouse.sources.feeds import FEEDS, Feed

DATE_IN_PATH = r"/(\d{4}-\d{2}-\d{2})/"


class RawTables:
    """Raw feeds kept as one Parquet table per feed, every delivery in one table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, raw_table: str) -> DataFrame:
        """One raw table, every delivery."""
        return self.spark.read.parquet(f"{self.folder}/{raw_table}.parquet")

    def read(self, feed: Feed | str, deliveries: Sequence[str] | None = None) -> DataFrame:
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        df = self.table(feed.raw_table)
        if deliveries is not None:
            df = df.where(F.col("file_date").isin(list(deliveries)))
        return df

    def deliveries(self, raw_table: str = "raw_movie") -> list[str]:
        """Delivery dates present in a feed, oldest first (one small aggregate)."""
        rows = self.table(raw_table).select("file_date").distinct().collect()
        return sorted(r[0] for r in rows if r[0] is not None)


class BronzeFolders:
    """Raw feeds landed as CSV and JSON files, one folder per delivery date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, feed: Feed | str, deliveries: Sequence[str] | None = None) -> DataFrame:
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        dates = list(deliveries) if deliveries is not None else ["*"]
        paths = [f"{self.root}/{d}/{feed.file}" for d in dates]
        df = readers.read_feed(self.spark, feed, paths)
        return df.withColumn(
            "file_date", F.regexp_extract(F.col("_metadata.file_path"), DATE_IN_PATH, 1)
        )

    def deliveries(self, raw_table: str = "raw_movie") -> list[str]:
        """Delivery dates present, oldest first, from the paths of the feed's files alone."""
        feed = next(f for f in FEEDS.values() if f.raw_table == raw_table)
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
        date = F.regexp_extract("path", DATE_IN_PATH, 1)
        rows = files.load(f"{self.root}/*/{feed.file}").select(date).distinct().collect()
        return sorted(r[0] for r in rows if r[0])
