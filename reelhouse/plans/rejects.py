"""Loading files with broken records: the sound ones go to silver, the others are kept for repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelhouse.plans.ingest import ingest_feed
from reelhouse.sources.checked import CheckedFolders
from reelhouse.tables.table import ParquetTable
from reelhouse.workspace import Lakehouse

REJECTED = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("record", T.StringType()),
        T.StructField("file_date", T.StringType()),
    ]
)


def rejected_table(lake: Lakehouse) -> ParquetTable:
    """The table of broken records, partitioned by the delivery that brought them."""
    return ParquetTable(lake.spark, lake.path("rejected", "records"), REJECTED, "file_date", lake.staging("rejected", "records"))


def load_sound_records(lake: Lakehouse, source: CheckedFolders, feeds: Sequence[str], deliveries: Sequence[str]) -> DataFrame:
    """Loads the sound records of ``feeds`` into silver and keeps the broken ones; all that are kept.

    The broken records of ``deliveries`` replace those kept from an earlier run, so loading the
    same files again changes nothing, and repaired files empty the list.
    """
    for feed in feeds:
        ingest_feed(lake, source, feed, deliveries)
    broken = source.rejected(feeds[0], deliveries)
    for feed in feeds[1:]:
        broken = broken.unionByName(source.rejected(feed, deliveries))
    table = rejected_table(lake)
    table.replace_partitions(broken.distinct(), deliveries)
    return table.read()
