"""Typed scans of the raw file formats a delivery arrives in.

Schemas are always declared: inference would need an extra pass over the data and
could change a column's type from one delivery to the next. Malformed values become
NULL (Spark's permissive mode) rather than failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.sources.feeds import Feed

# the text an unquoted empty CSV field is parsed into before it becomes NULL; a NUL
# character never occurs in delivered text, so quoted empty strings stay strings
CSV_TEXT = {"nullValue": "\u0000", "emptyValue": ""}


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    *,
    header: bool,
    escape: str | None = None,
) -> DataFrame:
    """CSV file or folder of parts; columns bind by position to ``schema``.

    A header line in a headerless feed becomes a data row whose typed fields are NULL.
    ``escape='"'`` reads fields holding doubled quotes and commas correctly. An empty
    unquoted field is NULL while a quoted empty field (``""``) is an empty string, so
    delivered text such as an empty company id keeps its meaning; Spark would read both
    as NULL unless the NULL marker differs from the empty string.
    """
    reader = spark.read.schema(schema).option("header", header).options(**CSV_TEXT)
    if escape is not None:
        reader = reader.option("escape", escape)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def scan_csv_untyped(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Peek at a CSV file with no schema: string columns ``_c0``, ``_c1``...; header kept as data."""
    return spark.read.csv(list(path) if not isinstance(path, str) else path)


def scan_json(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    *,
    multiline: bool,
) -> DataFrame:
    """JSON lines (one object per line) or multi-line JSON (one array per file).

    A multi-line file cannot be split across tasks, so large multi-line feeds should
    arrive as a folder of many files; each file is then read by its own task.
    """
    reader = spark.read.schema(schema).option("multiLine", multiline)
    return reader.json(list(paths) if not isinstance(paths, str) else paths)


def read_feed(spark: SparkSession, feed: Feed, paths: Sequence[str]) -> DataFrame:
    """Read a feed's files with its declared format and schema."""
    if feed.fmt == "csv":
        return scan_csv(spark, paths, feed.raw_schema, header=feed.header)
    if feed.fmt == "json":
        return scan_json(spark, paths, feed.raw_schema, multiline=feed.multiline)
    raise ValueError(f"unknown feed format {feed.fmt!r}")
