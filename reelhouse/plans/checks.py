"""Checks on raw deliveries before they are loaded.

For every feed and delivery: rows, rows with a NULL key (the feed's first column),
repeated rows (rows minus distinct rows), and rows naming a film (or, for credits, a
person) that no delivery up to then has sent.

Rows are first reduced to distinct rows with their multiplicity (grouped on a row
fingerprint, so long text never enters the shuffle), so every later step works on
distinct rows; the reference lookups are the first delivery of each film and
person, one row per id. A film or person holding a large share of the rows only
affects the left side of a left join, which adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.columns import row_fingerprint
from reelhouse.plans.ingest import silver
from reelhouse.sources.feeds import BRIDGE_FEEDS, FEED_ORDER, FEEDS
from reelhouse.workspace import Lakehouse

COUNTS = ["rows", "null_key_rows", "repeated_rows", "dangling_rows"]


def _first_delivery(raw: DataFrame, key: str, alias: str) -> DataFrame:
    return (
        raw.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("file_date").alias(alias))
        .withColumnRenamed(key, f"_{alias}_id")
    )


def _dangling(col: str, first: str) -> Column:
    return F.col(col).isNotNull() & (F.col(first).isNull() | (F.col(first) > F.col("file_date")))


def feed_checks(raw: DataFrame, table: str, films: DataFrame, persons: DataFrame) -> DataFrame:
    """Counts per delivery for one raw feed."""
    key = [c for c in raw.columns if c != "file_date"][0]
    ids = [key] + [c for c in ("movieId", "personId") if c in raw.columns and c != key]
    distinct = raw.select("file_date", *ids, *row_fingerprint(raw.schema)).groupBy(
        "file_date", *ids, "_h1", "_h2"
    ).agg(F.count(F.lit(1)).alias("_n"))
    dangling = F.lit(False)
    if table in BRIDGE_FEEDS:
        distinct = distinct.join(films, distinct["movieId"] == films["_film_id"], "left")
        dangling = _dangling("movieId", "film")
        if table == "raw_movie_cast":
            distinct = distinct.join(persons, distinct["personId"] == persons["_person_id"], "left")
            dangling = dangling | _dangling("personId", "person")
    return distinct.groupBy("file_date").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("null_key_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(dangling, F.col("_n")).otherwise(0)).alias("dangling_rows"),
    ).select(F.lit(table).alias("feed"), "file_date", *COUNTS)


def delivery_checks(source, deliveries: list[str] | None = None) -> DataFrame:
    """One row per feed and delivery; a feed without rows in a delivery gets zeros."""
    films = _first_delivery(source.table("raw_movie"), "movieId", "film")
    persons = _first_delivery(source.table("raw_person"), "personId", "person")
    tables = [FEEDS[name].raw_table for name in FEED_ORDER]
    found = reduce(
        DataFrame.unionByName,
        [feed_checks(source.table(t), t, films, persons) for t in tables],
    )
    if deliveries is None:
        # delivery dates from the date column alone, not from the computed checks
        dates = reduce(
            DataFrame.unionByName, [source.table(t).select("file_date") for t in tables]
        ).distinct()
        deliveries = sorted(r[0] for r in dates.collect() if r[0] is not None)
    grid = source.spark.createDataFrame(
        [(t, d) for t in tables for d in deliveries], "feed string, file_date string"
    )
    out = grid.join(found, ["feed", "file_date"], "left")
    return out.select(
        "feed", "file_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS]
    )


def silver_contents(lake: Lakehouse) -> DataFrame:
    """Per silver table and delivery: its rows, their NULLs and the characters of their texts.

    Audit columns aren't counted. Shows at a glance whether two loads hold the same.
    """
    parts = []
    for name, feed in FEEDS.items():
        fields = [f for f in feed.silver_schema if f.name in feed.payload]
        nulls = [F.col(f.name).isNull().cast("bigint") for f in fields]
        texts = [F.coalesce(F.char_length(f.name), F.lit(0)) for f in fields if f.dataType == T.StringType()]
        parts.append(
            silver(lake, name).groupBy("file_date").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.sum(reduce(add, nulls)).alias("null_values"),
                F.sum(reduce(add, texts, F.lit(0)).cast("bigint")).alias("text_characters"),
            ).select(F.lit(feed.silver_table).alias("table_name"), "file_date", "row_count", "null_values", "text_characters")
        )
    return reduce(DataFrame.unionByName, parts)
