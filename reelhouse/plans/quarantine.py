"""Film links that name an unknown film, person, company, genre, language or country.

Such links are held back in a table of their own until both sides are delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.columns import INTEGER_TEXT, text_to_id
from reelhouse.plans.lakes import fresh, source
from reelhouse.sources.feeds import FEEDS
from reelhouse.tables.checksums import checksums
from reelhouse.tables.table import ParquetTable
from reelhouse.workspace import Lakehouse

# Link feed: the link's other id, and the feed and column that make it known.
LINKS = {
    "movies_casts": ("personId", "persons", "personId"),
    "movies_companies": ("companyId", "productions_companies", "companyId"),
    "movies_genres": ("genreId", "genres", "genreId"),
    "movies_languages": ("languageId", "languages", "languageId"),
    "productions_countries": ("countryId", "countries", "countryId"),
}

HELD = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("other_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("released", T.StringType()),
        T.StructField("file_date", T.StringType()),
    ]
)


def held_table(lake: Lakehouse) -> ParquetTable:
    """The table of links held back, partitioned by the delivery that brought them."""
    return ParquetTable(
        lake.spark, lake.path("silver", "held_links"), HELD, partition_by="file_date",
        staging=lake.staging("silver", "held_links"),
    )


def _since(raw: DataFrame, key: str) -> DataFrame:
    """The first delivery of each id."""
    return raw.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("known_id")).agg(F.min("file_date").alias("since"))


def hold_links(lake: Lakehouse, raw, deliveries: Sequence[str]) -> DataFrame:
    """Hold back the unknown links of ``deliveries`` and release what they make known.

    ``raw`` gives the raw feeds. Links held earlier are looked at again together with the
    new ones, so a link is released by the first delivery after which both its ids are
    known. Returns the table of held links. Only deliveries whose links changed are written
    anew, so a repeated run leaves the files as they are.
    """
    deliveries = sorted(deliveries)
    table = held_table(lake)
    stored = table.read() if table.exists() else None
    seen = [*deliveries, *(table.partition_values() if stored is not None else [])]
    delivered = F.col("file_date") <= max(seen)
    films = _since(raw.read("movies").where(delivered), "movieId")
    films = films.select(F.col("known_id").alias("movie_id"), F.col("since").alias("film_since"))

    def checked(name: str) -> DataFrame:
        column, other_feed, other_key = LINKS[name]
        feed = FEEDS[name].raw_table
        text = F.col(column).cast("string").alias("other_id")
        links = raw.read(name, deliveries).select(F.col("movieId").alias("movie_id"), text, "file_date")
        if stored is not None:
            earlier = stored.where((F.col("feed") == feed) & ~F.col("file_date").isin(deliveries))
            links = links.unionByName(earlier.select("movie_id", "other_id", "file_date"))
        others = _since(raw.read(other_feed).where(delivered), other_key)
        others = others.select(F.col("known_id").alias("key"), F.col("since").alias("other_since"))
        missing = F.col("movie_id").isNull() | ~F.coalesce(F.trim("other_id").rlike(INTEGER_TEXT), F.lit(False))
        early = F.col("film_since") <= F.col("file_date")
        reason = (
            F.when(missing, "missing id")
            .when(~F.coalesce(early, F.lit(False)), "unknown film")
            .when(~F.coalesce(F.col("other_since") <= F.col("file_date"), F.lit(False)), "unknown other id")
        )
        both = F.col("film_since").isNotNull() & F.col("other_since").isNotNull()
        return (
            links.distinct()
            .withColumn("key", text_to_id(F.col("other_id")))
            .join(films, "movie_id", "left")
            .join(others, "key", "left")
            .select(
                F.lit(feed).alias("feed"), "movie_id", "other_id", reason.alias("reason"),
                F.when(both, F.greatest("film_since", "other_since")).alias("released"), "file_date",
            )
            .where("reason is not null")
        )

    rows = reduce(DataFrame.unionByName, map(checked, LINKS))
    if stored is None:
        table.replace(rows)
        return table.read()
    rows = table.stage(rows)
    old, new = (checksums(x, "file_date") for x in (table.read(), rows))
    changed = [d for d in old.keys() | new.keys() if old.get(d) != new.get(d)]
    if changed:
        table.replace_partitions(rows, changed)
    return table.read()


def held_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every film link ever held back: why, and by which delivery it was released."""
    raw = source(spark, raw_dir)
    held = hold_links(fresh(spark, "held-links"), raw, raw.deliveries())
    return held.select("feed", "movie_id", "other_id", "file_date", "reason", "released")


def _held_sql(name: str) -> str:
    column, other_feed, other_key = LINKS[name]
    feed, other = FEEDS[name].raw_table, FEEDS[other_feed].raw_table
    text = f"trim(CAST({column} AS VARCHAR), ' ')"
    return f"""
SELECT '{feed}' AS feed, movie_id, other_id, file_date, reason,
       CASE WHEN film_since IS NOT NULL AND other_since IS NOT NULL THEN greatest(film_since, other_since) END AS released
FROM (
  SELECT *, CASE WHEN movie_id IS NULL OR NOT coalesce(is_number, false) THEN 'missing id'
                 WHEN film_since IS NULL OR film_since > file_date THEN 'unknown film'
                 WHEN other_since IS NULL OR other_since > file_date THEN 'unknown other id' END AS reason
  FROM (
    SELECT DISTINCT movieId AS movie_id, CAST({column} AS VARCHAR) AS other_id, file_date,
           regexp_full_match({text}, '[+-]?[0-9]+') AS is_number, TRY_CAST({text} AS BIGINT) AS key
    FROM {feed}
  )
  LEFT JOIN (SELECT movieId AS movie_id, min(file_date) AS film_since FROM raw_movie GROUP BY movieId) USING (movie_id)
  LEFT JOIN (SELECT {other_key} AS key, min(file_date) AS other_since FROM {other} GROUP BY {other_key}) USING (key)
) WHERE reason IS NOT NULL
"""


HELD_LINKS_SQL = " UNION ALL ".join(map(_held_sql, LINKS))
