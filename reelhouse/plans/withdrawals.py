"""Taking back a whole delivery that should never have been loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.curate import FACT_KEY, GOLD_TABLES, Dimensions, company_links, gold_table, merge_fact
from reelhouse.plans.ingest import ingest_feed, silver, silver_table
from reelhouse.plans.jobs import CURATED_AS_DELIVERED_SQL, MOVIE_FACT_SQL, SILVER_FILMS_SQL, SILVER_ROWS_PER_DELIVERY_SQL
from reelhouse.plans.lakes import contents, editable
from reelhouse.plans.lakes import source as raw_tables
from reelhouse.sources.feeds import FEEDS
from reelhouse.workspace import Lakehouse, stored


def _films_touched(lake: Lakehouse, delivery: str) -> DataFrame:
    """``movie_id`` of the films whose fact rows may rest on a delivery: its films and links, and its companies' films."""
    def of(name: str) -> DataFrame:
        return silver(lake, name).where(F.col("file_date") == delivery)

    renamed = of("productions_companies").select("company_id").distinct()
    parts = [
        of("movies"), of("productions_countries"), of("movies_companies"),
        company_links(silver(lake, "movies_companies")).join(renamed, "company_id", "left_semi"),
    ]
    films = reduce(DataFrame.union, (p.select("movie_id") for p in parts))
    return films.where("movie_id is not null").distinct()


def withdraw_delivery(lake: Lakehouse, source, delivery: str) -> None:
    """Take back a whole delivery from silver and all curated tables, as if it had never come.

    ``source`` gives the raw deliveries; it isn't changed. Growing tables lose the delivery's
    partition, reference lists return to the newest delivery left. In the fact, the films that
    the delivery touched are merged again from the other deliveries; rows that stand keep their
    audit dates. Taking the same delivery back again changes nothing.
    """
    left = [d for d in source.deliveries() if d != delivery]
    films = stored(_films_touched(lake, delivery), "films-touched")
    for name, feed in FEEDS.items():
        table = silver_table(lake, name)
        if not feed.full_refresh:
            if table.has_partition(delivery):
                table.remove_partitions([delivery])
        elif not table.read().where(F.col("file_date") == delivery).isEmpty():
            ingest_feed(lake, source, name, left[-1:])
    for name in GOLD_TABLES:
        if gold_table(lake, name).has_partition(delivery):
            gold_table(lake, name).remove_partitions([delivery])

    fact, key = gold_table(lake, "results_movie"), list(FACT_KEY)
    rested = (F.col("created_delivery") == delivery) | (F.col("last_delivery") == delivery)
    affected = fact.read().join(films, "movie_id", "left_semi")
    if films.isEmpty() or (affected.isEmpty() and fact.read().where(rested).isEmpty()):
        return
    dates = affected.select(*key, F.col("created_date").alias("created"), F.col("updated_date").alias("updated"))
    dates = stored(dates, "audit-dates")
    touched = fact.partition_values(affected)
    rows = fact.read().where(F.col("created_delivery").isin(touched))
    fact.replace_partitions(stored(rows.join(films, "movie_id", "left_anti"), "other-films"), touched)
    merge_fact(lake, left, Dimensions.as_delivered(lake, source, left), films)
    merged = fact.read().join(films, "movie_id", "left_semi")
    touched = fact.partition_values(merged)
    rows = fact.read().where(F.col("created_delivery").isin(touched)).join(dates, key, "left")
    updated = F.when(F.col("updated_date").isNotNull(), F.coalesce("updated", "updated_date"))
    fact.write_partitions(rows.withColumns({"created_date": F.coalesce("created", "created_date"), "updated_date": updated}))


def layers_without_delivery(spark: SparkSession, raw_dir: str, delivery: str = "2024-12-16") -> DataFrame:
    """Rows and revenue per table and partition after a whole delivery was taken back."""
    lake = editable(spark, raw_dir)
    for name in [*GOLD_TABLES, "results_movie"]:
        gold_table(lake, name)
    withdraw_delivery(lake, raw_tables(spark, raw_dir), delivery)
    return contents(lake, revenue=True)


def _without(table: str) -> str:
    return f"{table} AS (SELECT * FROM main.{table} WHERE file_date <> '2024-12-16')"


LAYERS_WITHOUT_DELIVERY_SQL = f"""
WITH {", ".join(_without(f.raw_table) for f in FEEDS.values())}
SELECT 'silver' AS layer, table_name, file_date AS delivery, row_count,
       CASE table_name WHEN 'movies' THEN (SELECT sum(revenue) FROM ({SILVER_FILMS_SQL}) m WHERE m.file_date = s.file_date)
       END AS total_revenue
FROM ({SILVER_ROWS_PER_DELIVERY_SQL}) s
UNION ALL
SELECT 'gold', * FROM ({CURATED_AS_DELIVERED_SQL}
  SELECT 'results_movie_genre_language', file_date, count(*), NULL FROM gl GROUP BY file_date
  UNION ALL SELECT 'results_country_prod_company', file_date, count(*), sum(revenue) FROM cc GROUP BY file_date
  UNION ALL SELECT 'results_group_movie_genre', file_date, count(*), sum(total_revenue) FROM gr GROUP BY file_date
  UNION ALL SELECT 'results_group_movie_country', file_date, count(*), sum(total_revenue) FROM cr GROUP BY file_date)
UNION ALL
SELECT 'gold', 'results_movie', NULL, count(*), sum(CAST(revenue AS DOUBLE)) FROM ({MOVIE_FACT_SQL})
"""
