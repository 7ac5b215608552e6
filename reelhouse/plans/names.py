"""Every name that a list entry, company or person ever had, and when it was valid.

Loading a delivery replaces the names of the reference lists, and a company or person sent
again takes the new name. The history keeps the older ones. Periods that still hold lie in one
partition, ended ones in a partition for the delivery that ended them. So a new delivery reads
and rewrites only the periods that hold; ended ones are left alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.plans.ingest import shape
from reelhouse.plans.lakes import fresh, source
from reelhouse.sources.feeds import FEEDS
from reelhouse.tables.table import ParquetTable
from reelhouse.workspace import Lakehouse, stored

WHOLE = {  # sent whole in every delivery
    "genres": ("genre_id", "genre_name"),
    "languages": ("language_id", "language_name"),
    "countries": ("country_id", "country_name"),
    "languages_roles": ("role_id", "language_role"),
}
GROWING = {"productions_companies": ("company_id", "company_name"), "persons": ("person_id", "name")}
OPEN = "open"  # the partition of names that still hold
PERIODS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("valid_from", T.StringType()),
        T.StructField("ended", T.StringType()),
    ]
)
RECORDED = T.StructType([T.StructField("file_date", T.StringType())])


def delivered_names(lake: Lakehouse, raw, deliveries: Sequence[str]) -> DataFrame:
    """``(table_name, id, name, file_date)`` as loading would store them; one name per id and delivery.

    Of several names of a company in one delivery the greatest counts.
    """
    parts = []
    for table, (key, name) in {**WHOLE, **GROWING}.items():
        rows = shape(lake, FEEDS[table], raw.read(FEEDS[table], list(deliveries)))
        rows = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"), "file_date")
        parts.append(rows.agg(F.max(name).alias("name")).withColumn("table_name", F.lit(table)))
    return reduce(DataFrame.unionByName, parts).select("table_name", "id", "name", "file_date")


def record_names(lake: Lakehouse, raw, deliveries: Sequence[str], corrected_from: str | None = None) -> DataFrame:
    """Takes the names of ``deliveries`` into the history; ``(table_name, id, name, valid_from, valid_to)``.

    ``deliveries`` are all so far. Those recorded already change nothing, except from
    ``corrected_from`` on. One that arrives late has the periods after it worked out anew.
    """
    table = ParquetTable(lake.spark, lake.path("summaries", "names"), PERIODS, "ended")
    log = ParquetTable(lake.spark, lake.path("summaries", "names_recorded"), RECORDED)
    done, days = {r[0] for r in log.read().collect()} if log.exists() else set(), sorted(deliveries)
    new = [d for d in days if d not in done or (corrected_from is not None and d >= corrected_from)]
    if new:
        new = days[days.index(new[0]) :]
        names = delivered_names(lake, raw, new)
        if done:
            # Periods as they stood before the first new delivery: later ends are taken back.
            held = table.read().where(F.col("ended").isin([OPEN, *new]) & (F.col("valid_from") < new[0]))
            names = names.unionByName(held.select("table_name", "id", "name", F.col("valid_from").alias("file_date")))
        table.replace_partitions(stored(_periods(names, new), "names"), [OPEN, *new])
        if set(new) - done:
            log.append(lake.spark.createDataFrame([(d,) for d in new if d not in done], RECORDED))
    return table.read().select(
        "table_name", "id", "name", "valid_from", F.when(F.col("ended") != OPEN, F.col("ended")).alias("valid_to")
    )


def _periods(names: DataFrame, days: Sequence[str]) -> DataFrame:
    """Unbroken periods with one name. Rows from before ``days`` are periods that held until then.

    The windows are per id, with one row per delivery at most.
    """
    place = F.coalesce(F.array_position(F.array(*map(F.lit, days)), F.col("file_date")).cast("int"), F.lit(0))
    whole = F.col("table_name").isin(list(WHOLE))
    in_order = Window.partitionBy("table_name", "id").orderBy("file_date")
    before = F.lag(F.struct("name", "place")).over(in_order)
    gap = whole & (F.col("before.place") + 1 < F.col("place"))
    begins = F.col("before").isNull() | ~F.col("name").eqNullSafe(F.col("before.name")) | gap
    rows = names.withColumn("place", place).withColumn("before", before)
    rows = rows.withColumn("period", F.sum(begins.cast("int")).over(in_order))
    periods = rows.groupBy("table_name", "id", "period").agg(
        F.first("name").alias("name"), F.min("file_date").alias("valid_from"), F.max("place").alias("last")
    )
    missing = F.get(F.array(*map(F.lit, days)), F.col("last"))  # the delivery after the last with the name
    replaced = F.lead("valid_from").over(Window.partitionBy("table_name", "id").orderBy("valid_from"))
    ended = F.coalesce(F.when(whole, missing).otherwise(replaced), F.lit(OPEN))
    return periods.select("table_name", "id", "name", "valid_from", ended.alias("ended"))


def names_over_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every name of genres, languages, countries, roles, companies and people, with its period."""
    raw = source(spark, raw_dir)
    days = set().union(*(raw.deliveries(FEEDS[t].raw_table) for t in (*WHOLE, *GROWING)))
    return record_names(fresh(spark, "names"), raw, sorted(days))


def _names_sql(table: str, raw: str, key: str, name: str) -> str:
    return f"SELECT '{table}' AS table_name, {key} AS id, max({name}) AS name, file_date FROM {raw} WHERE {key} IS NOT NULL GROUP BY ALL"


NAMES_OVER_TIME_SQL = f"""
WITH names AS (
  {_names_sql("genres", "raw_genre", "genreId", "genreName")}
  UNION ALL {_names_sql("languages", "raw_language", "languageId", "languageName")}
  UNION ALL {_names_sql("countries", "raw_country", "countryId", "countryName")}
  UNION ALL {_names_sql("languages_roles", "raw_language_role", "roleId", "languageRole")}
  UNION ALL {_names_sql("productions_companies", "raw_production_company", "companyId", "companyName")}
  UNION ALL {_names_sql("persons", "raw_person", "personId", "personName.forename || ' ' || personName.surname")}
),
days AS (SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS next_day
         FROM (SELECT DISTINCT file_date FROM names)),
seen AS (
  SELECT *, table_name NOT IN ('productions_companies', 'persons') AS whole,
         lead(file_date) OVER w AS next_seen, lag(name) OVER w AS name_before,
         lag(next_day) OVER w AS due, row_number() OVER w AS n
  FROM names JOIN days USING (file_date) WINDOW w AS (PARTITION BY table_name, id ORDER BY file_date)
),
starts AS (SELECT * FROM seen WHERE n = 1 OR name IS DISTINCT FROM name_before OR (whole AND due <> file_date)),
stops AS (SELECT table_name, id, next_day AS day FROM seen WHERE whole AND next_day IS DISTINCT FROM next_seen
          UNION ALL SELECT table_name, id, file_date FROM starts)
SELECT table_name, id, name, file_date AS valid_from,
       (SELECT min(day) FROM stops WHERE stops.table_name = starts.table_name AND stops.id = starts.id
                                     AND day > starts.file_date) AS valid_to
FROM starts
"""
