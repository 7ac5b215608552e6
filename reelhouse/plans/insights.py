"""Answers that combine several silver tables: dashboards, careers, corrections, estimates.

The functions take DataFrames of silver rows and return a DataFrame; the jobs at the end
take a session and a folder of raw delivery tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.plans.explore import YEAR, current_films, latest_version
from reelhouse.plans.ingest import silver
from reelhouse.plans.jobs import CURRENT_FILMS_SQL, SILVER_COUNTRIES_SQL, SILVER_FILMS_SQL, SILVER_GENRES_SQL
from reelhouse.plans.lakes import loaded
from reelhouse.workspace import stored

UNCREDITED = 1  # the placeholder person that stands for uncredited people
NUMBERS = ("budget", "popularity", YEAR, "revenue", "duration_time", "vote_count", "vote_average")
TEXTS = ("title", "release_date")


# ---------------------------------------------------------------- dashboards

def money_cube(
    films: DataFrame, film_countries: DataFrame, countries: DataFrame, film_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Films, budget and revenue by release year, country and genre, with all subtotals.

    ``films`` holds one row per film. A film counts once in each group that it belongs to,
    so every level is computed from films joined with just the links that it uses; a
    subtotal isn't the sum of finer rows.
    """
    money = films.select("movie_id", YEAR, "budget", "revenue")

    def linked(links: DataFrame, known: DataFrame, key: str) -> DataFrame:
        return links.select("movie_id", key).distinct().join(known.select(key), key, "left_semi")

    in_country = linked(film_countries, countries, "country_id")
    of_genre = linked(film_genres, genres, "genre_id")

    def levels(rows: DataFrame, *keys: str) -> DataFrame:
        """The groups by ``keys``, with the release year and without."""
        no_year = F.grouping(YEAR) == 1
        name = "+".join(k.removesuffix("_id") for k in keys)
        groups = rows.groupingSets([[YEAR, *keys], [*keys]], YEAR, *keys).agg(
            F.when(no_year, name or "all").otherwise("+".join(filter(None, ["year", name]))).alias("level"),
            no_year.alias("_no_year"),
            F.count(F.lit(1)).alias("films"),
            F.sum("budget").alias("total_budget"),
            F.sum("revenue").alias("total_revenue"),
        )
        group = [F.col(k) if k in keys else F.lit(None).cast("bigint").alias(k) for k in ("country_id", "genre_id")]
        return groups.where(F.col("_no_year") | F.col(YEAR).isNotNull()).select(
            "level", YEAR, *group, "films", "total_budget", "total_revenue"
        )

    by_country = money.join(in_country, "movie_id")
    return reduce(
        DataFrame.unionByName,
        [
            levels(money).where("films > 0"),
            levels(by_country, "country_id"),
            levels(money.join(of_genre, "movie_id"), "genre_id"),
            levels(by_country.join(of_genre, "movie_id"), "country_id", "genre_id"),
        ],
    )


def person_careers(films: DataFrame, credits: DataFrame, persons: DataFrame) -> DataFrame:
    """Films, active years, total revenue and biggest film of every credited person.

    ``films`` holds one row per film. Several parts in a film count once; credits of
    unknown films don't count. The biggest film has the greatest revenue, then the
    smallest id. All of it comes from one aggregate, which combines map-side, so the
    placeholder person with a tenth of all credits costs no more than others.
    """
    parts = credits.select("movie_id", "person_id").where("person_id is not null").distinct()
    careers = (
        parts.join(films.select("movie_id", YEAR, "revenue"), "movie_id")
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
            F.sum("revenue").alias("total_revenue"),
            F.max(F.struct("revenue", (-F.col("movie_id")).alias("order"))).alias("top"),
        )
    )
    names = latest_version(persons.select("person_id", "name", "file_date"), "person_id")
    return careers.join(names.select("person_id", "name"), "person_id", "left").select(
        "person_id", "name", "films", "first_year", "last_year", "total_revenue",
        (-F.col("top.order")).alias("top_movie_id"),
    )


# ---------------------------------------------------------------- corrections

def film_corrections(films: DataFrame) -> DataFrame:
    """Every value that a later delivery changed for a film, with the value before.

    ``films`` holds one row per film and delivery. NULL equals NULL. The window is per
    film, whose rows number at most its deliveries.
    """
    columns = [*NUMBERS, *TEXTS]
    before = F.lag(F.struct("file_date", *columns)).over(Window.partitionBy("movie_id").orderBy("file_date"))

    def change(column: str) -> Column:
        old, new, is_text = F.col(f"before.{column}"), F.col(column), column in TEXTS
        empty = F.lit(None)
        return F.when(
            ~old.eqNullSafe(new),
            F.struct(
                F.lit(column).alias("column_name"),
                (empty if is_text else old).cast("double").alias("old_number"),
                (empty if is_text else new).cast("double").alias("new_number"),
                (old if is_text else empty).cast("string").alias("old_text"),
                (new if is_text else empty).cast("string").alias("new_text"),
            ),
        )

    changes = F.array_compact(F.array(*map(change, columns)))
    return (
        films.select("movie_id", "file_date", *columns, before.alias("before"))
        .where("before is not null")
        .select("movie_id", "file_date", F.col("before.file_date").alias("previous_date"), F.inline(changes))
    )


# ---------------------------------------------------------------- estimates

def estimate_revenue(films: DataFrame, hold_out: Column) -> DataFrame:
    """Estimated revenue of films that are held out or whose revenue isn't known.

    ``films`` holds one row per film; revenue and budget count as known above 0. Revenue
    follows a power of the budget, fitted as a line through their logarithms; without a
    known budget the median revenue is the estimate (1, if no revenue is known at all).
    Only films that aren't held out are learnt from, and only six sums reach the driver.
    """
    rows = films.select(
        "movie_id",
        F.coalesce(hold_out, F.lit(False)).alias("held_out"),
        F.when(F.col("revenue") > 0, F.ln("revenue")).alias("earned"),
        F.when(F.col("budget") > 0, F.ln("budget")).alias("spent"),
    )
    learnt = rows.where(~F.col("held_out") & F.col("earned").isNotNull())
    no_budget = F.when(F.col("spent").isNull(), F.col("earned"))
    slope, start, without, every = learnt.agg(
        F.regr_slope("earned", "spent"),
        F.regr_intercept("earned", "spent"),
        F.percentile_approx(no_budget, 0.5),
        F.percentile_approx("earned", 0.5),
    ).first()
    usual = without if without is not None else every if every is not None else 0.0
    line = F.lit(start).cast("double") + F.lit(slope).cast("double") * F.col("spent")
    return rows.where(F.col("held_out") | F.col("earned").isNull()).select(
        "movie_id", "held_out", F.exp(F.coalesce(line, F.lit(usual))).alias("estimated_revenue")
    )


# ---------------------------------------------------------------- who played with whom

def costar_distance(credits: DataFrame, start: int | None = None) -> DataFrame:
    """The smallest number of shared films between ``start`` and everyone reachable.

    ``start`` is by default the person with the most films (then the smallest id). The
    search goes level by level: people, their films not seen yet, the people in these not
    reached yet. It never lists pairs of people, so a film with many credits costs only
    its credits. Each level is written to shared storage; the number of levels is that of
    the longest distance.
    """
    spark = credits.sparkSession
    parts = credits.select("movie_id", "person_id").where(F.col("movie_id").isNotNull())
    parts = stored(parts.where(F.col("person_id") != UNCREDITED).distinct(), "credits")
    if start is None:
        first = parts.groupBy("person_id").count().orderBy(F.desc("count"), "person_id").first()
        start = first and first["person_id"]
    reached = spark.createDataFrame([] if start is None else [(start, 0)], "person_id bigint, distance int")
    level, films, distance = reached, None, 0
    while not level.isEmpty():
        distance += 1
        theirs = parts.join(level, "person_id", "left_semi").select("movie_id").distinct()
        if films is not None:
            theirs = theirs.join(films, "movie_id", "left_anti")
        theirs = stored(theirs, "films-reached")
        films = theirs if films is None else films.unionByName(theirs)
        people = parts.join(theirs, "movie_id", "left_semi").select("person_id").distinct()
        level = stored(
            people.join(reached, "person_id", "left_anti").withColumn("distance", F.lit(distance)), "people-reached"
        )
        reached = reached.unionByName(level)
    return reached


# ---------------------------------------------------------------- jobs

def money_by_year_country_genre(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Films, budget and revenue by release year, country and genre with all subtotals."""
    lake = loaded(spark, raw_dir)
    return money_cube(
        current_films(silver(lake, "movies")),
        silver(lake, "productions_countries"), silver(lake, "countries"),
        silver(lake, "movies_genres"), silver(lake, "genres"),
    )


def careers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Career summary of every credited person."""
    lake = loaded(spark, raw_dir)
    return person_careers(
        current_films(silver(lake, "movies")), silver(lake, "movies_casts"), silver(lake, "persons")
    )


def corrected_film_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every value that a later delivery changed for a film already delivered."""
    return film_corrections(silver(loaded(spark, raw_dir), "movies"))


def estimated_revenues(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated revenue of current films without one, and of every fifth film as a test."""
    films = current_films(silver(loaded(spark, raw_dir), "movies"))
    return estimate_revenue(films, F.col("movie_id") % 5 == 0)


def distances_from_busiest_person(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Degrees of separation from the person with the most films."""
    return costar_distance(silver(loaded(spark, raw_dir), "movies_casts"))


_FILM_COUNTRIES = f"""
SELECT DISTINCT movieId AS movie_id, countryId AS country_id FROM raw_production_country
WHERE countryId IN (SELECT country_id FROM ({SILVER_COUNTRIES_SQL}))
"""
_FILM_GENRES = f"""
SELECT DISTINCT movieId AS movie_id, genreId AS genre_id FROM raw_movie_genre
WHERE genreId IN (SELECT genre_id FROM ({SILVER_GENRES_SQL}))
"""


def _cube_level_sql(level: str) -> str:
    keys = {"year": YEAR, "country": "country_id", "genre": "genre_id"}
    used = [k for k in keys if k in level.split("+")]
    joins = (f" JOIN ({_FILM_COUNTRIES}) USING (movie_id)" if "country" in used else "") + (
        f" JOIN ({_FILM_GENRES}) USING (movie_id)" if "genre" in used else ""
    )
    columns = ", ".join(c if k in used else f"NULL AS {c}" for k, c in keys.items())
    return f"""
SELECT '{level}' AS level, {columns}, count(*) AS films, sum(budget) AS total_budget, sum(revenue) AS total_revenue
FROM ({CURRENT_FILMS_SQL}){joins}
{f"WHERE {YEAR} IS NOT NULL" if "year" in used else ""}
{"GROUP BY " + ", ".join(keys[k] for k in used) if used else "HAVING count(*) > 0"}
"""


MONEY_BY_YEAR_COUNTRY_GENRE_SQL = " UNION ALL ".join(
    map(
        _cube_level_sql,
        ("year+country+genre", "year+country", "year+genre", "country+genre", "year", "country", "genre", "all"),
    )
)
CAREERS_SQL = f"""
WITH films AS ({CURRENT_FILMS_SQL}),
parts AS (SELECT DISTINCT personId AS person_id, movieId AS movie_id FROM raw_movie_cast WHERE personId IS NOT NULL),
names AS (
  SELECT DISTINCT personId AS person_id, personName.forename || ' ' || personName.surname AS name
  FROM raw_person QUALIFY rank() OVER (PARTITION BY personId ORDER BY file_date DESC) = 1
)
SELECT person_id, any_value(name) AS name, count(*) AS films, min(year_release_date) AS first_year,
       max(year_release_date) AS last_year, sum(revenue) AS total_revenue,
       first(movie_id ORDER BY revenue DESC NULLS LAST, movie_id) AS top_movie_id
FROM parts JOIN films USING (movie_id) LEFT JOIN names USING (person_id)
GROUP BY person_id
"""


def _correction_sql(column: str) -> str:
    def value(name: str, wanted: tuple[str, ...], kind: str) -> str:
        return f"CAST({name} AS {kind})" if column in wanted else "NULL"

    return f"""
SELECT movie_id, file_date, previous_date, '{column}' AS column_name,
       {value("old", NUMBERS, "DOUBLE")} AS old_number, {value("new", NUMBERS, "DOUBLE")} AS new_number,
       {value("old", TEXTS, "VARCHAR")} AS old_text, {value("new", TEXTS, "VARCHAR")} AS new_text
FROM (
  SELECT movie_id, file_date, {column} AS new, lag({column}) OVER versions AS old,
         lag(file_date) OVER versions AS previous_date
  FROM ({SILVER_FILMS_SQL}) WINDOW versions AS (PARTITION BY movie_id ORDER BY file_date)
) WHERE previous_date IS NOT NULL AND old IS DISTINCT FROM new
"""


CORRECTED_FILM_VALUES_SQL = " UNION ALL ".join(map(_correction_sql, [*NUMBERS, *TEXTS]))
