"""The catalogue as documents for a website, and the films that reports leave out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.curate import Dimensions, company_links, gold
from reelhouse.plans.explore import current_company_names, current_films, latest_version
from reelhouse.plans.ingest import silver
from reelhouse.plans.jobs import CURRENT_COMPANY_NAMES_SQL, CURRENT_FILMS_SQL, MOVIE_FACT_SQL, NEWEST
from reelhouse.plans.lakes import loaded, scheduled, source
from reelhouse.workspace import Lakehouse, scratch_root

CREDITS = "array<struct<person_id:bigint,name:string,character_name:string>>"


# ---------------------------------------------------------------- documents

def _names(links: DataFrame, known: DataFrame, key: str, name: str, column: str) -> DataFrame:
    """``(movie_id, column)``: the names of what each film is linked to, each id once, by id."""
    named = links.select("movie_id", key).join(known.select(key, name).where(F.col(name).isNotNull()), key)
    each = F.array_sort(F.collect_set(F.struct(key, name)))
    return named.groupBy("movie_id").agg(F.transform(each, lambda x: x[name]).alias(column))


def _credits(cast: DataFrame, persons: DataFrame) -> DataFrame:
    """``(movie_id, credits)``: people and their characters in billing order, from raw credits."""
    parts = cast.where("personId IS NOT NULL").groupBy(
        F.col("movieId").alias("movie_id"), F.col("personId").alias("person_id"), F.col("characterName").alias("character_name")
    )
    names = latest_version(persons.select("person_id", "name", "file_date"), "person_id").drop("file_date")
    order = [F.col("place").isNull().alias("unplaced"), "place", "person_id", F.col("character_name").isNull().alias("unnamed")]
    entry = F.struct(*order, "character_name", "name")
    each = F.array_sort(F.collect_list(entry))
    fields = ("person_id", "name", "character_name")
    credits = F.transform(each, lambda x: F.struct(*(x[c].alias(c) for c in fields)))
    named = parts.agg(F.min("castOrder").alias("place")).join(names, "person_id", "left")
    return named.groupBy("movie_id").agg(credits.alias("credits"))


def film_pages(lake: Lakehouse, raw) -> DataFrame:
    """One document per current film: its names in every list, companies, and credits in billing order.

    Ids that no list knows and NULL names are left out; people nobody knows keep their credit.
    A film without entries has empty lists. All parts are grouped by film, so the joins that
    put them together need no further shuffle.
    """
    pages = current_films(silver(lake, "movies")).select("movie_id", "title", "release_date")
    companies = current_company_names(silver(lake, "productions_companies"))
    lists = {
        "genres": _names(silver(lake, "movies_genres"), silver(lake, "genres"), "genre_id", "genre_name", "genres"),
        "languages": _names(
            silver(lake, "movies_languages"), silver(lake, "languages"), "language_id", "language_name", "languages"
        ),
        "countries": _names(
            silver(lake, "productions_countries"), silver(lake, "countries"), "country_id", "country_name", "countries"
        ),
        "companies": _names(
            company_links(silver(lake, "movies_companies")), companies, "company_id", "company_name", "companies"
        ),
        "credits": _credits(raw.table("raw_movie_cast"), silver(lake, "persons")),
    }
    for part in lists.values():
        pages = pages.join(part, "movie_id", "left")
    kinds = dict.fromkeys(lists, "array<string>") | {"credits": CREDITS}
    return pages.withColumns({c: F.coalesce(c, F.array().cast(kind)) for c, kind in kinds.items()})


def export_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes one JSON object per film to the new ``folder``; the documents as read back from there."""
    pages.write.option("ignoreNullFields", False).json(folder)
    return pages.sparkSession.read.schema(pages.schema).json(folder)


def exported_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole catalogue as JSON documents, one per film."""
    return export_pages(film_pages(loaded(spark, raw_dir), source(spark, raw_dir)), scratch_root(spark, "film-pages"))


# ---------------------------------------------------------------- films that reports leave out

def _state(films: DataFrame, links: DataFrame, good: Column, late: Column, given: Column, column: str) -> DataFrame:
    """``(movie_id, column)``: the best that any link of a film reaches."""
    level = F.when(good, 3).when(late, 2).when(given, 1).otherwise(0)
    best = films.select("movie_id", F.col("file_date").alias("day")).join(links, "movie_id").groupBy("movie_id")
    return best.agg(F.element_at(F.array(*map(F.lit, ("none", "unknown", "late", "ok"))), F.max(level) + 1).alias(column))


def films_left_out(lake: Lakehouse, lists: Dimensions, fact: DataFrame) -> DataFrame:
    """Current films without a row in ``fact``, and what is wrong with their countries and companies.

    Judged at the film's latest delivery: ``ok`` if a link leads to a known row by then, ``late`` if
    one does only later, ``unknown`` if links lead nowhere, ``none`` if the film has none.
    """
    films = current_films(silver(lake, "movies")).select("movie_id", "title", "revenue", "file_date")
    films = films.join(fact.select("movie_id"), "movie_id", "left_anti")
    countries = lists.frames["countries"].groupBy("country_id").agg(F.collect_set("file_date").alias("held"))
    of_country = silver(lake, "productions_countries").select("movie_id", "country_id", "file_date")
    company = F.col("company_id").isNotNull().alias("given")
    of_company = silver(lake, "movies_companies").select("movie_id", "company_id", "file_date", company)
    parsed = company_links(of_company).withColumn("given", F.lit(True))
    texts = of_company.where("given").select("movie_id", F.lit(None).cast("bigint").alias("company_id"), "file_date", "given")
    first = silver(lake, "productions_companies").groupBy("company_id").agg(F.min("file_date").alias("since"))
    in_time = F.col("file_date") <= F.col("day")
    country = _state(
        films, of_country.join(countries, "country_id", "left"),
        in_time & F.array_contains("held", F.col("day")), F.array_max("held") >= F.col("day"),
        F.col("country_id").isNotNull(), "country_state",
    )
    made_by = _state(
        films, parsed.unionByName(texts).join(first, "company_id", "left"),
        in_time & (F.col("since") <= F.col("day")), F.col("since").isNotNull(), F.col("given"), "company_state",
    )
    both = films.drop("file_date").join(country, "movie_id", "left").join(made_by, "movie_id", "left")
    return both.fillna("none", ["country_state", "company_state"])


def films_without_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Films missing from the film fact after every delivery, and why."""
    lake, raw = scheduled(spark, raw_dir), source(spark, raw_dir)
    return films_left_out(lake, Dimensions.as_delivered(lake, raw, raw.deliveries()), gold(lake, "results_movie"))


def _list_sql(column: str, links: str, key: str, known: str, name: str) -> str:
    return f"""
  {column} AS (SELECT movie_id, list(name ORDER BY id) AS {column} FROM (
    SELECT DISTINCT l.movieId AS movie_id, k.{key} AS id, k.{name} AS name
    FROM {links} l JOIN {known} k ON k.{key} = l.{key} WHERE k.{name} IS NOT NULL) GROUP BY movie_id)"""


EXPORTED_PAGES_SQL = f"""
WITH film AS ({CURRENT_FILMS_SQL}), company AS ({CURRENT_COMPANY_NAMES_SQL}),
  company_link AS (SELECT movieId, TRY_CAST(trim(companyId) AS BIGINT) AS company_id FROM raw_movie_company
                   WHERE regexp_full_match(trim(companyId), '[+-]?[0-9]+')),
  genre AS (SELECT * FROM raw_genre WHERE file_date = {NEWEST}),
  lang AS (SELECT * FROM raw_language WHERE file_date = {NEWEST}),
  country AS (SELECT * FROM raw_country WHERE file_date = {NEWEST}),
  person AS (SELECT DISTINCT personId, personName.forename || ' ' || personName.surname AS name
             FROM raw_person QUALIFY rank() OVER (PARTITION BY personId ORDER BY file_date DESC) = 1),
  part AS (SELECT movieId AS movie_id, personId, characterName, min(castOrder) AS place
           FROM raw_movie_cast WHERE personId IS NOT NULL GROUP BY ALL),
  credits AS (SELECT movie_id, list({{'person_id': personId, 'name': name, 'character_name': characterName}}
                ORDER BY place NULLS LAST, personId, characterName NULLS LAST) AS credits
              FROM part LEFT JOIN person USING (personId) GROUP BY movie_id),
{_list_sql("genres", "raw_movie_genre", "genreId", "genre", "genreName")},
{_list_sql("languages", "raw_movie_language", "languageId", "lang", "languageName")},
{_list_sql("countries", "raw_production_country", "countryId", "country", "countryName")},
{_list_sql("companies", "company_link", "company_id", "company", "company_name")}
SELECT movie_id, title, release_date, coalesce(genres, []) AS genres, coalesce(languages, []) AS languages,
       coalesce(countries, []) AS countries, coalesce(companies, []) AS companies, coalesce(credits, []) AS credits
FROM film LEFT JOIN genres USING (movie_id) LEFT JOIN languages USING (movie_id) LEFT JOIN countries USING (movie_id)
     LEFT JOIN companies USING (movie_id) LEFT JOIN credits USING (movie_id)
"""
FILMS_WITHOUT_FACT_SQL = f"""
WITH film AS (SELECT * FROM ({CURRENT_FILMS_SQL}) WHERE movie_id NOT IN (SELECT movie_id FROM ({MOVIE_FACT_SQL}))),
company_link AS (
  SELECT movieId, file_date, companyId,
         CASE WHEN regexp_full_match(trim(companyId), '[+-]?[0-9]+') THEN TRY_CAST(trim(companyId) AS BIGINT) END AS id
  FROM raw_movie_company)
SELECT movie_id, title, revenue,
  CASE WHEN EXISTS (FROM raw_production_country l JOIN raw_country c USING (countryId)
                    WHERE l.movieId = movie_id AND l.file_date <= film.file_date AND c.file_date = film.file_date) THEN 'ok'
       WHEN EXISTS (FROM raw_production_country l JOIN raw_country c USING (countryId)
                    WHERE l.movieId = movie_id AND c.file_date >= film.file_date) THEN 'late'
       WHEN EXISTS (FROM raw_production_country l WHERE l.movieId = movie_id AND countryId IS NOT NULL) THEN 'unknown'
       ELSE 'none' END AS country_state,
  CASE WHEN EXISTS (FROM company_link l JOIN raw_production_company c ON c.companyId = l.id
                    WHERE l.movieId = movie_id AND l.file_date <= film.file_date AND c.file_date <= film.file_date) THEN 'ok'
       WHEN EXISTS (FROM company_link l JOIN raw_production_company c ON c.companyId = l.id
                    WHERE l.movieId = movie_id) THEN 'late'
       WHEN EXISTS (FROM company_link l WHERE l.movieId = movie_id AND companyId IS NOT NULL) THEN 'unknown'
       ELSE 'none' END AS company_state
FROM film
"""
