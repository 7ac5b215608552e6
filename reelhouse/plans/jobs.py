"""Runnable jobs: each takes a session and a folder of raw delivery tables.

Every job reads the raw tables in ``raw_dir`` (one Parquet table per feed, all
deliveries), brings the lakehouse to the state it needs (see ``plans.lakes``) and
returns a DataFrame without collecting it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import changes, explore, reports, versions
from reelhouse.plans.checks import delivery_checks
from reelhouse.plans.curate import gold, gold_counts, gold_table
from reelhouse.plans.ingest import FEED_ORDER, FEEDS, silver, silver_table
from reelhouse.plans.lakes import built, loaded, scheduled
from reelhouse.sources.deliveries import RawTables
from reelhouse.tables import catalog
from reelhouse.tables.history import VersionedTable


def newest(spark: SparkSession, raw_dir: str) -> str:
    """The newest delivery date in the raw tables."""
    return RawTables(spark, raw_dir).deliveries()[-1]


def _films(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver(loaded(spark, raw_dir), "movies")


# ---------------------------------------------------------------- loading

def _silver_job(name: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return silver(loaded(spark, raw_dir), name)

    job.__name__ = f"silver_{name}"
    job.__doc__ = f"The silver {name} table after loading every delivery oldest first."
    return job


silver_movies = _silver_job("movies")
silver_languages = _silver_job("languages")
silver_genres = _silver_job("genres")
silver_countries = _silver_job("countries")
silver_persons = _silver_job("persons")
silver_movies_genres = _silver_job("movies_genres")
silver_movies_casts = _silver_job("movies_casts")
silver_languages_roles = _silver_job("languages_roles")
silver_productions_companies = _silver_job("productions_companies")
silver_movies_companies = _silver_job("movies_companies")
silver_movies_languages = _silver_job("movies_languages")
silver_productions_countries = _silver_job("productions_countries")


def films_per_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Post-load check: silver film rows per delivery."""
    return explore.rows_per_delivery(_films(spark, raw_dir))


# ---------------------------------------------------------------- curated tables

def _gold_job(name: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return gold(loaded(spark, raw_dir), name)

    job.__name__ = name
    job.__doc__ = f"The gold {name} table, built for every delivery over fully loaded silver."
    return job


genre_language_table = _gold_job("results_movie_genre_language")
country_company_table = _gold_job("results_country_prod_company")
genre_ranking_table = _gold_job("results_group_movie_genre")
country_ranking_table = _gold_job("results_group_movie_country")


def movie_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The accumulating film fact after merging every delivery in date order."""
    return gold(scheduled(spark, raw_dir), "results_movie")


def gold_rows_per_partition(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per gold table and delivery after the weekly schedule has run every delivery."""
    return gold_counts(scheduled(spark, raw_dir))


# ---------------------------------------------------------------- reports

def _report_job(by: str, years=None, top=None, averages=True):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return reports.report(
            movie_fact(spark, raw_dir), by, years=years, top=top, averages=averages
        )

    parts = [by] + (["period"] if years else []) + (["top"] if top else []) + (
        [] if averages else ["totals"]
    )
    job.__name__ = "revenue_by_" + "_".join(parts)
    job.__doc__ = "Budget and revenue per " + by + (
        f", films released {years[0]}-{years[1]}" if years else ""
    ) + (f", the {top} richest" if top else "") + "."
    return job


revenue_by_country_totals = _report_job("country", averages=False)
revenue_by_country = _report_job("country")
revenue_by_country_period = _report_job("country", years=(2010, 2015))
revenue_by_country_top = _report_job("country", top=10)
revenue_by_country_period_top = _report_job("country", years=(2010, 2015), top=10)
revenue_by_company = _report_job("company")
revenue_by_company_period = _report_job("company", years=(2010, 2015))
revenue_by_company_top = _report_job("company", top=10)
revenue_by_company_period_top = _report_job("company", years=(2010, 2015), top=10)


# ---------------------------------------------------------------- questions on silver films

def films_of_2007(spark, raw_dir):
    """Silver film rows released in 2007."""
    return explore.released_in(_films(spark, raw_dir), 2007)


def well_rated_films_of_2007(spark, raw_dir):
    """Silver film rows of 2007 with an average vote above 7."""
    return explore.released_in_with_votes(_films(spark, raw_dir), 2007, 7.0)


def films_of_two_periods(spark, raw_dir):
    """Silver film rows released in 1983-1998 or 2006-2010."""
    return explore.released_in_ranges(_films(spark, raw_dir))


def films_with_release_year(spark, raw_dir):
    """Silver film rows whose release year is known."""
    return explore.with_release_year(_films(spark, raw_dir))


def film_row_counts(spark, raw_dir):
    """Silver film rows, and those with a release year."""
    return explore.count_rows(_films(spark, raw_dir))


def distinct_release_years(spark, raw_dir):
    """How many distinct release years the silver films have."""
    return explore.count_distinct_years(_films(spark, raw_dir))


def total_budget_and_latest_release(spark, raw_dir):
    """Total budget of all silver film rows and the latest release date."""
    return explore.budget_and_latest_release(_films(spark, raw_dir))


def budget_of_2016(spark, raw_dir):
    """Total budget and film rows of release year 2016."""
    return explore.budget_of_year(_films(spark, raw_dir), 2016)


def budget_by_year(spark, raw_dir):
    """Sum, average, maximum and minimum budget and film rows per release year."""
    return explore.budget_by_year(_films(spark, raw_dir))


def busy_years(spark, raw_dir):
    """Budget statistics of release years with more than 220 film rows, by year."""
    return explore.busy_years(_films(spark, raw_dir), 220)


def rank_by_release_date(spark, raw_dir):
    """Films ranked within their release year by release date, with gaps."""
    return explore.rank_by_release_date(_films(spark, raw_dir))


def rank_by_budget(spark, raw_dir):
    """Films ranked within their release year by budget, with and without gaps."""
    return explore.rank_by_budget(_films(spark, raw_dir))


def films_latest_first(spark, raw_dir):
    """Every silver film row, latest release first."""
    return explore.latest_first(_films(spark, raw_dir))


def any_hundred_films(spark, raw_dir):
    """Any hundred silver film rows."""
    return explore.any_rows(_films(spark, raw_dir), 100)


def _hops(first: str, second: str, name: str, doc: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        lake = loaded(spark, raw_dir)
        return explore.film_country_hops(
            explore.released_in(silver(lake, "movies"), 2007),
            silver(lake, "productions_countries"),
            silver(lake, "countries"),
            first,
            second,
        )

    job.__name__ = name
    job.__doc__ = doc
    return job


films_2007_countries_inner = _hops("inner", "inner", "films_2007_countries_inner", "2007 films with their countries; both hops inner.")
films_2007_countries_left = _hops("left", "left", "films_2007_countries_left", "2007 films with their countries; both hops left outer.")
films_2007_countries_right = _hops("right", "right", "films_2007_countries_right", "Countries with their 2007 films; both hops right outer.")
films_2007_countries_full = _hops("full", "full", "films_2007_countries_full", "2007 films, links and countries; both hops full outer.")
films_2007_known_country = _hops("left", "left_semi", "films_2007_known_country", "Links of 2007 films to a known country (semi join).")
films_2007_unknown_country = _hops("left", "left_anti", "films_2007_unknown_country", "2007 films without a known country, films without links included.")
links_2007_unknown_country = _hops("inner", "left_anti", "links_2007_unknown_country", "Links of 2007 films to a country that does not exist.")


def films_2007_every_country(spark, raw_dir):
    """Every 2007 film row paired with every country."""
    lake = loaded(spark, raw_dir)
    return explore.films_with_every_country(
        explore.released_in(silver(lake, "movies"), 2007), silver(lake, "countries")
    )


def title_with_release_date(spark, raw_dir):
    """Each film's title labelled with its release date."""
    return explore.title_with_release_date(_films(spark, raw_dir))


def upper_titles(spark, raw_dir):
    """Each film's title in upper case (full Unicode case mapping)."""
    return explore.upper_titles(_films(spark, raw_dir))


def release_as_text(spark, raw_dir):
    """Each film's release date written as dd-MM-yyyy."""
    return explore.release_as_text(_films(spark, raw_dir))


def release_next_day(spark, raw_dir):
    """Each film's release date moved one day later."""
    return explore.release_next_day(_films(spark, raw_dir))


def stamped_now(spark, raw_dir):
    """Each film row stamped with the query's start time."""
    return explore.stamped_now(_films(spark, raw_dir))


def person_name_pieces(spark, raw_dir):
    """Each person's full name cut at spaces: the first and the third piece."""
    return explore.name_pieces(silver(loaded(spark, raw_dir), "persons"))


def current_films(spark, raw_dir):
    """The latest delivered row of every film."""
    return explore.current_films(_films(spark, raw_dir))


def current_company_names(spark, raw_dir):
    """The latest name of every company up to the newest delivery."""
    return explore.current_company_names(
        silver(loaded(spark, raw_dir), "productions_companies"), newest(spark, raw_dir)
    )


def people_per_year(spark, raw_dir):
    """Approximate distinct credited people per release year of current films."""
    lake = loaded(spark, raw_dir)
    return explore.people_per_year(
        explore.current_years(silver(lake, "movies")), silver(lake, "movies_casts")
    )


def median_budget_by_genre(spark, raw_dir):
    """Approximate median known budget per genre over current films."""
    lake = loaded(spark, raw_dir)
    return explore.median_budget_by_genre(
        explore.current_budgets(silver(lake, "movies")),
        silver(lake, "movies_genres"),
        silver(lake, "genres"),
    )


# ---------------------------------------------------------------- reference SQL
#
# What each job returns, stated in plain SQL over the raw tables (registered as views
# under their own names). The tests run these in DuckDB and compare. Columns that hold
# the load time are left out of the statements; the tests drop them from the job's
# output before comparing.

NEWEST = "(SELECT max(file_date) FROM raw_movie)"

SILVER_FILMS_SQL = """
SELECT DISTINCT movieId AS movie_id, title, budget, popularity,
       yearReleaseDate AS year_release_date, releaseDate AS release_date, revenue,
       durationTime AS duration_time, voteAverage AS vote_average, voteCount AS vote_count,
       '' AS environment, file_date
FROM raw_movie
"""

SILVER_PERSONS_SQL = """
SELECT DISTINCT personId AS person_id,
       personName.forename || ' ' || personName.surname AS name,
       '' AS environment, file_date
FROM raw_person
"""

FILMS_PER_DELIVERY_SQL = f"""
SELECT file_date, count(*) AS row_count FROM ({SILVER_FILMS_SQL}) GROUP BY file_date
"""

FILMS_OF_2007_SQL = f"SELECT * FROM ({SILVER_FILMS_SQL}) WHERE year_release_date = 2007"
WELL_RATED_FILMS_OF_2007_SQL = (
    f"SELECT * FROM ({SILVER_FILMS_SQL}) WHERE year_release_date = 2007 AND vote_average > 7"
)
FILMS_OF_TWO_PERIODS_SQL = f"""
SELECT * FROM ({SILVER_FILMS_SQL})
WHERE year_release_date BETWEEN 1983 AND 1998 OR year_release_date BETWEEN 2006 AND 2010
"""
FILMS_WITH_RELEASE_YEAR_SQL = (
    f"SELECT * FROM ({SILVER_FILMS_SQL}) WHERE year_release_date IS NOT NULL"
)
FILM_ROW_COUNTS_SQL = f"""
SELECT count(*) AS row_count, count(year_release_date) AS year_count FROM ({SILVER_FILMS_SQL})
"""
DISTINCT_RELEASE_YEARS_SQL = f"""
SELECT count(DISTINCT year_release_date) AS distinct_years FROM ({SILVER_FILMS_SQL})
"""
TOTAL_BUDGET_AND_LATEST_RELEASE_SQL = f"""
SELECT sum(budget) AS total_budget, max(release_date) AS latest_release_date
FROM ({SILVER_FILMS_SQL})
"""
BUDGET_OF_2016_SQL = f"""
SELECT sum(budget) AS total_budget, count(movie_id) AS count_movies
FROM ({SILVER_FILMS_SQL}) WHERE year_release_date = 2016
"""
BUDGET_BY_YEAR_SQL = f"""
SELECT year_release_date, sum(budget) AS total_budget, avg(budget) AS avg_budget,
       max(budget) AS max_budget, min(budget) AS min_budget, count(movie_id) AS count_movies
FROM ({SILVER_FILMS_SQL}) GROUP BY year_release_date
"""
BUSY_YEARS_SQL = f"""
SELECT year_release_date, count(*) AS total_count, sum(budget) AS sum_budget,
       max(budget) AS max_budget, min(budget) AS min_budget, avg(budget) AS avg_budget
FROM ({SILVER_FILMS_SQL}) GROUP BY year_release_date HAVING count(*) > 220
ORDER BY year_release_date NULLS FIRST
"""
RANK_BY_RELEASE_DATE_SQL = f"""
SELECT movie_id, file_date, title, year_release_date, release_date,
       CAST(rank() OVER (PARTITION BY year_release_date
                         ORDER BY release_date ASC NULLS FIRST) AS INTEGER) AS rank
FROM ({SILVER_FILMS_SQL}) WHERE year_release_date IS NOT NULL
"""
RANK_BY_BUDGET_SQL = f"""
SELECT movie_id, file_date, title, budget, year_release_date,
       CAST(rank() OVER w AS INTEGER) AS rank, CAST(dense_rank() OVER w AS INTEGER) AS dense_rank
FROM ({SILVER_FILMS_SQL}) WHERE year_release_date IS NOT NULL
WINDOW w AS (PARTITION BY year_release_date ORDER BY budget DESC NULLS LAST)
"""

_HOPS = f"""
WITH f AS (SELECT * FROM ({SILVER_FILMS_SQL}) WHERE year_release_date = 2007),
     pc AS (SELECT DISTINCT movieId AS movie_id, countryId AS country_id, file_date
            FROM raw_production_country),
     c AS (SELECT DISTINCT countryId AS country_id, countryName AS country_name
           FROM raw_country WHERE file_date = {NEWEST})
"""
FILMS_2007_COUNTRIES_INNER_SQL = _HOPS + """
SELECT f.title, f.budget, c.country_name
FROM f JOIN pc ON f.movie_id = pc.movie_id JOIN c ON pc.country_id = c.country_id
"""
FILMS_2007_COUNTRIES_LEFT_SQL = _HOPS + """
SELECT f.title, f.budget, c.country_name
FROM f LEFT JOIN pc ON f.movie_id = pc.movie_id LEFT JOIN c ON pc.country_id = c.country_id
"""
FILMS_2007_COUNTRIES_RIGHT_SQL = _HOPS + """
SELECT f.title, f.budget, c.country_name
FROM f RIGHT JOIN pc ON f.movie_id = pc.movie_id RIGHT JOIN c ON pc.country_id = c.country_id
"""
FILMS_2007_COUNTRIES_FULL_SQL = _HOPS + """
SELECT f.title, f.budget, c.country_name
FROM f FULL JOIN pc ON f.movie_id = pc.movie_id FULL JOIN c ON pc.country_id = c.country_id
"""
FILMS_2007_KNOWN_COUNTRY_SQL = _HOPS + """
SELECT f.title, f.budget FROM f LEFT JOIN pc ON f.movie_id = pc.movie_id
WHERE EXISTS (SELECT 1 FROM c WHERE c.country_id = pc.country_id)
"""
FILMS_2007_UNKNOWN_COUNTRY_SQL = _HOPS + """
SELECT f.title, f.budget FROM f LEFT JOIN pc ON f.movie_id = pc.movie_id
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.country_id = pc.country_id)
"""
LINKS_2007_UNKNOWN_COUNTRY_SQL = _HOPS + """
SELECT f.title, f.budget FROM f JOIN pc ON f.movie_id = pc.movie_id
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.country_id = pc.country_id)
"""
FILMS_2007_EVERY_COUNTRY_SQL = _HOPS + """
SELECT f.title, f.budget, c.country_name FROM f CROSS JOIN c
"""

TITLE_WITH_RELEASE_DATE_SQL = f"""
SELECT movie_id, file_date, title, release_date,
       title || ' - ' || strftime(release_date, '%Y-%m-%d') AS title_with_release_date
FROM ({SILVER_FILMS_SQL})
"""
RELEASE_AS_TEXT_SQL = f"""
SELECT movie_id, file_date, release_date, strftime(release_date, '%d-%m-%Y') AS release_text
FROM ({SILVER_FILMS_SQL})
"""
RELEASE_NEXT_DAY_SQL = f"""
SELECT movie_id, file_date, release_date, CAST(release_date + 1 AS DATE) AS next_day
FROM ({SILVER_FILMS_SQL})
"""
PERSON_NAME_PIECES_SQL = f"""
SELECT person_id, file_date, name,
       string_split(name, ' ')[1] AS forename, string_split(name, ' ')[3] AS surname
FROM ({SILVER_PERSONS_SQL})
"""
CURRENT_COMPANY_NAMES_SQL = """
SELECT company_id, company_name, file_date FROM (
  SELECT companyId AS company_id, companyName AS company_name, file_date,
         row_number() OVER (PARTITION BY companyId
                            ORDER BY file_date DESC, companyName DESC NULLS LAST) AS rn
  FROM raw_production_company
  WHERE companyId IS NOT NULL
) WHERE rn = 1
"""

# -- curated tables, every delivery, reference lists of the newest delivery

_COMPANY_LINKS = """
SELECT DISTINCT movieId AS movie_id, TRY_CAST(trim(companyId) AS BIGINT) AS company_id, file_date
FROM raw_movie_company WHERE regexp_full_match(trim(companyId), '[+-]?[0-9]+')
"""
_CURATED = f"""
WITH f AS ({SILVER_FILMS_SQL}),
     ml AS (SELECT DISTINCT movieId AS movie_id, languageId AS language_id, file_date
            FROM raw_movie_language),
     mg AS (SELECT DISTINCT movieId AS movie_id, genreId AS genre_id, file_date
            FROM raw_movie_genre),
     pc AS (SELECT DISTINCT movieId AS movie_id, countryId AS country_id, file_date
            FROM raw_production_country),
     mc AS ({_COMPANY_LINKS}),
     co AS (SELECT DISTINCT companyId AS company_id, companyName AS company_name, file_date
            FROM raw_production_company),
     lang AS (SELECT DISTINCT languageId AS language_id, languageName AS language_name
              FROM raw_language WHERE file_date = {NEWEST}),
     gen AS (SELECT DISTINCT genreId AS genre_id, genreName AS genre_name
             FROM raw_genre WHERE file_date = {NEWEST}),
     ctry AS (SELECT DISTINCT countryId AS country_id, countryName AS country_name
              FROM raw_country WHERE file_date = {NEWEST})
"""
GENRE_LANGUAGE_TABLE_SQL = _CURATED + """
SELECT f.movie_id, ml.language_id, mg.genre_id, f.title, f.duration_time, f.release_date,
       f.vote_average, lang.language_name, gen.genre_name, f.file_date AS created_date
FROM f JOIN ml ON ml.movie_id = f.movie_id AND ml.file_date = f.file_date
       JOIN lang ON lang.language_id = ml.language_id
       JOIN mg ON mg.movie_id = f.movie_id AND mg.file_date = f.file_date
       JOIN gen ON gen.genre_id = mg.genre_id
WHERE f.year_release_date >= 2000
"""
COUNTRY_COMPANY_TABLE_SQL = _CURATED + """
SELECT f.movie_id, pc.country_id, mc.company_id, f.title, f.budget, f.revenue,
       f.duration_time, f.release_date, ctry.country_name, co.company_name,
       f.file_date AS created_date
FROM f JOIN pc ON pc.movie_id = f.movie_id AND pc.file_date = f.file_date
       JOIN ctry ON ctry.country_id = pc.country_id
       JOIN mc ON mc.movie_id = f.movie_id AND mc.file_date = f.file_date
       JOIN co ON co.company_id = mc.company_id AND co.file_date = f.file_date
WHERE f.year_release_date >= 2010
"""
GENRE_RANKING_TABLE_SQL = _CURATED + """
SELECT year_release_date, genre_name, total_budget, total_revenue,
       CAST(dense_rank() OVER (PARTITION BY created_date, year_release_date
            ORDER BY total_budget DESC NULLS LAST, total_revenue DESC NULLS LAST) AS INTEGER)
         AS dense_rank,
       created_date
FROM (
  SELECT f.year_release_date, gen.genre_name, sum(f.budget) AS total_budget,
         sum(f.revenue) AS total_revenue, f.file_date AS created_date
  FROM f JOIN mg ON mg.movie_id = f.movie_id AND mg.file_date = f.file_date
         JOIN gen ON gen.genre_id = mg.genre_id
  WHERE f.year_release_date >= 2015
  GROUP BY f.file_date, f.year_release_date, gen.genre_name
)
"""
COUNTRY_RANKING_TABLE_SQL = _CURATED + """
SELECT year_release_date, country_name, total_budget, total_revenue,
       CAST(dense_rank() OVER (PARTITION BY created_date, year_release_date
            ORDER BY total_budget DESC NULLS LAST, total_revenue DESC NULLS LAST) AS INTEGER)
         AS dense_rank,
       created_date
FROM (
  SELECT f.year_release_date, ctry.country_name, sum(f.budget) AS total_budget,
         sum(f.revenue) AS total_revenue, f.file_date AS created_date
  FROM f JOIN pc ON pc.movie_id = f.movie_id AND pc.file_date = f.file_date
         JOIN ctry ON ctry.country_id = pc.country_id
  WHERE f.year_release_date >= 2015
  GROUP BY f.file_date, f.year_release_date, ctry.country_name
)
"""

# -- the film fact after merging every delivery in date order, lists as delivered

# every merge of a fact key, with the values that it brought
FACT_RUNS_SQL = f"""
WITH f AS ({SILVER_FILMS_SQL}),
     pc AS (SELECT movieId AS movie_id, countryId AS country_id, min(file_date) AS since
            FROM raw_production_country GROUP BY movieId, countryId),
     mc AS (SELECT movie_id, company_id, min(file_date) AS since
            FROM ({_COMPANY_LINKS}) GROUP BY movie_id, company_id),
     ctry AS (SELECT DISTINCT countryId AS country_id, countryName AS country_name, file_date
              FROM raw_country),
     co AS (SELECT companyId AS company_id, file_date, max(companyName) AS company_name
            FROM raw_production_company WHERE companyId IS NOT NULL
            GROUP BY companyId, file_date),
     runs AS (
       SELECT f.movie_id, pc.country_id, mc.company_id, f.file_date, f.year_release_date,
              ctry.country_name, co.company_name,
              CAST(f.budget AS FLOAT) AS budget, CAST(f.revenue AS FLOAT) AS revenue
       FROM f JOIN pc ON pc.movie_id = f.movie_id AND pc.since <= f.file_date
              JOIN ctry ON ctry.country_id = pc.country_id AND ctry.file_date = f.file_date
              JOIN mc ON mc.movie_id = f.movie_id AND mc.since <= f.file_date
              JOIN co ON co.company_id = mc.company_id AND co.file_date <= f.file_date
       QUALIFY row_number() OVER (PARTITION BY f.movie_id, pc.country_id, mc.company_id,
                                  f.file_date ORDER BY co.file_date DESC) = 1
     )"""

MOVIE_FACT_SQL = FACT_RUNS_SQL + """,
     last AS (
       SELECT *, count(*) OVER (PARTITION BY movie_id, country_id, company_id) AS n_runs
       FROM runs
       QUALIFY row_number() OVER (PARTITION BY movie_id, country_id, company_id
                                  ORDER BY file_date DESC) = 1
     )
SELECT year_release_date, country_name, company_name, budget, revenue,
       movie_id, country_id, company_id, current_date AS created_date,
       CASE WHEN n_runs > 1 THEN current_date END AS updated_date
FROM last
"""


def report_sql(by: str, years=None, top=None, averages=True) -> str:
    """The statement of one revenue report over :data:`MOVIE_FACT_SQL`."""
    name, count_name = reports.BY[by]
    where = f"WHERE year_release_date BETWEEN {years[0]} AND {years[1]}" if years else ""
    avg_b = (
        ", CAST(CAST(avg(CAST(budget AS DOUBLE)) AS VARCHAR) AS DECIMAL(18,2)) AS avg_budget"
        if averages else ""
    )
    avg_r = (
        ", CAST(CAST(avg(CAST(revenue AS DOUBLE)) AS VARCHAR) AS DECIMAL(18,2)) AS avg_revenue"
        if averages else ""
    )
    limit = f"LIMIT {top}" if top else ""
    return f"""
SELECT {name}, count({name}) AS {count_name}, sum(CAST(budget AS DOUBLE)) AS total_budget{avg_b},
       sum(CAST(revenue AS DOUBLE)) AS total_revenue{avg_r}
FROM ({MOVIE_FACT_SQL}) {where}
GROUP BY {name}
ORDER BY total_revenue DESC NULLS LAST, {name} ASC NULLS LAST
{limit}
"""


REVENUE_BY_COUNTRY_TOTALS_SQL = report_sql("country", averages=False)
REVENUE_BY_COUNTRY_SQL = report_sql("country")
REVENUE_BY_COUNTRY_PERIOD_SQL = report_sql("country", years=(2010, 2015))
REVENUE_BY_COUNTRY_TOP_SQL = report_sql("country", top=10)
REVENUE_BY_COUNTRY_PERIOD_TOP_SQL = report_sql("country", years=(2010, 2015), top=10)
REVENUE_BY_COMPANY_SQL = report_sql("company")
REVENUE_BY_COMPANY_PERIOD_SQL = report_sql("company", years=(2010, 2015))
REVENUE_BY_COMPANY_TOP_SQL = report_sql("company", top=10)
REVENUE_BY_COMPANY_PERIOD_TOP_SQL = report_sql("company", years=(2010, 2015), top=10)


# ---------------------------------------------------------------- versioned films



def _raw_movie(spark, raw_dir):
    return RawTables(spark, raw_dir).table("raw_movie")


def _history(spark, raw_dir, steps, kind):
    return built(
        spark, kind, raw_dir,
        lambda lake: versions.run_history(
            lake, _raw_movie(spark, raw_dir), steps, newest(spark, raw_dir)
        ),
    )


def versioned_films(spark, raw_dir):
    """The versioned film table after the whole merge, expiry, delete and restore sequence."""
    return _history(spark, raw_dir, None, "history-all").read()


def versioned_films_log(spark, raw_dir):
    """The change log of the versioned film table: version, time, operation, rows."""
    return _history(spark, raw_dir, None, "history-all").history()


def versioned_films_at_version_2(spark, raw_dir):
    """The versioned film table as it was at version 2 (read before any expiry)."""
    return _history(spark, raw_dir, versions.UP_TO_VERSION_3, "history-v3").as_of_version(2)


def versioned_films_at_time_of_version_2(spark, raw_dir):
    """The versioned film table at the moment version 2 was committed (time travel)."""
    table = _history(spark, raw_dir, versions.UP_TO_VERSION_3, "history-v3")
    at = table.history().where("version = 2").first()["changed_at"]
    return table.as_of_timestamp(at)


def versioned_films_restored(spark, raw_dir):
    """Films deleted at version 4 restored from version 3, later changes kept."""
    return _history(spark, raw_dir, None, "history-all").read()


def versioned_films_expired(spark, raw_dir):
    """Current rows after expiring all history at version 3."""
    return _history(spark, raw_dir, versions.UP_TO_EXPIRY, "history-expired").read()


def adopted_silver_films(spark, raw_dir):
    """Silver films put under versioning, read back at version 0."""
    def build(lake):
        films = silver(loaded(spark, raw_dir), "movies")
        table = VersionedTable(
            spark, lake.path("history", "silver_movies"), FEEDS["movies"].silver_schema,
            partition_by="file_date",
        )
        table.adopt(films)
        return table

    return built(spark, "adopted", raw_dir, build).as_of_version(0)


def films_inserted_if_missing(spark, raw_dir):
    """Films before 2000 plus the missing 1998-2005 films, upper-cased (insert-only merge)."""
    return versions.insert_only(_raw_movie(spark, raw_dir), newest(spark, raw_dir))


def films_appended_twice(spark, raw_dir):
    """The versioned film rows of 2010 appended, then all rows appended, by position."""
    def build(lake):
        rows = versioned_films(spark, raw_dir)
        return versions.append_by_position(
            spark, lake.path("gold", "films_appended"), versions.VERSIONED_FILMS,
            [rows.where("yearReleaseDate = 2010"), rows],
        )

    return built(spark, "appended", raw_dir, build)


# ---------------------------------------------------------------- corrections to silver films



def _corrected_copy(spark, raw_dir, kind, correct):
    def build(lake):
        changes.copy_silver(loaded(spark, raw_dir), lake, "movies")
        correct(lake)
        return lake

    return silver(built(spark, kind, raw_dir, build), "movies")


def films_with_set_durations(spark, raw_dir):
    """Silver films after setting durations: 60 minutes for 2012, 100 for 2013."""
    return _corrected_copy(
        spark, raw_dir, "durations", lambda lake: changes.set_durations(lake, {2012: 60, 2013: 100})
    )


def films_without_2014_2015(spark, raw_dir):
    """Silver films after deleting the films released in 2014 and 2015."""
    return _corrected_copy(
        spark, raw_dir, "deleted", lambda lake: changes.delete_years(lake, [2014, 2015])
    )


def films_with_reloaded_delivery(spark, raw_dir):
    """Silver films after reloading the newest delivery with only its films of known budget."""
    def correct(lake):
        raw = _raw_movie(spark, raw_dir)
        changes.reload_delivery(lake, raw.where(F.col("budget").isNotNull()), newest(spark, raw_dir))

    return _corrected_copy(spark, raw_dir, "reloaded", correct)


UPDATED_FILMS_SQL = f"""
SELECT * REPLACE (CASE WHEN year_release_date = 2012 THEN 60
                       WHEN year_release_date = 2013 THEN 100
                       ELSE duration_time END AS duration_time)
FROM ({SILVER_FILMS_SQL})
"""
FILMS_WITHOUT_2014_2015_SQL = f"""
SELECT * FROM ({SILVER_FILMS_SQL})
WHERE year_release_date IS NULL OR year_release_date NOT IN (2014, 2015)
"""
FILMS_WITH_RELOADED_DELIVERY_SQL = f"""
SELECT * FROM ({SILVER_FILMS_SQL})
WHERE file_date <> {NEWEST} OR budget IS NOT NULL
"""
FILMS_WITH_SET_DURATIONS_SQL = UPDATED_FILMS_SQL


# ---------------------------------------------------------------- checks, counts and catalog



def delivery_check_counts(spark, raw_dir):
    """Rows, NULL keys, repeated rows and dangling references per raw feed and delivery."""
    return delivery_checks(RawTables(spark, raw_dir))


def silver_rows_per_delivery(spark, raw_dir):
    """Rows per silver table and delivery after loading every delivery oldest first."""
    lake = loaded(spark, raw_dir)
    parts = [
        silver(lake, name).groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(FEEDS[name].silver_table).alias("table_name"), "file_date", "row_count")
        for name in FEED_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)


def adventure_films_table(spark, raw_dir):
    """A new catalog table holding the Adventure rows of the film-language-genre table."""
    def build(lake):
        db = catalog.new_database(spark, "reelhouse_gold", lake.path("catalog", "gold"))
        source = gold(loaded(spark, raw_dir), "results_movie_genre_language")
        return catalog.create_table_as(
            spark, db, "adventure_films", source.where(F.col("genre_name") == "Adventure")
        )

    return built(spark, "ctas", raw_dir, build)


def saved_genre_language_table(spark, raw_dir):
    """The film-language-genre table saved at a path of its own and declared again over its files."""
    def build(lake):
        db = catalog.new_database(spark, "reelhouse_shared", lake.path("catalog", "shared"))
        rows = gold(loaded(spark, raw_dir), "results_movie_genre_language")
        path = lake.path("exports", "movie_genre_language")
        return catalog.save_and_declare_again(rows, db, "movie_genre_language", path, "created_date")

    return built(spark, "saved", raw_dir, build)


def _registered(spark, raw_dir):
    def build(lake):
        db = catalog.new_database(spark, "reelhouse_silver", lake.path("catalog", "silver"))
        src = loaded(spark, raw_dir)
        for name in ("movies", "productions_countries", "countries"):
            catalog.register_external(spark, db, name, silver_table(src, name))
        return db

    return built(spark, "registered", raw_dir, build)


def registered_tables(spark, raw_dir):
    """Register silver folders as external catalog tables, partitions recovered; rows per table."""
    db = _registered(spark, raw_dir)
    parts = [
        spark.table(f"{db}.{name}").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col("file_date")).alias("deliveries"),
        ).select(F.lit(name).alias("table_name"), "row_count", "deliveries")
        for name in ("movies", "productions_countries", "countries")
    ]
    return reduce(DataFrame.unionByName, parts)


def published_views(spark, raw_dir):
    """2007 films with their countries, published as session, global and permanent views."""
    db = _registered(spark, raw_dir)
    sql = f"""
        SELECT f.title, f.budget, c.country_name
        FROM {db}.movies f
        JOIN {db}.productions_countries pc ON f.movie_id = pc.movie_id
        JOIN {db}.countries c ON pc.country_id = c.country_id
        WHERE f.year_release_date = 2007"""
    names = catalog.publish_views(spark, sql, "films_2007_countries", db)
    other = spark.newSession()
    return other.table(names["application"]).unionByName(spark.table(names["permanent"])).distinct()


def reopened_well_rated_films(spark, raw_dir):
    """Well-rated rows of the film-language-genre files, declared anew and read through a session view."""
    def build(lake):
        table = gold_table(loaded(spark, raw_dir), "results_movie_genre_language")
        db = catalog.new_database(spark, "reelhouse_reopened", lake.path("catalog", "reopened"))
        return catalog.reopen_saved(spark, db, "movie_genre_language", table.path)

    spark.table(built(spark, "reopened", raw_dir, build)).createOrReplaceTempView("saved_films")
    return spark.sql("SELECT * FROM saved_films WHERE vote_average > :least", args={"least": 7.5})


REOPENED_WELL_RATED_FILMS_SQL = f"SELECT * FROM ({GENRE_LANGUAGE_TABLE_SQL}) WHERE vote_average > 7.5"


SILVER_ROWS_PER_DELIVERY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, file_date, count(*) AS row_count FROM ({q}) GROUP BY file_date"
    for t, q in [
        ("movies", SILVER_FILMS_SQL),
        ("languages", f"SELECT DISTINCT languageId, languageName, file_date FROM raw_language WHERE file_date = {NEWEST}"),
        ("genres", f"SELECT DISTINCT genreId, genreName, file_date FROM raw_genre WHERE file_date = {NEWEST}"),
        ("countries", f"SELECT DISTINCT countryId, countryName, file_date FROM raw_country WHERE file_date = {NEWEST}"),
        ("persons", SILVER_PERSONS_SQL),
        ("movies_genres", "SELECT DISTINCT movieId, genreId, file_date FROM raw_movie_genre"),
        ("movies_casts", "SELECT DISTINCT movieId, personId, characterName, file_date FROM raw_movie_cast"),
        ("languages_roles", f"SELECT DISTINCT roleId, languageRole, file_date FROM raw_language_role WHERE file_date = {NEWEST}"),
        ("productions_companies", "SELECT DISTINCT companyId, companyName, file_date FROM raw_production_company"),
        ("movies_companies", "SELECT DISTINCT movieId, companyId, file_date FROM raw_movie_company"),
        ("movies_languages", "SELECT DISTINCT movieId, languageId, file_date FROM raw_movie_language"),
        ("productions_countries", "SELECT DISTINCT movieId, countryId, file_date FROM raw_production_country"),
    ]
)

ADVENTURE_FILMS_TABLE_SQL = f"SELECT * FROM ({GENRE_LANGUAGE_TABLE_SQL}) WHERE genre_name = 'Adventure'"
SAVED_GENRE_LANGUAGE_TABLE_SQL = GENRE_LANGUAGE_TABLE_SQL
PUBLISHED_VIEWS_SQL = f"SELECT DISTINCT * FROM ({FILMS_2007_COUNTRIES_INNER_SQL})"


def _feed_check_sql(table: str, key: str, dangling: str) -> str:
    return f"""
SELECT '{table}' AS feed, file_date, sum(n) AS rows,
       sum(CASE WHEN {key} IS NULL THEN n ELSE 0 END) AS null_key_rows,
       sum(n) - count(*) AS repeated_rows,
       sum(CASE WHEN {dangling} THEN n ELSE 0 END) AS dangling_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) d
GROUP BY file_date
"""


_FILM_MISSING = (
    "d.movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_movie m "
    "WHERE m.movieId = d.movieId AND m.file_date <= d.file_date)"
)
_PERSON_MISSING = (
    "d.personId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_person p "
    "WHERE p.personId = d.personId AND p.file_date <= d.file_date)"
)
_FEED_KEYS = [
    ("raw_movie", "movieId", "false"),
    ("raw_language", "languageId", "false"),
    ("raw_genre", "genreId", "false"),
    ("raw_country", "countryId", "false"),
    ("raw_person", "personId", "false"),
    ("raw_movie_genre", "movieId", _FILM_MISSING),
    ("raw_movie_cast", "movieId", f"({_FILM_MISSING}) OR ({_PERSON_MISSING})"),
    ("raw_language_role", "roleId", "false"),
    ("raw_production_company", "companyId", "false"),
    ("raw_movie_company", "movieId", _FILM_MISSING),
    ("raw_movie_language", "movieId", _FILM_MISSING),
    ("raw_production_country", "movieId", _FILM_MISSING),
]
DELIVERY_CHECK_COUNTS_SQL = (
    "WITH found AS ("
    + " UNION ALL ".join(_feed_check_sql(t, k, d) for t, k, d in _FEED_KEYS)
    + "), feeds AS (SELECT DISTINCT feed FROM found), "
    "days AS (SELECT DISTINCT file_date FROM found) "
    "SELECT feeds.feed, days.file_date, "
    "CAST(coalesce(rows, 0) AS BIGINT) AS rows, "
    "CAST(coalesce(null_key_rows, 0) AS BIGINT) AS null_key_rows, "
    "CAST(coalesce(repeated_rows, 0) AS BIGINT) AS repeated_rows, "
    "CAST(coalesce(dangling_rows, 0) AS BIGINT) AS dangling_rows "
    "FROM feeds CROSS JOIN days LEFT JOIN found "
    "ON found.feed = feeds.feed AND found.file_date = days.file_date"
)


# ---------------------------------------------------------------- further questions

def films_of_newest_delivery(spark, raw_dir):
    """Silver films of the newest delivery, read from that partition alone."""
    return explore.of_delivery(_films(spark, raw_dir), newest(spark, raw_dir))


def films_with_many_votes(spark, raw_dir):
    """Silver films with more than 1000 votes, by SQL with a bound parameter."""
    return explore.films_with_votes_above(_films(spark, raw_dir), 1000)


def film_company_names(spark, raw_dir):
    """Film-company links with text ids resolved to companies' latest names."""
    lake = loaded(spark, raw_dir)
    return explore.links_to_companies(
        silver(lake, "movies_companies"),
        explore.current_company_names(silver(lake, "productions_companies")),
    )


def money_by_delivery_and_year(spark, raw_dir):
    """Total budget and revenue of silver films per delivery and release year."""
    return explore.money_by_delivery_and_year(_films(spark, raw_dir))


FILMS_OF_NEWEST_DELIVERY_SQL = f"SELECT * FROM ({SILVER_FILMS_SQL}) WHERE file_date = {NEWEST}"
FILMS_WITH_MANY_VOTES_SQL = f"""
SELECT movie_id, title, vote_count, file_date FROM ({SILVER_FILMS_SQL}) WHERE vote_count > 1000
"""
FILM_COMPANY_NAMES_SQL = f"""
WITH links AS (SELECT DISTINCT movieId AS movie_id, companyId AS company_text, file_date
               FROM raw_movie_company),
     latest AS ({CURRENT_COMPANY_NAMES_SQL})
SELECT l.movie_id, l.company_text, c.company_id, c.company_name, l.file_date
FROM links l JOIN latest c
  ON regexp_full_match(trim(l.company_text), '[+-]?[0-9]+')
 AND TRY_CAST(trim(l.company_text) AS BIGINT) = c.company_id
"""
MONEY_BY_DELIVERY_AND_YEAR_SQL = f"""
SELECT file_date, year_release_date, sum(budget) AS total_budget, sum(revenue) AS total_revenue
FROM ({SILVER_FILMS_SQL}) GROUP BY file_date, year_release_date
"""


CURATED_AS_DELIVERED_SQL = f"""
WITH f AS ({SILVER_FILMS_SQL}),
     ml AS (SELECT DISTINCT movieId AS movie_id, languageId AS language_id, file_date
            FROM raw_movie_language),
     mg AS (SELECT DISTINCT movieId AS movie_id, genreId AS genre_id, file_date
            FROM raw_movie_genre),
     pc AS (SELECT DISTINCT movieId AS movie_id, countryId AS country_id, file_date
            FROM raw_production_country),
     mc AS ({_COMPANY_LINKS}),
     co AS (SELECT DISTINCT companyId AS company_id, companyName AS company_name, file_date
            FROM raw_production_company),
     lang AS (SELECT DISTINCT languageId AS language_id, languageName AS language_name, file_date
              FROM raw_language),
     gen AS (SELECT DISTINCT genreId AS genre_id, genreName AS genre_name, file_date FROM raw_genre),
     ctry AS (SELECT DISTINCT countryId AS country_id, countryName AS country_name, file_date
              FROM raw_country),
     gl AS (SELECT f.file_date FROM f
            JOIN ml ON ml.movie_id = f.movie_id AND ml.file_date = f.file_date
            JOIN lang ON lang.language_id = ml.language_id AND lang.file_date = f.file_date
            JOIN mg ON mg.movie_id = f.movie_id AND mg.file_date = f.file_date
            JOIN gen ON gen.genre_id = mg.genre_id AND gen.file_date = f.file_date
            WHERE f.year_release_date >= 2000),
     cc AS (SELECT DISTINCT f.movie_id, pc.country_id, mc.company_id, co.company_name, f.revenue, f.file_date
            FROM f JOIN pc ON pc.movie_id = f.movie_id AND pc.file_date = f.file_date
            JOIN ctry ON ctry.country_id = pc.country_id AND ctry.file_date = f.file_date
            JOIN mc ON mc.movie_id = f.movie_id AND mc.file_date = f.file_date
            JOIN co ON co.company_id = mc.company_id AND co.file_date = f.file_date
            WHERE f.year_release_date >= 2010),
     gr AS (SELECT f.file_date, f.year_release_date, gen.genre_name, sum(f.revenue) AS total_revenue FROM f
            JOIN mg ON mg.movie_id = f.movie_id AND mg.file_date = f.file_date
            JOIN gen ON gen.genre_id = mg.genre_id AND gen.file_date = f.file_date
            WHERE f.year_release_date >= 2015 GROUP BY ALL),
     cr AS (SELECT f.file_date, f.year_release_date, ctry.country_name, sum(f.revenue) AS total_revenue FROM f
            JOIN pc ON pc.movie_id = f.movie_id AND pc.file_date = f.file_date
            JOIN ctry ON ctry.country_id = pc.country_id AND ctry.file_date = f.file_date
            WHERE f.year_release_date >= 2015 GROUP BY ALL)
"""
GOLD_ROWS_PER_PARTITION_SQL = CURATED_AS_DELIVERED_SQL + f"""
SELECT 'results_movie_genre_language' AS table_name, file_date AS created_date, count(*) AS row_count
FROM gl GROUP BY file_date
UNION ALL
SELECT 'results_country_prod_company', file_date, count(*) FROM cc GROUP BY file_date
UNION ALL
SELECT 'results_group_movie_genre', file_date, count(*) FROM gr GROUP BY file_date
UNION ALL
SELECT 'results_group_movie_country', file_date, count(*) FROM cr GROUP BY file_date
UNION ALL
SELECT 'results_movie', NULL, count(*) FROM ({MOVIE_FACT_SQL})
"""


# -- silver tables after loading every delivery (every column but the load time)

SILVER_MOVIES_SQL = SILVER_FILMS_SQL
SILVER_LANGUAGES_SQL = f"""
SELECT DISTINCT languageId AS language_id, languageName AS language_name, '' AS environment, file_date
FROM raw_language WHERE file_date = {NEWEST}
"""
SILVER_GENRES_SQL = f"""
SELECT DISTINCT genreId AS genre_id, genreName AS genre_name, '' AS environment, file_date
FROM raw_genre WHERE file_date = {NEWEST}
"""
SILVER_COUNTRIES_SQL = f"""
SELECT DISTINCT countryId AS country_id, countryName AS country_name, '' AS environment, file_date
FROM raw_country WHERE file_date = {NEWEST}
"""
SILVER_LANGUAGES_ROLES_SQL = f"""
SELECT DISTINCT roleId AS role_id, languageRole AS language_role, '' AS environment, file_date
FROM raw_language_role WHERE file_date = {NEWEST}
"""
SILVER_MOVIES_GENRES_SQL = """
SELECT DISTINCT movieId AS movie_id, genreId AS genre_id, '' AS environment, file_date
FROM raw_movie_genre
"""
SILVER_MOVIES_CASTS_SQL = """
SELECT DISTINCT movieId AS movie_id, personId AS person_id, characterName AS character_name,
       '' AS environment, file_date
FROM raw_movie_cast
"""
SILVER_PRODUCTIONS_COMPANIES_SQL = """
SELECT DISTINCT companyId AS company_id, companyName AS company_name, '' AS environment, file_date
FROM raw_production_company
"""
SILVER_MOVIES_COMPANIES_SQL = """
SELECT DISTINCT movieId AS movie_id, companyId AS company_id, '' AS environment, file_date
FROM raw_movie_company
"""
SILVER_MOVIES_LANGUAGES_SQL = """
SELECT DISTINCT movieId AS movie_id, languageId AS language_id, '' AS environment, file_date
FROM raw_movie_language
"""
SILVER_PRODUCTIONS_COUNTRIES_SQL = """
SELECT DISTINCT movieId AS movie_id, countryId AS country_id, '' AS environment, file_date
FROM raw_production_country
"""
CURRENT_FILMS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file_date DESC) AS rn
  FROM ({SILVER_FILMS_SQL}) WHERE movie_id IS NOT NULL
) WHERE rn = 1
"""
