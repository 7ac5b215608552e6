"""Questions asked of the silver tables: filters, aggregates, ranks, joins and labels.

Every function takes DataFrames (usually silver films, which hold one row per film and
delivery, so a film sent twice counts twice) and returns a DataFrame; nothing is
collected. Column names follow the silver tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import labelled_date, name_piece
from reelhouse.operators.joins import join_small
from reelhouse.operators.ranking import rank_within

YEAR = "year_release_date"


# ---------------------------------------------------------------- filters

def released_in(films: DataFrame, year: int = 2007) -> DataFrame:
    """Films released in ``year``; NULL years never qualify."""
    return films.where(F.col(YEAR) == year)


def released_in_with_votes(films: DataFrame, year: int = 2007, above: float = 7.0) -> DataFrame:
    """Films of ``year`` whose average vote is strictly above ``above``."""
    return films.where((F.col(YEAR) == year) & (F.col("vote_average") > above))


def released_in_ranges(films: DataFrame, ranges=((1983, 1998), (2006, 2010))) -> DataFrame:
    """Films released in any of the inclusive year ranges."""
    cond: Column | None = None
    for lo, hi in ranges:
        c = F.col(YEAR).between(lo, hi)
        cond = c if cond is None else (cond | c)
    return films.where(cond)


def with_release_year(films: DataFrame) -> DataFrame:
    """Films whose release year is known."""
    return films.where(F.col(YEAR).isNotNull())


# ---------------------------------------------------------------- aggregates

def count_rows(films: DataFrame) -> DataFrame:
    """Rows, and rows with a release year."""
    return films.agg(
        F.count(F.lit(1)).alias("row_count"), F.count(YEAR).alias("year_count")
    )


def count_distinct_years(films: DataFrame) -> DataFrame:
    """Distinct non-NULL release years."""
    return films.agg(F.count_distinct(YEAR).alias("distinct_years"))


def budget_and_latest_release(films: DataFrame) -> DataFrame:
    """Total budget and latest release date."""
    return films.agg(
        F.sum("budget").alias("total_budget"),
        F.max("release_date").alias("latest_release_date"),
    )


def budget_of_year(films: DataFrame, year: int = 2016) -> DataFrame:
    """Total budget and rows with a film id for one release year."""
    return released_in(films, year).agg(
        F.sum("budget").alias("total_budget"), F.count("movie_id").alias("count_movies")
    )


def budget_by_year(films: DataFrame) -> DataFrame:
    """Budget sum, average, maximum, minimum and film rows per release year."""
    return films.groupBy(YEAR).agg(
        F.sum("budget").alias("total_budget"),
        F.avg("budget").alias("avg_budget"),
        F.max("budget").alias("max_budget"),
        F.min("budget").alias("min_budget"),
        F.count("movie_id").alias("count_movies"),
    )


def busy_years(films: DataFrame, more_than: int = 220) -> DataFrame:
    """Budget statistics of years with more than ``more_than`` film rows, by year."""
    return (
        films.groupBy(YEAR)
        .agg(
            F.count(F.lit(1)).alias("total_count"),
            F.sum("budget").alias("sum_budget"),
            F.max("budget").alias("max_budget"),
            F.min("budget").alias("min_budget"),
            F.avg("budget").alias("avg_budget"),
        )
        .where(F.col("total_count") > more_than)
        .orderBy(F.col(YEAR).asc_nulls_first())
    )


def money_by_delivery_and_year(films: DataFrame) -> DataFrame:
    """Total budget and revenue per delivery and release year (a two-key aggregate)."""
    return films.groupBy("file_date", YEAR).agg(
        F.sum("budget").alias("total_budget"), F.sum("revenue").alias("total_revenue")
    )


def of_delivery(table: DataFrame, delivery: str) -> DataFrame:
    """One delivery of a table partitioned by delivery; only that partition is read."""
    return table.where(F.col("file_date") == delivery)


def films_with_votes_above(films: DataFrame, min_votes: int) -> DataFrame:
    """Films with more than ``min_votes`` votes, through SQL with a bound parameter.

    The value is passed as a named parameter marker, never spliced into the text.
    """
    spark = films.sparkSession
    return spark.sql(
        "SELECT movie_id, title, vote_count, file_date FROM {films} WHERE vote_count > :min_votes",
        args={"min_votes": min_votes},
        films=films,
    )


def links_to_companies(links: DataFrame, companies: DataFrame) -> DataFrame:
    """Film-company links, whose company id is delivered as text, joined to integer company ids.

    The text is parsed with ``try_cast`` semantics ('007' is 7; '', 'n/a' and NULL match
    nothing) instead of letting the join coerce types, which would fail under ANSI mode.
    """
    from reelhouse.functions.columns import text_to_id

    parsed = links.select(
        "movie_id", F.col("company_id").alias("company_text"),
        text_to_id(F.col("company_id")).alias("company_id"), "file_date",
    )
    return parsed.join(companies.select("company_id", "company_name"), "company_id").select(
        "movie_id", "company_text", "company_id", "company_name", "file_date"
    )


def rows_per_delivery(table: DataFrame) -> DataFrame:
    """The post-load check: rows of a silver table per delivery."""
    return table.groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- ranks and order

def rank_by_release_date(films: DataFrame) -> DataFrame:
    """Rank within the year by release date, earliest first, NULL dates earliest, with gaps."""
    ranked = rank_within(with_release_year(films), YEAR, "release_date", nulls_first=True)
    return ranked.select("movie_id", "file_date", "title", YEAR, "release_date", "rank")


def rank_by_budget(films: DataFrame) -> DataFrame:
    """Rank within the year by budget, largest first, NULL budgets last; with and without gaps."""
    ranked = rank_within(
        with_release_year(films), YEAR, "budget", descending=True, nulls_first=False
    )
    return ranked.select(
        "movie_id", "file_date", "title", "budget", YEAR, "rank", "dense_rank"
    )


def latest_first(films: DataFrame) -> DataFrame:
    """Every row, latest release first, unknown dates last (a range-partitioned sort).

    Film id and delivery break ties, so the range partitioner can split a date shared
    by a large share of the rows instead of sending all of it to one task.
    """
    return films.orderBy(
        F.col("release_date").desc_nulls_last(), F.col("movie_id").asc(), F.col("file_date").asc()
    )


def any_rows(films: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows, in no particular order."""
    return films.limit(n)


# ---------------------------------------------------------------- joins

def film_country_hops(films: DataFrame, links: DataFrame, countries: DataFrame, first: str, second: str) -> DataFrame:
    """Films → film-country links → countries, each hop an equi-join of the given kind."""
    f = films.select("movie_id", "title", "budget")
    pc = links.select(F.col("movie_id").alias("pc_movie_id"), "country_id")
    c = countries.select(F.col("country_id").alias("c_country_id"), "country_name")
    x = f.join(pc, f["movie_id"] == pc["pc_movie_id"], first)
    # the country list is small while one country holds a large share of the links
    y = join_small(x, c, "country_id", "c_country_id", second)
    if second in ("left_semi", "left_anti"):
        return y.select("title", "budget")
    return y.select("title", "budget", "country_name")


def films_with_every_country(films: DataFrame, countries: DataFrame) -> DataFrame:
    """Every film row paired with every country (the Cartesian product)."""
    return films.select("title", "budget").crossJoin(countries.select("country_name"))


# ---------------------------------------------------------------- scalar functions

def title_with_release_date(films: DataFrame) -> DataFrame:
    """``title - yyyy-MM-dd`` per row; NULL if either part is NULL."""
    return films.select(
        "movie_id", "file_date", "title", "release_date",
        labelled_date(F.col("title"), F.col("release_date")).alias("title_with_release_date"),
    )


def upper_titles(films: DataFrame) -> DataFrame:
    """Titles upper-cased with full Unicode case mapping."""
    return films.select("movie_id", "file_date", F.upper("title").alias("title_upper"))


def release_as_text(films: DataFrame) -> DataFrame:
    """Release dates as ``dd-MM-yyyy`` text."""
    return films.select(
        "movie_id", "file_date", "release_date",
        F.date_format("release_date", "dd-MM-yyyy").alias("release_text"),
    )


def release_next_day(films: DataFrame) -> DataFrame:
    """Release dates plus one calendar day."""
    return films.select(
        "movie_id", "file_date", "release_date",
        F.date_add("release_date", 1).alias("next_day"),
    )


def stamped_now(films: DataFrame) -> DataFrame:
    """Each row with the query's start time (one value for all rows)."""
    return films.select("movie_id", "file_date", F.current_timestamp().alias("now"))


def name_pieces(persons: DataFrame) -> DataFrame:
    """Pieces 0 and 2 of each full name cut at single spaces."""
    return persons.select(
        "person_id", "file_date", "name",
        name_piece(F.col("name"), 0).alias("forename"),
        name_piece(F.col("name"), 2).alias("surname"),
    )


# ---------------------------------------------------------------- current state

def latest_version(df: DataFrame, key: str, version: str = "file_date") -> DataFrame:
    """The row with the greatest ``version`` per ``key`` (NULL keys dropped).

    Planned as one hash aggregate of ``max(struct(version, ...))`` with map-side
    combining: no sort and no window, and a key with many versions costs no more than
    one with a single version.
    """
    others = [c for c in df.columns if c not in (key, version)]
    latest = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(version, *others)).alias("_latest"))
    )
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in [*others, version]]).select(
        df.columns
    )


def current_films(films: DataFrame) -> DataFrame:
    """The latest delivered row of every film."""
    return latest_version(films, "movie_id")


def current_company_names(companies: DataFrame, up_to: str | None = None) -> DataFrame:
    """The latest name of every company id delivered at or before ``up_to``."""
    if up_to is not None:
        companies = companies.where(F.col("file_date") <= up_to)
    return latest_version(
        companies.select("company_id", "company_name", "file_date"), "company_id"
    )


# ---------------------------------------------------------------- approximate aggregates

def current_years(films: DataFrame) -> DataFrame:
    """Each film's release year from its latest delivery (only the columns needed)."""
    return current_films(films.select("movie_id", YEAR, "file_date")).select("movie_id", YEAR)


def current_budgets(films: DataFrame) -> DataFrame:
    """Each film's budget from its latest delivery (only the columns needed)."""
    return current_films(films.select("movie_id", "budget", "file_date")).select("movie_id", "budget")


def people_per_year(current: DataFrame, credits: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct credited people per release year (HyperLogLog++).

    ``current`` needs one row per film with its release year. The sketches merge
    map-side, so the placeholder person holding a tenth of all credits costs nothing
    extra.
    """
    films = current.where(F.col(YEAR).isNotNull()).select("movie_id", YEAR)
    people = credits.select("movie_id", "person_id")
    return (
        people.join(films, "movie_id")
        .groupBy(YEAR)
        .agg(F.approx_count_distinct("person_id", relative_error).cast("double").alias("people"))
    )


def median_budget_by_genre(
    current: DataFrame, links: DataFrame, genres: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median of known (non-NULL, non-zero) budgets per genre name.

    ``percentile_approx`` keeps a mergeable digest per group; with ``accuracy`` 10 000
    the returned budget's rank is within 1/10 000 of the group size of the median's.
    """
    films = current.where(F.col("budget").isNotNull() & (F.col("budget") != 0)).select(
        "movie_id", "budget"
    )
    pairs = links.select("movie_id", "genre_id").distinct()
    names = genres.select("genre_id", "genre_name")
    return (
        films.join(pairs, "movie_id")
        .join(names, "genre_id")
        .groupBy("genre_name")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.percentile_approx("budget", 0.5, accuracy).alias("median_budget"),
        )
    )
