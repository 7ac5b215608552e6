"""Questions without a SQL statement, checked by brute force or by law."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from reelhouse.plans import explore, jobs


def test_upper_uses_full_case_mapping(spark, small_dir):
    got = {(r.movie_id, r.file_date): r.title_upper for r in jobs.upper_titles(spark, small_dir).collect()}
    films = jobs.silver_movies(spark, small_dir).collect()
    assert len(got) == len(films)
    for f in films:
        want = None if f.title is None else f.title.upper()
        assert got[(f.movie_id, f.file_date)] == want
    sample = spark.createDataFrame([("straße",), (None,), ("é 漢",)], "title string")
    assert [r[0] for r in sample.select(F.upper("title")).collect()] == ["STRASSE", None, "É 漢"]


def test_current_films_are_the_latest_rows(spark, odd_dir):
    got = jobs.current_films(spark, odd_dir).toPandas()
    films = jobs.silver_movies(spark, odd_dir).toPandas()
    want = films.sort_values("file_date").groupby("movie_id").tail(1)
    assert len(got) == len(want) == films.movie_id.nunique()
    merged = got.merge(want, on=["movie_id", "file_date"])
    assert len(merged) == len(want)


def test_sort_puts_latest_first_and_unknown_last(spark, small_dir):
    dates = [r.release_date for r in jobs.films_latest_first(spark, small_dir).collect()]
    known = [d for d in dates if d is not None]
    assert known == sorted(known, reverse=True)
    assert dates[len(known):] == [None] * (len(dates) - len(known))


def test_limit_returns_distinct_occurrences(spark, small_dir):
    got = jobs.any_hundred_films(spark, small_dir).collect()
    assert len(got) == 100 and len({(r.movie_id, r.file_date) for r in got}) == 100


def test_now_is_one_value_inside_the_run(spark, small_dir):
    start = dt.datetime.now()
    rows = jobs.stamped_now(spark, small_dir).collect()
    end = dt.datetime.now()
    values = {r.now for r in rows}
    assert len(values) == 1 and None not in values
    (now,) = values
    assert start - dt.timedelta(seconds=5) <= now <= end + dt.timedelta(seconds=5)


def test_people_per_year_within_tolerance(spark, odd_dir):
    got = {r.year_release_date: r.people for r in jobs.people_per_year(spark, odd_dir).collect()}
    current = jobs.current_films(spark, odd_dir).toPandas()[["movie_id", "year_release_date"]]
    credits = jobs.silver_movies_casts(spark, odd_dir).toPandas()[["movie_id", "person_id"]]
    joined = credits.merge(current.dropna(subset=["year_release_date"]), on="movie_id")
    exact = joined.dropna(subset=["person_id"]).groupby("year_release_date").person_id.nunique()
    assert set(got) == set(int(y) for y in joined.year_release_date.unique())
    for year, n in exact.items():
        assert abs(got[int(year)] - n) <= 0.05 * n


def test_median_budget_is_near_the_middle(spark, odd_dir):
    got = {r.genre_name: r for r in jobs.median_budget_by_genre(spark, odd_dir).collect()}
    current = jobs.current_films(spark, odd_dir).toPandas()
    links = jobs.silver_movies_genres(spark, odd_dir).toPandas()[["movie_id", "genre_id"]].drop_duplicates()
    genres = jobs.silver_genres(spark, odd_dir).toPandas()[["genre_id", "genre_name"]]
    known = current[current.budget.notna() & (current.budget != 0)][["movie_id", "budget"]]
    joined = known.merge(links, on="movie_id").merge(genres, on="genre_id")
    for name, grp in joined.groupby("genre_name", dropna=False):
        row = got[name]
        values = sorted(grp.budget)
        n = len(values)
        assert row.films == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.median_budget]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_rank_helpers_match_window_functions(spark):
    from pyspark.sql import Window

    from reelhouse.operators.ranking import rank_within

    rows = [(g, v) for g in (1, 2, None) for v in (5, 5, 3, None, None, 9, 1)]
    df = spark.createDataFrame(rows, "g int, v int").withColumn("id", F.monotonically_increasing_id())
    for desc, nulls_first in ((False, True), (True, False), (True, True), (False, False)):
        order = F.col("v")
        order = (order.desc_nulls_first() if nulls_first else order.desc_nulls_last()) if desc else (
            order.asc_nulls_first() if nulls_first else order.asc_nulls_last())
        w = Window.partitionBy("g").orderBy(order)
        want = df.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"))
        got = rank_within(df, "g", "v", descending=desc, nulls_first=nulls_first).select(
            "id", F.col("rank").alias("r"), F.col("dense_rank").alias("d"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_name_pieces_count_empty_pieces(spark):
    # made-up names for the test
    persons = spark.createDataFrame(
        [(1, "Ann Lee", "d"), (2, "Ann  de Lee", "d"), (3, " Ann", "d"), (4, None, "d")],
        "person_id long, name string, file_date string")
    got = {r.person_id: (r.forename, r.surname) for r in explore.name_pieces(persons).collect()}
    assert got == {1: ("Ann", None), 2: ("Ann", "de"), 3: ("", None), 4: (None, None)}


def test_every_country_product_counts(spark, small_dir):
    got = jobs.films_2007_every_country(spark, small_dir).count()
    films = jobs.films_of_2007(spark, small_dir).count()
    countries = jobs.silver_countries(spark, small_dir).count()
    assert got == films * countries


def test_report_years_can_be_open_on_one_side(spark):
    from reelhouse.plans import reports

    fact = spark.createDataFrame(
        [(2009, "A", 1.0, 1.0), (2012, "A", 2.0, 2.0), (2020, "A", 4.0, 4.0)],
        "year_release_date int, country_name string, budget double, revenue double",
    )

    def total(years):
        return reports.report(fact, "country", years=years).first()["total_revenue"]

    assert [total(y) for y in (None, (2010, None), (None, 2012), (2010, 2012))] == [7, 6, 3, 2]


def test_every_country_has_no_limit(spark):
    from reelhouse.plans import explore

    films = spark.createDataFrame([("F", 1.0), ("G", None)], "title string, budget double")
    countries = spark.range(10_001).selectExpr("cast(id as string) country_name")
    assert explore.films_with_every_country(films, countries).count() == 20_002


def test_row_fingerprint_separates_null_positions(spark):
    from reelhouse.plans.checks import row_fingerprint

    rows = spark.createDataFrame(
        [(1, "a", None), (1, None, "a"), (1, "a", None), (1, None, None)], "k long, x string, y string")
    prints = rows.select(*row_fingerprint(rows.schema)).collect()
    assert len({tuple(p) for p in prints}) == 3
    assert prints[0] == prints[2]


def test_text_ids_parse_like_integers_or_not_at_all(spark):
    from reelhouse.functions.columns import text_to_id

    texts = ["01", " 7 ", "+7", "-0", "", "n/a", None, "x", "99999999999999999999", "7.0", "\t7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_to_id(F.col("t"))).collect()]
    assert got == [1, 7, 7, 0, None, None, None, None, None, None, None]


def test_row_fingerprint_separates_null_fields_of_a_struct(spark):
    from reelhouse.plans.checks import row_fingerprint

    # made-up names for the test
    rows = spark.createDataFrame(
        [(1, ("Ann", None)), (1, (None, "Ann")), (1, None), (1, (None, None))],
        "personId long, personName struct<forename: string, surname: string>")
    prints = rows.select(*row_fingerprint(rows.schema)).collect()
    assert len(set(map(tuple, prints))) == 4


def test_a_group_of_distinct_values_is_ranked_in_many_ranges(spark):
    from pyspark.sql import Window

    from reelhouse.operators.ranking import RANGES, rank_within, value_ranges

    df = spark.range(20_000).select(
        F.when(F.col("id") % 20 == 0, 2001).otherwise(2002).alias("year"),
        (F.col("id") * 7919 % 15_000).cast("double").alias("budget"), "id")
    largest = df.groupBy(value_ranges(df, "budget")).count().agg(F.max("count")).first()[0]
    assert largest < 3 * 20_000 / RANGES
    w = Window.partitionBy("year").orderBy(F.col("budget").desc())
    want = df.select("id", F.rank().over(w), F.dense_rank().over(w))
    got = rank_within(df, "year", "budget", descending=True, nulls_first=False)
    assert got.select("id", "rank", "dense_rank").exceptAll(want).isEmpty()
    assert got.count() == 20_000
