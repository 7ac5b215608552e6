"""Deliveries sent again with corrected rows, and tables that are built when first read."""

import os

import pytest
from pyspark.sql import functions as F

import compare
from reelhouse.functions.columns import text_to_id
from reelhouse.plans import jobs
from reelhouse.plans.changes import correct_delivery
from reelhouse.plans.curate import GOLD_TABLES, Dimensions, curate, gold, transform_batch
from reelhouse.plans.ingest import ingest_batch, silver, upsert_rows
from reelhouse.plans.lakes import editable, fresh, loaded, source
from reelhouse.sources.feeds import FEEDS

DAY = "2024-11-04"


class OneDelivery:
    """Raw feeds held in memory; feeds that aren't given are empty. All values are made up."""

    def __init__(self, spark, **rows):
        self.spark, self.rows = spark, rows

    def read(self, feed, deliveries=None):
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        raw = self.spark.createDataFrame(self.rows.get(feed.silver_table, []), feed.raw_schema)
        return raw.selectExpr("*", f"'{DAY}' file_date")


def film(revenue):
    row = {"movieId": 1, "title": "F", "yearReleaseDate": 2012, "budget": 5.0, "revenue": revenue}
    return tuple(row.get(c) for c in FEEDS["movies"].raw_schema.fieldNames())


def delivery(spark, revenue, part, company):
    return OneDelivery(
        spark,
        movies=[film(revenue)],
        countries=[(3, "C", "Country")],
        productions_countries=[(1, 3)],
        productions_companies=[(7, company)],
        movies_companies=[(1, "7")],
        movies_casts=[(1, 2, part, 0, 1), (1, 9, "Other", 0, 2)],
    )


def test_a_corrected_delivery_replaces_parts_names_and_fact_values(spark, lake):
    ingest_batch(lake, delivery(spark, 10.0, "Old part", "Old name"), DAY).collect()
    transform_batch(lake, DAY).collect()
    before = {r["person_id"]: r["ingestion_date"] for r in silver(lake, "movies_casts").collect()}

    again = delivery(spark, 99.0, "New part", "New name")
    for _ in range(2):  # the second run is an identical replay
        ingest_batch(lake, again, DAY).collect()
        transform_batch(lake, DAY).collect()
        casts = silver(lake, "movies_casts").collect()
        assert {(r["person_id"], r["character_name"]) for r in casts} == {(2, "New part"), (9, "Other")}
        assert {r["ingestion_date"] for r in casts if r["person_id"] == 9} == {before[9]}
        assert [r["company_name"] for r in silver(lake, "productions_companies").collect()] == ["New name"]
        fact = gold(lake, "results_movie").collect()
        assert [(r["revenue"], r["company_name"]) for r in fact] == [(99.0, "New name")]


def test_row_by_row_loads_add_parts(spark, lake):
    feed = FEEDS["movies_casts"]
    for part in ("A", "B"):
        rows = spark.createDataFrame([(1, 2, part)], "movie_id long, person_id long, character_name string")
        rows = rows.selectExpr("*", "current_timestamp() ingestion_date", "'' environment", f"'{DAY}' file_date")
        upsert_rows(lake, feed, rows, [DAY])
    assert silver(lake, "movies_casts").count() == 2


def test_a_question_loads_only_what_it_reads(spark, tmp_path, small_dir):
    films = spark.read.parquet(os.path.join(small_dir, "raw_movie.parquet")).where(f"file_date = '{DAY}'")
    folder = str(tmp_path)
    films.write.parquet(f"{folder}/raw_movie.parquet")
    count = jobs.films_with_release_year(spark, folder).count()  # the other feeds don't exist
    assert {table for _, table in loaded(spark, folder).on_demand.done} == {"movies"}
    films.selectExpr("* except (file_date)", "'2024-11-11' file_date").write.mode("append").parquet(
        f"{folder}/raw_movie.parquet"
    )
    spark.catalog.refreshByPath(folder)
    assert jobs.films_with_release_year(spark, folder).count() == 2 * count


@pytest.mark.parametrize(("text", "number"), [("7", 7), (" 007 ", 7), ("7\n", None), ("", None), ("n/a", None)])
def test_company_ids_are_whole_numbers(spark, text, number):
    row = spark.createDataFrame([(text,)], "t string")
    assert row.select(text_to_id(row["t"])).first()[0] == number


def test_corrected_delivery_reaches_every_table(spark, odd_dir):
    """As if the corrected rows had been delivered at first; the corrections are made up."""
    day = "2024-12-09"
    lake, raw = editable(spark, odd_dir), source(spark, odd_dir)
    rows = raw.read("movies", [day]).where("movieId % 3 > 0").withColumn("revenue", F.col("revenue") + 7)
    con = compare.duck(odd_dir)
    con.execute(f"""
        CREATE TABLE corrected AS
        SELECT * REPLACE (CASE WHEN file_date = '{day}' THEN revenue + 7 ELSE revenue END AS revenue)
        FROM raw_movie WHERE file_date <> '{day}' OR movieId % 3 > 0
    """)
    con.execute("CREATE OR REPLACE VIEW raw_movie AS SELECT * FROM corrected")
    states = []
    for _ in range(2):  # the second time changes nothing
        correct_delivery(lake, raw, rows, day)
        fact = gold(lake, "results_movie").drop("created_date", "updated_date")
        compare.assert_same_bag(fact, con, jobs.MOVIE_FACT_SQL)
        states.append([sorted(map(str, gold(lake, "results_movie").collect())), sorted(map(str, silver(lake, "movies").collect()))])
    assert states[0] == states[1]
    compare.assert_same_bag(silver(lake, "movies"), con, jobs.SILVER_FILMS_SQL)
    # Ranks and names follow the lists delivered with each delivery, as the weekly schedule leaves them.
    weekly = fresh(spark, "corrected")
    weekly.layers["silver"] = lake.path("silver", "")
    for name in GOLD_TABLES:
        curate(weekly, name, [day], Dimensions.as_delivered(lake, raw, [day]))
        ours = gold(lake, name).where(F.col("created_date") == day)
        assert sorted(map(str, ours.collect())) == sorted(map(str, gold(weekly, name).collect()))


def test_a_delivery_sent_again_under_its_date_is_noticed(spark, small_dir, tmp_path):
    films = spark.read.parquet(f"{small_dir}/raw_movie.parquet")
    path = f"{tmp_path}/raw_movie.parquet"
    films.write.parquet(path)
    before = jobs.total_budget_and_latest_release(spark, str(tmp_path)).first()[0]
    films.withColumn("budget", F.col("budget") * 2).write.mode("overwrite").parquet(path)
    spark.catalog.refreshByPath(path)
    assert jobs.total_budget_and_latest_release(spark, str(tmp_path)).first()[0] == 2 * before
