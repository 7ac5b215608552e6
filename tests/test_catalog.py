"""Catalog entries over lakehouse folders."""

import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelhouse.plans import jobs
from reelhouse.plans.ingest import silver_table
from reelhouse.plans.lakes import loaded
from reelhouse.tables import catalog


def test_registered_partitioned_folder_reads_after_recovery(spark, small_dir, lake):
    db = catalog.new_database(spark, "t_silver", lake.path("catalog", "silver"))
    lake = loaded(spark, small_dir)
    name = catalog.register_external(spark, db, "movies", silver_table(lake, "movies"))
    assert spark.table(name).count() == silver_table(lake, "movies").read().count()
    parts = spark.sql(f"SHOW PARTITIONS {name}").count()
    assert parts == len(silver_table(lake, "movies").partition_values())
    spark.sql(f"DROP TABLE {name}")
    assert silver_table(lake, "movies").read().count() > 0


def test_create_table_as_refuses_an_existing_name(spark, small_dir, lake):
    db = catalog.new_database(spark, "t_gold", lake.path("catalog", "gold"))
    films = jobs.silver_movies(spark, small_dir).where("year_release_date = 2007")
    made = catalog.create_table_as(spark, db, "films_2007", films)
    assert made.count() == films.count()
    with pytest.raises(AnalysisException):
        catalog.create_table_as(spark, db, "films_2007", films)


def test_external_table_keeps_files_and_reset_drops_managed(spark, small_dir, lake):
    db = catalog.new_database(spark, "t_ext", lake.path("catalog", "ext"))
    films = jobs.silver_movies(spark, small_dir)
    path = lake.path("gold", "films_copy")
    catalog.save_external(films, db, "films_copy", path, partition_by="file_date")
    catalog.create_table_as(spark, db, "films_managed", films.limit(10))
    catalog.reset_database(spark, db)
    assert spark.read.parquet(path).count() == films.count()
    assert spark.sql(f"SHOW TABLES IN {db}").count() == 0


def test_views_are_visible_by_scope(spark, small_dir):
    rows = jobs.published_views(spark, small_dir)
    assert rows.count() > 0
    assert spark.catalog.tableExists("films_2007_countries")
    other = spark.newSession()
    assert other.table("global_temp.films_2007_countries").count() > 0
    assert not other.catalog.tableExists("films_2007_countries")


def test_raw_tables_declared_over_landed_files(spark, tmp_path, lake):
    # made-up rows for the test
    root = tmp_path / "landing" / "2024-12-30"
    (root / "production_country").mkdir(parents=True)
    (root / "movie.csv").write_text(
        "movieId,title,budget,homePage,overview,popularity,yearReleaseDate,releaseDate,revenue,"
        "durationTime,movieStatus,tagline,voteAverage,voteCount\n1,A,1.0,,,1.0,2001,2001-01-02,2.0,90,R,,7.0,3\n")
    (root / "production_country" / "p.json").write_text(json.dumps([{"movieId": 1, "countryId": 4}]))
    db = catalog.new_database(spark, "t_raw", lake.path("catalog", "raw"))
    names = catalog.declare_raw_feeds(spark, db, str(tmp_path / "landing"), "2024-12-30")
    assert len(names) == 12
    assert spark.table(f"{db}.raw_movie").first().title == "A"
    assert spark.table(f"{db}.raw_production_country").first().countryId == 4


def test_catalog_table_sees_a_later_load(spark, small_dir, lake):
    from reelhouse.plans.ingest import ingest_batch, load_deliveries
    from reelhouse.sources.deliveries import RawTables

    raw = RawTables(spark, small_dir)
    days = raw.deliveries()
    load_deliveries(lake, raw, days[:2])
    db = catalog.new_database(spark, "t_later", lake.path("catalog", "later"))
    name = catalog.register_external(spark, db, "movies", silver_table(lake, "movies"))
    before = spark.table(name).count()
    ingest_batch(lake, raw, days[2])
    spark.catalog.recoverPartitions(name)
    after = spark.table(name).count()
    assert after == silver_table(lake, "movies").read().count() > before


def test_location_registered_with_inferred_schema(spark, small_dir, lake):
    films = silver_table(loaded(spark, small_dir), "movies")
    db = catalog.new_database(spark, "t_loc", lake.path("catalog", "loc"))
    name = catalog.register_location(spark, db, "movies", films.path)
    table = spark.table(name)
    assert table.count() == films.read().count()
    assert "file_date" in table.columns and "title" in table.columns
