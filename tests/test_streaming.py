"""Streams of landed delivery files end in the same silver table as a batch load."""

import os

from reelhouse.plans.ingest import add_rows, ingest_feed, shape, silver
from reelhouse.plans.lakes import fresh
from reelhouse.sources.deliveries import BronzeFolders
from reelhouse.sources.feeds import FEEDS
from reelhouse.streaming.ingest_stream import catch_up, landing_stream, table_files_stream
from reelhouse.streaming.ready_films import LINKS, PARTS, announce, ready_films
from reelhouse.tables.table import ParquetTable

HEADER = ("movieId,title,budget,homePage,overview,popularity,yearReleaseDate,releaseDate,"
          "revenue,durationTime,movieStatus,tagline,voteAverage,voteCount\n")


def land(root, day, lines):
    folder = os.path.join(root, day)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "movie.csv"), "w") as out:
        out.write(HEADER + "".join(lines))


def content(df):
    cols = [c for c in df.columns if c != "ingestion_date"]
    return sorted(tuple(str(v) for v in r) for r in df.select(cols).collect())


def test_landing_stream_with_restarts_equals_batch_load(spark, tmp_path):
    # made-up film rows for the test; the second delivery re-sends film 2 and repeats a row
    root = str(tmp_path / "landing")
    lake = fresh(spark, "stream")
    checkpoint = lake.path("_streams", "movies/checkpoint")
    land(root, "2024-12-16", ["1,A,1.0,,,1.0,2001,2001-01-02,2.0,90,R,,7.0,3\n",
                              "2,B,,,,1.0,,2002-01-02,2.0,90,R,,7.0,3\n"])
    catch_up(lake, "movies", landing_stream(spark, root, "movies"), checkpoint)
    land(root, "2024-12-23", ["2,B2,5.0,,,1.0,2002,2002-01-02,9.0,90,R,,7.5,30\n",
                              "3,C,1.0,,,1.0,2003,2003-01-02,2.0,90,R,,7.0,3\n",
                              "3,C,1.0,,,1.0,2003,2003-01-02,2.0,90,R,,7.0,3\n"])
    catch_up(lake, "movies", landing_stream(spark, root, "movies"), checkpoint)
    catch_up(lake, "movies", landing_stream(spark, root, "movies"), checkpoint)
    batch = fresh(spark, "batch")
    ingest_feed(batch, BronzeFolders(spark, root), "movies", ["2024-12-16", "2024-12-23"])
    assert content(silver(lake, "movies")) == content(silver(batch, "movies"))
    assert silver(lake, "movies").count() == 4


def test_a_second_micro_batch_leaves_stored_files_alone(spark, tmp_path):
    # made-up links for the test; the company id of film 2 is an empty text
    root = str(tmp_path / "landing")
    folder = os.path.join(root, "2024-12-16", "movie_company")
    os.makedirs(folder)
    lake = fresh(spark, "append")
    checkpoint = lake.path("_streams", "links/checkpoint")
    stored = set()
    for name, lines in (("a.csv", '1,7\n2,""\n'), ("b.csv", '2,""\n3,\n3,8\n')):
        with open(os.path.join(folder, name), "w") as out:
            out.write(lines)
        catch_up(lake, "movies_companies", landing_stream(spark, root, "movies_companies"), checkpoint)
        files = set(silver(lake, "movies_companies").inputFiles())
        assert stored < files
        stored = files
    got = {(r.movie_id, r.company_id) for r in silver(lake, "movies_companies").collect()}
    assert got == {(1, "7"), (2, ""), (3, None), (3, "8")}
    assert silver(lake, "movies_companies").count() == 4


def test_stored_rows_stay_off_the_driver_when_a_part_is_added(spark, monkeypatch):
    lake, plans, append = fresh(spark, "parts"), [], ParquetTable.append

    def planned(table, rows, cluster_by=None):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        append(table, rows, cluster_by)

    monkeypatch.setattr(ParquetTable, "append", planned)
    for first in (0, 5):  # made-up links for the test
        raw = spark.range(first, first + 10).selectExpr("id AS movieId", "1L AS genreId", "'2024-12-16' AS file_date")
        add_rows(lake, "movies_genres", shape(lake, FEEDS["movies_genres"], raw), ["2024-12-16"])
    assert silver(lake, "movies_genres").count() == 15
    assert "Join" in plans[1] and "Broadcast" not in plans[1]


def test_films_are_announced_once_without_python_per_film(spark, tmp_path):
    def land(day, title, films):  # made-up rows for the test
        for name in PARTS:
            other = LINKS.get(name, "title")
            value = f"'{title}'" if name == "movies" else "'7'" if name == "movies_companies" else "1L"
            rows = spark.range(films).selectExpr("id AS movieId", f"{value} AS {other}", f"'{day}' AS file_date")
            rows.write.mode("append").parquet(str(tmp_path / name))

    found = str(tmp_path / "announced")
    for day, title, films in (("2024-12-16", "A", 2), ("2024-12-23", "B", 3)):
        land(day, title, films)
        streams = {name: table_files_stream(spark, str(tmp_path / name), name) for name in PARTS}
        announce(streams, found, str(tmp_path / "checkpoint")).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(found).collect()))
    assert got == [(0, "A", "2024-12-16"), (1, "A", "2024-12-16"), (2, "B", "2024-12-23")]
    plan = ready_films({name: spark.read.parquet(str(tmp_path / name)) for name in PARTS})
    assert "Pandas" not in plan._jdf.queryExecution().executedPlan().toString()
