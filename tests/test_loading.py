"""Loading deliveries into silver: idempotence, isolation, file formats, failures."""

import json
import os

import pytest
from pyspark.sql import functions as F

from reelhouse.plans.ingest import (
    MissingDeliveryError,
    ingest_batch,
    ingest_feed,
    load_deliveries,
    silver,
)
from reelhouse.sources.deliveries import BronzeFolders, RawTables
from reelhouse.sources.feeds import FEED_ORDER, FEEDS
from reelhouse.sources import readers


def snapshot(lake, name, drop=()):
    df = silver(lake, name)
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(str(v) for v in r) for r in df.select(cols).collect())


def test_replaying_a_delivery_changes_nothing(spark, lake, small_dir):
    raw = RawTables(spark, small_dir)
    days = raw.deliveries()
    load_deliveries(lake, raw, days[:3])
    before = {n: snapshot(lake, n) for n in FEED_ORDER}
    ingest_batch(lake, raw, days[1])
    after = {n: snapshot(lake, n) for n in FEED_ORDER}
    for name in FEED_ORDER:
        if FEEDS[name].full_refresh:
            continue
        assert after[name] == before[name], name


def test_loading_together_equals_loading_one_by_one(spark, small_dir):
    from reelhouse.plans.lakes import fresh

    raw = RawTables(spark, small_dir)
    days = raw.deliveries()[:4]
    together, one_by_one = fresh(spark, "together"), fresh(spark, "single")
    load_deliveries(together, raw, days)
    for d in days:
        ingest_batch(one_by_one, raw, d)
    for name in FEED_ORDER:
        audit = ("ingestion_date",)
        assert snapshot(together, name, audit) == snapshot(one_by_one, name, audit), name


def test_a_load_leaves_other_deliveries_untouched(spark, lake, small_dir):
    raw = RawTables(spark, small_dir)
    days = raw.deliveries()
    load_deliveries(lake, raw, days[:2])
    table = f"{lake.path('silver', 'movies')}/file_date={days[0]}"
    files = sorted(spark.read.parquet(table).inputFiles())
    ingest_batch(lake, raw, days[2])
    assert sorted(spark.read.parquet(table).inputFiles()) == files


def test_a_delivery_without_films_fails_before_any_write(spark, lake, small_dir):
    raw = RawTables(spark, small_dir)
    with pytest.raises(MissingDeliveryError):
        ingest_batch(lake, raw, "1999-01-01")
    assert not os.path.exists(lake.path("silver", "movies").replace("file:", ""))


def test_credits_keep_two_parts_of_one_person_and_collapse_dropped_columns(spark, lake):
    rows = [
        (1, 7, "Hero", 1, 0, "2024-12-30"),
        (1, 7, "Villain", 1, 50, "2024-12-30"),
        (1, 7, "Hero", 2, 3, "2024-12-30"),     # differs only in dropped columns
        (None, 7, None, None, None, "2024-12-30"),
        (None, 7, None, None, None, "2024-12-30"),
    ]
    raw = spark.createDataFrame(
        rows, "movieId long, personId long, characterName string, genderId int, castOrder int, file_date string")

    class One:
        def read(self, feed, deliveries=None):
            return raw

    ingest_feed(lake, One(), "movies_casts", ["2024-12-30"])
    ingest_feed(lake, One(), "movies_casts", ["2024-12-30"])
    got = sorted(
        ((r.movie_id, r.person_id, r.character_name) for r in silver(lake, "movies_casts").collect()),
        key=str,
    )
    assert got == sorted([(1, 7, "Hero"), (1, 7, "Villain"), (None, 7, None)], key=str)


def _land(folder, day, feed, records, fmt):
    """Write one delivery file the way the landing layout holds it."""
    path = os.path.join(folder, day, feed.file)
    if feed.file.endswith((".csv", ".json")):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        target = path
    else:
        os.makedirs(path, exist_ok=True)
        target = os.path.join(path, "part-0." + ("csv" if fmt == "csv" else "json"))
    with open(target, "w") as out:
        out.write(records)


def test_landing_layout_reads_every_format(spark, tmp_path):
    # made-up rows for the test, including a bad number, a short row and a stray header
    root = str(tmp_path / "bronze")
    _land(root, "2024-12-30", FEEDS["movies"],
          "movieId,title,budget,homePage,overview,popularity,yearReleaseDate,releaseDate,revenue,"
          "durationTime,movieStatus,tagline,voteAverage,voteCount\n"
          "1,Alpha,10.0,,x,1.5,2001,2001-05-02,20.0,90,Released,t,7.5,10\n"
          "2,Beta,oops,,x,1.5,2002,not-a-date,20.0,90,Released,t,7.5,10\n"
          "3,Gamma\n", "csv")
    _land(root, "2024-12-30", FEEDS["productions_companies"],
          "companyId,companyName\n7,Grand\n8,Small\n", "csv")
    _land(root, "2024-12-30", FEEDS["persons"],
          json.dumps({"personId": 1, "personName": {"forename": "Ann", "surname": "Lee"}}) + "\n"
          + json.dumps({"personId": 2, "personName": None}) + "\n", "json")
    _land(root, "2024-12-30", FEEDS["movies_casts"],
          json.dumps([{"movieId": 1, "personId": 1, "characterName": "Her", "genderId": 1, "castOrder": 0},
                      {"movieId": 1, "personId": 2, "characterName": None, "genderId": 2, "castOrder": 1}],
                     indent=2), "json")
    _land(root, "2024-12-30", FEEDS["productions_countries"],
          json.dumps([{"movieId": 1, "countryId": 42}], indent=2), "json")
    bronze = BronzeFolders(spark, root)
    films = bronze.read("movies", ["2024-12-30"]).orderBy("movieId").collect()
    assert [f.movieId for f in films] == [1, 2, 3]
    assert films[1].budget is None and films[1].releaseDate is None and films[2].budget is None
    assert {r.file_date for r in films} == {"2024-12-30"}
    companies = bronze.read("productions_companies").collect()
    assert sorted(((r.companyId, r.companyName) for r in companies), key=str) == [
        (7, "Grand"), (8, "Small"), (None, "companyName")]
    persons = bronze.read("persons").orderBy("personId").collect()
    assert persons[0].personName.surname == "Lee" and persons[1].personName is None
    assert bronze.read("movies_casts").count() == 2
    assert bronze.read("productions_countries").first().countryId == 42
    assert bronze.deliveries() == ["2024-12-30"]
    untyped = readers.scan_csv_untyped(spark, os.path.join(root, "2024-12-30", "movie.csv"))
    first = untyped.first()
    assert untyped.columns[0] == "_c0" and first[0] == "movieId"
    assert all(t == "string" for _, t in untyped.dtypes)


def test_an_older_delivery_restores_older_list_names(spark, lake, small_dir):
    raw = RawTables(spark, small_dir)
    days = raw.deliveries()
    ingest_batch(lake, raw, days[-1])
    newest = snapshot(lake, "genres", ("ingestion_date",))
    ingest_batch(lake, raw, days[0])
    oldest = snapshot(lake, "genres", ("ingestion_date",))
    want = sorted(
        (str(r.genreId), str(r.genreName), "", days[0])
        for r in raw.read("genres", [days[0]]).distinct().collect()
    )
    assert oldest == want and oldest != newest


def test_a_delivery_never_landed_is_refused(spark, lake, tmp_path):
    with pytest.raises(MissingDeliveryError):
        ingest_batch(lake, BronzeFolders(spark, str(tmp_path)), "2024-12-30")
