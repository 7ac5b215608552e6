"""The one-pass backfill reaches the same gold state as the weekly loop."""

from reelhouse.plans.curate import GOLD_TABLES, gold
from reelhouse.plans.lakes import backfill, fresh, replay
from reelhouse.sources.deliveries import RawTables


def content(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_backfill_equals_weekly_loop(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    days = raw.deliveries()[:5]
    weekly, once = fresh(spark, "weekly"), fresh(spark, "once")
    replay(weekly, raw, days)
    backfill(once, raw, days)
    for name in [*GOLD_TABLES, "results_movie"]:
        assert content(gold(weekly, name)) == content(gold(once, name)), name


def test_weekly_loop_is_idempotent(spark, small_dir):
    raw = RawTables(spark, small_dir)
    days = raw.deliveries()[:3]
    lake = fresh(spark, "twice")
    replay(lake, raw, days)
    first = {n: content(gold(lake, n)) for n in GOLD_TABLES}
    replay(lake, raw, days[-1:])
    for name in GOLD_TABLES:
        assert content(gold(lake, name)) == first[name], name


def test_replaying_a_delivery_leaves_the_fact_unchanged(spark, small_dir):
    from reelhouse.plans.curate import Dimensions, merge_fact

    raw = RawTables(spark, small_dir)
    days = raw.deliveries()[:3]
    lake = fresh(spark, "fact-replay")
    replay(lake, raw, days)
    before = content(gold(lake, "results_movie"))
    assert any(r[-1] != "None" for r in before)  # some keys were produced twice
    merge_fact(lake, days[-1:], Dimensions.as_loaded(lake))
    assert content(gold(lake, "results_movie")) == before


def test_fact_is_partitioned_by_creating_delivery(spark, small_dir):
    from reelhouse.plans.curate import gold_table

    raw = RawTables(spark, small_dir)
    days = raw.deliveries()[:2]
    lake = fresh(spark, "fact-layout")
    replay(lake, raw, days)
    table = gold_table(lake, "results_movie")
    assert set(table.partition_values()) <= set(days)
    assert table.read().where("last_delivery < created_delivery").count() == 0


class MadeUpDeliveries:
    """A tiny source of raw rows built by the test (made-up films and names)."""

    def __init__(self, spark, rows):
        from reelhouse.sources.feeds import FEEDS

        self.frames = {}
        for name, feed in FEEDS.items():
            self.frames[feed.raw_table] = spark.createDataFrame(
                rows.get(feed.raw_table, []),
                ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in feed.raw_schema.fields)
                + ", file_date string",
            )

    def table(self, raw_table):
        return self.frames[raw_table]

    def read(self, feed, deliveries=None):
        from pyspark.sql import functions as F

        from reelhouse.sources.feeds import FEEDS

        feed = FEEDS[feed] if isinstance(feed, str) else feed
        df = self.frames[feed.raw_table]
        return df if deliveries is None else df.where(F.col("file_date").isin(list(deliveries)))

    def deliveries(self, raw_table="raw_movie"):
        return sorted({r.file_date for r in self.frames[raw_table].collect()})


def test_a_fact_key_produced_twice_by_one_delivery_is_refused(spark):
    import pytest

    from reelhouse.plans.curate import Dimensions, gold_table, merge_fact
    from reelhouse.plans.ingest import load_deliveries

    d = "2024-12-30"
    film = (1, "A", 1.0, None, None, 1.0, 2001, None, 2.0, 90, None, None, 7.0, 3, d)
    source = MadeUpDeliveries(spark, {
        "raw_movie": [film],
        "raw_production_country": [(1, 5, d)],
        # one country id delivered under two names breaks the one-row-per-key rule
        "raw_country": [(5, "c5", "Five", d), (5, "c5", "Cinq", d)],
        "raw_movie_company": [(1, "7", d)],
        "raw_production_company": [(7, "Studio", d)],
    })
    lake = fresh(spark, "ambiguous")
    load_deliveries(lake, source, [d])
    with pytest.raises(Exception, match="produced twice"):
        merge_fact(lake, [d], Dimensions.as_delivered(lake, source, [d]))
    fact = gold_table(lake, "results_movie")
    assert not fact.exists() or fact.read().count() == 0


def test_fact_semantics_on_a_hand_built_catalogue(spark):
    from reelhouse.plans.curate import gold
    from reelhouse.plans.lakes import backfill
    from reelhouse.plans.reports import report

    d1, d2 = "2024-12-23", "2024-12-30"

    def film(movie_id, day, revenue):
        return (movie_id, "A", 1.0, None, None, 1.0, 2012, None, revenue, 90, None, None, 7.0, 3, day)

    # made-up catalogue: film 1 in two countries with three companies; company 7 renamed later
    source = MadeUpDeliveries(spark, {
        "raw_movie": [film(1, d1, 123456789.0), film(2, d2, 5.0)],
        "raw_production_country": [(1, 5, d1), (1, 6, d1), (2, 5, d2)],
        "raw_country": [(5, "c5", "Five", d1), (6, "c6", "Six", d1),
                        (5, "c5", "Five", d2), (6, "c6", "Six", d2)],
        "raw_movie_company": [(1, "7", d1), (1, "008", d1), (1, " 9 ", d1), (2, "7", d2)],
        "raw_production_company": [(7, "Old Seven", d1), (8, "Eight", d1), (9, "Nine", d1),
                                   (7, "New Seven", d2)],
    })
    lake = fresh(spark, "hand-built")
    backfill(lake, source)
    fact = gold(lake, "results_movie")
    rows = fact.where("movie_id = 1").collect()
    assert len(rows) == 6
    assert {r.revenue for r in rows} == {123456792.0}
    assert {r.company_name for r in rows} == {"Old Seven", "Eight", "Nine"}
    assert fact.where("movie_id = 2").first().company_name == "New Seven"
    counts = {r.country_name: r.total_movie for r in report(fact, "country").collect()}
    assert counts == {"Five": 4, "Six": 3}


def data_files(lake):
    import glob

    return set(glob.glob(f"{lake.root}/silver/**/*.parquet", recursive=True)) | set(
        glob.glob(f"{lake.root}/gold/**/*.parquet", recursive=True)
    )


def test_repeating_any_delivery_writes_no_data_file(spark, odd_dir):
    import datetime as dt

    from reelhouse.plans.ingest import silver

    raw = RawTables(spark, odd_dir)
    days = raw.deliveries()[-3:]
    lake = fresh(spark, "repeated")
    lake.run_date = dt.date(2025, 1, 1)
    replay(lake, raw, days)
    before, fact = data_files(lake), content(gold(lake, "results_movie"))
    lake.run_date = dt.date(2025, 2, 2)
    replay(lake, raw, days[-1:])
    assert data_files(lake) == before
    replay(lake, raw, days[:1])  # the lists return to the older delivery
    assert content(gold(lake, "results_movie")) == fact
    replay(lake, raw, days)
    assert content(gold(lake, "results_movie")) == fact
    assert {f for f in data_files(lake) ^ before if not any(f"/{x}/" in f for x in ("languages", "genres", "countries", "languages_roles"))} == set()
    assert silver(lake, "countries").select("file_date").distinct().count() == 1


def test_a_changed_partition_is_noticed(spark, small_dir):
    from reelhouse.plans.ingest import ingest_feed, silver, silver_table

    raw = RawTables(spark, small_dir)
    day = raw.deliveries()[0]
    lake = fresh(spark, "changed")
    ingest_feed(lake, raw, "movies", [day])
    ingest_feed(lake, raw, "movies", [day])  # keeps a checksum
    before = content(silver(lake, "movies").drop("ingestion_date"))
    silver_table(lake, "movies").update("movie_id % 2 = 0", {"duration_time": "-1"})
    assert content(silver(lake, "movies").drop("ingestion_date")) != before
    ingest_feed(lake, raw, "movies", [day])
    assert content(silver(lake, "movies").drop("ingestion_date")) == before
