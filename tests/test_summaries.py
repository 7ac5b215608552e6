"""Stored summaries and withdrawn deliveries against SQL, and after repeated runs."""

import compare
import duckdb
from pyspark.sql import functions as F

from reelhouse.plans import withdrawals
from reelhouse.plans.lakes import editable, loaded, source
from reelhouse.tables.catalog import new_database, register_external


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_withdrawn_delivery_leaves_nothing(spark, odd_dir):
    from reelhouse.plans.curate import gold_table
    from reelhouse.plans.ingest import silver_table

    found = withdrawals.layers_without_delivery(spark, odd_dir)
    assert compare.assert_same_bag(found, compare.duck(odd_dir), withdrawals.LAYERS_WITHOUT_DELIVERY_SQL) > 0
    lake, raw = editable(spark, odd_dir), source(spark, odd_dir)
    newest = raw.deliveries()[-1]
    withdrawals.withdraw_delivery(lake, raw, newest)
    fact = rows(gold_table(lake, "results_movie").read())
    withdrawals.withdraw_delivery(lake, raw, newest)
    assert rows(gold_table(lake, "results_movie").read()) == fact
    assert silver_table(lake, "genres").read().where(F.col("file_date") == newest).isEmpty()
    database = new_database(spark, "withdrawn", lake.path("catalog", "withdrawn"))
    name = register_external(spark, database, "movies", silver_table(lake, "movies"))
    listed = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    assert listed == {f"file_date={d}" for d in raw.deliveries() if d != newest}
    assert loaded(spark, odd_dir).path("silver", "movies") != lake.path("silver", "movies")
