"""Write-back rules of path-based Parquet tables."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.tables.table import ParquetTable

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("file_date", T.StringType()),
])


def table(spark, lake):
    return ParquetTable(spark, lake.path("silver", "t"), SCHEMA, "file_date", lake.staging("silver", "t"))


def contents(t):
    return sorted(tuple(r) for r in t.read().collect())


def test_dynamic_overwrite_keeps_other_partitions_and_text_dates(spark, lake):
    t = table(spark, lake)
    t.write_partitions(spark.createDataFrame(
        [(1, 2000, "2024-01-01"), (2, 2001, "2024-01-02")], SCHEMA))
    assert t.read().schema["file_date"].dataType == T.StringType()
    # the new rows are computed from the table itself
    t.write_partitions(t.read().where("file_date = '2024-01-02'").withColumn("id", F.lit(9).cast("long")))
    assert contents(t) == [(1, 2000, "2024-01-01"), (9, 2001, "2024-01-02")]
    assert t.has_partition("2024-01-01") and not t.has_partition("2024-01-09")


def test_delete_removes_an_emptied_partition(spark, lake):
    t = table(spark, lake)
    t.write_partitions(spark.createDataFrame(
        [(1, 2014, "d1"), (2, 2015, "d2"), (3, 2016, "d2"), (4, None, "d3")], SCHEMA))
    touched = t.delete(F.col("year").isin(2014, 2015))
    assert touched == ["d1", "d2"]
    assert contents(t) == [(3, 2016, "d2"), (4, None, "d3")]
    assert not t.has_partition("d1")


def test_update_rewrites_only_touched_partitions(spark, lake):
    t = table(spark, lake)
    t.write_partitions(spark.createDataFrame([(1, 2012, "d1"), (2, 2013, "d2"), (3, None, "d3")], SCHEMA))
    before = {p: sorted(spark.read.parquet(f"{t.path}/file_date={p}").inputFiles()) for p in ("d3",)}
    assert t.update(F.col("year") == 2012, {"id": F.lit(7)}) == ["d1"]
    assert contents(t) == [(2, 2013, "d2"), (3, None, "d3"), (7, 2012, "d1")]
    assert sorted(spark.read.parquet(f"{t.path}/file_date=d3").inputFiles()) == before["d3"]


def test_replace_partitions_is_a_reload_not_an_upsert(spark, lake):
    t = table(spark, lake)
    t.write_partitions(spark.createDataFrame([(1, 1, "d1"), (2, 1, "d2"), (3, 1, "d2")], SCHEMA))
    correction = spark.createDataFrame([(2, 5, "d2")], SCHEMA)
    t.replace_partitions(correction, ["d2"])
    t.replace_partitions(correction, ["d2"])
    assert contents(t) == [(1, 1, "d1"), (2, 5, "d2")]
    t.replace_partitions(spark.createDataFrame([], SCHEMA), ["d1"])
    assert contents(t) == [(2, 5, "d2")]


def test_unpartitioned_replace_from_itself_is_staged(spark, lake):
    schema = T.StructType(SCHEMA.fields[:2])
    t = ParquetTable(spark, lake.path("gold", "u"), schema, staging=lake.staging("gold", "u"))
    t.replace(spark.createDataFrame([(1, 1), (2, 2)], schema))
    t.replace(t.read().withColumn("year", F.col("year") + 1), reads_self=True)
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, 2), (2, 3)]
