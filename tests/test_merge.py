"""MERGE, UPDATE and DELETE semantics on small rows built by each test."""

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.merge import (
    AmbiguousMergeError,
    delete_where,
    insert_missing,
    merge,
    src,
    update_where,
    upsert,
)

SCHEMA = "id long, v string, n int"


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_upsert_updates_matches_and_inserts_the_rest(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (None, "z", 0)], SCHEMA)
    source = spark.createDataFrame([(2, "B", None), (3, "c", 3), (None, "y", 9)], SCHEMA)
    out = rows(upsert(target, source, ["id"]))
    # a NULL key never matches under '=', so both NULL-key rows stay
    assert [tuple(r) for r in out] == [
        (1, "a", 1), (2, "B", None), (3, "c", 3), (None, "y", 9), (None, "z", 0)
    ]


def test_null_safe_upsert_matches_null_keys(spark):
    target = spark.createDataFrame([(None, "z", 0)], SCHEMA)
    source = spark.createDataFrame([(None, "y", 9)], SCHEMA)
    out = rows(upsert(target, source, ["id"], null_safe=True))
    assert [tuple(r) for r in out] == [(None, "y", 9)]


def test_two_source_rows_for_one_target_row_is_an_error(spark):
    target = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    source = spark.createDataFrame([(1, "x", 1), (1, "y", 2)], SCHEMA)
    with pytest.raises(AmbiguousMergeError):
        upsert(target, source, ["id"])
    with pytest.raises(AmbiguousMergeError):
        merge(target, source, ["id"], update={"v": src("v")}, insert={"id": src("id")})


def test_unmatched_source_duplicates_are_all_inserted(spark):
    target = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    source = spark.createDataFrame([(5, "x", 1), (5, "x", 1)], SCHEMA)
    out = merge(target, source, ["id"], update={"v": src("v")},
                insert={c: src(c) for c in ["id", "v", "n"]})
    assert out.count() == 3


def test_merge_assignments_see_the_old_row_and_a_null_overwrites(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], SCHEMA)
    source = spark.createDataFrame([(1, None, 5), (4, "d", 40)], SCHEMA)
    out = merge(
        target, source, ["id"],
        update={"v": src("v"), "n": F.col("n") + src("n")},
        insert={"id": src("id"), "v": src("v")},
    )
    assert [tuple(r) for r in rows(out)] == [(1, None, 15), (2, "b", 20), (4, "d", None)]


def test_insert_only_merge_leaves_matches_alone(spark):
    target = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    source = spark.createDataFrame([(1, "A", 1), (1, "A2", 1), (2, "b", 2)], SCHEMA)
    assert [tuple(r) for r in rows(insert_missing(target, source, ["id"]))] == [(1, "a", 1), (2, "b", 2)]
    out = merge(target, source, ["id"], update=None, insert={c: src(c) for c in ["id", "v", "n"]})
    assert [tuple(r) for r in rows(out)] == [(1, "a", 1), (2, "b", 2)]


def test_keep_unchanged_rows_keep_their_audit_values(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA)
    source = spark.createDataFrame([(1, "a", 2), (2, "B", 2)], SCHEMA)
    out = upsert(target, source, ["id"], keep_unchanged=["n"])
    assert [tuple(r) for r in rows(out)] == [(1, "a", 1), (2, "B", 2)]


def test_update_and_delete_keep_rows_whose_condition_is_null(spark):
    df = spark.createDataFrame([(1, "a", 2012), (2, "b", None), (3, "c", 2014)], SCHEMA)
    up = update_where(df, F.col("n") == 2012, {"v": F.lit("x")})
    assert [tuple(r) for r in rows(up)] == [(1, "x", 2012), (2, "b", None), (3, "c", 2014)]
    gone = delete_where(df, F.col("n").isin(2014, 2015))
    assert [tuple(r) for r in rows(gone)] == [(1, "a", 2012), (2, "b", None)]
