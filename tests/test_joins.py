"""Joins against a small side equal Spark's plain joins, hot keys and NULLs included."""

from collections import Counter

import pytest

from reelhouse.operators.joins import join_small


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "left_semi", "left_anti"])
def test_join_small_equals_plain_join(spark, how):
    large = spark.createDataFrame(
        [(i, 42 if i % 3 else (None if i % 7 == 0 else i % 5)) for i in range(60)],
        "id long, country_id long")
    small = spark.createDataFrame([(42, "hot"), (1, "one"), (0, "zero"), (99, "unused"), (None, "null")],
                                  "c_country_id long, country_name string")
    got = join_small(large, small, "country_id", "c_country_id", how)
    want = large.join(small, large["country_id"] == small["c_country_id"], how)
    assert Counter(map(tuple, got.select(want.columns).collect())) == Counter(map(tuple, want.collect()))
