"""Property tests: MERGE against a plain-Python model; time travel against saved states."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.operators.merge import AmbiguousMergeError, merge, src

SCHEMA = "k long, v string"
keys = st.one_of(st.none(), st.integers(0, 4))
rows = st.lists(st.tuples(keys, st.sampled_from(["a", "b", "c", None])), max_size=6)
SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def model_merge(target, source):
    """Standard MERGE: update v of matched rows, insert unmatched; NULL never matches."""
    matches = {}
    for i, (tk, _) in enumerate(target):
        hits = [s for s in source if tk is not None and s[0] == tk]
        if len(hits) > 1:
            raise AmbiguousMergeError("ambiguous")
        matches[i] = hits
    out = [(tk, hits[0][1]) if hits else (tk, tv) for (tk, tv), hits in
           ((target[i], matches[i]) for i in range(len(target)))]
    target_keys = {tk for tk, _ in target if tk is not None}
    out += [s for s in source if s[0] is None or s[0] not in target_keys]
    return Counter(out)


@SLOW
@given(target=rows, source=rows)
def test_merge_matches_the_model(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    try:
        want = model_merge(target, source)
    except AmbiguousMergeError:
        with pytest.raises(AmbiguousMergeError):
            merge(t, s, ["k"], update={"v": src("v")}, insert={"k": src("k"), "v": src("v")})
        return
    got = merge(t, s, ["k"], update={"v": src("v")}, insert={"k": src("k"), "v": src("v")})
    assert Counter(tuple(r) for r in got.collect()) == want


ops = st.lists(
    st.one_of(
        st.tuples(st.just("insert"), rows),
        st.tuples(st.just("delete"), st.integers(0, 4)),
        st.tuples(st.just("update"), st.integers(0, 4)),
    ),
    min_size=1, max_size=4,
)


@settings(max_examples=4, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(steps=ops)
def test_every_version_reads_back_as_saved(spark, lake, steps):
    from pyspark.sql import types as T

    from reelhouse.tables.history import VersionedTable

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = VersionedTable(spark, lake.path("history", f"p{abs(hash(str(steps)))}"), schema)
    table.create()
    states = [Counter()]
    current = Counter()
    for kind, arg in steps:
        if kind == "insert":
            table.insert(spark.createDataFrame(arg, schema))
            current = current + Counter(arg)
        elif kind == "delete":
            table.delete(F.col("k") == arg)
            current = Counter({r: n for r, n in current.items() if r[0] != arg})
        else:
            table.update(F.col("k") == arg, {"v": F.lit("u")})
            nxt = Counter()
            for r, n in current.items():
                nxt[(r[0], "u") if r[0] == arg else r] += n
            current = nxt
        states.append(current)
    for version, state in enumerate(states):
        got = Counter(tuple(r) for r in table.as_of_version(version).collect())
        assert got == state, version


groups = st.one_of(st.none(), st.integers(0, 2))
values = st.one_of(st.none(), st.integers(0, 3))


@SLOW
@given(data=st.lists(st.tuples(groups, values), min_size=1, max_size=25),
       descending=st.booleans(), nulls_first=st.booleans())
def test_rank_within_matches_window_functions(spark, data, descending, nulls_first):
    from pyspark.sql import Window

    from reelhouse.operators.ranking import rank_within

    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(data)], "id long, g int, v int")
    c = F.col("v")
    order = (c.desc_nulls_first() if nulls_first else c.desc_nulls_last()) if descending else (
        c.asc_nulls_first() if nulls_first else c.asc_nulls_last())
    w = Window.partitionBy("g").orderBy(order)
    want = df.select("id", F.rank().over(w), F.dense_rank().over(w))
    got = rank_within(df, "g", "v", descending=descending, nulls_first=nulls_first).select(
        "id", "rank", "dense_rank")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@SLOW
@given(large=st.lists(values, max_size=20), small=st.lists(values, max_size=6),
       how=st.sampled_from(["inner", "left", "right", "full", "left_semi", "left_anti"]))
def test_join_small_matches_plain_join(spark, large, small, how):
    from reelhouse.operators.joins import join_small

    big = spark.createDataFrame([(i, k) for i, k in enumerate(large)], "id long, k int")
    tiny = spark.createDataFrame([(k, f"n{i}") for i, k in enumerate(small)], "k2 int, name string")
    want = big.join(tiny, big["k"] == tiny["k2"], how)
    got = join_small(big, tiny, "k", "k2", how).select(want.columns)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


@SLOW
@given(rows=st.lists(st.tuples(keys, st.sampled_from(["a", "b", None]), st.sampled_from(["d1", "d2"])),
                     max_size=10))
def test_upserting_the_same_rows_twice_changes_nothing(spark, rows):
    from reelhouse.operators.merge import upsert

    schema = "k long, v string, file_date string"
    first = spark.createDataFrame(sorted(set(rows), key=str), schema)
    empty = spark.createDataFrame([], schema)
    once = upsert(empty, first, ["k", "v", "file_date"], null_safe=True)
    twice = upsert(once, first, ["k", "v", "file_date"], null_safe=True)
    assert Counter(map(tuple, twice.collect())) == Counter(map(tuple, once.collect()))
