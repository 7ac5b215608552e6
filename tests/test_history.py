"""Versioned film table: merges, time travel, expiry, restore, adoption, appends."""

import datetime as dt
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelhouse.plans import jobs, versions
from reelhouse.tables.history import RetentionError, UnfinishedChangeError, VersionedTable, VersionError


def expected_films(small_dir, years_pred):
    raw = pd.read_parquet(f"{small_dir}/raw_movie.parquet")
    raw = raw[raw.file_date == raw.file_date.max()]
    raw = raw[raw.yearReleaseDate.notna() & years_pred(raw.yearReleaseDate)]
    return raw[versions.FILM_COLUMNS].drop_duplicates()


def test_whole_sequence_ends_equal_to_version_3(spark, small_dir):
    got = jobs.versioned_films(spark, small_dir).toPandas().set_index("movieId").sort_index()
    want = expected_films(small_dir, lambda y: y < 2011).set_index("movieId").sort_index()
    assert list(got.index) == list(want.index)
    upper = want.yearReleaseDate.between(1983, 2010)
    titles = want.title.where(~upper, want.title.map(lambda t: None if t is None else t.upper()))
    assert got.title.tolist() == titles.tolist()
    assert (got.updatedDate.notna() == want.yearReleaseDate.between(1983, 1999)).all()
    assert got.createdDate.notna().all()


def test_log_lists_every_version(spark, small_dir):
    log = jobs.versioned_films_log(spark, small_dir).collect()
    assert [r.version for r in log] == [0, 1, 2, 3, 4, 5]
    assert [r.operation for r in log] == ["CREATE", "MERGE", "MERGE", "MERGE", "DELETE", "MERGE"]
    times = [r.changed_at for r in log]
    assert times == sorted(times) and len(set(times)) == 6
    counts = [r.row_count for r in log]
    assert counts[0] == 0 and counts[5] == counts[3]
    films = jobs.versioned_films(spark, small_dir)
    assert counts[4] == counts[3] - films.where("yearReleaseDate = 2004").count()


def test_time_travel_before_expiry(spark, small_dir):
    v2 = jobs.versioned_films_at_version_2(spark, small_dir).toPandas()
    want = expected_films(small_dir, lambda y: y < 2006)
    assert sorted(v2.movieId) == sorted(want.movieId)
    assert (v2.updatedDate.notna() == v2.yearReleaseDate.between(1998, 1999)).all()
    at_time = jobs.versioned_films_at_time_of_version_2(spark, small_dir).toPandas()
    assert sorted(at_time.movieId) == sorted(v2.movieId)


def test_expired_versions_raise(spark, small_dir):
    table = jobs._history(spark, small_dir, None, "history-all")
    for v in (0, 1, 2):
        with pytest.raises(VersionError):
            table.as_of_version(v)
    with pytest.raises(VersionError):
        table.as_of_version(17)
    assert table.as_of_version(3).count() == table.read().count()


def test_short_retention_needs_an_override(spark, lake):
    table = VersionedTable(spark, lake.path("history", "t"), versions.VERSIONED_FILMS)
    table.create()
    table.insert(spark.createDataFrame(
        [(1, "a", 2000, None, 90, None, None)], versions.VERSIONED_FILMS))
    with pytest.raises(RetentionError):
        table.expire(0)
    assert table.as_of_version(0).count() == 0
    with pytest.raises(VersionError):
        table.version_at(dt.datetime(2000, 1, 1))


def test_identical_rows_keep_their_multiplicity(spark, lake):
    table = VersionedTable(spark, lake.path("history", "bag"), versions.VERSIONED_FILMS)
    table.create()
    row = spark.createDataFrame([(1, "a", 2000, None, 90, None, None)], versions.VERSIONED_FILMS)
    table.insert(row)
    table.insert(row.unionByName(row))
    assert [table.as_of_version(v).count() for v in (0, 1, 2)] == [0, 1, 3]


def test_merge_with_two_source_rows_for_one_key_fails(spark, lake):
    from reelhouse.operators.merge import AmbiguousMergeError

    table = VersionedTable(spark, lake.path("history", "amb"), versions.VERSIONED_FILMS)
    table.create()
    table.insert(spark.createDataFrame([(1, "a", 2000, None, 90, None, None)], versions.VERSIONED_FILMS))
    src = spark.createDataFrame([(1, "x", 2000, None, 1), (1, "y", 2000, None, 2)],
                                "movieId long, title string, yearReleaseDate int, releaseDate date, durationTime int")
    with pytest.raises(AmbiguousMergeError):
        versions.merge_films(table, src, F.current_date())
    assert table.latest_version() == 1


def test_insert_only_merge(spark, small_dir):
    got = jobs.films_inserted_if_missing(spark, small_dir).toPandas()
    want_ids = set(expected_films(small_dir, lambda y: y < 2006).movieId)
    assert sorted(got.movieId) == sorted(want_ids)
    old = got[got.yearReleaseDate < 2000]
    original = expected_films(small_dir, lambda y: y < 2000).set_index("movieId").title
    assert (old.set_index("movieId").title == original.loc[old.movieId].values).all()


def test_appends_bind_by_position_and_keep_duplicates(spark, small_dir):
    got = jobs.films_appended_twice(spark, small_dir).toPandas()
    base = jobs.versioned_films(spark, small_dir).toPandas()
    n2010 = (base.yearReleaseDate == 2010).sum()
    assert len(got) == len(base) + n2010
    counts = got.groupby("movieId").size()
    ids2010 = set(base[base.yearReleaseDate == 2010].movieId)
    assert all(counts[i] == (2 if i in ids2010 else 1) for i in counts.index)


def test_adopted_table_reads_the_same_rows_at_version_0(spark, small_dir, lake):
    got = jobs.adopted_silver_films(spark, small_dir)
    films = jobs.silver_movies(spark, small_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, films.select(got.columns).collect()))
    table = VersionedTable(spark, lake.path("history", "adopt"), films.schema, partition_by="file_date")
    table.adopt(films)
    table.delete(F.col("year_release_date") == 2007)
    assert table.history().collect()[0].operation == "CONVERT"
    assert table.as_of_version(0).count() == films.count()
    assert table.read().count() == films.where("year_release_date <> 2007 OR year_release_date IS NULL").count()


def test_time_travel_outside_utc(spark, lake, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        table = VersionedTable(spark, lake.path("history", "zone"), versions.VERSIONED_FILMS)
        before = dt.datetime.now(dt.timezone.utc)
        table.create()
        assert table.version_at(dt.datetime.now()) == 0
        assert table.version_at(dt.datetime.now(dt.timezone.utc)) == 0
        at = table.history().select(F.unix_micros("changed_at")).first()[0] / 1e6
        assert before.timestamp() - 1 <= at <= dt.datetime.now().timestamp()
    finally:
        monkeypatch.undo()
        time.tzset()


@pytest.mark.parametrize("part", [None, "yearReleaseDate"])
@pytest.mark.parametrize("stop", ["closed.append", "begun.append", "current.write", "log"])
def test_a_change_that_stops_midway_keeps_history_right(spark, lake, monkeypatch, part, stop):
    # made-up films for the test
    films = [(1, "a", 2000, None, 90, None, None), (2, "b", 2000, None, 90, None, None),
             (3, "c", 2001, None, 90, None, None), (4, "d", None, None, 90, None, None)]
    table = VersionedTable(spark, lake.path("history", "stop"), versions.VERSIONED_FILMS, partition_by=part)
    table.create()
    table.insert(spark.createDataFrame(films, versions.VERSIONED_FILMS))

    def after(owner, name):
        original = getattr(owner, name)

        def stopped(*args, **kwargs):
            original(*args, **kwargs)
            raise KeyboardInterrupt

        monkeypatch.setattr(owner, name, stopped)

    if stop == "log":
        monkeypatch.setattr(table, "_log", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
    elif stop == "current.write":
        after(table.current, "replace" if part is None else "write_partitions")
    else:
        after(getattr(table, stop.split(".")[0]), "append")
    with pytest.raises(KeyboardInterrupt):
        table.delete("movieId IN (1, 3)")
    monkeypatch.undo()
    if stop != "closed.append":
        with pytest.raises(UnfinishedChangeError):
            table.delete("movieId IN (1, 3)")
        assert table.finish() == 2
    else:
        table.delete("movieId IN (1, 3)")
    assert sorted(r.movieId for r in table.read().collect()) == [2, 4]
    assert sorted(r.movieId for r in table.as_of_version(1).collect()) == [1, 2, 3, 4]
    assert table.latest_version() == table.finish() == 2


def test_a_change_rewrites_only_the_partitions_it_touches(spark, lake):
    table = VersionedTable(
        spark, lake.path("history", "years"), versions.VERSIONED_FILMS, partition_by="yearReleaseDate")
    table.create()
    table.insert(spark.createDataFrame(
        [(y, "a", y, None, 90, None, None) for y in (2000, 2001, None)], versions.VERSIONED_FILMS))
    files = set(table.current.read().inputFiles())
    table.update("movieId = 2000", {"title": F.lit("b")})
    kept = files & set(table.current.read().inputFiles())
    assert len(kept) == len(files) - 1
