"""Film documents, films that reports leave out, and names over time, against SQL."""

import compare
import pytest

from reelhouse.plans import names, pages
from reelhouse.plans.lakes import fresh, source


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pages_and_missing_films(spark, folder, request):
    raw_dir = request.getfixturevalue(folder)
    con = compare.duck(raw_dir)
    found = {r[0]: r.asDict(recursive=True) for r in pages.exported_pages(spark, raw_dir).collect()}
    wanted = con.sql(pages.EXPORTED_PAGES_SQL)
    rows = [dict(zip(wanted.columns, r, strict=True)) for r in wanted.fetchall()]
    assert len(rows) == len(found) > 0 and all(found[r["movie_id"]] == r for r in rows)
    assert compare.assert_same_bag(pages.films_without_fact(spark, raw_dir), con, pages.FILMS_WITHOUT_FACT_SQL) > 0


def test_names_delivery_by_delivery(spark, small_dir):
    raw, lake = source(spark, small_dir), fresh(spark, "names")
    con, days = compare.duck(small_dir), raw.deliveries()
    names.record_names(lake, raw, [*days[:3], days[4]])
    for upto in (5, 6, len(days)):  # the fourth delivery comes late
        history = names.record_names(lake, raw, days[:upto])
    count = compare.assert_same_bag(history, con, names.NAMES_OVER_TIME_SQL)
    files = set(history.inputFiles())
    assert set(names.record_names(lake, raw, days).inputFiles()) == files
    again = names.record_names(lake, raw, days, corrected_from=days[2])
    assert compare.assert_same_bag(again, con, names.NAMES_OVER_TIME_SQL) == count > 0


def test_names_of_odd_tables(spark, odd_dir):
    con = compare.duck(odd_dir)
    assert compare.assert_same_bag(names.names_over_time(spark, odd_dir), con, names.NAMES_OVER_TIME_SQL) > 0
