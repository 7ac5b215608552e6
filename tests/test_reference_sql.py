"""Every job with a reference statement returns the same bag of rows as DuckDB does."""

import pytest

import compare
from reelhouse.plans import jobs

NAMES = sorted(
    k[: -len("_SQL")].lower()
    for k in dir(jobs)
    if k.endswith("_SQL") and not k.startswith("_")
    and k not in ("SILVER_FILMS_SQL",)
    and callable(getattr(jobs, k[: -len("_SQL")].lower(), None))
)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    con = compare.duck(small_dir)
    compare.assert_same_bag(getattr(jobs, name)(spark, small_dir), con, getattr(jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, name):
    """Tables with NULLs, repeated rows and repeated keys."""
    con = compare.duck(odd_dir)
    compare.assert_same_bag(getattr(jobs, name)(spark, odd_dir), con, getattr(jobs, name.upper() + "_SQL"))


def test_report_order(spark, small_dir):
    con = compare.duck(small_dir)
    compare.assert_same_list(
        jobs.revenue_by_company_top(spark, small_dir), con, jobs.REVENUE_BY_COMPANY_TOP_SQL
    )
    compare.assert_same_list(
        jobs.revenue_by_country(spark, small_dir), con, jobs.REVENUE_BY_COUNTRY_SQL
    )


def test_busy_years_in_order(spark, odd_dir):
    from reelhouse.plans import explore

    films = jobs.silver_movies(spark, odd_dir)
    rows = explore.busy_years(films, 100).collect()
    years = [r["year_release_date"] for r in rows]
    assert years == sorted(years, key=lambda y: (y is not None, y or 0))
    assert all(r["total_count"] > 100 for r in rows)
