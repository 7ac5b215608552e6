"""Physical plans: pruning, pushdown, no Python in the hot path, windows over aggregates."""

import re

import pytest

from reelhouse.plans import curate, explore, jobs
from reelhouse.plans.lakes import loaded


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivery_filter_prunes_partitions_and_year_is_pushed(spark, small_dir):
    lake = loaded(spark, small_dir)
    df = curate.genre_language_rows(lake, ["2024-12-30"], curate.Dimensions.as_loaded(lake))
    plan = plan_of(df)
    assert re.search(r"PartitionFilters: \[[^\]]*file_date[^\]]*= 2024-12-30", plan)
    assert "GreaterThanOrEqual(year_release_date,2000)" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = plan_of(jobs.people_per_year(spark, small_dir))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and all("title" not in s and "overview" not in s for s in scans)


def test_ranks_run_on_aggregated_rows(spark, small_dir):
    plan = plan_of(jobs.rank_by_budget(spark, small_dir))
    window_at = plan.index("Window [")
    below = plan[window_at:]
    assert "HashAggregate" in below or "SortAggregate" in below


@pytest.mark.parametrize("name", [
    "films_of_2007", "rank_by_budget", "rank_by_release_date", "people_per_year",
    "median_budget_by_genre", "current_films", "revenue_by_country_period_top",
    "films_2007_countries_full", "delivery_check_counts",
])
def test_no_python_evaluation(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_not_a_global_sort(spark, small_dir):
    plan = plan_of(jobs.revenue_by_country_period_top(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_fact_merge_finds_stored_keys_without_shuffling_them(spark, small_dir, tmp_path):
    from reelhouse.plans.curate import fact_runs, gold_table, keys_held
    from reelhouse.plans.lakes import scheduled
    from reelhouse.sources.deliveries import RawTables

    lake = scheduled(spark, small_dir)
    source = fact_runs(lake, RawTables(spark, small_dir).deliveries()[-1:], curate.Dimensions.as_loaded(lake))
    source.write.parquet(str(tmp_path / "source"))
    plan = plan_of(keys_held(gold_table(lake, "results_movie"), spark.read.parquet(str(tmp_path / "source"))))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    fact_scan = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan)
                 if "company_id" in s and "country_id" in s and "budget" not in s]
    assert fact_scan, plan
    assert not any("company_name" in s for s in fact_scan)
