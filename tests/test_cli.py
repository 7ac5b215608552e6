"""The command-line runner: a weekly run, then a report from the same lakehouse."""

from reelhouse.__main__ import main
from reelhouse.plans.curate import gold
from reelhouse.sources.deliveries import RawTables


def test_weekly_then_report(spark, small_dir, lake, capsys):
    day = RawTables(spark, small_dir).deliveries()[0]
    main(["weekly", "--raw", small_dir, "--lake", lake.root, "--delivery", day])
    assert gold(lake, "results_movie").count() > 0
    main(["report", "--lake", lake.root, "--by", "company", "--top", "3"])
    out = capsys.readouterr().out
    assert "company_name" in out and "total_company_name" in out
