"""Links held back until both of their sides are delivered."""

import compare
from reelhouse.plans import quarantine
from reelhouse.plans.lakes import fresh, source


def test_equals_reference_statement(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        found = quarantine.held_links(spark, folder)
        assert compare.assert_same_bag(found, compare.duck(folder), quarantine.HELD_LINKS_SQL) > 0


def test_week_by_week_and_again(spark, odd_dir):
    lake, raw = fresh(spark, "held-test"), source(spark, odd_dir)
    days = raw.deliveries()
    for part in (days[:3], days[3:-1], days[-1:], days[1:2]):
        found = quarantine.hold_links(lake, raw, part)
    compare.assert_same_bag(found, compare.duck(odd_dir), quarantine.HELD_LINKS_SQL)
    files = set(found.inputFiles())
    assert set(quarantine.hold_links(lake, raw, days[-1:]).inputFiles()) == files
