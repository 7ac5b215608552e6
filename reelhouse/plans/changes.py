"""Corrections applied to a stored silver table: updates, deletes and partition reloads.

Each works on the table in place and rewrites only the partitions it touches; the
list of touched partitions (delivery dates) is the only thing brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.merge import semi_join, upsert
from reelhouse.plans.curate import recurate
from reelhouse.plans.ingest import AUDIT, shape, silver_table
from reelhouse.sources.feeds import FEEDS
from reelhouse.workspace import Lakehouse, stored


def _year() -> Column:
    return F.col("year_release_date")


def copy_silver(source: Lakehouse, target: Lakehouse, name: str) -> None:
    """Copy one silver table into another lakehouse (same layout, same partitions)."""
    silver_table(target, name).replace(silver_table(source, name).read())


def set_durations(lake: Lakehouse, minutes_by_year: dict[int, int]) -> list:
    """Set every film's duration by its release year; rows of other years are untouched."""
    expr = None
    for year, minutes in minutes_by_year.items():
        expr = (F.when(_year() == year, F.lit(minutes)) if expr is None
                else expr.when(_year() == year, F.lit(minutes)))
    return silver_table(lake, "movies").update(
        _year().isin(list(minutes_by_year)), {"duration_time": expr}
    )


def delete_years(lake: Lakehouse, years: list[int]) -> list:
    """Delete films released in ``years``; films with no year stay."""
    return silver_table(lake, "movies").delete(_year().isin(years))


def reload_delivery(lake: Lakehouse, corrected_raw: DataFrame, delivery: str) -> None:
    """Replace one delivery of silver films with corrected raw rows, withdrawn films removed."""
    feed = FEEDS["movies"]
    rows = shape(lake, feed, corrected_raw.where(F.col("file_date") == delivery))
    silver_table(lake, "movies").replace_partitions(rows, [delivery])


def correct_delivery(lake: Lakehouse, source, corrected_raw: DataFrame, delivery: str) -> None:
    """Carry corrected film rows of one delivery through silver and all curated tables.

    ``corrected_raw`` holds all raw film rows that the delivery should have had. Films it
    lacks are withdrawn; unchanged rows keep their load time. Everything ends up as if the
    corrected rows had been delivered in the first place, and doing it again changes nothing.
    """
    feed, table = FEEDS["movies"], silver_table(lake, "movies")
    of_delivery = F.col("file_date") == delivery
    rows = shape(lake, feed, corrected_raw.where(of_delivery))
    before = table.read().where(of_delivery)
    films = before.select("movie_id").unionByName(rows.select("movie_id")).distinct()
    films = stored(films, "corrected-films")
    key = [*feed.key, "file_date"]
    merged = upsert(before, rows, key, null_safe=True, keep_unchanged=AUDIT)
    table.replace_partitions(semi_join(merged, rows, key, null_safe=True), [delivery])
    recurate(lake, source, delivery, films)
