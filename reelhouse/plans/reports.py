"""Budget and revenue reports over the film fact.

Every report groups the fact by country or company name and ranks by total revenue.
The fact has one row per film, country and company, so a film made by three companies
counts three times in its country's totals; that is what the fact measures, and the
reports keep it.

Ties on revenue are broken by name so that a top-k is deterministic; the top-k is an
``orderBy`` + ``limit``, which Spark plans as a per-partition top-k merged at the end
(``TakeOrderedAndProject``) rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
BY = {
    "country": ("country_name", "total_movie"),
    "company": ("company_name", "total_company_name"),
}


def report(
    fact: DataFrame,
    by: str,
    *,
    years: tuple[int | None, int | None] | None = None,
    top: int | None = None,
    averages: bool = True,
) -> DataFrame:
    """Fact rows, total (and average) budget and revenue per country or company.

    ``years`` keeps films released in that inclusive range (``None``: open); ``top`` keeps the first
    rows by total revenue; averages are over non-NULL values, rounded half up to cents.
    """
    name, count_name = BY[by]
    first, last = years or (None, None)
    if first is not None:
        fact = fact.where(F.col("year_release_date") >= first)
    if last is not None:
        fact = fact.where(F.col("year_release_date") <= last)
    measures = [
        F.count(name).alias(count_name),
        F.sum(F.col("budget").cast("double")).alias("total_budget"),
    ]
    if averages:
        measures.append(F.avg(F.col("budget").cast("double")).cast(MONEY).alias("avg_budget"))
    measures.append(F.sum(F.col("revenue").cast("double")).alias("total_revenue"))
    if averages:
        measures.append(F.avg(F.col("revenue").cast("double")).cast(MONEY).alias("avg_revenue"))
    out = fact.groupBy(name).agg(*measures).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col(name).asc_nulls_last()
    )
    if top is not None:
        out = out.limit(top)
    return out
