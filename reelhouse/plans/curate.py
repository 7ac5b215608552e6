"""Curating jobs: silver tables into the gold layer.

Four per-delivery tables are partitioned by ``created_date`` (the delivery date as
text) and upserted on their key plus ``created_date``; each reads only the growing
silver tables' partitions of the delivery and the full-refresh lists as loaded. Their
totals and ranks are therefore per delivery, not cumulative. Running them for several
deliveries at once equals running them one delivery at a time, because no partition
reads another.

The fifth, the film fact, accumulates over all deliveries: each delivery is merged on
(film, country, company) with audit dates. Several past deliveries are merged in one
pass that gives the same end state as merging them one by one.

Joins are inner equi-joins (NULL never matches). The four reference lists are small
and fixed in size, so Spark broadcasts them by its size estimate; the growing tables
are joined by shuffle on the film id, which is never skewed. Skewed dimensions
(the dominant studio, the largest country) only appear as keys of broadcast joins or
of aggregations, which combine map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.columns import text_to_id
from reelhouse.operators.merge import merge, src, upsert
from reelhouse.plans.ingest import changed_partitions, run_together, shape, silver
from reelhouse.sources.feeds import FEEDS
from reelhouse.tables.table import ParquetTable
from reelhouse.workspace import Lakehouse, stored

L, I, D, S, DT, FL = (
    T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.DateType(), T.FloatType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


GENRE_LANGUAGE = _schema(
    ("movie_id", L), ("language_id", L), ("genre_id", L), ("title", S),
    ("duration_time", I), ("release_date", DT), ("vote_average", D),
    ("language_name", S), ("genre_name", S), ("created_date", S),
)
COUNTRY_COMPANY = _schema(
    ("movie_id", L), ("country_id", L), ("company_id", L), ("title", S), ("budget", D),
    ("revenue", D), ("duration_time", I), ("release_date", DT), ("country_name", S),
    ("company_name", S), ("created_date", S),
)
GENRE_RANKING = _schema(
    ("year_release_date", I), ("genre_name", S), ("total_budget", D),
    ("total_revenue", D), ("dense_rank", I), ("created_date", S),
)
COUNTRY_RANKING = _schema(
    ("year_release_date", I), ("country_name", S), ("total_budget", D),
    ("total_revenue", D), ("dense_rank", I), ("created_date", S),
)
MOVIE_FACT = _schema(
    ("year_release_date", I), ("country_name", S), ("company_name", S), ("budget", FL),
    ("revenue", FL), ("movie_id", L), ("country_id", L), ("company_id", L),
    ("created_date", DT), ("updated_date", DT),
)

# The fact as stored: the delivery that last wrote each key, and (as the partition) the
# delivery that created it. Readers see only the columns of MOVIE_FACT.
FACT_STORED = T.StructType(
    MOVIE_FACT.fields
    + [T.StructField("last_delivery", S), T.StructField("created_delivery", S)]
)

GOLD_TABLES = {
    "results_movie_genre_language": (GENRE_LANGUAGE, ("movie_id", "language_id", "genre_id")),
    "results_country_prod_company": (
        COUNTRY_COMPANY, ("movie_id", "country_id", "company_id", "company_name"),
    ),
    "results_group_movie_genre": (GENRE_RANKING, ("year_release_date", "genre_name")),
    "results_group_movie_country": (COUNTRY_RANKING, ("year_release_date", "country_name")),
}
FACT_KEY = ("movie_id", "country_id", "company_id")


def gold_table(lake: Lakehouse, name: str) -> ParquetTable:
    """The stored gold table ``name`` (the fact with its bookkeeping columns)."""
    lake.need("gold", name)
    if name == "results_movie":
        return ParquetTable(
            lake.spark, lake.path("gold", name), FACT_STORED, partition_by="created_delivery",
            staging=lake.staging("gold", name),
        )
    schema, _ = GOLD_TABLES[name]
    return ParquetTable(
        lake.spark, lake.path("gold", name), schema, partition_by="created_date",
        staging=lake.staging("gold", name),
    )


class Dimensions:
    """Where the curating jobs take the four reference lists from.

    * :meth:`as_loaded`: the silver lists as they stand (the newest delivery loaded),
      joined on their id. This is what a job run right after loading a delivery sees.
    * :meth:`as_delivered`: each delivery's own lists, shaped exactly as loading would
      shape them, joined on id and delivery. Curating several past deliveries this way
      gives what running the weekly schedule delivery by delivery would have given.
    """

    LISTS = ("languages", "genres", "countries", "languages_roles")

    def __init__(self, frames: dict[str, DataFrame], per_delivery: bool) -> None:
        self.frames = frames
        self.per_delivery = per_delivery

    @classmethod
    def as_loaded(cls, lake: Lakehouse) -> Dimensions:
        """The silver lists as they stand."""
        return cls({n: silver(lake, n) for n in cls.LISTS}, per_delivery=False)

    @classmethod
    def as_delivered(cls, lake: Lakehouse, source, deliveries: Sequence[str]) -> Dimensions:
        """Each delivery's own lists, shaped as loading shapes them."""
        return cls(
            {n: shape(lake, FEEDS[n], source.read(FEEDS[n], list(deliveries))) for n in cls.LISTS},
            per_delivery=True,
        )

    def join(self, rows: DataFrame, name: str, key: str, value: str) -> DataFrame:
        """Inner-join ``rows`` (which carry ``file_date``) to one list's ``value``."""
        if self.per_delivery:
            dim = self.frames[name].select(key, value, "file_date")
            return rows.join(dim, [key, "file_date"])
        return rows.join(self.frames[name].select(key, value), key)


def _of(df: DataFrame, deliveries: Sequence[str]) -> DataFrame:
    return df.where(F.col("file_date").isin(list(deliveries)))


def _films(lake: Lakehouse, deliveries: Sequence[str], from_year: int, cols: Sequence[str]) -> DataFrame:
    return _of(silver(lake, "movies"), deliveries).where(
        F.col("year_release_date") >= from_year
    ).select("movie_id", *cols, "file_date")


def genre_language_rows(
    lake: Lakehouse, deliveries: Sequence[str], dims: Dimensions, from_year: int = 2000
) -> DataFrame:
    """Films from ``from_year`` on × their languages × their genres, per delivery."""
    films = _films(
        lake, deliveries, from_year,
        ["title", "duration_time", "release_date", "vote_average"],
    )
    links_lang = _of(silver(lake, "movies_languages"), deliveries).select(
        "movie_id", "language_id", "file_date"
    )
    links_genre = _of(silver(lake, "movies_genres"), deliveries).select(
        "movie_id", "genre_id", "file_date"
    )
    rows = films.join(links_lang, ["movie_id", "file_date"])
    rows = dims.join(rows, "languages", "language_id", "language_name")
    rows = rows.join(links_genre, ["movie_id", "file_date"])
    rows = dims.join(rows, "genres", "genre_id", "genre_name")
    return rows.withColumnRenamed("file_date", "created_date")


def company_links(links: DataFrame) -> DataFrame:
    """Film-company links with the delivered text id parsed; one row per film, company, delivery."""
    return (
        links.select("movie_id", text_to_id(F.col("company_id")).alias("company_id"), "file_date")
        .where(F.col("company_id").isNotNull())
        .distinct()
    )


def country_company_rows(
    lake: Lakehouse, deliveries: Sequence[str], dims: Dimensions, from_year: int = 2010
) -> DataFrame:
    """Films from ``from_year`` on × their countries × their companies, per delivery.

    Only companies delivered in the same delivery count, as the job has always done;
    a company id delivered under two names gives a row per name.
    """
    films = _films(
        lake, deliveries, from_year,
        ["title", "budget", "revenue", "duration_time", "release_date"],
    )
    links_country = _of(silver(lake, "productions_countries"), deliveries).select(
        "movie_id", "country_id", "file_date"
    )
    links_company = company_links(_of(silver(lake, "movies_companies"), deliveries))
    companies = (
        _of(silver(lake, "productions_companies"), deliveries)
        .select("company_id", "company_name", "file_date")
        .distinct()
    )
    rows = (
        films.join(links_company, ["movie_id", "file_date"])
        .join(companies, ["company_id", "file_date"])
        .join(links_country, ["movie_id", "file_date"])
    )
    rows = dims.join(rows, "countries", "country_id", "country_name")
    return rows.withColumnRenamed("file_date", "created_date")


def _ranking_rows(
    lake: Lakehouse,
    deliveries: Sequence[str],
    dims: Dimensions,
    from_year: int,
    link: str,
    dim: str,
    key: str,
    name: str,
) -> DataFrame:
    films = _films(lake, deliveries, from_year, ["year_release_date", "budget", "revenue"])
    links = _of(silver(lake, link), deliveries).select("movie_id", key, "file_date")
    joined = dims.join(films.join(links, ["movie_id", "file_date"]), dim, key, name)
    totals = joined.groupBy("file_date", "year_release_date", name).agg(
        F.sum("budget").alias("total_budget"), F.sum("revenue").alias("total_revenue")
    )
    # the window runs over already aggregated rows: at most one per name and year
    by_year = Window.partitionBy("file_date", "year_release_date").orderBy(
        F.col("total_budget").desc_nulls_last(), F.col("total_revenue").desc_nulls_last()
    )
    return totals.select(
        "year_release_date", name, "total_budget", "total_revenue",
        F.dense_rank().over(by_year).alias("dense_rank"),
        F.col("file_date").alias("created_date"),
    )


def genre_ranking_rows(
    lake: Lakehouse, deliveries: Sequence[str], dims: Dimensions, from_year: int = 2015
) -> DataFrame:
    """Budget and revenue per year and genre name, dense-ranked within the year."""
    return _ranking_rows(
        lake, deliveries, dims, from_year, "movies_genres", "genres", "genre_id", "genre_name"
    )


def country_ranking_rows(
    lake: Lakehouse, deliveries: Sequence[str], dims: Dimensions, from_year: int = 2015
) -> DataFrame:
    """Budget and revenue per year and country name, dense-ranked within the year."""
    return _ranking_rows(
        lake, deliveries, dims, from_year, "productions_countries", "countries", "country_id",
        "country_name",
    )


BUILDERS = {
    "results_movie_genre_language": genre_language_rows,
    "results_country_prod_company": country_company_rows,
    "results_group_movie_genre": genre_ranking_rows,
    "results_group_movie_country": country_ranking_rows,
}


def curate(
    lake: Lakehouse, name: str, deliveries: Sequence[str], dims: Dimensions | None = None
) -> DataFrame:
    """Build one per-delivery gold table for ``deliveries`` and upsert it; rows per partition."""
    deliveries = sorted(deliveries)
    dims = dims or Dimensions.as_loaded(lake)
    table = gold_table(lake, name)
    _, key = GOLD_TABLES[name]
    rows = table.conform(BUILDERS[name](lake, deliveries, dims))
    cluster = list(key) if len(deliveries) > 1 else None
    if not table.has_any_partition(deliveries):
        table.write_partitions(rows, cluster)
    else:
        changed = F.col("created_date").isin(changed_partitions(lake, "gold", table, rows, deliveries))
        merged = upsert(table.read().where(changed), rows.where(changed), [*key, "created_date"], null_safe=True)
        table.write_partitions(merged, cluster)
    return table.read().groupBy("created_date").agg(F.count(F.lit(1)).alias("row_count"))


def company_versions(companies: DataFrame) -> DataFrame:
    """Each company's names over time: one row per company and delivery it was sent in.

    ``valid_to`` is the company's next delivery (NULL for the latest), so the name in
    force at delivery D is the row with ``valid_from <= D < valid_to``. Two names in
    one delivery resolve to the greater name, deterministically. The window is per
    company, whose rows number at most its deliveries.
    """
    per_delivery = (
        companies.where(F.col("company_id").isNotNull())
        .groupBy("company_id", "file_date")
        .agg(F.max("company_name").alias("company_name"))
    )
    nxt = Window.partitionBy("company_id").orderBy("file_date")
    return per_delivery.select(
        "company_id",
        "company_name",
        F.col("file_date").alias("valid_from"),
        F.lead("file_date").over(nxt).alias("valid_to"),
    )


def latest_company_names(companies: DataFrame) -> DataFrame:
    """One row per company: its name in its newest delivery (the greater of two)."""
    newest = F.max(F.struct("file_date", "company_name"))["company_name"]
    return (
        companies.where(F.col("company_id").isNotNull())
        .groupBy("company_id").agg(newest.alias("company_name"))
    )


FACT_VALUES = ["year_release_date", "country_name", "company_name", "budget", "revenue"]


def fact_runs(
    lake: Lakehouse, deliveries: Sequence[str], dims: Dimensions, only: DataFrame | None = None
) -> DataFrame:
    """Every (fact key, delivery) pair the per-delivery merges would produce, with values.

    Merging delivery D takes D's films × every film-country link delivered up to D
    (country named as in the lists loaded at D) × every film-company link up to D
    (company named by its latest row up to D). A link counts from its first delivery
    on, so links are reduced to their first delivery before the join. Only links of the
    films in ``deliveries`` are looked at; ``only(movie_id)`` narrows these films down.
    """
    last = max(deliveries)
    films = _of(silver(lake, "movies"), deliveries).select(
        "movie_id", "year_release_date", "budget", "revenue", "file_date"
    )
    if only is not None:
        films = films.join(only, "movie_id", "left_semi")
    up_to_last = F.col("file_date") <= last
    film_ids = films.select("movie_id")

    def links(name: str) -> DataFrame:
        return silver(lake, name).where(up_to_last).join(film_ids, "movie_id", "left_semi")

    country_since = (
        links("productions_countries")
        .groupBy("movie_id", "country_id").agg(F.min("file_date").alias("country_since"))
    )
    company_since = (
        company_links(links("movies_companies"))
        .groupBy("movie_id", "company_id").agg(F.min("file_date").alias("company_since"))
    )
    companies = silver(lake, "productions_companies").where(up_to_last)
    rows = films.join(country_since, "movie_id").where(
        F.col("country_since") <= F.col("file_date")
    )
    rows = dims.join(rows, "countries", "country_id", "country_name")
    rows = rows.join(company_since, "movie_id").where(
        F.col("company_since") <= F.col("file_date")
    )
    if len(deliveries) == 1:
        named = rows.join(latest_company_names(companies), "company_id")
    else:
        versions = company_versions(companies)
        named = rows.join(
            versions,
            (rows["company_id"] == versions["company_id"])
            & (versions["valid_from"] <= rows["file_date"])
            & (versions["valid_to"].isNull() | (rows["file_date"] < versions["valid_to"])),
        ).drop(versions["company_id"])
    return named.select(
        *FACT_KEY, "file_date", "year_release_date", "country_name", "company_name",
        F.col("budget").cast("float").alias("budget"),
        F.col("revenue").cast("float").alias("revenue"),
    )


def keys_held(table: ParquetTable, source: DataFrame) -> DataFrame:
    """The keys of ``source`` that the stored fact holds, with their partition and last delivery.

    Reads only the key and bookkeeping columns of the fact. ``source`` should be a written
    table: Spark then knows its size and, if it is small, sends it to the stored keys
    instead of shuffling them.
    """
    stored_as = [F.col("created_delivery").alias("_stored_in"), F.col("last_delivery").alias("_stored_last")]
    keys = table.read().select(*FACT_KEY, *stored_as)
    return keys.join(source.select(*FACT_KEY), list(FACT_KEY), "left_semi")


def merge_fact(
    lake: Lakehouse,
    deliveries: Sequence[str],
    dims: Dimensions | None = None,
    only: DataFrame | None = None,
    fall_back: bool = False,
) -> DataFrame:
    """Merge deliveries, oldest first, into the accumulating film fact; return its row count.

    For one delivery this is the weekly MERGE on (film, country, company): a key seen
    before takes the new values and ``updated_date``; a new key is inserted with
    ``created_date`` and a NULL ``updated_date``. For several deliveries the same end
    state is computed in one pass instead of one merge per delivery: each key takes
    the values of the latest delivery that produced it, and is updated if it existed
    before or was produced more than once. A key produced twice by one delivery is an
    error, raised inside the job before anything is written. A key that a later delivery
    wrote stays as it is, and so does one that the same delivery wrote with equal values.
    So merging any delivery again changes nothing. With ``fall_back`` a key may return to an
    older delivery: for corrections, which merge all deliveries of the films ``only(movie_id)``.

    The fact is partitioned by the delivery that created each key. Only the key
    columns of the whole fact are scanned, once; partitions holding a matched key are
    rewritten (re-sent films are mostly recent, so these are few), and new keys are
    appended without touching the rest.
    """
    deliveries = sorted(deliveries)
    dims = dims or Dimensions.as_loaded(lake)
    table = gold_table(lake, "results_movie")
    runs = fact_runs(lake, deliveries, dims, only)
    per_key = runs.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.size(F.collect_set("file_date")).alias("_runs"),
        F.min("file_date").alias("created_delivery"),
        F.max(F.struct("file_date", *FACT_VALUES)).alias("_last"),
    )
    source = per_key.select(
        *FACT_KEY,
        *[F.col(f"_last.{c}").alias(c) for c in FACT_VALUES],
        F.col("_last.file_date").alias("last_delivery"),
        "created_delivery",
        "_runs",
        F.when(
            F.col("_rows") > F.col("_runs"),
            F.raise_error(F.lit("a fact key is produced twice by one delivery")),
        ).cast("boolean").alias("_ambiguous"),
    )
    today = lake.today()

    def inserted(rows: DataFrame) -> DataFrame:
        return rows.select(
            *[F.col(c) for c in [*FACT_VALUES, *FACT_KEY]],
            today.alias("created_date"),
            # the ambiguity flag is read on every path so the check cannot be pruned away
            F.when(F.col("_ambiguous").isNull() & (F.col("_runs") > 1), today).alias(
                "updated_date"
            ),
            "last_delivery",
            "created_delivery",
        )

    cluster = list(FACT_KEY) if len(deliveries) > 1 else None
    if not table.exists():
        table.write_partitions(inserted(source), cluster)
        return table.read().agg(F.count(F.lit(1)).alias("row_count"))

    def staged(rows: DataFrame, name: str) -> DataFrame:
        path = lake.staging("gold", name)
        rows.write.mode("overwrite").parquet(path)
        return lake.spark.read.parquet(path)

    # staging the deliveries' rows also runs the ambiguity check before the fact is touched
    source = staged(source, "results_movie_source")
    held = staged(keys_held(table, source), "results_movie_held")
    fresh = source.join(held, list(FACT_KEY), "left_anti")
    # only a later writer, or the same one with other values, changes a stored key
    matched = source.join(held, list(FACT_KEY)).where(F.lit(fall_back) | F.expr("_stored_last <= last_delivery"))
    values = [*FACT_VALUES, "last_delivery"]
    matched = matched.select(*FACT_KEY, *(F.col(c).alias(f"_new_{c}") for c in values), "_stored_in")
    differs = reduce(or_, (~F.col(f"_new_{c}").eqNullSafe(F.col(c)) for c in values))
    looked_at = table.partition_values(matched.select(F.col("_stored_in").alias("created_delivery")))
    old = table.read().where(F.col("created_delivery").isin(looked_at))
    changed = staged(old.join(matched, list(FACT_KEY)).where(differs).select(matched.columns), "results_movie_changed")
    touched = table.partition_values(changed.select(F.col("_stored_in").alias("created_delivery")))
    if touched:
        old = table.read().where(F.col("created_delivery").isin(touched))
        changed = changed.toDF(*(c.removeprefix("_new_") for c in changed.columns)).drop("_stored_in")
        update = {c: src(c) for c in values} | {"updated_date": today}
        table.write_partitions(merge(old, changed, FACT_KEY, update=update, insert=None, check=False))
    if not fresh.isEmpty():
        table.append(inserted(fresh), cluster)
    return table.read().agg(F.count(F.lit(1)).alias("row_count"))


def recurate(lake: Lakehouse, source, delivery: str, films: DataFrame) -> None:
    """Bring gold in line with a delivery whose silver films were corrected.

    The delivery's partitions of the four per-delivery tables are built anew. In the fact,
    only the rows of ``films(movie_id)``, the films that the delivery held or holds, are
    merged again from all deliveries; keys that no delivery supports any more go. Running
    it again changes nothing.
    """
    dims = Dimensions.as_delivered(lake, source, [delivery])
    for name, build in BUILDERS.items():
        table = gold_table(lake, name)
        table.replace_partitions(table.conform(build(lake, [delivery], dims)), [delivery])

    deliveries = source.deliveries()
    dims = Dimensions.as_delivered(lake, source, deliveries)
    merge_fact(lake, deliveries, dims, films, fall_back=True)
    table, key = gold_table(lake, "results_movie"), list(FACT_KEY)
    supported = fact_runs(lake, deliveries, dims, films).select(*key).distinct()
    stale = table.read().join(films, "movie_id", "left_semi").join(supported, key, "left_anti")
    stale = stored(stale.select(*key, "created_delivery"), "stale-facts")
    touched = table.partition_values(stale)
    if touched:
        rows = table.read().where(F.col("created_delivery").isin(touched))
        table.replace_partitions(rows.join(stale, key, "left_anti"), touched)


def transform_batch(lake: Lakehouse, delivery: str) -> DataFrame:
    """Build all five gold tables for one delivery; rows per gold table and partition."""
    dims = Dimensions.as_loaded(lake)
    run_together(
        [_curating(lake, name, [delivery], dims) for name in GOLD_TABLES]
        + [lambda: merge_fact(lake, [delivery], dims)],
        max_workers=5,
    )
    return gold_counts(lake)


def _curating(lake: Lakehouse, name: str, deliveries: Sequence[str], dims: Dimensions):
    return lambda: curate(lake, name, deliveries, dims)


def transform_deliveries(lake: Lakehouse, source, deliveries: Sequence[str]) -> DataFrame:
    """Curate many past deliveries at once, each with the lists delivered with it.

    Equals running :func:`transform_batch` after loading each delivery in turn.
    """
    dims = Dimensions.as_delivered(lake, source, deliveries)
    run_together(
        [_curating(lake, name, deliveries, dims) for name in GOLD_TABLES]
        + [lambda: merge_fact(lake, deliveries, dims)],
        max_workers=5,
    )
    return gold_counts(lake)


def gold_counts(lake: Lakehouse) -> DataFrame:
    """Rows per gold table and partition (the fact as one unpartitioned count)."""
    parts = [
        gold_table(lake, name).read().groupBy("created_date").agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("table_name"), "created_date", "row_count")
        for name in GOLD_TABLES
    ]
    parts.append(
        gold_table(lake, "results_movie").read().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("results_movie").alias("table_name"),
            F.lit(None).cast("string").alias("created_date"),
            "row_count",
        )
    )
    return reduce(DataFrame.unionByName, parts)


def gold(lake: Lakehouse, name: str) -> DataFrame:
    """A gold table's rows (the fact without its storage bookkeeping columns)."""
    df = gold_table(lake, name).read()
    if name == "results_movie":
        return df.select(MOVIE_FACT.fieldNames())
    return df
