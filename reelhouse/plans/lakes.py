"""Lakehouses built from a folder of raw delivery tables, reused within one process.

Many questions start from the same state ("silver after loading every delivery"), so each
state lives in one lakehouse per raw folder and process, under a run-unique folder below
the session's shared checkpoint folder. Its tables are built when first read: a question
about films loads films only. When any raw file is added or replaced, the next call
starts a new lakehouse. Jobs that change a table copy it into a fresh lakehouse first.

* :func:`loaded` — silver holds every delivery, loaded oldest first; the full-refresh
  lists hold the newest delivery. Gold holds the four per-delivery tables.
* :func:`scheduled` — the state the weekly schedule (load D, then build the five gold
  tables for D, delivery by delivery) reaches after the last delivery, computed as one
  backfill: every delivery loaded at once, then curated with the reference lists
  delivered with it. :func:`replay` runs the literal weekly loop instead.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.curate import (
    Dimensions,
    curate,
    gold_table,
    merge_fact,
    transform_batch,
    transform_deliveries,
)
from reelhouse.plans.ingest import ingest_batch, ingest_feed, load_deliveries, silver_table
from reelhouse.sources.deliveries import RawTables
from reelhouse.tables.catalog import reset_database
from reelhouse.workspace import Lakehouse, OnDemand, scratch_root, shared_folder

_BUILT: dict[tuple, Lakehouse] = {}


def _key(spark: SparkSession, kind: str, raw_dir: str) -> tuple:
    """What a lakehouse was built from: any change to the raw files makes another one."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{raw_dir}/raw_*.parquet")
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return (shared_folder(spark), kind, os.path.abspath(raw_dir), *map(str, state))


def _label(kind: str, raw_dir: str) -> str:
    return f"{kind}-{os.path.basename(os.path.abspath(raw_dir).rstrip('/'))}"


def source(spark: SparkSession, raw_dir: str) -> RawTables:
    """The raw tables of ``raw_dir``."""
    return RawTables(spark, raw_dir)


def fresh(spark: SparkSession, label: str) -> Lakehouse:
    """An empty lakehouse in a new run-unique folder."""
    return Lakehouse(spark, scratch_root(spark, label))


def loaded(spark: SparkSession, raw_dir: str) -> Lakehouse:
    """Silver after loading every delivery of ``raw_dir``, and its per-delivery gold tables."""
    key = _key(spark, "loaded", raw_dir)
    lake = _BUILT.get(key)
    if lake is None:
        lake, deliveries = fresh(spark, _label("loaded", raw_dir)), source(spark, raw_dir).deliveries()

        def build(layer: str, table: str) -> None:
            if layer == "silver":
                ingest_feed(lake, source(lake.spark, raw_dir), table, deliveries)
            else:
                curate(lake, table, deliveries)

        lake.on_demand = OnDemand(build)
        _BUILT[key] = lake
    lake.spark = spark
    return lake


def replay(lake: Lakehouse, raw: RawTables, deliveries=None) -> None:
    """Load and curate each delivery in date order, as the weekly schedule does."""
    for d in sorted(deliveries if deliveries is not None else raw.deliveries()):
        ingest_batch(lake, raw, d)
        transform_batch(lake, d)


def backfill(lake: Lakehouse, raw: RawTables, deliveries=None) -> None:
    """Load and curate many past deliveries in one pass each, same end state as :func:`replay`."""
    deliveries = sorted(deliveries if deliveries is not None else raw.deliveries())
    load_deliveries(lake, raw, deliveries)
    transform_deliveries(lake, raw, deliveries)


def rebuild(lake: Lakehouse, raw, databases: dict[str, str]) -> None:
    """Empty the silver and gold layers and build both anew from every delivery.

    ``databases`` names the catalog database of each layer, which lies at the layer's folder.
    Dropping it removes all that the layer holds, tables that no feed loads included.
    """
    for database in databases.values():
        reset_database(lake.spark, database)
    backfill(lake, raw)


def contents(lake: Lakehouse, revenue: bool = False) -> DataFrame:
    """``(layer, table_name, delivery, row_count)`` of all tables whose files lie in the layers.

    With ``revenue`` also their ``total_revenue``, NULL for tables without one.
    The tables are found by their files, so one that shouldn't be there shows up too.
    """
    parts = []
    for layer, date in (("silver", "file_date"), ("gold", "created_date")):
        root = lake.path(layer, "").rstrip("/")
        files = lake.spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files = files.option("pathGlobFilter", "*.parquet").load(root)
        inside = F.substring_index("path", f"/{os.path.basename(root)}/", -1)
        for row in files.select(F.split(inside, "/")[0].alias("name")).distinct().orderBy("name").collect():
            table = lake.spark.read.parquet(f"{root}/{row.name}")
            day = F.lit(None) if row.name == "results_movie" else F.col(date)
            money = [F.sum(c) for c in ("revenue", "total_revenue") if c in table.columns] or [F.lit(None)]
            measures = [F.count(F.lit(1)).alias("row_count"), money[0].cast("double").alias("total_revenue")]
            counts = table.groupBy(day.cast("string").alias("delivery")).agg(*measures[: 1 + revenue])
            parts.append(counts.select(F.lit(layer).alias("layer"), F.lit(row.name).alias("table_name"), *counts.columns))
    return reduce(DataFrame.unionByName, parts)


def scheduled(spark: SparkSession, raw_dir: str) -> Lakehouse:
    """The state the weekly schedule reaches after every delivery (shares the loaded silver)."""
    key = _key(spark, "scheduled", raw_dir)
    lake = _BUILT.get(key)
    silver = loaded(spark, raw_dir)
    if lake is None:
        # silver after a backfill equals silver after loading every delivery, so the
        # loaded silver layer is shared (read-only) and only gold is built here
        lake, deliveries = fresh(spark, _label("scheduled", raw_dir)), source(spark, raw_dir).deliveries()
        lake.layers["silver"] = silver.path("silver", "")

        def build(layer: str, table: str) -> None:
            if layer == "silver":
                silver.need(layer, table)
                return
            lists = Dimensions.as_delivered(lake, source(lake.spark, raw_dir), deliveries)
            if table == "results_movie":
                merge_fact(lake, deliveries, lists)
            else:
                curate(lake, table, deliveries, lists)

        lake.on_demand = OnDemand(build)
        _BUILT[key] = lake
    lake.spark = spark
    return lake


def editable(spark: SparkSession, raw_dir: str) -> Lakehouse:
    """A new lakehouse to change, in the state of :func:`scheduled`; tables are copied when first used."""
    origin, lake = scheduled(spark, raw_dir), fresh(spark, _label("editable", raw_dir))

    def build(layer: str, table: str) -> None:
        of = silver_table if layer == "silver" else gold_table
        of(lake, table).replace(of(origin, table).read())

    lake.on_demand = OnDemand(build)
    return lake


def built(spark: SparkSession, kind: str, raw_dir: str, build):
    """``build(lake)`` once per raw folder and process into a fresh lakehouse; its result."""
    key = _key(spark, kind, raw_dir)
    hit = _BUILT.get(key)
    if hit is None:
        lake = fresh(spark, _label(kind, raw_dir))
        hit = (lake, build(lake))
        _BUILT[key] = hit
    hit[0].spark = spark
    return hit[1]
