"""Where a lakehouse keeps its layers, and the settings every job of one run shares.

A :class:`Lakehouse` is a root folder on storage shared by the whole cluster, with one
sub-folder per layer (``silver``, ``gold``, ``history``) and a ``_staging`` folder used to
cut lineage before a table is rewritten from itself. Jobs take a ``Lakehouse`` so the
environment label, the clock and the run date are injected rather than read ad hoc.
"""

from __future__ import annotations

import datetime as dt
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder the session names for checkpoints.

    Jobs write intermediate tables only there (or under a lakehouse root), never to a
    machine-local temporary folder, so that a lost executor can be replaced and the
    data is still reachable.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    return value.rstrip("/")


def scratch_root(spark: SparkSession, label: str) -> str:
    """A new, run-unique folder under the shared checkpoint folder."""
    safe = re.sub(r"[^A-Za-z0-9_.-]+", "_", label).strip("_") or "run"
    return f"{shared_folder(spark)}/reelhouse/{safe}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder on shared storage and read back.

    Later steps read the files, so the work behind them runs once and survives lost
    executors. The folder lies under the session's checkpoint folder.
    """
    path = scratch_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class OnDemand:
    """Calls ``build(layer, table)`` once for each table that is asked for."""

    def __init__(self, build: Callable[[str, str], object]) -> None:
        self.build = build
        self.done: set[tuple[str, str]] = set()
        self.locks: defaultdict[tuple[str, str], threading.RLock] = defaultdict(threading.RLock)

    def __call__(self, layer: str, table: str) -> None:
        key = (layer, table)
        with self.locks[key]:
            if key in self.done:
                return
            self.done.add(key)  # building the table asks for it again
            try:
                self.build(layer, table)
            except BaseException:
                self.done.discard(key)
                raise


@dataclass
class Lakehouse:
    """Layer roots and run settings shared by the loading and curating jobs.

    ``environment`` is stamped on every silver row; ``clock`` fixes the load time
    (``None`` means the query start time); ``run_date`` fixes the audit date written
    into the accumulating fact (``None`` means today's date when the job runs).
    """

    spark: SparkSession
    root: str
    environment: str = ""
    clock: dt.datetime | None = None
    run_date: dt.date | None = None
    layers: dict[str, str] = field(default_factory=dict)
    on_demand: OnDemand | None = None

    def need(self, layer: str, table: str) -> None:
        """Build ``table`` now if this lakehouse builds its tables when first used."""
        if self.on_demand is not None:
            self.on_demand(layer, table)

    def path(self, layer: str, table: str) -> str:
        """Folder of ``table`` in ``layer``; a layer may live under another root."""
        base = self.layers.get(layer, f"{self.root.rstrip('/')}/{layer}")
        return f"{base.rstrip('/')}/{table}"

    def staging(self, layer: str, table: str) -> str:
        """Folder where rows are staged before ``table`` is rewritten from itself."""
        return f"{self.root.rstrip('/')}/_staging/{layer}/{table}"

    def load_time(self) -> Column:
        """The load time stamped on silver rows (the injected clock, else query start)."""
        if self.clock is not None:
            return F.lit(self.clock).cast("timestamp")
        return F.current_timestamp()

    def today(self) -> Column:
        """The run date written into the fact's audit dates."""
        if self.run_date is not None:
            return F.lit(self.run_date).cast("date")
        return F.current_date()
