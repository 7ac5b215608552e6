"""Lakehouse paths, run folders and concurrent job submission."""

import threading

import pytest

from reelhouse.plans.ingest import run_together
from reelhouse.workspace import Lakehouse, scratch_root, shared_folder


def test_layers_can_live_under_another_root(spark):
    lake = Lakehouse(spark, "/lake/a")
    assert lake.path("gold", "t") == "/lake/a/gold/t"
    lake.layers["silver"] = "/lake/b/silver"
    assert lake.path("silver", "movies") == "/lake/b/silver/movies"
    assert lake.staging("gold", "t") == "/lake/a/_staging/gold/t"


def test_run_folders_are_unique_and_under_the_shared_folder(spark):
    a, b = scratch_root(spark, "x y"), scratch_root(spark, "x y")
    assert a != b and a.startswith(shared_folder(spark)) and " " not in a


def test_run_together_waits_for_every_task_then_raises(spark):
    done = []
    lock = threading.Lock()

    def ok(i):
        def task():
            with lock:
                done.append(i)
            return i
        return task

    def boom():
        raise ValueError("boom")

    assert run_together([ok(1), ok(2)]) == [1, 2]
    with pytest.raises(ValueError):
        run_together([boom, ok(3), ok(4)])
    assert {3, 4} <= set(done)
