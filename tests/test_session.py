"""Tests for session configuration and concurrent job submission."""

import threading

import pytest

from martwright.model.warehouse import DIM_COURSE
from martwright.plans.warehouse_load import load_warehouse
from martwright.session import map_in_parallel, once_per_key
from martwright.sources.landing import Landing
from tests.support import settings


def test_map_in_parallel_runs_concurrently_preserves_order_and_inherits_job_description(
    spark,
):
    start_barrier = threading.Barrier(3, timeout=30)

    def run_task(task_id):
        start_barrier.wait()
        return task_id, spark.sparkContext.getLocalProperty("spark.job.description")

    spark.sparkContext.setJobDescription("nightly load")
    try:
        assert map_in_parallel(spark, run_task, range(3)) == [
            (task_id, "nightly load") for task_id in range(3)
        ]
    finally:
        spark.sparkContext.setJobDescription(None)


def test_map_in_parallel_waits_for_remaining_calls_before_raising(spark):
    failure_event, completed = threading.Event(), []

    def run_task(should_fail):
        if should_fail:
            failure_event.set()
            raise InterruptedError
        completed.append(failure_event.wait(30))

    with pytest.raises(InterruptedError):
        map_in_parallel(spark, run_task, [True, False])
    assert completed == [True]


def test_threads_share_one_computation_per_key(spark):
    computed_keys = []
    memoized_fn = once_per_key(lambda key: computed_keys.append(key) or key.upper())
    assert map_in_parallel(spark, memoized_fn, "abab") == list("ABAB")
    assert sorted(computed_keys) == ["a", "b"]


@pytest.mark.parametrize(("chosen", "expected"), [(None, "6"), ("0", "0")])
def test_load_enables_concurrent_file_writers_unless_overridden(
    spark, namespace, empty_folder, chosen, expected
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with settings(spark, {config_key: chosen or "0"}):
        if chosen is None:
            spark.conf.unset(config_key)
        load_warehouse(Landing(spark, empty_folder), namespace, tables=[DIM_COURSE])
        assert spark.conf.get(config_key) == expected
