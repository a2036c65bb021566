"""Spark session setup and helpers for submitting jobs concurrently."""

import contextvars
import operator
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

CONCURRENT_JOBS = 12
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Fact tables span only a few years, so a task can write their partitions concurrently without sorting by year.
    OPEN_FILES_SETTING: "6",
    # A load generates hundreds of classes, and micro-batches and iterative passes reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the tuned defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("martwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def tune_for_facts(spark: SparkSession) -> None:
    """Enable concurrent file writers on an externally created session so fact writes skip the sort by year.

    An existing setting is preserved. This affects performance only, not results.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is None:
        spark.conf.set(OPEN_FILES_SETTING, DEFAULT_SETTINGS[OPEN_FILES_SETTING])


@contextmanager
def in_background(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[list[Future[Result]]]:
    """Submit ``work`` for each item to a thread pool so that their Spark jobs run concurrently.

    Yields one future per item, in input order, and waits for all of them on exit.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        yield [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(work),
                item,
            )
            for item in items
        ]


def map_in_parallel(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``work`` to all items concurrently and return the results in order, or raise the first error."""
    items = list(items)
    if len(items) < 2:
        return [work(item) for item in items]
    with in_background(spark, work, items) as futures:
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the given callables concurrently and return their results in order."""
    return map_in_parallel(spark, operator.call, steps)


def once_per_key(compute: Callable[[Key], Result]) -> Callable[[Key], Result]:
    """Memoize ``compute``; threads requesting the same key block on a single call.

    A cached result outlives the first caller, so it is computed in an empty context, outside any
    scratch scope.
    """
    locks: dict[Key, threading.Lock] = {}
    cache: dict[Key, Result] = {}

    def memoized(key: Key) -> Result:
        with locks.setdefault(key, threading.Lock()):
            if key not in cache:
                cache[key] = contextvars.Context().run(compute, key)
            return cache[key]

    return memoized


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as audit counts, without starting Python workers.

    Columns missing from a record are set to null.
    """
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
