"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martwright.storage.folders import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: WeakKeyDictionary[SparkContext, TemporaryFolder] = (
    WeakKeyDictionary()
)
_scope: ContextVar[TemporaryFolder] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, valid until the current scope or the application ends."""
    sc = spark.sparkContext
    if sc not in _application_folders:
        _application_folders.setdefault(
            sc, TemporaryFolder(spark, get_shared_folder(spark))
        )
    return f"{_scope.get(_application_folders[sc]).address}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit. DataFrames that read them must not be used afterwards."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch Parquet files and return a DataFrame that reads them back.

    Besides truncating lineage, this gives Spark accurate size statistics. It then broadcasts the result
    only if it is within the broadcast threshold, and does so without first shuffling the other side of the join.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_measuring(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get
