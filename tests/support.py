"""Helpers for building small inputs and comparing results."""

import math
import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from martwright.session import create_small_df
from martwright.sources.landing import POOL_SCHEMAS, UNPOOLED_TABLES
from martwright.statements import expand_dependencies


def get_sample_folder(scale: str) -> str:
    """Return the sample landing folder for a scale such as 'sf0.01'. Skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    columns = StructType.fromDDL(schema).names
    return create_small_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def collect_row_counts(rows: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows into a Counter of tuples, optionally selecting only ``columns``."""
    return Counter(
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    )


def sum_plan_metric(rows: DataFrame, metric: str, node_prefix: str) -> int:
    """Execute a DataFrame and sum a metric over the final plan's nodes whose names start with ``node_prefix``."""

    def sum_subtree(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_subtree(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value()
            if plan.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(plan.children().apply(i)) for i in range(plan.children().size())
        )

    rows.collect()
    return sum_subtree(rows._jdf.queryExecution().executedPlan())


def shuffled_rows(rows: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    return sum_plan_metric(rows, "shuffleRecordsWritten", "Exchange")


def count_broadcast_rows(rows: DataFrame) -> int:
    """Execute a DataFrame and return the total number of rows broadcast."""
    return sum_plan_metric(rows, "numOutputRows", "BroadcastExchange")


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute a DataFrame and return the total number of rows output by its scans."""
    return sum_plan_metric(rows, "numOutputRows", "Scan")


def spy_on_reads(
    monkeypatch: pytest.MonkeyPatch, spark: SparkSession, path: str
) -> list[DataFrame]:
    """Return a list that records each DataFrame reading ``path`` when it is collected or written as Parquet."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    original_write = DataFrameWriter.parquet

    def record_read(rows):
        if any(name.endswith(path) for name in rows.inputFiles()):
            captured_dfs.append(rows)

    def collect_spy(rows):
        record_read(rows)
        return original_collect(rows)

    def write_spy(writer, *args, **kwargs):
        record_read(writer._df)
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(df_class, "collect", collect_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return captured_dfs


def spy_on_materialize(monkeypatch: pytest.MonkeyPatch, module) -> list[DataFrame]:
    """Return a list that records each DataFrame ``module`` passes to ``materialize_measuring``."""
    captured_dfs = []
    original_materialize = module.materialize_measuring

    def materialize_spy(rows, label, **metrics):
        captured_dfs.append(rows)
        return original_materialize(rows, label, **metrics)

    monkeypatch.setattr(module, "materialize_measuring", materialize_spy)
    return captured_dfs


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the landing folder's tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for name in (*UNPOOLED_TABLES, *POOL_SCHEMAS):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(folder: str | Path, query: str) -> pa.Table:
    """Run a query in DuckDB against a landing folder, expanding any library statements it depends on."""
    return connect_duckdb(folder).sql(expand_dependencies(query)).to_arrow_table()


def drop_surrogate_keys(table: pa.Table) -> pa.Table:
    """Drop the surrogate key (``*_sk``) columns, since their values are arbitrary."""
    return table.drop_columns(
        [name for name in table.schema.names if name.endswith("_sk")]
    )


def assert_matches_reference(rows: DataFrame, folder: str | Path, name: str) -> None:
    """Assert that ``rows`` matches the result of the named reference SQL statement, ignoring surrogate keys."""
    assert_tables_equal(
        drop_surrogate_keys(rows.toArrow()),
        run_reference_sql(folder, f"-- uses: {name}\nFROM {name}"),
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (actual, expected)
    )
    for name in actual.schema.names:
        if actual[name].equals(expected[name]):
            continue
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(actual_value, expected_value), (
                name,
                *(table.slice(i, 1).to_pylist() for table in (actual, expected)),
            )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
