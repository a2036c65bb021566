"""Inspect the row counts and schemas of a namespace's tables through the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.operators.joins import union_all
from martwright.session import map_in_parallel, create_small_df
from martwright.storage.namespace import Namespace


def count_dataframe_rows(dfs: Sequence[DataFrame]) -> list[int]:
    """Count the rows of several DataFrames in a single job."""
    if not dfs:
        return []
    tagged_df = union_all(
        [df.selectExpr(f"{index} AS frame") for index, df in enumerate(dfs)]
    )
    counts = dict(tagged_df.groupBy("frame").count().collect())
    return [counts.get(index, 0) for index in range(len(dfs))]


def count_rows(namespace: Namespace) -> dict[str, int]:
    """Return the row count of every table."""
    tables = namespace.tables()
    return dict(
        zip(
            tables,
            count_dataframe_rows(
                map_in_parallel(namespace.spark, namespace.read, tables)
            ),
        )
    )


def describe_columns(namespace: Namespace) -> DataFrame:
    """Return one row per column of every table, with its 1-based position, its type and the table's row count."""
    records = [
        {
            "table_name": table,
            "column_name": column,
            "ordinal": ordinal,
            "data_type": data_type,
            "table_rows": count,
        }
        for table, count in count_rows(namespace).items()
        for ordinal, (column, data_type) in enumerate(
            namespace.read(table).dtypes, start=1
        )
    ]
    schema = "table_name string, column_name string, ordinal int, data_type string, table_rows bigint"
    return create_small_df(namespace.spark, records, schema)


def reset_and_report(namespace: Namespace) -> DataFrame:
    """Truncate every table, and report its row counts before and after and its remaining column count."""
    counts_before = count_rows(namespace)
    namespace.reset()
    records = [
        {
            "table_name": table,
            "rows_before": counts_before[table],
            "rows_after": count,
            "column_count": len(namespace.read(table).columns),
        }
        for table, count in count_rows(namespace).items()
    ]
    schema = (
        "table_name string, rows_before bigint, rows_after bigint, column_count int"
    )
    return create_small_df(namespace.spark, records, schema)
