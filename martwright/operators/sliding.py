"""Sliding windows over a globally ordered table, without moving it into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.numbering import add_row_numbers


def sliding_median(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    reach: int,
    output_col: str,
    block_rows: int = 10_000,
) -> DataFrame:
    """Add ``output_col``, the median of ``value_col`` over each row and the ``reach`` rows before and after it.

    ``order_by`` must uniquely identify each row. The window is truncated at both ends of the table, nulls are
    ignored, and an even count yields the lower median. Rows are partitioned into blocks by rank, so gaps and clusters
    in the ordering columns cause no skew. Each block also gets a copy of ``reach`` rows from each adjacent block.
    """
    if not 0 <= reach <= block_rows:
        raise ValueError("reach must lie between 0 and block_rows")

    def block_id_sql(offset: int) -> str:
        return f"(_rank + {offset}) DIV {block_rows}"

    block_ids = F.expr(
        f"array_distinct(array({block_id_sql(-reach)}, {block_id_sql(0)}, {block_id_sql(reach)}))"
    )
    replicated = add_row_numbers(df, order_by, "_rank").withColumn(
        "_block", F.explode(block_ids)
    )
    window = Window.partitionBy("_block").orderBy("_rank").rowsBetween(-reach, reach)
    windowed = replicated.withColumn(
        "_values", F.collect_list(value_col).over(window)
    ).filter(f"_block = {block_id_sql(0)}")
    median = F.expr("get(sort_array(_values), int((size(_values) - 1) DIV 2))")
    return windowed.withColumn(output_col, median).drop("_rank", "_block", "_values")
