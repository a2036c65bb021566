"""Approximate distinct counts in fixed memory, using mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**15 registers: at most 32 KB per sketch, for a standard error of about 0.6%.
_LOG2_REGISTERS = 15


def distinct_sketch(value_col: str) -> Column:
    """Build an HLL sketch of the non-null values in a column of any type, including empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value_col), F.xxhash64(value_col)), _LOG2_REGISTERS
    )
