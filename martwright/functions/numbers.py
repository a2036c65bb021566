"""Sum and ratio expressions for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value_col: Column | str) -> Column:
    """Sum integers, ignoring nulls. Return zero if there are no values."""
    return F.coalesce(F.sum(value_col), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
