"""Tables partitioned by month, so that an update rewrites only the affected partitions."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import is_valid_month, is_valid_year
from martwright.model.spec import INT, TableSpec
from martwright.storage.namespace import Draft, Namespace


def partition_by_month(spec: TableSpec) -> TableSpec:
    """Return a table spec partitioned by ``period``: YYYYMM, or 0 for all invalid months."""
    return replace(spec, fields={**spec.fields, "period": INT}, partition_by="period")


def stage_monthly_merge(
    target: Namespace,
    spec: TableSpec,
    changes: DataFrame,
    period_cols: tuple[str, str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> Draft:
    """Stage a merge that rewrites only the monthly partitions affected by ``changes``.

    ``period_cols`` names the year and month columns. ``merge_fn`` receives the union of the changes
    and the existing rows of those months, and reduces it to one row per key.
    """
    year, month = period_cols
    period = F.when(
        is_valid_year(year) & is_valid_month(month), F.col(year) * 100 + F.col(month)
    ).otherwise(0)
    changes = changes.withColumn("period", period.cast("int"))

    # Safe to collect: at most one value per month in the calendar's 200-year range.
    affected_periods = [
        value for (value,) in changes.select("period").distinct().collect()
    ]
    existing_df = target.read(spec).filter(F.col("period").isin(affected_periods))
    return target.stage_partitions(
        spec, merge_fn(existing_df.unionByName(changes)).hint("rebalance", "period")
    )
