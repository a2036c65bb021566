"""Checks on the delay between an event and its entry in the source system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.sliding import sliding_median
from martwright.plans.orders import get_dated_orders
from martwright.sources.base import Source
from martwright.sources.landing import open_source


def late_entered_orders(
    spark: SparkSession, source: Source, grace_days: int = 30, neighbours: int = 10
) -> DataFrame:
    """Find orders entered more than ``grace_days`` after their order date, with their employee and branch.

    The source has no entry timestamp, but assigns order numbers in entry sequence. The entry date is therefore
    estimated as the median date of an order and its ``neighbours`` on either side. Undated orders are excluded.
    """
    owner_cols = ("sales_staff_code", "sales_branch_code")
    orders_df = get_dated_orders(open_source(spark, source)).select(
        "order_number", "order_date", *owner_cols
    )
    with_entry_date_df = sliding_median(
        orders_df, ["order_number"], "order_date", neighbours, "estimated_entry_date"
    )
    days_late = F.datediff("estimated_entry_date", "order_date")
    return with_entry_date_df.filter(days_late > grace_days).select(
        "order_number",
        "order_date",
        "estimated_entry_date",
        days_late.alias("days_late"),
        *owner_cols
    )
