"""Shared inputs for facts and reports: orders with parsed dates and order lines with computed amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_parts, parse_date
from martwright.functions.money import line_total_cents, sum_cents, to_cents
from martwright.sources.base import SourceTables


def with_order_date(headers: DataFrame) -> DataFrame:
    """Parse ``order_date`` (null if invalid) and add ``order_day``, ``order_month`` and ``order_year``."""
    return headers.withColumn("order_date", parse_date("order_date")).withColumns(
        date_parts("order_date", "order_")
    )


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add unit amounts, turnover and profit to each order line, all in cents."""
    unit_amounts = {
        "cost_cents": to_cents("unit_cost"),
        "list_cents": to_cents("unit_price"),
        "sale_cents": to_cents("unit_sale_price"),
    }
    line_totals = {
        "turnover_cents": line_total_cents("quantity", "sale_cents"),
        "profit_cents": line_total_cents(
            "quantity", F.col("sale_cents") - F.col("cost_cents")
        ),
    }
    return lines.withColumns(unit_amounts).withColumns(line_totals)


def get_order_lines(source: SourceTables) -> DataFrame:
    """Return all order lines with their amounts."""
    return with_amounts(source.table("order_details"))


def get_dated_orders(source: SourceTables) -> DataFrame:
    """Return the order headers that have a valid date."""
    return with_order_date(source.table("order_header")).filter(
        "order_date IS NOT NULL"
    )


def get_dated_lines(source: SourceTables) -> DataFrame:
    """Return the order lines that have a valid order date, with their amounts and header columns."""
    return get_order_lines(source).join(get_dated_orders(source), "order_number")


def aggregate_by_order(lines: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute ``line_count``, ``turnover``, ``profit`` and any ``extra_aggregates`` per order.

    Aggregating before the join to the headers reduces the shuffle and leaves one row per order, however large.
    """
    return lines.groupBy("order_number").agg(
        F.count("*").alias("line_count"),
        sum_cents("turnover_cents").alias("turnover"),
        sum_cents("profit_cents").alias("profit"),
        *extra_aggregates,
    )


def get_dated_order_totals(source: SourceTables) -> DataFrame:
    """Return the orders that have a valid date and at least one line, with totals from ``aggregate_by_order``."""
    return aggregate_by_order(get_order_lines(source)).join(
        get_dated_orders(source), "order_number"
    )
