"""Build facts and monthly aggregates from streaming order lines joined to static order headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.money import from_cents, sum_cents, sum_money
from martwright.functions.numbers import total
from martwright.model.spec import DATE, INT, LONG, MONEY, MONEY_TOTAL, TableSpec
from martwright.model.warehouse import DIM_PRODUCT, DIM_SALES_REPRESENTATIVE
from martwright.operators.joins import (
    lookup,
    semi_join,
    resolve_member,
    prepare_for_skew_join,
)
from martwright.operators.ranges import build_range_filter
from martwright.plans.dimensions import Dimensions
from martwright.plans.facts import with_dimension_version
from martwright.plans.orders import with_amounts, with_order_date
from martwright.sources.base import SourceTables
from martwright.storage.appends import partition_by_batch, stage_append
from martwright.storage.monthly import partition_by_month, stage_monthly_merge
from martwright.storage.namespace import Draft, Namespace
from martwright.storage.scratch import materialize
from martwright.streaming.batches import start_micro_batches

LIVE_ORDER_FACTS = partition_by_batch(
    TableSpec(
        "live_order_facts",
        {
            "order_code": LONG,
            "order_number": LONG,
            "order_date": DATE,
            "product_number": LONG,
            "sales_staff_code": LONG,
            "staff_from": DATE,
            "quantity": LONG,
            "turnover": MONEY,
            "profit": MONEY,
        },
        key=("order_code",),
    )
)

MONTHLY_SALES = partition_by_month(
    TableSpec(
        "monthly_sales",
        {
            "product_number": LONG,
            "order_year": INT,
            "order_month": INT,
            "line_count": LONG,
            "units": LONG,
            "turnover": MONEY_TOTAL,
        },
        key=("product_number", "order_year", "order_month"),
    )
)


def start_order_facts(
    lines_df: DataFrame,
    source: SourceTables,
    dimensions: Dimensions,
    target: Namespace,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row to ``LIVE_ORDER_FACTS`` per incoming order line, using the order fact table's logic."""

    def stage_batch(batch_df: DataFrame) -> list[Draft]:
        orders_df = semi_join(
            _read_headers_in_range(batch_df, source),
            batch_df.select("order_number").distinct(),
            "order_number",
        )
        orders_df = with_dimension_version(
            orders_df,
            DIM_SALES_REPRESENTATIVE,
            dimensions,
            code="sales_staff_code",
            date="order_date",
            start="staff_from",
        )
        products_df = dimensions(DIM_PRODUCT).select("product_number")
        facts_df = lookup(
            resolve_member(batch_df, products_df, "product_number"),
            prepare_for_skew_join(orders_df),
            "order_number",
        )
        facts_df = (
            with_amounts(facts_df)
            .withColumnRenamed("order_detail_code", "order_code")
            .withColumns(
                {
                    "turnover": from_cents("turnover_cents"),
                    "profit": from_cents("profit_cents"),
                }
            )
        )
        return [stage_append(target, LIVE_ORDER_FACTS, facts_df)]

    return start_micro_batches(
        lines_df, target, [LIVE_ORDER_FACTS], stage_batch, interval
    )


def start_monthly_sales(
    lines_df: DataFrame,
    source: SourceTables,
    target: Namespace,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate incoming order lines into ``MONTHLY_SALES`` by order month, however late they arrive."""

    def aggregate_sales(df: DataFrame) -> DataFrame:
        return df.groupBy("period", *MONTHLY_SALES.key).agg(
            total("line_count").alias("line_count"),
            total("units").alias("units"),
            sum_money("turnover").alias("turnover"),
        )

    def stage_batch(batch_df: DataFrame) -> list[Draft]:
        orders_df = _read_headers_in_range(batch_df, source).filter(
            "order_date IS NOT NULL"
        )
        dated_lines_df = with_amounts(
            batch_df.filter("product_number IS NOT NULL")
        ).join(orders_df, "order_number")
        changes_df = dated_lines_df.groupBy(*MONTHLY_SALES.key).agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            sum_cents("turnover_cents").alias("turnover"),
        )
        changes_df = materialize(changes_df, "monthly-changes")
        return [
            stage_monthly_merge(
                target,
                MONTHLY_SALES,
                changes_df,
                ("order_year", "order_month"),
                aggregate_sales,
            )
        ]

    return start_micro_batches(lines_df, target, [MONTHLY_SALES], stage_batch, interval)


def _read_headers_in_range(lines_df: DataFrame, source: SourceTables) -> DataFrame:
    """Read headers in the lines' order number ranges. The numbers follow insertion order, which enables data skipping."""
    return with_order_date(
        source.table("order_header").filter(
            build_range_filter(lines_df, "order_number")
        )
    )
