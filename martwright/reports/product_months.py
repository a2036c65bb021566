"""Monthly product summary combining five fact tables from the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_index
from martwright.functions.numbers import total
from martwright.model import warehouse as model
from martwright.model.spec import INT, LONG, MONEY, MONEY_TOTAL, TEXT, TableSpec
from martwright.operators.joins import lookup, union_all
from martwright.plans.warehouse_load import load_warehouse
from martwright.reports.star import StarSource
from martwright.sources.landing import open_source
from martwright.storage.namespace import Namespace

_ADDITIVE_MEASURES = {
    "units_sold": LONG,
    "turnover": MONEY_TOTAL,
    "profit": MONEY_TOTAL,
    "units_returned": LONG,
    "target_total": MONEY_TOTAL,
}
_SNAPSHOT_MEASURES = {"expected_volume": MONEY, "inventory_count": LONG}

PRODUCT_MONTH_SUMMARY = TableSpec(
    "product_month_summary",
    {
        "product_number": LONG,
        "year": INT,
        "month": INT,
        "product_line_en": TEXT,
        **_ADDITIVE_MEASURES,
        **_SNAPSHOT_MEASURES,
        "implied_receipts": LONG,
    },
    key=("product_number", "year", "month"),
)

# Maps each fact table to its year column, month column and measure expressions.
_FACT_PROJECTIONS = {
    model.FACT_ORDER_DETAILS: (
        "order_year",
        "order_month",
        "quantity AS units_sold",
        "turnover",
        "profit",
    ),
    model.FACT_RETURNED_ITEM: (
        "return_year",
        "return_month",
        "return_quantity AS units_returned",
    ),
    model.FACT_SALES_TARGET: (
        "sales_year",
        "sales_period",
        "sales_target AS target_total",
    ),
    model.FACT_PRODUCT_FORECAST: ("year", "month", "expected_volume"),
    model.FACT_INVENTORY_LEVELS: (
        "inventory_year",
        "inventory_month",
        "inventory_count",
    ),
}


def publish_product_month_summary(spark: SparkSession, source: StarSource) -> DataFrame:
    """Overwrite and return a warehouse's monthly summary of sales, returns, targets, forecast and stock.

    Given a warehouse, read only from it and modify no other table. Given sources, load a scratch warehouse first.
    """
    if isinstance(source, Namespace):
        return source.replace(PRODUCT_MONTH_SUMMARY, summarize_product_months(source))
    warehouse = Namespace.scratch(spark, "warehouse")
    load_warehouse(open_source(spark, source), warehouse, tables=_FACT_PROJECTIONS)
    return publish_product_month_summary(spark, warehouse)


def summarize_product_months(warehouse: Namespace) -> DataFrame:
    """Return one row per product and month in any fact table, grouping a product's undated rows under a null month.

    ``implied_receipts`` is the inbound quantity needed to explain the month-over-month stock change, and is null
    unless both months have a stock count. The facts are unioned rather than joined, which avoids join fan-out and
    lets map-side aggregation absorb the skew from best-selling products.
    """
    all_facts = union_all(
        [
            warehouse.read(fact).selectExpr(
                "product_number",
                f"{year_col} AS year",
                f"{month_col} AS month",
                *measures,
            )
            for fact, (year_col, month_col, *measures) in _FACT_PROJECTIONS.items()
        ]
    )
    monthly = all_facts.groupBy(*PRODUCT_MONTH_SUMMARY.key).agg(
        *(total(name).alias(name) for name in _ADDITIVE_MEASURES),
        *(F.max(name).alias(name) for name in _SNAPSHOT_MEASURES),
    )
    prev_month_window = (
        Window.partitionBy("product_number")
        .orderBy(month_index("year", "month"))
        .rangeBetween(-1, -1)
    )
    stock_change = F.col("inventory_count") - F.max("inventory_count").over(
        prev_month_window
    )
    monthly = monthly.withColumn(
        "implied_receipts", stock_change + F.col("units_sold") - F.col("units_returned")
    )
    product_lines = warehouse.read(model.DIM_PRODUCT).select(
        "product_number", "product_line_en"
    )
    return lookup(monthly, product_lines, "product_number").select(
        PRODUCT_MONTH_SUMMARY.columns
    )
