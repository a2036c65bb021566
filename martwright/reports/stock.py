"""Reports comparing stock and forecasts with sales. Stock is a snapshot measure and is never summed over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_index, quarter_of
from martwright.functions.money import to_money, sum_money
from martwright.functions.numbers import safe_divide, total
from martwright.model.spec import MONEY_TOTAL
from martwright.model.warehouse import FACT_INVENTORY_LEVELS, FACT_PRODUCT_FORECAST
from martwright.operators.joins import lookup
from martwright.reports.star import Star, StarSource, open_star

_STOCK_COLUMNS = (
    "product_number",
    "inventory_year",
    "inventory_month",
    "inventory_count",
)


def stock_month_change(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each product's month-over-month stock change, null if the previous calendar month has no count."""
    stock = open_star(spark, source).fact(FACT_INVENTORY_LEVELS)
    window = Window.partitionBy("product_number").orderBy(
        month_index("inventory_year", "inventory_month")
    )
    prev_count = F.col("previous_count")
    change = F.col("inventory_count") - F.col("previous_count")
    return stock.withColumn(
        "previous_count", F.max("inventory_count").over(window.rangeBetween(-1, -1))
    ).select(
        *_STOCK_COLUMNS,
        prev_count,
        change.alias("stock_change"),
        safe_divide(change, prev_count).alias("change_rate"),
    )


def stock_by_line_quarter(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return closing and average stock per product line and quarter, using each product's available snapshots."""
    star = open_star(spark, source)
    quarter_cols = ["inventory_year", "inventory_quarter"]
    per_product = (
        star.fact(FACT_INVENTORY_LEVELS)
        .withColumn("inventory_quarter", quarter_of("inventory_month"))
        .groupBy("product_number", *quarter_cols)
        .agg(
            F.max_by("inventory_count", "inventory_month").alias("closing"),
            F.avg("inventory_count").alias("average"),
        )
    )
    return (
        lookup(per_product, star.products(), "product_number")
        .groupBy("product_line_en", *quarter_cols)
        .agg(
            F.count("*").alias("product_count"),
            total("closing").alias("closing_units"),
            sum_money(F.col("closing") * to_money("production_cost")).alias(
                "closing_value"
            ),
            F.sum("average").alias("average_units"),
        )
    )


def stock_cover(spark: SparkSession, source: StarSource, months: int = 3) -> DataFrame:
    """Compute months of cover per snapshot from sales over the trailing ``months``, flagging empty and idle stock."""
    star = open_star(spark, source)
    sale_month = month_index("year", "month")
    trailing_sales = (
        _get_monthly_units_sold(star)
        .withColumn(
            "month_number", F.explode(F.sequence(sale_month, sale_month + (months - 1)))
        )
        .groupBy("product_number", "month_number")
        .agg(total("units_sold").alias("recent_units"))
    )
    stock = star.fact(FACT_INVENTORY_LEVELS)
    stock = stock.withColumn(
        "month_number", month_index("inventory_year", "inventory_month")
    )

    on_hand = F.col("inventory_count")
    units_sold = F.zeroifnull("recent_units")
    return lookup(stock, trailing_sales, ["product_number", "month_number"]).select(
        *_STOCK_COLUMNS,
        units_sold.alias("recent_units"),
        safe_divide(on_hand.cast("double") * months, units_sold).alias(
            "months_of_cover"
        ),
        F.when(on_hand <= 0, "empty")
        .when(units_sold <= 0, "idle")
        .otherwise("moving")
        .alias("stock_state"),
    )


def forecast_vs_units_sold(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compare the forecast with units sold per known product and month, including months with only one of the two."""
    star = open_star(spark, source)
    join_keys = ["product_number", "year", "month"]
    sales = _get_monthly_units_sold(star).join(
        star.products().select("product_number"), "product_number"
    )
    expected = F.col("expected_volume")
    actual = F.zeroifnull("units_sold")
    return (
        star.fact(FACT_PRODUCT_FORECAST)
        .join(sales, join_keys, "full_outer")
        .select(
            *join_keys,
            expected,
            actual.alias("units_sold"),
            (actual - expected).cast(MONEY_TOTAL.type).alias("difference"),
            safe_divide(F.abs(actual - expected), expected).alias("relative_error"),
        )
    )


def _get_monthly_units_sold(star: Star) -> DataFrame:
    group_cols = [
        "product_number",
        F.col("order_year").alias("year"),
        F.col("order_month").alias("month"),
    ]
    return (
        star.lines()
        .filter("order_year IS NOT NULL")
        .groupBy(group_cols)
        .agg(total("quantity").alias("units_sold"))
    )
