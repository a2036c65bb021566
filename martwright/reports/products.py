"""Product reports: ABC classification, market basket analysis and return rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import from_cents, sum_cents, sum_money
from martwright.functions.numbers import safe_divide, total
from martwright.operators.baskets import frequent_pairs
from martwright.operators.joins import (
    lookup,
    semi_join,
    resolve_member,
    prepare_for_skew_join,
)
from martwright.operators.numbering import add_running_totals
from martwright.plans.conformed import get_product_lines
from martwright.plans.orders import get_order_lines
from martwright.session import run_in_parallel
from martwright.sources.base import Source
from martwright.sources.landing import open_source
from martwright.storage.scratch import materialize

# A product qualifies for a class if higher-ranked products make up less than this percentage of total turnover.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products with positive turnover and classify them as A, B or C by cumulative turnover share."""
    source = open_source(spark, source)
    sales = (
        get_order_lines(source)
        .groupBy("product_number")
        .agg(sum_cents("turnover_cents").alias("turnover"))
    )
    sales = semi_join(
        sales.filter("turnover > 0"), source.table("product"), "product_number"
    )
    ranked, totals = add_running_totals(
        sales,
        [F.desc("turnover"), "product_number"],
        sales_rank=F.lit(1),
        cumulative=F.col("turnover"),
    )

    grand_total = F.lit(totals["cumulative"])
    preceding_total = F.col("cumulative") - F.col("turnover")
    class_exprs = (
        F.when(preceding_total * 100 < grand_total * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "product_number",
        "turnover",
        "sales_rank",
        safe_divide(F.col("cumulative"), grand_total).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    lines = open_source(spark, source).table("order_details").filter("quantity > 0")
    items = (
        lines.selectExpr("order_number AS basket", "product_number AS item")
        .dropna()
        .distinct()
    )
    items = materialize(items, "items")
    count_baskets = items.select("basket").distinct().count
    pairs, num_baskets = run_in_parallel(
        spark, lambda: frequent_pairs(items, min_orders), count_baskets
    )

    support = prepare_for_skew_join(items.groupBy("item").count())
    return (
        pairs.toDF("product_a", "product_b", "pair_orders")
        .join(support.toDF("product_a", "orders_a"), "product_a")
        .join(support.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn(
            "lift",
            F.expr(
                f"double(pair_orders) * {num_baskets} / (double(orders_a) * orders_b)"
            ),
        )
    )


def return_rate_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Compute returns, refunds and the return rate (units returned / units sold) per product line and reason."""
    source = open_source(spark, source)
    lines = get_order_lines(source)
    product_lines = get_product_lines(source)
    reasons = source.table("return_reason")

    per_product = (
        source.table("returned_item")
        .join(lines, "order_detail_code")
        .groupBy("product_number", "return_reason_code")
        .agg(
            F.count("*").alias("return_count"),
            F.sum("return_quantity").alias("returned_units"),
            F.sum(F.col("return_quantity") * from_cents("sale_cents")).alias("refunds"),
        )
    )
    per_product = resolve_member(
        per_product, reasons.select("return_reason_code"), "return_reason_code"
    )
    returns = (
        lookup(per_product, product_lines, "product_number")
        .groupBy("product_line_en", "return_reason_code")
        .agg(
            total("return_count").alias("return_count"),
            total("returned_units").alias("returned_units"),
            sum_money("refunds").alias("refunds"),
        )
    )

    sales = lookup(
        lines.groupBy("product_number").agg(F.sum("quantity").alias("units")),
        product_lines,
        "product_number",
    )
    sales = sales.groupBy(F.col("product_line_en").alias("sold_line")).agg(
        total("units").alias("units_sold")
    )
    joined = lookup(returns, reasons, "return_reason_code").join(
        sales, F.expr("product_line_en <=> sold_line")
    )
    return joined.select(
        "product_line_en",
        "return_reason_code",
        "return_description_en",
        "return_count",
        "returned_units",
        "refunds",
        "units_sold",
        safe_divide(F.col("returned_units"), F.col("units_sold")).alias("return_rate"),
    )
