"""Sales over time, by product line, branch and order method."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import quarter_of
from martwright.functions.money import from_cents, money_or_zero, sum_cents, sum_money
from martwright.functions.numbers import safe_divide, total
from martwright.model.warehouse import DIM_SALES_BRANCH
from martwright.operators.history import lookup_version
from martwright.operators.joins import lookup, resolve_member
from martwright.plans.dimensions import derived_dimensions
from martwright.plans.orders import (
    get_dated_order_totals,
    get_dated_orders,
    get_order_lines,
    aggregate_by_order,
)
from martwright.reports.star import StarSource, open_star
from martwright.sources.base import Source
from martwright.sources.landing import open_source
from martwright.storage.scratch import materialize_measuring

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# The percentile sketch stores doubles, which preserve cent precision for amounts below this limit.
_EXACT_DOUBLE_LIMIT = 10**13


def sales_by_line_quarter(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the order line count, units, turnover and profit per product line and quarter.

    Each order line is counted once; those with no product line or date are grouped under null keys.
    """
    star = open_star(spark, source)
    quarter_cols = ["order_year", "order_quarter"]
    per_product = (
        star.lines()
        .withColumn("order_quarter", quarter_of("order_month"))
        .groupBy("product_number", *quarter_cols)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            sum_cents("turnover_cents").alias("turnover"),
            sum_cents("profit_cents").alias("profit"),
        )
    )
    return (
        lookup(per_product, star.products(), "product_number")
        .groupBy("product_line_en", *quarter_cols)
        .agg(
            total("line_count").alias("line_count"),
            total("units").alias("units"),
            sum_money("turnover").alias("turnover"),
            sum_money("profit").alias("profit"),
        )
    )


def sales_rollup_by_territory(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales by year and the branch's territory, country and city as of the order date, with subtotals.

    ``depth`` is the number of columns a row is grouped by, which distinguishes subtotals from nulls in the data.
    """
    source = open_source(spark, source)
    location_cols = ["territory_name_en", "country", "city"]
    levels = ["order_year", *location_cols]
    branches = derived_dimensions(source)(DIM_SALES_BRANCH)
    join_keys = ("sales_branch_code", "branch_code")
    lookup_cols = {name: name for name in location_cols}
    orders = lookup_version(
        get_dated_order_totals(source), branches, join_keys, "order_date", lookup_cols
    )
    # The rollup duplicates each input row once per level, so pre-aggregate orders by site and city.
    per_site = orders.groupBy(*levels, "retailer_site_code").agg(
        F.count("*").alias("order_count"),
        F.sum("turnover").alias("turnover"),
        F.sum("profit").alias("profit"),
    )
    rolled_up = per_site.rollup(levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        total("order_count").alias("order_count"),
        F.count_distinct("retailer_site_code").alias("site_count"),
        sum_money("turnover").alias("turnover"),
        sum_money("profit").alias("profit"),
    )
    return rolled_up.select(
        "depth", *levels, "order_count", "site_count", "turnover", "profit"
    )


def branch_year_to_date(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each branch's monthly and year-to-date turnover with the same period of the prior year."""
    group_cols = ["sales_branch_code", "order_year", "order_month"]
    orders = get_dated_order_totals(open_source(spark, source)).filter(
        "sales_branch_code IS NOT NULL"
    )
    monthly = orders.groupBy(group_cols).agg(sum_money("turnover").alias("turnover"))

    # With YYYYMM ordering, an offset of -11 never reaches the prior year and -100 is the same month a year earlier.
    window = Window.partitionBy("sales_branch_code").orderBy(
        F.col("order_year") * 100 + F.col("order_month")
    )
    frames = {
        "ytd_turnover": (-11, 0),
        "prior_turnover": (-100, -100),
        "prior_ytd_turnover": (-111, -100),
    }
    sum_exprs = {
        name: money_or_zero(F.sum("turnover").over(window.rangeBetween(*frame)))
        for name, frame in frames.items()
    }
    prior_ytd = F.col("prior_ytd_turnover")
    return monthly.withColumns(sum_exprs).withColumn(
        "ytd_growth", safe_divide(F.col("ytd_turnover") - prior_ytd, prior_ytd)
    )


def discount_by_order_method(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value-weighted discount and counts of lines sold below list price or cost, per year and order method.

    Only lines with a positive quantity, a positive list price and a non-null turnover are included.
    """
    source = open_source(spark, source)
    group_cols = ["order_year", "order_method_code"]
    count_cols = ["line_count", "discounted_lines", "loss_lines"]
    amount_cols = ["list_value", "turnover"]
    orders = aggregate_by_order(
        get_order_lines(source).filter(
            "quantity > 0 AND list_cents > 0 AND turnover_cents IS NOT NULL"
        ),
        F.expr("count_if(sale_cents < list_cents)").alias("discounted_lines"),
        F.expr("count_if(sale_cents < cost_cents)").alias("loss_lines"),
        F.sum(F.col("quantity") * from_cents("list_cents")).alias("list_value"),
    )
    methods = source.table("order_method")
    headers = resolve_member(
        get_dated_orders(source),
        methods.select("order_method_code"),
        "order_method_code",
    )
    per_method = (
        orders.join(headers, "order_number")
        .groupBy(group_cols)
        .agg(
            *(total(name).alias(name) for name in count_cols),
            *(sum_money(name).alias(name) for name in amount_cols),
        )
    )
    discount_rate = safe_divide(
        F.col("list_value") - F.col("turnover"), F.col("list_value")
    )
    return lookup(per_method, methods, "order_method_code").select(
        *group_cols,
        "order_method_en",
        *count_cols,
        *amount_cols,
        discount_rate.alias("discount_rate"),
    )


def approx_order_value_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of order value per year and order method, without a sort.

    Each estimate is the value of an actual order.
    """
    group_cols = ["order_year", "order_method_code"]
    orders = get_dated_order_totals(open_source(spark, source)).filter(
        "turnover IS NOT NULL"
    )
    summary = orders.groupBy(group_cols).agg(
        F.count("*").alias("order_count"),
        F.percentile_approx(
            "turnover", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
        ).alias("values"),
    )
    percentiles = (
        F.col("values")[index].alias(name) for index, name in enumerate(_PERCENTILES)
    )
    is_imprecise = F.greatest(*map(F.abs, _PERCENTILES)) >= _EXACT_DOUBLE_LIMIT
    summary = summary.select(*group_cols, "order_count", *percentiles)
    summary, metrics = materialize_measuring(
        summary, "percentiles", rough=F.count_if(is_imprecise)
    )
    if not metrics["rough"]:
        return summary

    order_values = orders.select(F.struct(group_cols).alias("group"), "turnover")
    nearest_exprs = (
        F.expr(f"min_by(turnover, (abs(turnover - {name}), turnover)) AS {name}")
        for name in _PERCENTILES
    )
    candidates = summary.filter(is_imprecise).join(
        order_values, F.struct(group_cols) == F.col("group")
    )
    return summary.filter(~is_imprecise).unionByName(
        candidates.groupBy(*group_cols, "order_count").agg(*nearest_exprs)
    )
