"""Sales reports by retailer, site, customer segment and consumer age band."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import quarter_of
from martwright.functions.money import from_cents, money_or_zero, sum_cents, sum_money
from martwright.functions.numbers import total
from martwright.functions.sketches import distinct_sketch
from martwright.model.warehouse import AGE_BANDS
from martwright.operators.history import build_history, lookup_version
from martwright.operators.joins import (
    flatten_snowflake,
    lookup,
    semi_join,
    prepare_for_skew_join,
    union_all,
)
from martwright.plans.conformed import (
    compute_age_shares,
    merge_sites,
    get_product_lines,
)
from martwright.plans.orders import (
    get_dated_lines,
    get_dated_order_totals,
    get_dated_orders,
    get_order_lines,
    aggregate_by_order,
)
from martwright.sources.base import Source, SourceTables
from martwright.sources.landing import open_source
from martwright.storage.scratch import materialize


def net_sales_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return turnover net of refunds per retailer, attributing each site to its latest owner in the sales system.

    An order line with multiple returns counts once toward turnover. Lines with no customer form a null group.
    """
    source = open_source(spark, source)
    returns = (
        source.table("returned_item")
        .groupBy("order_detail_code")
        .agg(total("return_quantity").alias("returned"))
    )
    order_refunds = returns.join(get_order_lines(source), "order_detail_code").groupBy(
        "order_number"
    )
    order_refunds = order_refunds.agg(
        F.count("*").alias("returned_lines"),
        F.sum(F.col("returned") * from_cents("sale_cents")).alias("refunds"),
    )
    orders = union_all([aggregate_by_order(get_order_lines(source)), order_refunds])
    sum_exprs = [
        *(total(name).alias(name) for name in ("line_count", "returned_lines")),
        *(F.sum(name).alias(name) for name in ("turnover", "refunds")),
    ]
    per_site = (
        lookup(orders, source.table("order_header"), "order_number")
        .groupBy("retailer_site_code")
        .agg(*sum_exprs)
    )

    latest_owner = F.max_by("retailer_code", "extract_date").alias("customer_code")
    site_owners = (
        source.extracts("retailer_site").groupBy("retailer_site_code").agg(latest_owner)
    )
    per_customer = (
        lookup(per_site, site_owners, "retailer_site_code")
        .groupBy("customer_code")
        .agg(*sum_exprs)
    )
    turnover = money_or_zero("turnover")
    refunds = money_or_zero("refunds")
    return lookup(per_customer, source.table("customer"), "customer_code").select(
        "customer_code",
        "company_name",
        "line_count",
        "returned_lines",
        turnover.alias("turnover"),
        refunds.alias("refunds"),
        money_or_zero(turnover - refunds).alias("net_turnover"),
    )


def sales_as_was_and_as_is(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly sales by the site's country on the order date (as-was) and its current country (as-is)."""
    source = open_source(spark, source)
    site_key = "retailer_site_code"
    countries = (
        source.extracts("retailer_site")
        .select(site_key, "country_code", "extract_date")
        .distinct()
    )
    history = build_history(countries, [site_key])
    history = history.withColumn(
        "now", F.max_by("country_code", "opened_on").over(Window.partitionBy(site_key))
    )
    lookup_cols = {
        "was_country_code": "country_code",
        "is_country_code": "now",
        "site_from": "valid_from",
    }
    daily_sales = (
        get_dated_order_totals(source)
        .groupBy(site_key, "order_date", "order_year")
        .agg(
            F.sum("line_count").alias("line_count"), F.sum("turnover").alias("turnover")
        )
    )
    return (
        lookup_version(
            daily_sales, history, (site_key, site_key), "order_date", lookup_cols
        )
        .filter("site_from IS NOT NULL")
        .groupBy("order_year", "was_country_code", "is_country_code")
        .agg(
            total("line_count").alias("line_count"),
            F.count_distinct(site_key).alias("site_count"),
            sum_money("turnover").alias("turnover"),
        )
    )


def top_products_by_segment(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by turnover per year and customer segment as of the order date."""
    source = open_source(spark, source)
    group_cols = ["segment_name", "order_year"]
    segments = lookup(
        source.table("customer_headquarters"),
        source.table("customer_segment"),
        "segment_code",
    )
    orders = _with_headquarters(
        get_dated_orders(source),
        source,
        segments.select("customer_codemr", "segment_name"),
    )
    sales = (
        get_order_lines(source)
        .join(orders, "order_number")
        .groupBy(*group_cols, "product_number")
        .agg(
            total("quantity").alias("units"),
            money_or_zero(sum_cents("turnover_cents")).alias("turnover"),
        )
        .join(source.table("product"), "product_number")
    )
    # Spark pushes the rank filter down as a per-task limit, so no single task sorts an entire group.
    rank = F.row_number().over(
        Window.partitionBy(group_cols).orderBy(F.desc("turnover"), "product_number")
    )
    top_products = sales.withColumn("sales_rank", rank).filter(
        F.col("sales_rank") <= top
    )
    return top_products.select(
        *group_cols, "sales_rank", "product_number", "product_name", "units", "turnover"
    )


def sales_by_age_band(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate yearly turnover to consumer age bands using the age shares of each customer's headquarters.

    Any remainder is reported as 'unallocated', so each year's rows sum exactly to its turnover.
    """
    source = open_source(spark, source)
    orders = get_dated_order_totals(source).filter("turnover IS NOT NULL")
    age_shares = semi_join(
        compute_age_shares(source),
        source.table("customer_headquarters"),
        "customer_codemr",
    )
    orders = _with_headquarters(orders, source, prepare_for_skew_join(age_shares))
    per_age_mix = orders.groupBy("order_year", *AGE_BANDS).agg(
        sum_money("turnover").alias("turnover")
    )

    percentages = {band: F.zeroifnull(band) for band in AGE_BANDS}
    percentages["unallocated"] = 100 - sum(percentages.values())
    band_shares = per_age_mix.withColumns(percentages).unpivot(
        ["order_year", "turnover"], None, "age_band", "percent"
    )
    allocated = F.sum(F.col("turnover") * F.col("percent")) * F.lit(Decimal("0.01"))
    return band_shares.groupBy("order_year", "age_band").agg(
        allocated.cast("decimal(29,4)").alias("allocated_turnover")
    )


def _with_headquarters(
    orders: DataFrame, source: SourceTables, headquarters: DataFrame
) -> DataFrame:
    """Add the columns of the headquarters that owned each order's site on the order date."""
    sites = merge_sites(
        source.extracts("customer_store"),
        source.extracts("retailer_site"),
        "extract_date",
    )
    site_owners = flatten_snowflake(
        build_history(
            sites.select("site_code", "customer_code", "extract_date"), ["site_code"]
        ),
        (source.table("customer"), "customer_code"),
        (headquarters, "customer_codemr"),
    )
    lookup_cols = {name: name for name in headquarters.columns}
    return lookup_version(
        orders,
        prepare_for_skew_join(site_owners),
        ("retailer_site_code", "site_code"),
        "order_date",
        lookup_cols,
    )


def approx_buying_sites(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct sites that bought each product line, per quarter and per year (quarter 0).

    Yearly estimates merge the quarterly HyperLogLog sketches, so the order lines are scanned only once.
    """
    source = open_source(spark, source)
    group_cols = ["product_line_en", "order_year"]
    product_lines = materialize(get_product_lines(source), "product-lines")
    lines = lookup(
        get_dated_lines(source).filter("retailer_site_code IS NOT NULL"),
        product_lines,
        "product_number",
    )
    per_quarter = lines.groupBy(
        *group_cols, quarter_of("order_month").alias("quarter")
    ).agg(
        F.count("*").alias("line_count"),
        distinct_sketch("retailer_site_code").alias("sites"),
    )
    return (
        per_quarter.withColumn("order_quarter", F.explode(F.array("quarter", F.lit(0))))
        .groupBy(*group_cols, "order_quarter")
        .agg(
            total("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("site_estimate"),
        )
    )
