"""Checks for duplicate or incomplete keys that would fail a load or cause rows to be dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import from_cents, money_or_zero
from martwright.model.staging import FEEDS, STAGING_TABLES
from martwright.operators.constraints import repeated_keys
from martwright.operators.joins import union_all
from martwright.operators.key_checks import key_findings
from martwright.plans.orders import with_amounts
from martwright.session import map_in_parallel
from martwright.sources.base import Source
from martwright.sources.feeds import parse_feed
from martwright.sources.landing import (
    DATED_POOLS,
    UNPOOLED_TABLES,
    Landing,
    open_source,
    get_pool_tables,
)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate single-column primary keys per source table and, for dated tables, per extract."""
    landing = Landing(spark, folder)

    def read_pool_keys(pool: str) -> DataFrame:
        df = landing.landed(pool, *get_pool_tables(pool))
        date_expr = (
            "extract_date" if pool in DATED_POOLS else "date(NULL) AS extract_date"
        )
        return df.selectExpr(
            "source_table AS table_name", date_expr, f"{df.columns[0]} AS key_value"
        )

    pool_keys_df = union_all(
        [read_pool_keys(pool) for pool in (*DATED_POOLS, "code_list")]
    )
    pool_dupes_df = repeated_keys(
        pool_keys_df, ["key_value"], scope=["table_name", "extract_date"]
    )

    # The unpooled tables are large and rarely have duplicate keys, which suits the bitmap pre-filter.
    tables = {
        STAGING_TABLES[name]: landing.table(name) for name in UNPOOLED_TABLES.values()
    }
    dupes_df = key_findings(tables, unique=tables).filter("rule = 'repeated'")
    return union_all(
        [
            pool_dupes_df,
            dupes_df.selectExpr(
                "table_name", "bigint(key_text) AS key_value", "row_count"
            ),
        ]
    )


def check_composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find composite keys that are duplicated or contain a null in training, satisfaction and the feeds.

    A feed's well-formed lines are checked across all of its files, including files that cannot be loaded.
    """
    landing = Landing(spark, folder)

    def read_table(name: str) -> DataFrame:
        if name in FEEDS:
            return parse_feed(FEEDS[name], landing.read_lines(FEEDS[name])).good_lines
        return landing.table(name)

    specs = [spec for spec in STAGING_TABLES.values() if len(spec.key) > 1]
    tables = dict(
        zip(specs, map_in_parallel(spark, read_table, (spec.name for spec in specs)))
    )
    findings_df = key_findings(tables, unique=specs)
    return findings_df.select(
        "table_name", "key_text", F.col("rule").alias("finding"), "row_count"
    )


def check_target_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Find month and product combinations with multiple sales targets, which would collide at that grain.

    These collisions are why the target fact is also keyed by employee and retailer.
    """
    targets_df = open_source(spark, source).table("sales_target")
    product_month_df = targets_df.groupBy(
        "sales_year", "sales_period", "product_number"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("sales_staff_code").alias("staff_count"),
        F.count_distinct("retailer_code").alias("retailer_count"),
        F.sum(F.col("sales_target").cast("decimal(28,0)")).alias("total_target"),
    )
    return product_month_df.filter("row_count > 1")


def check_duplicate_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find lines within an order that differ only in their code, which suggests duplicate data entry.

    Key checks cannot detect these. Each group is identified by its lowest code, and ``excess_turnover``
    is the turnover contributed by all lines after the first.
    """
    lines_df = (
        open_source(spark, source)
        .table("order_details")
        .filter("order_number IS NOT NULL")
    )
    key_col, *value_cols = lines_df.columns
    groups_df = lines_df.groupBy(value_cols).agg(
        F.min(key_col).alias("first_code"), F.count("*").alias("line_count")
    )
    excess_turnover = money_or_zero(
        from_cents("turnover_cents") * (F.col("line_count") - 1)
    )
    return with_amounts(groups_df.filter("line_count > 1")).select(
        "first_code",
        "order_number",
        "product_number",
        "line_count",
        excess_turnover.alias("excess_turnover"),
    )
