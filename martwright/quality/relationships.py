"""Referential integrity checks for orphan rows and rows that are inconsistent with their parent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import parse_date
from martwright.model.spec import TableSpec
from martwright.model.staging import STAGING_TABLES
from martwright.model.warehouse import DIM_MONTH_YEAR, DIM_YEAR, PERIODIC_FACTS
from martwright.operators.history import lookup_version
from martwright.operators.joins import lookup, prepare_for_skew_join, union_all
from martwright.operators.key_checks import get_foreign_key_links, key_findings
from martwright.plans.calendar import (
    PERIOD_COLUMNS,
    generate_calendar_days,
    build_calendar_dimension,
    count_rows_by_period,
)
from martwright.plans.dimensions import derived_dimensions
from martwright.plans.facts import fact_rows
from martwright.plans.orders import with_order_date
from martwright.session import map_in_parallel
from martwright.sources.base import Source
from martwright.sources.landing import (
    BRANCH_TABLES,
    EMPLOYEE_TABLES,
    SITE_TABLES,
    open_source,
)
from martwright.storage.scratch import materialize

# Maps each entity that an order references to its order header column and its source tables.
ORDER_MEMBERS = {
    "site": ("retailer_site_code", SITE_TABLES),
    "contact": ("retailer_contact_code", ("customer_contact",)),
    "employee": ("sales_staff_code", EMPLOYEE_TABLES),
    "branch": ("sales_branch_code", BRANCH_TABLES),
}


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the values missing from the parent table, with row counts, for all 33 staging foreign keys."""
    tables = {
        STAGING_TABLES[name]: df
        for name, df in open_source(spark, source).tables(STAGING_TABLES).items()
    }
    return key_findings(
        tables, links=get_foreign_key_links(tables), count_orphans=False
    ).selectExpr(
        "table_name AS child_table",
        "column_name AS child_column",
        "parent_table",
        "bigint(key_text) AS missing_key",
        "row_count",
    )


def check_manager_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find representatives whose manager is missing from the same extract, with the manager's last seen date."""
    reps_df = open_source(spark, source).extracts("sales_representative")
    reps_df = reps_df.select(
        "extract_date", "sales_representative_code", "manager_code"
    ).distinct()

    # Each record is valid until the next, so one as-of join finds a manager's latest record on any date.
    window = Window.partitionBy("sales_representative_code").orderBy("extract_date")
    history_df = prepare_for_skew_join(
        reps_df.withColumn("valid_till", F.lead("extract_date").over(window))
    )
    with_manager_df = lookup_version(
        reps_df.filter("manager_code IS NOT NULL"),
        history_df,
        on=("manager_code", "sales_representative_code"),
        date="extract_date",
        take={"manager_last_seen": "extract_date"},
        since="extract_date",
    )
    return with_manager_df.filter("manager_last_seen IS DISTINCT FROM extract_date")


def check_calendar_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find planning, inventory and staff periods missing from the calendar, such as month 13 or year 23."""
    periods_df = materialize(
        count_rows_by_period(open_source(spark, source)), "periods"
    )
    days_df = generate_calendar_days(periods_df)
    calendar_df = union_all(
        [build_calendar_dimension(spec, days_df) for spec in (DIM_MONTH_YEAR, DIM_YEAR)]
    )
    referenced_df = periods_df.filter(
        F.col("table_name").isin(*PERIOD_COLUMNS) & F.isnotnull("year")
    ).selectExpr(
        "table_name", "year AS period_year", "month AS period_month", "row_count"
    )
    return referenced_df.join(
        calendar_df,
        F.expr("period_year = year AND period_month <=> month"),
        "left_anti",
    )


def fact_reject_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count the input rows each planning, inventory and staff fact would reject, by first matching reason."""
    source = open_source(spark, source)
    dimensions = derived_dimensions(source)

    def get_rejected_rows(spec: TableSpec) -> DataFrame:
        df = fact_rows(spec, source, dimensions).rejected
        return df.selectExpr(f"'{spec.name}' AS table_name", "reason", "row_count")

    rejected_df = union_all(map_in_parallel(spark, get_rejected_rows, PERIODIC_FACTS))
    return rejected_df.groupBy("table_name", "reason").agg(
        F.sum("row_count").alias("row_count")
    )


def check_return_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find returns that have no order line, predate their order, or together exceed the line's ordered quantity."""
    source = open_source(spark, source)
    returns_df = source.table("returned_item")
    returned_units = F.sum(F.col("return_quantity").cast("decimal(20,0)")).alias(
        "returned_units"
    )
    lines_df = (
        returns_df.groupBy("order_detail_code")
        .agg(returned_units)
        .join(source.table("order_details"), "order_detail_code")
    )
    lines_df = lookup(
        lines_df, with_order_date(source.table("order_header")), "order_number"
    )

    violations = F.array(
        F.when(F.isnull("has_line"), "no_line"),
        F.when(parse_date("return_date") < F.col("order_date"), "before_order"),
        F.when(F.col("returned_units") > F.col("quantity"), "over_returned"),
    )
    joined_df = lookup(
        returns_df, lines_df.withColumn("has_line", F.lit(True)), "order_detail_code"
    )
    violations_df = joined_df.select(
        "return_code", F.explode(violations).alias("problem"), "order_detail_code"
    )
    return violations_df.filter("problem IS NOT NULL")


def late_arriving_members(spark: SparkSession, source: Source) -> DataFrame:
    """Find sites, contacts, employees and branches that orders referenced before they appeared in any extract.

    If a member never appears, ``first_extract`` is null and all its orders are counted, including undated ones.
    """
    source = open_source(spark, source)
    key_cols = ["entity", "code"]
    extract_dfs = [
        source.extracts(name)
        .select(F.lit(entity), *STAGING_TABLES[name].key, "extract_date")
        .toDF(*key_cols, "day")
        for entity, (_, tables) in ORDER_MEMBERS.items()
        for name in tables
    ]
    first_seen_df = (
        union_all(extract_dfs)
        .groupBy(key_cols)
        .agg(F.min("day").alias("first_extract"))
    )

    code_cols = [
        F.col(column).alias(entity) for entity, (column, _) in ORDER_MEMBERS.items()
    ]
    references_df = with_order_date(source.table("order_header")).unpivot(
        "order_date", code_cols, *key_cols
    )
    daily_df = (
        references_df.filter("code IS NOT NULL")
        .groupBy(*key_cols, "order_date")
        .count()
    )
    early_df = lookup(daily_df, first_seen_df, key_cols).filter(
        "first_extract IS NULL OR order_date < first_extract"
    )
    return early_df.groupBy(*key_cols, "first_extract").agg(
        F.sum("count").alias("early_orders"),
        F.min("order_date").alias("first_order_date"),
    )
