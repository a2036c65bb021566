"""Checks for source values that are null, out of domain, too large for the warehouse, or unparseable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import detect_date_format, parse_date
from martwright.model import warehouse as model
from martwright.model.spec import TableSpec
from martwright.model.staging import ACTIVE_FLAG
from martwright.operators.constraints import (
    Rule,
    find_violations,
    fits_money_type,
    in_domain,
    within_max_length,
    not_null,
)
from martwright.operators.joins import union_all
from martwright.plans.conformed import compute_age_shares
from martwright.session import run_in_parallel
from martwright.sources.base import Source
from martwright.sources.landing import (
    EMPLOYEE_TABLES,
    SITE_TABLES,
    Landing,
    open_source,
)

# Source columns that populate required keys in the fact tables.
REQUIRED_COLUMNS = {
    "order_header": (
        "retailer_site_code",
        "retailer_contact_code",
        "sales_staff_code",
        "sales_branch_code",
        "order_method_code",
    ),
    "order_details": ("order_number", "product_number"),
    "returned_item": ("order_detail_code", "return_reason_code"),
}

TEXT_DATES = {
    "order_header": "order_date",
    "returned_item": "return_date",
    "product": "introduction_date",
    "sales_staff": "date_hired",
    "sales_representative": "date_hired",
}


def check_required_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per null in an order or return column that the warehouse must map to an unknown member."""
    source = open_source(spark, source)
    violation_dfs = [
        _report_violations(
            f"'{name}'", source.table(name), [not_null(column) for column in columns]
        )
        for name, columns in REQUIRED_COLUMNS.items()
    ]
    return union_all(violation_dfs).select("table_name", "row_key", "column_name")


def check_active_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Find site rows in any extract whose active flag is null or neither 0 nor 1, with their occurrence counts."""
    sites_df = Landing(spark, folder).landed("premises", *SITE_TABLES)
    rules = [
        not_null("active_indicator"),
        in_domain("active_indicator", ACTIVE_FLAG.domain),
    ]
    return (
        find_violations(sites_df, rules)
        .groupBy(
            "source_table",
            "extract_date",
            "premises_code",
            F.col("rule").alias("violation"),
            "active_indicator",
        )
        .agg(F.count("*").alias("row_count"))
    )


def check_column_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find current source values that exceed the length or numeric range of their target warehouse column."""
    landing = Landing(spark, folder)
    undated_rules = {
        "product": _build_length_rules(
            model.DIM_PRODUCT,
            "product_name",
            "product_image",
            "language",
            "description",
        ),
        "customer_company": _build_length_rules(
            model.DIM_CUSTOMER_SITE, "company_name"
        ),
        "order_header": _build_length_rules(model.FACT_ORDER_DETAILS, "retailer_name"),
        "order_details": [
            fits_money_type(name)
            for name in ("unit_cost", "unit_price", "unit_sale_price")
        ],
    }
    premises_df, people_df = run_in_parallel(
        spark, lambda: landing.latest("premises"), lambda: landing.latest("person")
    )
    is_employee = F.col("source_table").isin(*EMPLOYEE_TABLES)
    dated_checks = [
        (
            premises_df,
            _build_length_rules(model.DIM_CUSTOMER_SITE, *model.ADDRESS_FIELDS),
        ),
        (
            people_df.filter(is_employee),
            _build_length_rules(
                model.DIM_SALES_REPRESENTATIVE, "first_name", "last_name", "email"
            ),
        ),
        (
            people_df.filter(~is_employee),
            _build_length_rules(model.DIM_CUSTOMER_CONTACT, "gender", email="e_mail"),
        ),
    ]
    dated_df = union_all(
        [_report_violations("source_table", df, rules) for df, rules in dated_checks]
    ).distinct()
    undated_dfs = [
        _report_violations(f"'{name}'", landing.landed(name), rules)
        for name, rules in undated_rules.items()
    ]
    return union_all([*undated_dfs, dated_df])


def _build_length_rules(
    target_spec: TableSpec, *same_name_cols: str, **renamed_cols: str
) -> list[Rule]:
    """Build max-length rules for source columns from the limits of their target warehouse columns."""
    column_map = {**{name: name for name in same_name_cols}, **renamed_cols}
    return [
        within_max_length(column, target_spec.fields[target].max_length)
        for column, target in column_map.items()
    ]


def _report_violations(
    table_name_expr: str, df: DataFrame, rules: list[Rule]
) -> DataFrame:
    return find_violations(df, rules).selectExpr(
        f"{table_name_expr} AS table_name",
        f"{df.columns[0]} AS row_key",
        "column_name",
        "allowed",
        "actual",
    )


def check_age_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Find headquarters whose six age shares do not sum to 100, which causes turnover to be misallocated."""
    shares_df = compute_age_shares(open_source(spark, source))
    null_bands = F.concat_ws(
        ",", *(F.when(F.isnull(band), band) for band in model.AGE_BANDS)
    )
    total_pct = sum(map(F.zeroifnull, model.AGE_BANDS))
    totals_df = shares_df.select(
        "customer_codemr",
        total_pct.alias("total_percent"),
        null_bands.alias("missing_bands"),
    )
    return totals_df.filter("total_percent <> 100")


def parse_text_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and parsed date range for each date column and format."""
    source = open_source(spark, source)
    values_df = union_all(
        [
            source.table(name).selectExpr(
                f"'{name}' AS table_name",
                f"'{column}' AS column_name",
                f"{column} AS text",
            )
            for name, column in TEXT_DATES.items()
        ]
    )
    # Date strings have low cardinality, so aggregate first and parse only the distinct values.
    value_counts_df = values_df.groupBy("table_name", "column_name", "text").count()
    return value_counts_df.groupBy(
        "table_name", "column_name", detect_date_format("text").alias("date_form")
    ).agg(
        F.sum("count").alias("row_count"),
        F.min(parse_date("text")).alias("first_date"),
        F.max(parse_date("text")).alias("last_date"),
    )
