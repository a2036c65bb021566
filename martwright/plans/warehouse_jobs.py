"""Jobs that load the full warehouse or individual tables and return the stored results.

``source`` is a landing folder or any other ``SourceTables``. If ``warehouse`` is omitted, a job uses a
scratch warehouse. Reloading the same warehouse preserves dimension members and surrogate keys.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model import warehouse as model
from martwright.model.spec import TableSpec
from martwright.operators.joins import lookup, union_all
from martwright.plans.dimensions import stored_dimensions, without_unknown_member
from martwright.plans.warehouse_load import load_warehouse
from martwright.sources.base import Source
from martwright.sources.landing import Landing, open_source
from martwright.storage.namespace import Namespace


def build_warehouse(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Build, validate and publish all nineteen tables, and return one row of audit counts per table."""
    audit_df = load_warehouse(
        open_source(spark, source), warehouse or Namespace.scratch(spark, "warehouse")
    )
    return audit_df.select(
        "table_name", "row_count", "unknown_rows", "repeated_keys", "orphan_rows"
    )


def refresh_warehouse(
    spark: SparkSession, folder: str, load_date: datetime.date | None = None
) -> DataFrame:
    """Report how the extracts for ``load_date`` (default: latest) change each versioned dimension.

    The warehouse is built from the earlier extracts and then refreshed twice, since a refresh must be
    idempotent. ``keys_changed`` counts any surrogate keys that were not preserved.
    """
    landing = Landing(spark, folder)
    warehouse = Namespace.scratch(spark, "warehouse")
    load_date = load_date or max(landing.extract_dates(), default=None)
    load_warehouse(landing.before(load_date), warehouse)
    snapshots = {spec: warehouse.read(spec) for spec in model.VERSIONED_DIMENSIONS}
    for _ in range(2):
        load_warehouse(landing, warehouse, load_date)
    return compare_versions(snapshots, warehouse)


def compare_versions(
    snapshots: Mapping[TableSpec, DataFrame], warehouse: Namespace
) -> DataFrame:
    """Compare the published versions of each versioned dimension with its earlier snapshot."""
    order_lines_df = warehouse.read(model.FACT_ORDER_DETAILS)

    def compare_dimension(spec: TableSpec) -> DataFrame:
        (surrogate_key,), join_keys = spec.key, [spec.business_key, "valid_from"]
        columns = [*join_keys, surrogate_key, "valid_till"]
        old_df = (
            without_unknown_member(spec, snapshots[spec])
            .select(columns)
            .toDF(*join_keys, "old_key", "old_till")
        )
        new_df = (
            stored_dimensions(warehouse)(spec)
            .select(columns)
            .toDF(*join_keys, "new_key", "new_till")
        )
        line_counts_df = order_lines_df.groupBy(
            F.col(surrogate_key).alias("new_key")
        ).agg(F.count("*").alias("lines"))
        return old_df.join(
            lookup(new_df, line_counts_df, "new_key"), join_keys, "full_outer"
        ).selectExpr(
            f"'{spec.name}' AS table_name",
            "count(old_key) AS versions_before",
            "count_if(old_key IS NOT NULL AND old_till IS NULL AND new_till IS NOT NULL) AS versions_closed",
            "count_if(old_key IS NULL) AS versions_opened",
            "count(new_key) AS versions_after",
            "count_if(old_key IS NOT NULL AND NOT old_key <=> new_key) AS keys_changed",
            "coalesce(sum(lines) FILTER (WHERE old_key IS NULL), 0) AS lines_on_new_versions",
        )

    return union_all([compare_dimension(spec) for spec in snapshots])


def dim_customer_site(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load site versions merged from CRM and sales, with owner, headquarters, geography and age shares."""
    return _load_dimension(spark, source, warehouse, model.DIM_CUSTOMER_SITE)


def dim_customer_contact(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load contact versions, each referencing the site version valid on the contact's extract date."""
    return _load_dimension(spark, source, warehouse, model.DIM_CUSTOMER_CONTACT)


def dim_sales_branch(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load branch versions merged from the staff and sales systems, with their geography."""
    return _load_dimension(spark, source, warehouse, model.DIM_SALES_BRANCH)


def dim_sales_representative(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load employee versions merged from the staff and sales systems, with manager, office and branch."""
    return _load_dimension(spark, source, warehouse, model.DIM_SALES_REPRESENTATIVE)


def dim_product(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load current products with their type and line names, including the unknown member."""
    return _load_dimension(spark, source, warehouse, model.DIM_PRODUCT)


def dim_code_labels(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load the order method, return reason, satisfaction type and course dimensions, and return their union."""
    warehouse = _load_tables(spark, source, warehouse, *model.LABEL_DIMENSIONS)

    def read_labels(spec: TableSpec) -> DataFrame:
        code_col, label_col = spec.columns[:2]
        return warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"string({code_col}) AS code",
            f"{label_col} AS code_name",
        )

    return union_all([read_labels(spec) for spec in model.LABEL_DIMENSIONS])


def dim_calendar(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load the year, month and date dimensions for all years in use, and return the date dimension."""
    return _load_tables(spark, source, warehouse, *model.CALENDAR_DIMENSIONS).read(
        model.DIM_DATE
    )


def fact_order_details(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load every order line with its measures and the dimension versions valid on its order date."""
    return _load_dimension(spark, source, warehouse, model.FACT_ORDER_DETAILS)


def fact_returned_item(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load every return with the keys and full (not prorated) measures of its original order line."""
    return _load_dimension(spark, source, warehouse, model.FACT_RETURNED_ITEM)


def fact_product_forecast(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load the forecast volume per known product and valid month."""
    return _load_dimension(spark, source, warehouse, model.FACT_PRODUCT_FORECAST)


def fact_inventory_levels(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load inventory per known product and valid month. This is a snapshot fact: never sum it over time."""
    return _load_dimension(spark, source, warehouse, model.FACT_INVENTORY_LEVELS)


def fact_sales_target(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load targets per employee, month, product and retailer, with the employee version as of month start."""
    return _load_dimension(spark, source, warehouse, model.FACT_SALES_TARGET)


def fact_satisfaction(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load deduplicated yearly ratings, with the employee version as of 1 January."""
    return _load_dimension(spark, source, warehouse, model.FACT_SATISFACTION)


def fact_training(
    spark: SparkSession, source: Source, warehouse: Namespace | None = None
) -> DataFrame:
    """Load deduplicated yearly course attendance, with the employee version as of 1 January."""
    return _load_dimension(spark, source, warehouse, model.FACT_TRAINING)


def _load_tables(
    spark: SparkSession, source: Source, warehouse: Namespace | None, *tables: TableSpec
) -> Namespace:
    warehouse = warehouse or Namespace.scratch(spark, "warehouse")
    load_warehouse(open_source(spark, source), warehouse, tables=tables)
    return warehouse


def _load_dimension(
    spark: SparkSession, source: Source, warehouse: Namespace | None, spec: TableSpec
) -> DataFrame:
    df = _load_tables(spark, source, warehouse, spec).read(spec)
    result_df = without_unknown_member(spec, df) if spec.business_key else df
    return result_df.drop(*model.METADATA_COLUMNS, *model.REPORTING_COLUMNS)
