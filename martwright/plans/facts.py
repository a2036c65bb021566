"""Builders for the seven fact tables.

Order lines and returns are never dropped: an unmatched foreign key resolves to the unknown member.
In the other five facts those keys are part of the primary key, where unknown members would collide,
so such rows are rejected with the first reason that applies: 'null_key', 'invalid_year', 'invalid_month',
'unknown_product', 'unknown_code' for a course or satisfaction type, or 'unknown_employee'.

The input to those five may be pre-aggregated, with ``row_count`` giving the number of identical rows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import (
    date_parts,
    is_valid_month,
    is_valid_year,
    parse_date,
    period_start,
)
from martwright.functions.money import discount, from_cents, to_money
from martwright.functions.numbers import total
from martwright.model import warehouse as model
from martwright.model.spec import BOOLEAN, LONG, MONEY, TEXT, TableSpec
from martwright.model.staging import STAGING_TABLES
from martwright.operators.binding import cast_to_schema
from martwright.operators.constraints import Rule, fits_money_type
from martwright.operators.history import lookup_version
from martwright.operators.joins import UNKNOWN_MEMBER, lookup, resolve_member
from martwright.plans.dimensions import Dimensions, derived_dimensions
from martwright.plans.orders import with_amounts, with_order_date
from martwright.sources.base import SourceTables
from martwright.storage.scratch import materialize

# For each SCD Type 2 dimension of an order: the join key in the header, and the output column for valid_from.
_ORDER_DIMENSION_COLUMNS = {
    model.DIM_CUSTOMER_SITE: ("retailer_site_code", "site_from"),
    model.DIM_CUSTOMER_CONTACT: ("retailer_contact_code", "contact_from"),
    model.DIM_SALES_REPRESENTATIVE: ("sales_staff_code", "staff_from"),
    model.DIM_SALES_BRANCH: ("sales_branch_code", "branch_from"),
}


@dataclass(frozen=True)
class FactRows:
    """A fact table's accepted rows and, if it supports rejects, its rejected input rows."""

    accepted: DataFrame
    rejected: DataFrame | None = None


def get_input_spec(fact: TableSpec) -> TableSpec:
    """Return the spec of the staging table that defines a fact's grain."""
    return STAGING_TABLES[fact.name.removeprefix("fact_")]


def get_rejects_spec(fact: TableSpec) -> TableSpec:
    """Return the spec of a fact's rejects table, where ``row_count`` is the number of identical rejected rows."""
    return TableSpec(
        f"{fact.name}_rejects",
        {**get_input_spec(fact).fields, "reason": TEXT, "row_count": LONG},
    )


def count_input_rows(
    fact: TableSpec, source: SourceTables, known_count: int | None = None
) -> int:
    """Return the input row count that a fact and its rejects must reconcile to.

    If the caller provides ``known_count``, the source is only rescanned when it has a ``row_count`` column.
    """
    df = source.table(get_input_spec(fact).name)
    if known_count is not None and "row_count" not in df.columns:
        return known_count
    return df.agg(total(_copies(df))).first()[0]


def get_amount_rules(fact: TableSpec) -> list[Rule]:
    """Return the rules that check that a fact's input amounts fit its money columns."""
    return [
        fits_money_type(name)
        for name in get_input_spec(fact).columns
        if fact.fields.get(name) == MONEY
    ]


def fact_rows(
    fact: TableSpec, source: SourceTables, dimensions: Dimensions
) -> FactRows:
    """Build a fact from its input table and its dimensions.

    An amount that overflows its column becomes null, and its row is flagged in the extra ``is_oversized`` column.
    """
    is_oversized = F.expr(
        " OR ".join(f"({rule.broken})" for rule in get_amount_rules(fact)) or "false"
    )
    input_df = source.table(get_input_spec(fact).name).withColumn(
        "is_oversized", is_oversized
    )
    result = _BUILDERS[fact](input_df, source, dimensions)
    output_spec = replace(fact, fields={**fact.fields, "is_oversized": BOOLEAN})
    return FactRows(
        cast_to_schema(result.accepted, output_spec, lenient=True), result.rejected
    )


def derive_fact(
    fact: TableSpec, source: SourceTables, dimensions: Dimensions | None = None
) -> DataFrame:
    """Compute a fact directly from the sources, for queries without a stored warehouse."""
    return fact_rows(
        fact, source, dimensions or derived_dimensions(source)
    ).accepted.select(fact.columns)


def with_dimension_version(
    df: DataFrame,
    spec: TableSpec,
    dimensions: Dimensions,
    code: str,
    date: str,
    start: str,
) -> DataFrame:
    """Look up ``code`` as of ``date``, adding that version's surrogate key and its ``valid_from`` as ``start``."""
    (surrogate_key,) = spec.key
    output_cols = {surrogate_key: surrogate_key, start: "valid_from"}
    return lookup_version(
        df, dimensions(spec), (code, spec.business_key), date, output_cols
    )


def _with_order_context(headers: DataFrame, dimensions: Dimensions) -> DataFrame:
    methods = dimensions(model.DIM_ORDER_METHOD).select("order_method_code")
    orders = resolve_member(with_order_date(headers), methods, "order_method_code")
    for spec, (code, start) in _ORDER_DIMENSION_COLUMNS.items():
        orders = with_dimension_version(
            orders, spec, dimensions, code, "order_date", start
        )
    return orders


def _with_product(
    lines: DataFrame, source: SourceTables, dimensions: Dimensions
) -> DataFrame:
    margins = source.table("product").select(
        "product_number", to_money("margin").alias("margin")
    )
    products = dimensions(model.DIM_PRODUCT).select("product_number", "product_image")
    products = materialize(lookup(products, margins, "product_number"), "margins")
    return resolve_member(lines, products, "product_number")


def _with_measures(lines: DataFrame) -> DataFrame:
    measures = {
        "order_code": F.col("order_detail_code"),
        "unit_cost": from_cents("cost_cents"),
        "unit_price": from_cents("list_cents"),
        "unit_sale_price": from_cents("sale_cents"),
        "discount": discount("list_cents", "sale_cents"),
        "turnover": from_cents("turnover_cents"),
        "profit": from_cents("profit_cents"),
    }
    return with_amounts(lines).withColumns(measures)


def _with_unknown_members(lines: DataFrame) -> DataFrame:
    """Default null order dimension keys to the unknown member, for lines with no matching order."""
    return lines.fillna(
        UNKNOWN_MEMBER,
        ["order_method_code", *(spec.key[0] for spec in _ORDER_DIMENSION_COLUMNS)],
    )


def _build_order_details(
    lines: DataFrame, source: SourceTables, dimensions: Dimensions
) -> FactRows:
    # Look up dimension versions once per order and join the orders last, so the wide rows are never shuffled.
    lines = _with_product(
        lines.withColumn("line_product_number", F.col("product_number")),
        source,
        dimensions,
    )
    orders = _with_order_context(source.table("order_header"), dimensions)
    orders = orders.withColumnRenamed("sales_staff_code", "order_staff_code")
    return FactRows(
        _with_measures(_with_unknown_members(lookup(lines, orders, "order_number")))
    )


def _build_returned_item(
    returns: DataFrame, source: SourceTables, dimensions: Dimensions
) -> FactRows:
    # Few order lines are returned, so recompute dimension versions and measures for just those lines.
    # This is far cheaper than shuffling the wide order fact table for a join.
    reasons = dimensions(model.DIM_RETURN_REASON).select("return_reason_code")
    returns = returns.withColumn("return_date", parse_date("return_date"))
    returns = resolve_member(returns, reasons, "return_reason_code")
    lines = _with_product(
        lookup(returns, source.table("order_details"), "order_detail_code"),
        source,
        dimensions,
    )
    # Compute measures before joining the orders. If they share a stage with the four version lookups, whole-stage
    # codegen emits a method too large for the JVM to JIT-compile, and it runs interpreted for every row.
    lines = lookup(_with_measures(lines), source.table("order_header"), "order_number")
    lines = _with_unknown_members(_with_order_context(lines, dimensions))
    return FactRows(lines.withColumns(date_parts("return_date", "return_")))


def _build_product_forecast(
    forecasts: DataFrame, _: SourceTables, dimensions: Dimensions
) -> FactRows:
    df = _flag_known_members(forecasts, model.DIM_PRODUCT, dimensions)
    return _split_valid_and_rejected(
        df, model.FACT_PRODUCT_FORECAST, _product_month_checks("year", "month")
    )


def _build_inventory_levels(
    counts: DataFrame, _: SourceTables, dimensions: Dimensions
) -> FactRows:
    df = _flag_known_members(counts, model.DIM_PRODUCT, dimensions)
    return _split_valid_and_rejected(
        df,
        model.FACT_INVENTORY_LEVELS,
        _product_month_checks("inventory_year", "inventory_month"),
    )


def _build_sales_target(
    targets: DataFrame, _: SourceTables, dimensions: Dimensions
) -> FactRows:
    df = _flag_known_members(targets, model.DIM_PRODUCT, dimensions)
    df = _with_employee(
        df, dimensions, "sales_staff_code", period_start("sales_year", "sales_period")
    )
    checks = {
        **_product_month_checks("sales_year", "sales_period"),
        "unknown_employee": F.isnotnull("staff_from"),
    }
    return _split_valid_and_rejected(df, model.FACT_SALES_TARGET, checks)


def _build_satisfaction(
    ratings: DataFrame, _: SourceTables, dimensions: Dimensions
) -> FactRows:
    return _staff_records(
        ratings, dimensions, model.FACT_SATISFACTION, model.DIM_SATISFACTION_TYPE
    )


def _build_training(
    attendances: DataFrame, _: SourceTables, dimensions: Dimensions
) -> FactRows:
    return _staff_records(
        attendances, dimensions, model.FACT_TRAINING, model.DIM_COURSE
    )


def _staff_records(
    records: DataFrame, dimensions: Dimensions, fact: TableSpec, labels: TableSpec
) -> FactRows:
    """Build a yearly factless fact table. Duplicates of an accepted record are rejected as 'repeated'."""
    deduplicated = records.groupBy(records.drop("row_count").columns).agg(
        F.sum(_copies(records)).alias("row_count")
    )
    df = _flag_known_members(deduplicated, labels, dimensions)
    df = _with_employee(
        df, dimensions, "sales_representative_code", period_start("year")
    )
    checks = {
        "invalid_year": is_valid_year("year"),
        "unknown_code": F.col("is_listed"),
        "unknown_employee": F.isnotnull("staff_from"),
    }
    return _split_valid_and_rejected(df, fact, checks)


def _flag_known_members(
    df: DataFrame, spec: TableSpec, dimensions: Dimensions
) -> DataFrame:
    (key,) = spec.key
    return lookup(
        df,
        dimensions(spec).selectExpr(f"bigint({key}) AS {key}", "true AS is_listed"),
        key,
    )


def _with_employee(
    df: DataFrame, dimensions: Dimensions, code: str, day: Column
) -> DataFrame:
    with_date = df.withColumn("first_day", day)
    return with_dimension_version(
        with_date,
        model.DIM_SALES_REPRESENTATIVE,
        dimensions,
        code,
        "first_day",
        "staff_from",
    )


def _product_month_checks(year: str, month: str) -> dict[str, Column]:
    return {
        "invalid_year": is_valid_year(year),
        "invalid_month": is_valid_month(month),
        "unknown_product": F.col("is_listed"),
    }


def _copies(df: DataFrame) -> Column:
    return F.col("row_count") if "row_count" in df.columns else F.lit(1)


def _split_valid_and_rejected(
    df: DataFrame, fact: TableSpec, checks: Mapping[str, Column]
) -> FactRows:
    """Accept rows with no null key columns that pass all checks; reject the rest with the first failed check's name."""
    checks = {
        "null_key": F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in get_input_spec(fact).key)
        ),
        **checks,
    }
    reason = F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in checks.items()
        )
    )
    rejected_count = _copies(df) - reason.isNull().cast("int")
    reject_cols = {
        "reason": F.coalesce(reason, F.lit("repeated")),
        "row_count": rejected_count,
    }
    return FactRows(
        df.filter(reason.isNull()),
        rejected=df.withColumns(reject_cols).filter("row_count > 0"),
    )


_BUILDERS: Mapping[
    TableSpec, Callable[[DataFrame, SourceTables, Dimensions], FactRows]
] = {
    model.FACT_ORDER_DETAILS: _build_order_details,
    model.FACT_RETURNED_ITEM: _build_returned_item,
    model.FACT_PRODUCT_FORECAST: _build_product_forecast,
    model.FACT_INVENTORY_LEVELS: _build_inventory_levels,
    model.FACT_SALES_TARGET: _build_sales_target,
    model.FACT_SATISFACTION: _build_satisfaction,
    model.FACT_TRAINING: _build_training,
}
