"""Builders for the nine dimensions derived from source tables."""

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import full_name
from martwright.model import warehouse as model
from martwright.model.spec import LONG, TableSpec
from martwright.operators.binding import bind_by_name
from martwright.operators.history import MIN_VALID_FROM, drop_unchanged, lookup_version
from martwright.operators.joins import UNKNOWN_MEMBER, flatten_snowflake, lookup
from martwright.operators.upsert import upsert
from martwright.plans import conformed
from martwright.plans.load_window import LoadWindow
from martwright.plans.stored_history import extend_history
from martwright.session import once_per_key, create_small_df
from martwright.sources.base import SourceTables
from martwright.storage.namespace import Namespace
from martwright.storage.scratch import materialize

# Returns the members of a dimension, excluding its unknown member.
Dimensions = Callable[[TableSpec], DataFrame]


def _build_site_snapshots(
    source: SourceTables, _: Dimensions, stores: DataFrame, retailer_sites: DataFrame
) -> DataFrame:
    # Most rows are unchanged from the previous extract, so drop them before the wide joins.
    sites = drop_unchanged(
        conformed.merge_sites(stores, retailer_sites, "extract_date"), ["site_code"]
    )
    countries = conformed.build_geography(source)
    customers = conformed.build_customer_profiles(source, countries)
    return flatten_snowflake(
        sites, (countries, "country_code"), (customers, "customer_code")
    )


def _build_contact_snapshots(
    _: SourceTables, dimensions: Dimensions, contacts: DataFrame
) -> DataFrame:
    """Build contact snapshots. Each references a site version, so a new site version counts as a contact change."""
    with_site = lookup_version(
        contacts.distinct(),
        dimensions(model.DIM_CUSTOMER_SITE),
        on=("customer_site_code", "site_code"),
        date="extract_date",
        take={
            "customer_store_sk": "customer_store_sk",
            "site_code": "site_code",
            "site_from": "valid_from",
        },
        since="opened_on",
    )
    with_name = with_site.withColumn("name", full_name("first_name", "last_name"))
    return with_name.fillna(UNKNOWN_MEMBER, ["customer_store_sk", "site_code"])


def _build_branch_snapshots(
    source: SourceTables, _: Dimensions, offices: DataFrame, branches: DataFrame
) -> DataFrame:
    merged = conformed.merge_branches(offices, branches, "extract_date")
    return lookup(merged, conformed.build_geography(source), "country_code")


def _build_employee_snapshots(
    _: SourceTables, __: Dimensions, representatives: DataFrame, staff: DataFrame
) -> DataFrame:
    return conformed.merge_employees(representatives, staff, "extract_date")


@dataclass(frozen=True)
class _Lineage:
    """The source tables of an SCD Type 2 dimension, and the function that builds snapshots from their dated extracts."""

    tables: tuple[str, ...]
    snapshots: Callable[..., DataFrame]


_LINEAGE = {
    model.DIM_CUSTOMER_SITE: _Lineage(
        ("customer_store", "retailer_site"), _build_site_snapshots
    ),
    model.DIM_CUSTOMER_CONTACT: _Lineage(
        ("customer_contact",), _build_contact_snapshots
    ),
    model.DIM_SALES_BRANCH: _Lineage(
        ("sales_office", "sales_branch"), _build_branch_snapshots
    ),
    model.DIM_SALES_REPRESENTATIVE: _Lineage(
        ("sales_representative", "sales_staff"), _build_employee_snapshots
    ),
}


def get_load_window(
    spec: TableSpec,
    source: SourceTables,
    warehouse: Namespace,
    load_date: datetime.date | None,
) -> LoadWindow:
    """Return the window of extracts not yet loaded into an SCD Type 2 dimension.

    Its rows reference the parent versions in effect on their extract date, so the window also includes parent
    extracts up to the dimension's own latest extract date.
    """
    dates = {name: source.dates_of(name) for name in _LINEAGE[spec].tables}
    eligible_dates = (
        day for days in dates.values() for day in days if day <= (load_date or day)
    )
    latest_date = max(eligible_dates, default=datetime.date.min)
    parent_tables = [
        name
        for key in spec.foreign_keys
        for name in _LINEAGE[model.WAREHOUSE_TABLES[key.parent]].tables
    ]
    for name in parent_tables:
        dates[name] = [day for day in source.dates_of(name) if day <= latest_date]
    return LoadWindow.after(
        warehouse.mark(spec.name), dates, load_date, indirect=parent_tables
    )


def build_versioned_dimension(
    spec: TableSpec,
    source: SourceTables,
    dimensions: Dimensions,
    existing: DataFrame | None = None,
    window: LoadWindow = LoadWindow(),
) -> DataFrame:
    """Build an SCD Type 2 dimension by extending its ``existing`` history with the extracts in ``window``."""
    lineage = _LINEAGE[spec]
    extracts = [window.select(source.extracts(name)) for name in lineage.tables]
    untracked_cols = (*spec.key, "valid_from", "valid_till", *model.METADATA_COLUMNS)
    tracked_cols = [name for name in spec.columns if name not in untracked_cols]
    snapshots = lineage.snapshots(source, dimensions, *extracts).select(
        *tracked_cols, "extract_date"
    )
    return extend_history(spec, existing, snapshots, window)


def build_current_dimension(
    spec: TableSpec, source: SourceTables, existing: DataFrame | None = None
) -> DataFrame:
    """Build an SCD Type 1 dimension by upserting the source rows into its ``existing`` members."""
    df = (
        conformed.products(source)
        if spec is model.DIM_PRODUCT
        else source.table(spec.name.removeprefix("dim_"))
    )
    column_types = {
        name: field.type
        for name, field in spec.fields.items()
        if name not in model.METADATA_COLUMNS
    }
    snapshot = df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
    )
    return (
        snapshot
        if existing is None
        else upsert(bind_by_name(existing, spec), snapshot, spec.key).drop("outcome")
    )


def derived_dimensions(source: SourceTables) -> Dimensions:
    """Return a function that builds dimensions on demand from the sources, for queries without a stored warehouse."""

    @once_per_key
    def build_dimension(spec: TableSpec) -> DataFrame:
        if spec.business_key:
            return materialize(
                build_versioned_dimension(spec, source, build_dimension), spec.name
            )
        return build_current_dimension(spec, source)

    return build_dimension


def stored_dimensions(warehouse: Namespace) -> Dimensions:
    """Return a function that reads a dimension as published in the warehouse at call time."""
    return lambda spec: without_unknown_member(spec, warehouse.read(spec))


def with_unknown_member(spec: TableSpec, members: DataFrame) -> DataFrame:
    """Add the unknown member that unmatched fact rows reference, if the dimension has one.

    Its keys are -1 and its attributes are null. A real member with the key -1 takes precedence.
    """
    if not model.has_unknown_member(spec):
        return members
    key_cols = [
        name
        for name, field in spec.fields.items()
        if field.required and field.type == LONG.type
    ]
    record = {
        **dict.fromkeys(key_cols, UNKNOWN_MEMBER),
        "valid_from": MIN_VALID_FROM,
        "is_unknown": True,
    }
    unknown = create_small_df(members.sparkSession, [record], spec.schema)
    if not spec.business_key:
        (key,) = spec.key
        unknown = unknown.join(
            members.filter(F.col(key) == UNKNOWN_MEMBER), key, "left_anti"
        )
    return members.withColumn("is_unknown", F.lit(False)).unionByName(unknown)


def without_unknown_member(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Filter the unknown member out of a stored dimension."""
    return (
        df.filter("NOT is_unknown").drop("is_unknown")
        if model.has_unknown_member(spec)
        else df
    )
