"""Conform source tables to the warehouse schema by merging across systems, renaming and denormalizing.

Sites, branches and employees each exist in two systems under the same business key. Columns are coalesced:
the CRM or staff system takes precedence, and nulls fall back to the sales system.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import parse_date
from martwright.model.warehouse import ADDRESS_FIELDS, AGE_BANDS, GEOGRAPHY_FIELDS
from martwright.operators.joins import (
    flatten_snowflake,
    lookup,
    lookup_role,
    merge_sources,
    prepare_for_skew_join,
)
from martwright.sources.base import Source, SourceTables
from martwright.sources.landing import open_source
from martwright.storage.scratch import materialize

# Source-to-warehouse mapping for column names that differ.
_CONFORMED_NAMES = {
    "street": "address1",
    "addition": "address2",
    "state": "region",
    "zipcode": "postal_zone",
    "retailer_code": "customer_code",
}


def merge_sites(
    stores: DataFrame, retailer_sites: DataFrame, *extra_keys: str
) -> DataFrame:
    """Merge sites into one row per ``site_code`` and ``extra_keys``, with a ``pk_`` column per source system."""
    return merge_sources(
        _conform(stores, "customer_site_code", "site_code", "pk_customer_store"),
        _conform(retailer_sites, "retailer_site_code", "site_code", "pk_retailer_site"),
        ["site_code", *extra_keys],
    )


def merge_branches(
    offices: DataFrame, branches: DataFrame, *extra_keys: str
) -> DataFrame:
    """Merge branches into one row per ``branch_code`` and ``extra_keys``, with source keys cast to strings."""
    merged = merge_sources(
        _conform(offices, "sales_office_code", "branch_code", "pk_sales_office"),
        _conform(branches, "sales_branch_code", "branch_code", "pk_sales_branch"),
        ["branch_code", *extra_keys],
    )
    return merged.withColumns(
        {
            name: F.col(name).cast("string")
            for name in ("pk_sales_office", "pk_sales_branch")
        }
    )


def merge_employees(
    representatives: DataFrame, staff: DataFrame, *extra_keys: str
) -> DataFrame:
    """Merge employees into one row per ``staff_code`` and ``extra_keys``, treating unparseable hire dates as null."""
    hire_date = {"date_hired": parse_date("date_hired")}
    office = F.col("sales_office_code").cast("string")
    branch = F.col("sales_branch_code").cast("string")
    representatives = representatives.withColumns(
        {**hire_date, "sales_office_code": office, "pk_sales_office": office}
    )
    staff = staff.withColumns({**hire_date, "pk_sales_branch": branch}).drop(
        "sales_branch_code"
    )
    return merge_sources(
        _conform(
            representatives,
            "sales_representative_code",
            "staff_code",
            "pk_sales_representative",
        ),
        _conform(staff, "sales_staff_code", "staff_code", "pk_sales_staff"),
        ["staff_code", *extra_keys],
    )


def _conform(
    df: DataFrame, code_col: str, business_key: str, source_key: str
) -> DataFrame:
    return df.withColumnsRenamed({**_CONFORMED_NAMES, code_col: source_key}).withColumn(
        business_key, F.col(source_key)
    )


def build_geography(source: SourceTables) -> DataFrame:
    """Return the name, language, currency, flag and sales territory of each ``country_code`` in either system."""
    crm = lookup(
        source.table("crm_country"),
        source.table("sales_territory"),
        "sales_territory_code",
    )
    countries = merge_sources(
        crm.withColumnRenamed("country_en", "country"),
        source.table("country"),
        ["country_code"],
    )
    return materialize(countries.select("country_code", *GEOGRAPHY_FIELDS), "geography")


def compute_age_shares(source: SourceTables) -> DataFrame:
    """Compute the percentage of sales in each of the six age bands, per headquarters."""
    bands = source.table("age_group").selectExpr(
        "age_group_code", "concat('age', lower_age, '_', upper_age) AS band"
    )
    shares = lookup(
        source.table("sales_demographic").filter("customer_codemr IS NOT NULL"),
        bands,
        "age_group_code",
    )
    # Conditional aggregation pivots in one shuffle, whereas DataFrame.pivot needs two.
    sums = (
        F.expr(f"sum(sales_percent) FILTER (WHERE band = '{band}') AS {band}")
        for band in AGE_BANDS
    )
    return shares.groupBy("customer_codemr").agg(*sums)


def build_customer_profiles(source: SourceTables, countries: DataFrame) -> DataFrame:
    """Return each ``customer_code`` with its company and type, and its headquarters' address, segment and age shares."""
    hq_cols = (*ADDRESS_FIELDS, "phone", "fax", "country_code")
    headquarters = source.table("customer_headquarters").withColumnsRenamed(
        {name: f"hq_{name}" for name in hq_cols}
    )
    headquarters = flatten_snowflake(
        lookup_role(headquarters, countries, "country_code", "hq_"),
        (source.table("customer_segment").drop("language"), "segment_code"),
        (compute_age_shares(source), "customer_codemr"),
    )
    return flatten_snowflake(
        source.table("customer"),
        (source.table("customer_type"), "customer_type_code"),
        (prepare_for_skew_join(headquarters), "customer_codemr"),
    )


def products(source: SourceTables) -> DataFrame:
    """Return every product with its type name, line name and parsed introduction date."""
    return flatten_snowflake(
        source.table("product").withColumn(
            "introduction_date", parse_date("introduction_date")
        ),
        (source.table("product_type"), "product_type_code"),
        (source.table("product_line"), "product_line_code"),
    )


def get_product_lines(source: SourceTables) -> DataFrame:
    """Return every ``product_number`` with its product line name, or null if a lookup has no match."""
    return products(source).select("product_number", "product_line_en")


def merge_customer_sites(spark: SparkSession, source: Source) -> DataFrame:
    """Merge CRM and sales sites into one current record per site, showing which systems contain it."""
    source = open_source(spark, source)
    sites = merge_sites(source.table("customer_store"), source.table("retailer_site"))
    key_cols = ("site_code", "pk_customer_store", "pk_retailer_site", "customer_code")
    return sites.select(*key_cols, *ADDRESS_FIELDS, "country_code", "active_indicator")


def pivot_age_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each headquarters' sales shares into six age band columns, summed without normalizing and null if absent."""
    return compute_age_shares(open_source(spark, source))
