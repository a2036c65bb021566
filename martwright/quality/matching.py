"""Reconciliation and record linkage of entities and addresses across overlapping source systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.sql_text import quote_literal, stack
from martwright.functions.text import trim_and_lower, remove_spaces_and_lower
from martwright.operators.components import connected_components
from martwright.operators.joins import (
    lookup,
    disable_broadcast,
    prepare_for_skew_join,
    union_all,
)
from martwright.operators.similarity import edit_distance_join
from martwright.session import map_in_parallel
from martwright.sources.landing import (
    BRANCH_TABLES,
    EMPLOYEE_TABLES,
    LAYOUT,
    SITE_TABLES,
    Landing,
)
from martwright.storage.scratch import materialize

# Maps each entity to its tables in the sales system and in the other system.
OVERLAPPING_TABLES = {
    "site": SITE_TABLES,
    "branch": BRANCH_TABLES,
    "employee": EMPLOYEE_TABLES,
}


def source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find current members present in only one system, and attributes whose non-null values conflict.

    A conflict is ``cosmetic`` if the values differ only in case or leading and trailing spaces.
    """
    landing = Landing(spark, folder)
    diff_df = union_all(
        map_in_parallel(
            spark, lambda entity: _find_conflicts(landing, entity), OVERLAPPING_TABLES
        )
    )
    return diff_df.withColumn(
        "cosmetic",
        trim_and_lower("sales_value").eqNullSafe(trim_and_lower("other_value")),
    )


def _find_conflicts(landing: Landing, entity: str) -> DataFrame:
    tables = dict(
        zip(
            ("sales", "other"),
            (
                landing.latest(LAYOUT[name][0], name)
                for name in OVERLAPPING_TABLES[entity]
            ),
        )
    )
    key_col, *attributes = (
        name
        for name in tables["sales"].columns
        if name not in ("source_table", "extract_date")
    )
    sales_df, other_df = (
        df.distinct().select(key_col, F.struct(attributes)).toDF("code", system)
        for system, df in tables.items()
    )
    comparisons = [
        (
            "sales IS NULL OR other IS NULL",
            "'code'",
            *(f"nvl2({system}, string(code), NULL)" for system in tables),
        ),
        *(
            (
                f"sales.{name} <> other.{name}",
                quote_literal(name),
                f"string(sales.{name})",
                f"string(other.{name})",
            )
            for name in attributes
        ),
    ]
    compared_df = sales_df.join(other_df, "code", "full_outer").selectExpr(
        f"'{entity}' AS entity",
        "code",
        stack(comparisons, "differs", "attribute", "sales_value", "other_value"),
    )
    return compared_df.filter("differs").drop("differs")


def match_sites_across_systems(
    spark: SparkSession, folder: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy match each current sales site to the CRM store with the most similar address, regardless of code.

    The warehouse assumes that equal codes identify the same site; this crosswalk tests that assumption.
    Candidates share the site's country and city and have a street within edit distance ``max_edits``. Ties
    prefer the site's own code, then the lowest code. Addresses are deduplicated before comparison.
    """
    blocking_keys = ["country_code", "city"]
    address_cols = ["country_code", "city", "street"]
    current_df = Landing(spark, folder).latest("premises", *SITE_TABLES)
    normalized = {
        "code": F.col("premises_code"),
        "city": trim_and_lower("city"),
        "street": trim_and_lower("address1"),
    }
    current_df = materialize(
        current_df.withColumns(normalized)
        .select("source_table", "code", *address_cols)
        .distinct(),
        "sites",
    )
    sites_df, stores_df = (
        current_df.filter(F.col("source_table") == name).drop("source_table")
        for name in SITE_TABLES
    )

    store_addresses_df = (
        stores_df.dropna()
        .groupBy(address_cols)
        .agg(F.count("*").alias("stores"), F.min("code").alias("first_store"))
    )
    similar_df = edit_distance_join(
        sites_df.select(address_cols).dropna().distinct(),
        store_addresses_df,
        blocking_keys,
        "street",
        max_edits,
    )
    candidates_df = similar_df.groupBy(address_cols).agg(
        F.sum("stores").alias("candidate_count"),
        F.min(F.struct("edits", "first_store")).alias("best"),
    )

    stores_by_code_df = disable_broadcast(
        stores_df.select("code", *blocking_keys, F.col("street").alias("own_street"))
    )
    matched_df = lookup(
        lookup(sites_df, stores_by_code_df, ["code", *blocking_keys]),
        disable_broadcast(prepare_for_skew_join(candidates_df)),
        address_cols,
    )
    same_code_is_best = F.levenshtein("street", "own_street", max_edits) == F.col(
        "best.edits"
    )
    return matched_df.select(
        F.col("code").alias("retailer_site_code"),
        F.when(same_code_is_best, F.col("code"))
        .otherwise(F.col("best.first_store"))
        .alias("customer_site_code"),
        F.col("best.edits").alias("edit_distance"),
        F.zeroifnull("candidate_count").alias("candidate_count"),
    )


def link_duplicate_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Group site codes that ever shared an address in either system, directly or transitively.

    Addresses are compared by country, street and postcode, ignoring case and all spaces. Each group
    is identified by its lowest code.
    """
    address_cols = ["country_code", "street", "postcode"]
    extracts_df = Landing(spark, folder).landed("premises", *SITE_TABLES)
    addresses_df = extracts_df.select(
        "premises_code",
        "country_code",
        remove_spaces_and_lower("address1"),
        remove_spaces_and_lower("postal_zone"),
    )
    addresses_df = materialize(
        addresses_df.toDF("site_code", *address_cols).distinct(), "residents"
    )

    # Link each site to the lowest code at its address to connect them without generating every pair.
    code_bounds = F.min("site_code").alias("first"), F.max("site_code").alias("last")
    bounds_df = addresses_df.dropna().groupBy(address_cols).agg(*code_bounds)
    edges_df = addresses_df.join(
        materialize(bounds_df.filter("first < last"), "shared-addresses"), address_cols
    )
    components_df = connected_components(edges_df, "site_code", "first").toDF(
        "site_code", "group_code"
    )

    sizes_df = components_df.groupBy("group_code").agg(F.count("*").alias("group_size"))
    sites_df = lookup(
        addresses_df.select("site_code").distinct(),
        components_df.join(prepare_for_skew_join(sizes_df), "group_code"),
        "site_code",
    )
    return sites_df.select(
        "site_code",
        F.coalesce("group_code", "site_code").alias("group_code"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
