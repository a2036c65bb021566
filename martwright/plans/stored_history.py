"""Tables that persist state across loads: SCD Type 2 histories, SCD Type 1 tables and surrogate key maps."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.model.spec import DATE, INT, LONG, TEXT, TableSpec
from martwright.operators.history import (
    build_history,
    diff_snapshots,
    merge_history,
    reprocess_last_day,
)
from martwright.operators.numbering import get_max_key, mint_keys, add_row_numbers
from martwright.operators.upsert import get_latest_per_key, upsert
from martwright.plans.load_window import LoadWindow
from martwright.sources.landing import Landing, get_pool_tables
from martwright.storage.namespace import Namespace

_PREMISES_FIELDS = {
    "customer_code": LONG,
    **dict.fromkeys(("address1", "address2", "city", "region", "postal_zone"), TEXT),
    "country_code": LONG,
    "active_indicator": LONG,
}
_VALIDITY_FIELDS = {"valid_from": DATE, "valid_till": DATE}
_CONTACT_FIELDS = {
    "premises_code": LONG,
    **dict.fromkeys(
        (
            "first_name",
            "last_name",
            "position_en",
            "extension",
            "fax",
            "email",
            "gender",
        ),
        TEXT,
    ),
}

STORE_HISTORY = TableSpec(
    "store_history",
    {
        "version_sk": LONG,
        "premises_code": LONG,
        **_PREMISES_FIELDS,
        **_VALIDITY_FIELDS,
        "opened_on": DATE,
    },
    key=("version_sk",),
    business_key="premises_code",
)
PREMISES_HISTORY = TableSpec(
    "premises_history",
    {
        "source_table": TEXT,
        "premises_code": LONG,
        "version_no": INT,
        **_PREMISES_FIELDS,
        **_VALIDITY_FIELDS,
    },
    key=("source_table", "premises_code", "version_no"),
)
CURRENT_CONTACTS = TableSpec(
    "current_contacts",
    {
        "customer_contact_code": LONG,
        **_CONTACT_FIELDS,
        "last_seen": DATE,
        "outcome": TEXT,
    },
    key=("customer_contact_code",),
)
PERSON_KEYS = TableSpec(
    "person_keys",
    {
        "source_table": TEXT,
        "person_code": LONG,
        "first_seen": DATE,
        "surrogate_key": LONG,
    },
    key=("source_table", "person_code"),
)


def extend_history(
    spec: TableSpec,
    existing_df: DataFrame | None,
    snapshots: DataFrame,
    window: LoadWindow,
) -> DataFrame:
    """Merge the window's snapshots into the existing history, if any, and assign surrogate keys to new versions.

    Versions closed before the window are passed through unchanged.
    """
    (surrogate_key,), business_key = spec.key, [spec.business_key]
    version_key = [*business_key, "opened_on"]
    if existing_df is None:
        return mint_keys(
            build_history(snapshots, business_key), surrogate_key, version_key
        )
    if window.redoes_first_day:
        is_final = F.ifnull(F.col("valid_till") < window.first_day, F.lit(False))
        merged_df = reprocess_last_day(
            existing_df.filter(~is_final),
            snapshots,
            business_key,
            surrogate_key,
            window.first_day,
        )
    else:
        is_final = F.isnotnull("valid_till")
        merged_df = merge_history(
            existing_df.filter(~is_final), snapshots, business_key, surrogate_key
        )
    keyed_df = mint_keys(
        merged_df,
        surrogate_key,
        version_key,
        after=get_max_key(existing_df, surrogate_key),
    )
    return keyed_df.unionByName(existing_df.filter(is_final).select(keyed_df.columns))


def merge_snapshots(
    target: Namespace,
    spec: TableSpec,
    snapshots: DataFrame,
    load_date: datetime.date | None = None,
) -> DataFrame:
    """Merge snapshots up to ``load_date`` (by default, the latest) into a history table, and return it.

    A snapshot for the last loaded date corrects that date. Raise ``StaleSnapshotError`` if an older snapshot has
    not been loaded yet, or if all snapshots are older.
    """
    # Safe to collect: at most one row per calendar day.
    days = [day for (day,) in snapshots.select("extract_date").distinct().collect()]
    window = LoadWindow.after(target.mark(spec.name), {"the snapshot": days}, load_date)
    history = extend_history(
        spec, target.read_if_present(spec), window.select(snapshots).distinct(), window
    )
    return target.replace(spec, history, mark=window.mark)


def upsert_snapshots(
    target: Namespace, spec: TableSpec, snapshots: DataFrame
) -> DataFrame:
    """Upsert the latest snapshot row per key into a stored table, and return the table.

    The table records each member's ``last_seen`` date and the ``outcome`` of this upsert. Rows
    older than ``last_seen`` are ignored, so snapshots may arrive out of order.
    """
    target.create([spec])
    latest_df = get_latest_per_key(
        snapshots, spec.key, ["extract_date"]
    ).withColumnRenamed("extract_date", "last_seen")
    return target.replace(
        spec, upsert(target.read(spec), latest_df, spec.key, as_of="last_seen")
    )


def scd1_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 1 table from the earlier contact extracts, upsert the latest one, and return the result."""
    landing = Landing(spark, folder)
    target = Namespace.scratch(spark, "history")
    earlier_landing = landing.before(landing.latest_extract_date("customer_contact"))
    for extracts in (
        earlier_landing.landed("person", "customer_contact"),
        landing.latest("person", "customer_contact"),
    ):
        contacts = extracts.select(
            F.col("person_code").alias("customer_contact_code"),
            *_CONTACT_FIELDS,
            "extract_date"
        )
        upsert_snapshots(target, CURRENT_CONTACTS, contacts)
    return target.read(CURRENT_CONTACTS)


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history from the earlier store extracts, merge the latest one, and return the result.

    Each version's ``outcome`` indicates whether the last merge 'opened', 'closed' or 'kept' it.
    """
    landing = Landing(spark, folder)
    target = Namespace.scratch(spark, "history")
    latest_date = landing.latest_extract_date("customer_store")
    stores = landing.landed("premises", "customer_store").select(
        "premises_code", *_PREMISES_FIELDS, "extract_date"
    )
    if latest_date:
        merge_snapshots(
            target, STORE_HISTORY, stores, latest_date - datetime.timedelta(days=1)
        )
    outcome = (
        F.when(F.col("opened_on") == latest_date, "opened")
        .when(F.col("valid_till") == latest_date, "closed")
        .otherwise("kept")
    )
    return (
        merge_snapshots(target, STORE_HISTORY, stores, latest_date)
        .withColumn("outcome", outcome)
        .drop("opened_on")
    )


def scd2_backfill(
    spark: SparkSession, folder: str, target: Namespace | None = None
) -> DataFrame:
    """Rebuild and store the numbered versions of every site and branch, per system, from all extracts."""
    key = ["source_table", "premises_code"]
    history = build_history(
        Landing(spark, folder)
        .landed("premises", *get_pool_tables("premises"))
        .distinct(),
        key,
    )
    numbered_df = history.withColumn(
        "version_no", F.row_number().over(Window.partitionBy(key).orderBy("opened_on"))
    )
    return (target or Namespace.scratch(spark, "history")).replace(
        PREMISES_HISTORY, numbered_df
    )


def assign_surrogate_keys(
    spark: SparkSession, folder: str, target: Namespace | None = None
) -> DataFrame:
    """Assign consecutive surrogate keys to employees and contacts in order of first appearance, and store the map.

    Later runs against the same ``target`` only assign keys to people who are not in the map yet.
    """
    target = target or Namespace.scratch(spark, "history")
    business_key = list(PERSON_KEYS.key)
    existing_keys = target.read_if_present(PERSON_KEYS)
    people = Landing(spark, folder).landed("person", *get_pool_tables("person"))
    members = people.groupBy(business_key).agg(
        F.min("extract_date").alias("first_seen")
    )
    if existing_keys is not None:
        members = members.join(existing_keys, business_key, "left_anti")
    new_keys = add_row_numbers(
        members,
        ["first_seen", *business_key],
        "surrogate_key",
        after=get_max_key(existing_keys, "surrogate_key"),
    )
    return target.replace(
        PERSON_KEYS,
        new_keys if existing_keys is None else existing_keys.unionByName(new_keys),
    )


def extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive inserts, updates and deletes by diffing the full employee and contact extracts."""
    people = Landing(spark, folder).landed("person", *get_pool_tables("person"))
    return diff_snapshots(people.distinct(), "source_table", "person_code")
