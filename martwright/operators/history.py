"""Build slowly changing dimension (SCD) Type 2 histories from dated snapshots.

A snapshot row has key columns, ``extract_date`` and attributes. A version is valid from ``valid_from``
(inclusive) to ``valid_till`` (exclusive, null for the current version), and ``opened_on`` records the
extract in which it first appeared. Any attribute change, by exact null-safe comparison, opens a new
version; a key missing from an extract is not expired. A key's first version is backdated to
``MIN_VALID_FROM``, so that facts older than the first extract still match a version.

Snapshots must contain one row per key and date, so the number of dates bounds each window partition.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.storage.scratch import materialize

MIN_VALID_FROM = datetime.date(1900, 1, 1)


class StaleSnapshotError(ValueError):
    """Raised when a snapshot is older than the history it would extend; rebuild the history instead."""


def drop_unchanged(snapshots: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep each key's first snapshot row and every row that differs from the previous one."""
    previous_state = F.lag("_state").over(
        Window.partitionBy(*key).orderBy("extract_date")
    )
    return (
        snapshots.select(
            *key,
            "extract_date",
            F.struct(*_get_attribute_columns(snapshots, key)).alias("_state"),
        )
        .withColumn("_changed", ~previous_state.eqNullSafe(F.col("_state")))
        .filter("_changed")
        .select(*key, "extract_date", "_state.*")
    )


def build_history(snapshots: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build the full version history from any number of snapshots in a single shuffle."""
    window = Window.partitionBy(*key).orderBy("extract_date")
    is_first = F.lag("extract_date").over(window).isNull()
    bounds = {
        "valid_from": F.when(is_first, MIN_VALID_FROM).otherwise(F.col("extract_date")),
        "valid_till": F.lead("extract_date").over(window),
    }
    return (
        drop_unchanged(snapshots, key)
        .withColumns(bounds)
        .withColumnRenamed("extract_date", "opened_on")
    )


def merge_history(
    current: DataFrame, snapshots: DataFrame, key: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Merge snapshots into the ``current`` versions. They must not predate the history's latest snapshot.

    Existing versions keep their ``surrogate_key``; new ones get null, to be assigned a key later.
    A snapshot dated on the day that a key's current version was opened is a correction: it overwrites
    that version's attributes.
    """
    state = F.struct(*_get_attribute_columns(snapshots, key)).alias("_state")
    current = current.select(*key, surrogate_key, "valid_from", "opened_on", state)
    incoming = snapshots.select(*key, F.col("extract_date").alias("opened_on"), state)
    events = current.unionByName(incoming, allowMissingColumns=True).withColumn(
        "_new", F.isnull(surrogate_key)
    )

    window = Window.partitionBy(*key).orderBy("opened_on", "_new")
    opened_on = F.col("opened_on")
    previous_opened_on = F.lag("opened_on").over(window)
    is_new = F.col("_new")
    is_correction = previous_opened_on.eqNullSafe(opened_on)
    is_superseded = F.lead("opened_on").over(window).eqNullSafe(opened_on)
    has_changed = ~F.lag("_state").over(window).eqNullSafe(F.col("_state"))
    flagged_events = events.withColumns(
        {
            "_keep": F.when(is_new, is_correction | has_changed).otherwise(
                ~is_superseded
            ),
            surrogate_key: F.when(
                is_correction, F.lag(surrogate_key).over(window)
            ).otherwise(F.col(surrogate_key)),
            "valid_from": F.when(~is_new, F.col("valid_from"))
            .when(is_correction, F.lag("valid_from").over(window))
            .when(previous_opened_on.isNull(), MIN_VALID_FROM)
            .otherwise(opened_on),
        }
    )
    versions = flagged_events.filter("_keep").withColumn(
        "valid_till", F.lead("opened_on").over(window)
    )
    return versions.select(
        *key, surrogate_key, "_state.*", "valid_from", "valid_till", "opened_on"
    )


def reprocess_last_day(
    recent: DataFrame,
    snapshots: DataFrame,
    key: Sequence[str],
    surrogate_key: str,
    day: datetime.date,
) -> DataFrame:
    """Roll back the history's last ``day``, then reapply that day's full snapshot with ``merge_history``.

    ``recent`` contains the current versions and those expired on that day. A version that is recreated
    keeps its surrogate key, and one that is not recreated is removed.
    """
    old_keys = recent.filter(F.col("opened_on") == day).select(
        *key, "opened_on", F.col(surrogate_key).alias("_undone")
    )
    merged = merge_history(
        recent.filter(F.col("opened_on") < day), snapshots, key, surrogate_key
    )
    merged = merged.join(old_keys, [*key, "opened_on"], "left")
    return merged.withColumn(surrogate_key, F.coalesce(surrogate_key, "_undone")).drop(
        "_undone"
    )


def is_valid_on(day: datetime.date | None) -> Column:
    """Return a predicate that matches versions valid on ``day``, or current versions if ``day`` is None."""
    is_open = F.isnull("valid_till")
    return (
        is_open
        if day is None
        else (F.col("valid_from") <= day) & (is_open | (F.col("valid_till") > day))
    )


def lookup_version(
    df: DataFrame,
    history: DataFrame,
    on: tuple[str, str],
    date: str,
    take: Mapping[str, str],
    since: str = "valid_from",
) -> DataFrame:
    """Point-in-time join each row to the version valid on its ``date``. Unmatched rows get nulls.

    ``on`` names the join key in ``df`` and in ``history``; ``take`` maps output column names to history
    columns. With ``since="opened_on"``, dates before a member's first extract do not match. This is an
    equi-join on the key, so each row is compared only with the versions of its own member.
    """
    row_key, history_key = on
    versions = history.selectExpr(
        f"{history_key} AS _member",
        f"{since} AS _since",
        "valid_till AS _till",
        *(f"{column} AS {alias}" for alias, column in take.items()),
    )
    join_condition = F.expr(
        f"{row_key} = _member AND {date} >= _since AND (_till IS NULL OR {date} < _till)"
    )
    return df.join(versions, join_condition, "left").drop("_member", "_since", "_till")


def diff_snapshots(snapshots: DataFrame, series_col: str, key: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive full extracts of each series.

    For updates, ``changed_columns`` lists the changed attributes in column order.
    """
    attributes = _get_attribute_columns(snapshots, [series_col, key])
    series_window = Window.partitionBy(series_col).orderBy("extract_date")
    adjacent_dates = {
        "_previous_extract": F.lag("extract_date").over(series_window),
        "_next_extract": F.lead("extract_date").over(series_window),
    }
    extracts = materialize(
        snapshots.select(series_col, "extract_date")
        .distinct()
        .withColumns(adjacent_dates),
        "extracts",
    )

    key_window = Window.partitionBy(series_col, key).orderBy("extract_date")
    records = snapshots.select(
        series_col, key, "extract_date", F.struct(*attributes).alias("_state")
    )
    records = records.withColumns(
        {
            "_last_seen": F.lag("extract_date").over(key_window),
            "_last_state": F.lag("_state").over(key_window),
            "_next_seen": F.lead("extract_date").over(key_window),
        }
    ).join(extracts, [series_col, "extract_date"])

    in_previous_extract = F.col("_last_seen") == F.col("_previous_extract")
    changed_columns = (
        F.expr(f"if(_state.{name} <=> _last_state.{name}, NULL, '{name}')")
        for name in attributes
    )
    upsert_event = F.struct(
        F.col("extract_date"),
        F.when(
            in_previous_extract,
            F.when(F.col("_state") != F.col("_last_state"), "updated"),
        )
        .when(F.isnotnull("_previous_extract"), "inserted")
        .alias("change_type"),
        F.when(in_previous_extract, F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
    delete_event = F.struct(
        F.col("_next_extract").alias("extract_date"),
        F.when(
            ~F.col("_next_seen").eqNullSafe(F.col("_next_extract")), "deleted"
        ).alias("change_type"),
        F.lit(None).cast("string").alias("changed_columns"),
    )
    changes = records.select(
        series_col, key, F.inline(F.array(upsert_event, delete_event))
    )
    return changes.filter(F.isnotnull("change_type")).select(
        series_col, "extract_date", key, "change_type", "changed_columns"
    )


def _get_attribute_columns(snapshots: DataFrame, key: Sequence[str]) -> list[str]:
    return [name for name in snapshots.columns if name not in (*key, "extract_date")]
