"""Lenient feed loading: accept every well-formed line and keep the latest record per key.

The staging load rejects a whole file for one malformed line or existing key. That suits initial loads,
but it also rejects corrections. This load quarantines malformed lines and upserts the valid ones.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model.spec import LONG, TEXT, TableSpec
from martwright.model.staging import FORECAST_FEED, Feed
from martwright.operators.numbering import add_running_totals
from martwright.plans.calendar import PERIOD_COLUMNS
from martwright.plans.feed_load import quarantine_table
from martwright.session import map_in_parallel
from martwright.sources.feeds import ParsedFeed, parse_feed
from martwright.sources.landing import Landing
from martwright.storage.appends import partition_by_batch, stage_append
from martwright.storage.monthly import partition_by_month, stage_monthly_merge
from martwright.storage.namespace import Draft, Namespace


def get_corrected_spec(feed: Feed) -> TableSpec:
    """Return the spec of the corrected table, which has one row per key.

    Each row holds the latest record, by file name and line number, and the earliest in its ``first_`` columns.
    """
    fields = {**feed.table.fields, "file_name": TEXT, "line_no": LONG}
    first_fields = {
        f"first_{name}": field
        for name, field in fields.items()
        if name not in feed.table.key
    }
    return partition_by_month(
        TableSpec(
            f"{feed.name}_corrected", {**fields, **first_fields}, key=feed.table.key
        )
    )


def get_quarantine_spec(feed: Feed) -> TableSpec:
    """Return the spec of the lenient load's quarantine table, to which each merge appends new malformed lines."""
    return partition_by_batch(
        replace(
            quarantine_table(feed),
            name=f"{feed.name}_skipped",
            key=("file_name", "line_no"),
        )
    )


def stage_corrections(
    target: Namespace, feed: Feed, raw_lines: DataFrame
) -> list[Draft]:
    """Stage a merge of complete files into the feed's corrected and quarantine tables.

    Rows carry their source file and line number, so the merge is idempotent and independent of
    the order in which files are merged.
    """
    parsed = parse_feed(feed, raw_lines)
    return map_in_parallel(
        target.spark,
        lambda stage_fn: stage_fn(target, parsed),
        [_stage_valid_lines, _stage_malformed_lines],
    )


def _stage_valid_lines(target: Namespace, parsed: ParsedFeed) -> Draft:
    spec = get_corrected_spec(parsed.feed)
    value_columns = [name for name in parsed.good_lines.columns if name not in spec.key]
    first_columns = [f"first_{name}" for name in value_columns]

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        aggregates = F.max(F.struct(value_columns)).alias("last"), F.min(
            F.struct(first_columns)
        ).alias("first")
        return (
            df.groupBy("period", *spec.key)
            .agg(*aggregates)
            .select("period", *spec.key, "last.*", "first.*")
        )

    changes = parsed.good_lines.withColumns(
        dict(zip(first_columns, map(F.col, value_columns)))
    )
    return stage_monthly_merge(
        target, spec, changes, PERIOD_COLUMNS[parsed.feed.name], aggregate_by_key
    )


def _stage_malformed_lines(target: Namespace, parsed: ParsedFeed) -> Draft:
    spec = get_quarantine_spec(parsed.feed)
    new_bad_lines = parsed.bad_lines.join(
        target.read(spec), list(spec.key), "left_anti"
    )
    return stage_append(target, spec, new_bad_lines)


def merge_corrections(target: Namespace, feed: Feed, raw_lines: DataFrame) -> None:
    """Merge complete files into the feed's corrected table, creating it if it does not exist."""
    target.create([get_corrected_spec(feed), get_quarantine_spec(feed)])
    target.publish(stage_corrections(target, feed, raw_lines))


def upsert_forecast_corrections(
    spark: SparkSession, folder: str, target: Namespace | None = None
) -> DataFrame:
    """Upsert all landed forecast files and return the latest and first forecast per product and month.

    Files are merged in two batches: the older half first, then the newer half as corrections.
    """
    target = target or Namespace.scratch(spark, "feeds")
    lines = Landing(spark, folder).read_lines(FORECAST_FEED)
    files, totals = add_running_totals(
        lines.select("file_name").distinct(), ["file_name"], place=F.lit(1)
    )
    (cutoff_file,) = (
        files.filter(F.col("place") * 2 <= totals["place"])
        .agg(F.max("file_name"))
        .first()
    )
    is_older = F.col("file_name") <= (cutoff_file or "")
    for batch in (lines.filter(is_older), lines.filter(~is_older)):
        merge_corrections(target, FORECAST_FEED, batch)
    return target.read(get_corrected_spec(FORECAST_FEED)).select(
        *FORECAST_FEED.table.columns,
        F.col("first_expected_volume").alias("first_volume"),
        "file_name",
    )
