"""Streaming upserts from CSV feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.model.staging import Feed
from martwright.plans.feed_corrections import (
    get_corrected_spec,
    get_quarantine_spec,
    stage_corrections,
)
from martwright.sources.csv_files import located_lines, number_lines
from martwright.storage.namespace import Draft, Namespace
from martwright.streaming.batches import start_micro_batches


def read_csv_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files arriving in ``folder`` as a stream of raw lines for ``start_feed``."""
    return located_lines(spark.readStream.text(folder))


def start_feed(
    lines_df: DataFrame, feed: Feed, target: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record per key into the feed's corrected table, and quarantine malformed lines.

    ``lines_df`` comes from ``read_csv_stream``, or is a stream of numbered lines in which each batch
    contains whole files. A late-arriving file never overwrites records from one whose name sorts later.
    """

    def stage_batch(batch_df: DataFrame) -> list[Draft]:
        numbered_df = (
            batch_df
            if "line_no" in batch_df.columns
            else number_lines(batch_df, feed.name)
        )
        return stage_corrections(target, feed, numbered_df)

    return start_micro_batches(
        lines_df,
        target,
        [get_corrected_spec(feed), get_quarantine_spec(feed)],
        stage_batch,
        interval,
    )
