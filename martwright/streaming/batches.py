"""Read incoming files as a stream and apply each micro-batch to the target tables exactly once.

State is kept in tables rather than in the state store. No watermark could bound it, since a row may
be arbitrarily late, and batch joins can use adaptive query execution to handle skewed keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.model.spec import TableSpec
from martwright.storage.namespace import Draft, Namespace
from martwright.storage.scratch import scratch_scope

StageBatch = Callable[[DataFrame], Sequence[Draft]]


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the given schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def start_micro_batches(
    stream_df: DataFrame,
    target: Namespace,
    tables: Sequence[TableSpec],
    stage_batch: StageBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that stages each micro-batch with ``stage_batch`` and publishes the drafts together.

    The first draft must belong to ``tables[0]``, which also names the checkpoint. That draft records the batch
    ID, so a batch that Spark replays after a restart is detected and skipped. The query triggers
    every ``interval``, such as '1 minute'; without one it processes all available data and stops.
    """
    table_name = tables[0].name
    target.create(tables)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if target.mark(table_name) == str(batch_id):
            return
        with scratch_scope(target.spark):
            first_draft, *other_drafts = stage_batch(batch_df)
            target.publish([first_draft.marked(batch_id), *other_drafts])

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{target.location}/streams/{table_name}"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
