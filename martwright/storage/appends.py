"""Append-only tables that use tiered compaction to keep partition and file counts low.

Partitions are slots arranged in levels. An append writes to a slot of the lowest level, but every ``FOLD``-th
writes to a slot of the next level and compacts the lower levels into it, which frees their slots. The slots of the
highest level are never compacted. A row is thus rewritten at most ``LEVELS`` times, and appending once a minute
for a year leaves fewer than 200 partitions.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.model.spec import LONG, TableSpec
from martwright.storage.namespace import Draft, Namespace

FOLD = 16
LEVELS = 3
BATCH_COLUMNS = ("batch_id", "slot")


def partition_by_batch(spec: TableSpec) -> TableSpec:
    """Return an append-only table spec, partitioned by ``slot``, in which each row records its ``batch_id``."""
    return replace(
        spec,
        fields={**spec.fields, **dict.fromkeys(BATCH_COLUMNS, LONG)},
        partition_by="slot",
    )


def stage_append(target: Namespace, spec: TableSpec, df: DataFrame) -> Draft:
    """Stage the next append to a table declared with ``partition_by_batch``.

    Files are sorted by the table's key to enable data skipping in key range scans.
    """
    batch_id = int(target.mark(spec.name) or -1) + 1
    level, counter = 0, batch_id + 1
    while level < LEVELS and counter % FOLD == 0:
        level, counter = level + 1, counter // FOLD
    slot = level * FOLD + (counter % FOLD if level < LEVELS else counter)

    # The target slot is empty unless the batch counter was reset, in which case its rows must be preserved.
    compacted_slots = [*range(level * FOLD), slot]
    existing_df = (
        target.read(spec).filter(F.col("slot").isin(compacted_slots)).drop("slot")
    )
    df = existing_df.unionByName(
        df.withColumn("batch_id", F.lit(batch_id)).select(existing_df.columns)
    )
    df = df.repartitionByRange(*spec.key) if level else df
    df = df.sortWithinPartitions(*spec.key).withColumn("slot", F.lit(slot))
    return target.stage_partitions(spec, df, replaces=compacted_slots).marked(batch_id)
