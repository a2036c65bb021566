"""Helpers for running vectorised functions over a column in size-bounded chunks, regardless of text length."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.arrays import get_lengths, iter_batch_slices
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import new_scratch_path

BatchFunction = Callable[[pa.Array], Sequence]
"""Takes a chunk of a column and returns one array or list of the same length per output column."""

MAX_CHUNK_BYTES = 8 << 20


def get_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame,
    column: str,
    batch_fn: BatchFunction,
    schema: str,
    max_chunk_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``batch_fn`` to ``column``, replacing any with the same name.

    Only the input column is serialised to Python; the others stay in the JVM and can still be pruned.
    """
    output_schema = arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk_slice in iter_batch_slices(get_lengths(values), max_chunk_bytes):
                yield to_record_batch(
                    batch_fn(values[chunk_slice]), output_schema
                ).to_struct_array()

    result_column = get_temp_column_name(df, "computed")
    output_columns = {name: F.col(result_column)[name] for name in output_schema.names}
    return (
        df.withColumn(result_column, compute_udf(column))
        .withColumns(output_columns)
        .drop(result_column)
    )


def split_into_blocks(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    batch_fn: BatchFunction,
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Materialise each document's ``block``, ``row`` within it, ``id`` and the columns computed from its text.

    A block holds consecutive documents from one input partition with at most ``block_bytes`` of text, or a single
    oversized document. Building blocks therefore needs no shuffle, and duplicate or null ids cannot cause skew.
    """
    schema = f"block long, row int, id long, {schema}"
    output_schema = arrow_schema(schema)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(get_lengths(batch["text"]), block_bytes)
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            index_columns = np.full(len(block), block_id), np.arange(len(block))
            yield to_record_batch(
                [*index_columns, block["id"], *batch_fn(block["text"])], output_schema
            )

    input_df = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )
    return write_bucketed_by_block(input_df.mapInArrow(assign_blocks, schema))


def write_bucketed_by_block(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, bucketed by ``block`` so that grouping by it needs no shuffle.

    The catalog table only provides Spark with the bucketing metadata. Dropping it leaves the files in place.
    """
    spark = df.sparkSession
    table = f"blocks_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = df.write.bucketBy(num_buckets, "block")
    writer.saveAsTable(
        table, "parquet", path=new_scratch_path(spark, "blocks"), compression="zstd"
    )
    bucketed_df = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return bucketed_df
