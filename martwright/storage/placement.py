"""Register catalog tables over Parquet directories and update their locations. All operations are idempotent."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from martwright.functions.sql_text import identifier, quote_literal
from martwright.model.spec import TableSpec
from martwright.session import map_in_parallel


@dataclass(frozen=True)
class Placement:
    """A table's storage location. ``partitions`` maps partition names such as ``year=2024`` to their directories."""

    schema: str
    folder: str
    partition_columns: list[str]
    partitions: dict[str, str] = field(default_factory=dict)
    mark: str | None = None

    @classmethod
    def of(cls, spec: TableSpec, folder: str) -> "Placement":
        """Create a placement for ``spec`` at ``folder``, with no partitions yet."""
        return cls(
            spec.schema, folder, [spec.partition_by] if spec.partition_by else []
        )


def register_table(spark: SparkSession, table: str, placement: Placement) -> None:
    """Create an external table over existing files."""
    columns = ", ".join(map(identifier, placement.partition_columns))
    partitioning = f"PARTITIONED BY ({columns})" if columns else ""
    location = f"LOCATION {quote_literal(placement.folder)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({placement.schema}) USING parquet {partitioning} {location}"
    )
    _add_partitions(spark, table, placement.partitions)


def repoint_table(
    spark: SparkSession, table: str, placement: Placement, previous: Placement | None
) -> None:
    """Update the location of a table and of any partitions that changed since its ``previous`` placement."""
    if previous and previous.schema != placement.schema:
        _add_columns(spark, table, placement.schema)
    existing = previous.partitions if previous else {}
    changed = {
        name: path
        for name, path in placement.partitions.items()
        if existing.get(name) != path
    }
    _add_partitions(
        spark,
        table,
        {name: path for name, path in changed.items() if name not in existing},
    )
    locations = {
        table: placement.folder,
        **{
            f"{table} {_format_partition_clause(name)}": path
            for name, path in changed.items()
        },
    }
    map_in_parallel(
        spark,
        spark.sql,
        (
            f"ALTER TABLE {target} SET LOCATION {quote_literal(path)}"
            for target, path in locations.items()
        ),
    )


def _add_columns(spark: SparkSession, table: str, schema: str) -> None:
    """Add any columns in ``schema`` that are missing from the catalog table."""
    existing_columns = spark.table(table).columns
    if new_columns := StructType(
        [
            column
            for column in StructType.fromDDL(schema)
            if column.name not in existing_columns
        ]
    ):
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({new_columns.toDDL()})")


def _add_partitions(
    spark: SparkSession, table: str, partitions: Mapping[str, str]
) -> None:
    if clauses := " ".join(
        f"{_format_partition_clause(name)} LOCATION {quote_literal(path)}"
        for name, path in partitions.items()
    ):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clauses}")


def _format_partition_clause(name: str) -> str:
    pairs = (segment.split("=", 1) for segment in name.split("/"))
    values = ", ".join(
        f"{identifier(column)} = {quote_literal(unquote(value))}"
        for column, value in pairs
    )
    return f"PARTITION ({values})"
