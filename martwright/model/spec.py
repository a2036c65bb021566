"""Types and helpers for declaring table schemas.

Parquet does not enforce keys or check constraints. A ``TableSpec`` declares them alongside the
columns, and load jobs validate them with queries before publishing.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column's Spark type and constraints."""

    type: str
    required: bool = False
    max_length: int | None = None
    domain: tuple[int, ...] = ()


BINARY = Field("binary")
BOOLEAN = Field("boolean")
DATE = Field("date")
DOUBLE = Field("double")
INT = Field("int")
LONG = Field("bigint")
MONEY = Field("decimal(15,2)")
MONEY_TOTAL = Field("decimal(25,2)")
RATE = Field("decimal(10,4)")
TEXT = Field("string")
TIMESTAMP = Field("timestamp")
INTEGER_TOTAL = Field("decimal(38,0)")


def text(max_length: int) -> Field:
    """Return a string field with a maximum length of ``max_length`` code points."""
    return replace(TEXT, max_length=max_length)


def required(field: Field) -> Field:
    """Return a non-nullable copy of ``field``."""
    return replace(field, required=True)


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``columns`` match ``parent_columns`` in a row of ``parent``, unless any of them is null."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


def foreign_key_to(parent: str, *shared_columns: str, **renamed: str) -> ForeignKey:
    """Declare a foreign key; ``renamed`` maps a column to its differently named parent column."""
    return ForeignKey(
        (*shared_columns, *renamed), parent, (*shared_columns, *renamed.values())
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, ordered columns, primary key, foreign keys and partition column.

    SCD Type 2 dimensions set ``business_key``; their ``key`` is a surrogate key.
    """

    name: str
    fields: Mapping[str, Field]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: str | None = None
    business_key: str | None = None

    @property
    def columns(self) -> list[str]:
        """Column names in declared order."""
        return list(self.fields)

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"`{name}` {field.type}" for name, field in self.fields.items()
        )

    def __repr__(self) -> str:
        return f"TableSpec({self.name!r})"
