"""Map source columns and types to a declared table schema."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.model.spec import TableSpec

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class BindingError(ValueError):
    """Raised when the source columns do not match the target table's schema."""


def bind_by_position(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename columns to the target schema by position, ignoring their source names."""
    if len(df.columns) != len(spec.fields):
        raise BindingError(
            f"{spec.name} has {len(spec.fields)} columns, its source has {len(df.columns)}"
        )
    return df.toDF(*spec.columns)


def bind_by_name(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Match columns by name, ignoring case. Fill missing columns with null; raise on unknown or duplicate ones."""
    source_columns = [name.lower() for name in df.columns]
    if unknown_columns := sorted(set(source_columns) - set(spec.fields)):
        raise BindingError(f"{spec.name} has no column {', '.join(unknown_columns)}")
    if len(set(source_columns)) < len(source_columns):
        raise BindingError(f"the source of {spec.name} names a column twice")
    return df.selectExpr(
        *(
            (
                f"`{name}` AS `{name}`"
                if name in source_columns
                else f"CAST(NULL AS {field.type}) AS `{name}`"
            )
            for name, field in spec.fields.items()
        )
    )


def cast_to_schema(df: DataFrame, spec: TableSpec, lenient: bool = False) -> DataFrame:
    """Select the table's columns and cast them to their declared types. If ``lenient``, failed casts yield null."""
    cast = "TRY_CAST" if lenient else "CAST"
    return df.selectExpr(
        *(
            f"{cast}(`{name}` AS {field.type}) AS `{name}`"
            for name, field in spec.fields.items()
        )
    )


def coerce_types(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Cast a bound DataFrame to the declared types and return the valid and rejected rows.

    A cast fails if it would turn a value into null or truncate a fraction to an integer. Rejected rows
    keep their source values and list the failing columns in ``rejected_columns``.
    """
    cast_exprs = _build_cast_expressions(df, spec)
    cast_failures = {
        name: F.col(name).isNotNull() & value.isNull()
        for name, value in cast_exprs.items()
    }
    is_rejected = reduce(or_, cast_failures.values(), F.lit(False))
    rejected_columns = F.concat_ws(
        ",", *(F.when(has_failed, name) for name, has_failed in cast_failures.items())
    )
    return (
        df.filter(~is_rejected).withColumns(cast_exprs),
        df.filter(is_rejected).withColumn("rejected_columns", rejected_columns),
    )


def coerce_types_strict(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast like ``coerce_types``, but fail the job on the first value that cannot be cast."""
    strict_casts = {}
    for name, value in _build_cast_expressions(df, spec).items():
        message = F.concat(
            F.lit(f"{spec.name}.{name} cannot hold "), F.col(name).cast("string")
        )
        strict_casts[name] = F.when(
            F.col(name).isNotNull(), F.coalesce(value, F.raise_error(message))
        )
    return df.withColumns(strict_casts)


def _build_cast_expressions(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    cast_exprs = {}
    for name, source_type in df.dtypes:
        target_type = spec.fields[name].type
        if source_type == target_type:
            continue
        value = F.col(name)
        if target_type in _INTEGER_TYPES and source_type not in _INTEGER_TYPES:
            decimal_value = value.try_cast("decimal(38,18)")
            value = F.when(decimal_value % 1 == 0, decimal_value)
        cast_exprs[name] = value.try_cast(target_type)
    return cast_exprs
