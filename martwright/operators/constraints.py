"""Data quality checks that return violations of column constraints and validity intervals.

Several return *findings*, with the columns ``table_name``, ``column_name``, ``rule``, ``key_text`` and
``row_count``, so that the results of all checks can be unioned, counted and stored together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.sql_text import key_text, quote_literal, stack
from martwright.model.spec import MONEY, TableSpec
from martwright.operators.history import MIN_VALID_FROM
from martwright.operators.joins import union_all
from martwright.operators.key_checks import Tables


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. ``broken`` is a SQL predicate that is true for rows that violate it."""

    name: str
    column: str
    broken: str
    max_length: int | None = None


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule("not_null", column, f"`{column}` IS NULL")


def in_domain(column: str, allowed_values: Sequence[int]) -> Rule:
    """Require values to be in ``allowed_values``; nulls pass."""
    return Rule(
        "domain", column, f"`{column}` NOT IN ({', '.join(map(str, allowed_values))})"
    )


def within_max_length(column: str, max_length: int) -> Rule:
    """Require strings to have at most ``max_length`` code points; nulls pass."""
    return Rule("too_long", column, f"length(`{column}`) > {max_length}", max_length)


def fits_money_type(column: str) -> Rule:
    """Require numbers to be finite and fit the money type after rounding to cents; nulls pass."""
    exceeds_threshold = f"NOT abs(double(`{column}`)) < 1e12"
    return Rule(
        "too_large",
        column,
        f"{exceeds_threshold} AND try_cast(`{column}` AS {MONEY.type}) IS NULL",
    )


def get_declared_rules(spec: TableSpec) -> list[Rule]:
    """Return the not-null, domain and maximum-length rules declared in a table spec."""
    fields = spec.fields.items()
    return [
        *(not_null(name) for name, field in fields if field.required),
        *(in_domain(name, field.domain) for name, field in fields if field.domain),
        *(
            within_max_length(name, field.max_length)
            for name, field in fields
            if field.max_length
        ),
    ]


def count_violations(rules: Sequence[Rule]) -> Column:
    """Build an aggregate expression that returns an array with the violation count of each rule.

    Observe it during a write to find out which rules need a second scan to list the violating rows.
    """
    return F.expr(
        f"CAST(array({', '.join(f'count_if({rule.broken})' for rule in rules)}) AS ARRAY<BIGINT>)"
    )


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per rule that it violates, using a single scan.

    Adds ``rule`` and ``column_name``, plus the ``allowed`` and ``actual`` lengths for maximum-length
    violations.
    """

    def build_rule_exprs(rule: Rule) -> list[object]:
        lengths = (
            [rule.max_length, f"length(`{rule.column}`)"]
            if rule.max_length
            else ["int(NULL)"] * 2
        )
        return [
            rule.broken,
            quote_literal(rule.name),
            quote_literal(rule.column),
            *lengths,
        ]

    invalid_rows = df.filter(" OR ".join(f"({rule.broken})" for rule in rules))
    stack_expr = stack(
        map(build_rule_exprs, rules),
        "_broken",
        "rule",
        "column_name",
        "allowed",
        "actual",
    )
    return invalid_rows.selectExpr("*", stack_expr).filter("_broken").drop("_broken")


def build_rule_findings(
    table_name: str, df: DataFrame, key: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    """Return one finding per rule violation, identified by the row's key."""
    return find_violations(df, rules).selectExpr(
        f"'{table_name}' AS table_name",
        "column_name",
        "rule",
        f"{key_text(key)} AS key_text",
        "1L AS row_count",
    )


def repeated_keys(
    df: DataFrame, key: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Return keys duplicated within a ``scope``, with their ``row_count``. Keys containing nulls are ignored."""
    key_counts = (
        df.dropna(subset=list(key))
        .groupBy(*scope, *key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.filter(F.col("row_count") > 1)


def find_invalid_intervals(tables: Tables) -> DataFrame:
    """Return a 'bad_interval' finding for each SCD Type 2 dimension member with invalid validity intervals.

    A member's versions must start at ``MIN_VALID_FROM`` and have no gaps or overlaps, and the last
    must be open-ended.
    """
    versions = union_all(
        [
            df.selectExpr(
                f"'{spec.name}' AS table_name",
                f"{spec.business_key} AS code",
                "valid_from",
                "valid_till",
            )
            for spec, df in tables.items()
        ]
    )
    window = Window.partitionBy("table_name", "code").orderBy(
        "valid_from", "valid_till"
    )
    start = F.col("valid_from")
    end = F.col("valid_till")
    has_valid_start = F.coalesce(
        F.lag(start).over(window) < start, start == MIN_VALID_FROM, F.lit(False)
    )
    has_valid_end = end.eqNullSafe(F.lead(start).over(window))
    invalid_versions = versions.withColumn(
        "_sound", has_valid_start & has_valid_end
    ).filter("NOT _sound")
    return (
        invalid_versions.groupBy("table_name", "code")
        .count()
        .selectExpr(
            "table_name",
            "'bad_interval' AS rule",
            "string(code) AS key_text",
            "count AS row_count",
        )
    )
