"""Data quality checks that staged warehouse tables must pass before they are published."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.model import warehouse as model
from martwright.model.spec import TableSpec
from martwright.operators import constraints
from martwright.operators.joins import UNKNOWN_MEMBER, union_all
from martwright.operators.key_checks import (
    Tables,
    count_orphan_rows,
    get_foreign_key_links,
    key_findings,
)
from martwright.plans.audit import FINDINGS, Run
from martwright.plans.dimensions import without_unknown_member
from martwright.plans.facts import get_amount_rules, get_input_spec
from martwright.session import run_in_parallel
from martwright.sources.base import SourceTables
from martwright.storage.namespace import Draft
from martwright.storage.scratch import materialize, materialize_measuring

FATAL_RULES = ("repeated", "null_in_key", "not_null", "missing_parent", "bad_interval")

# Warnings only: overlong strings are stored untruncated, and amounts that overflow become null.
BOUND_RULES = ("too_long", "too_large")


@dataclass(frozen=True)
class BuiltTable:
    """A table written with ``write_metrics``. Facts also carry their input row count and, optionally, rejects."""

    draft: Draft
    input_rows: int | None = None
    rejects: Draft | None = None


def member_metrics(spec: TableSpec) -> dict[str, Column]:
    """Return aggregates that count a table's added unknown member and its other rows that reference one."""
    is_unknown_member = "is_unknown" if model.has_unknown_member(spec) else "false"
    unresolved_conditions = [
        f"{foreign_key.columns[0]} = {UNKNOWN_MEMBER}"
        for foreign_key in spec.foreign_keys
        if spec not in model.PERIODIC_FACTS
        and model.has_unknown_member(model.WAREHOUSE_TABLES[foreign_key.parent])
    ]
    return {
        "added_members": F.expr(f"count_if({is_unknown_member})"),
        "unknown_rows": F.expr(
            f"count_if(NOT {is_unknown_member} AND ({' OR '.join(unresolved_conditions) or 'false'}))"
        ),
    }


def write_metrics(spec: TableSpec) -> dict[str, Column]:
    """Return the validation metrics to collect while a table is written, which avoids an extra scan."""
    return {
        **member_metrics(spec),
        "rules_broken": constraints.count_violations(
            constraints.get_declared_rules(spec)
        ),
        "oversized_rows": F.expr(
            f"count_if({'is_oversized' if spec in model.FACTS else 'false'})"
        ),
    }


def validate(
    run: Run, built_tables: Sequence[BuiltTable], source: SourceTables
) -> list[dict]:
    """Validate the written tables, record the findings, and return one audit record per table.

    A record's ``error`` is set if the table violates a fatal rule, or if a fact's accepted and rejected
    row counts do not reconcile with its input.
    """
    tables = {table.draft.spec: table.draft.rows for table in built_tables}
    (key_results, orphan_counts), value_results = run_in_parallel(
        source.spark,
        lambda: _check_keys(tables),
        lambda: _check_values(built_tables, tables, source),
    )
    finding_counts = _record_findings(run, key_results + value_results)
    return [
        _build_audit_record(
            table, finding_counts[spec.name], orphan_counts.get(spec.name, 0)
        )
        for spec, table in zip(tables, built_tables)
    ]


def _record_findings(run: Run, results: Sequence[DataFrame]) -> dict[str, Counter]:
    """Store the findings and return their counts per table and rule."""
    finding_counts = defaultdict(Counter)
    if results:
        findings = union_all(results)
        summary = findings.groupBy("table_name", "rule").count()
        summary_rows, _ = run_in_parallel(
            run.target.spark,
            summary.collect,
            lambda: run.record_rows(FINDINGS, findings),
        )
        for table_name, rule, count in summary_rows:
            finding_counts[table_name][rule] = count
    return finding_counts


def _check_keys(tables: Tables) -> tuple[list[DataFrame], dict[str, int]]:
    """Check primary and foreign keys, and return any findings and the orphan row count per table."""
    findings = key_findings(tables, unique=tables, links=get_foreign_key_links(tables))
    if findings.isEmpty():
        return [], {}
    findings = materialize(findings, "key-findings")
    return [findings.drop("orphan_rows")], count_orphan_rows(tables, findings)


def _check_values(
    built_tables: Sequence[BuiltTable], tables: Tables, source: SourceTables
) -> list[DataFrame]:
    """Run all non-key checks as a single job and return any findings."""
    checks = [
        check
        for table in built_tables
        for check in _find_value_violations(table.draft, source)
    ]
    checks += _check_intervals(tables) + _check_office_codes(tables)
    if not checks:
        return []
    findings, counts = materialize_measuring(
        union_all(checks), "findings", findings=F.count("*")
    )
    return [findings] if counts["findings"] else []


def _check_office_codes(tables: Tables) -> list[DataFrame]:
    """Find employee office codes that have no match in the branch dimension.

    The office is a business code rather than a foreign key, so an unmatched code is only a warning.
    """
    employees = tables.get(model.DIM_SALES_REPRESENTATIVE)
    branches = tables.get(model.DIM_SALES_BRANCH)
    if employees is None or branches is None:
        return []
    offices = (
        employees.filter("sales_office_code IS NOT NULL")
        .groupBy("sales_office_code")
        .count()
    )
    unmatched_df = offices.join(
        branches, F.expr("sales_office_code = pk_sales_office"), "left_anti"
    ).selectExpr(
        f"'{model.DIM_SALES_REPRESENTATIVE.name}' AS table_name",
        "'sales_office_code' AS column_name",
        "'unknown_office' AS rule",
        "sales_office_code AS key_text",
        "count AS row_count",
    )
    return [unmatched_df]


def _check_intervals(tables: Tables) -> list[DataFrame]:
    versioned_tables = {
        spec: without_unknown_member(spec, df)
        for spec, df in tables.items()
        if spec.business_key
    }
    return (
        [constraints.find_invalid_intervals(versioned_tables)]
        if versioned_tables
        else []
    )


def _find_value_violations(draft: Draft, source: SourceTables) -> list[DataFrame]:
    """Build findings for the rule violations and oversized input amounts flagged by the write metrics."""
    spec, checks = draft.spec, []
    if violated_rules := list(
        compress(constraints.get_declared_rules(spec), draft.metrics["rules_broken"])
    ):
        checks.append(
            constraints.build_rule_findings(
                spec.name, draft.rows, spec.key, violated_rules
            )
        )
    if draft.metrics["oversized_rows"]:
        input_spec = get_input_spec(spec)
        checks.append(
            constraints.build_rule_findings(
                spec.name,
                source.table(input_spec.name),
                input_spec.key,
                get_amount_rules(spec),
            )
        )
    return checks


def _build_audit_record(
    table: BuiltTable, finding_counts: Counter, orphan_rows: int
) -> dict:
    draft = table.draft
    rejected_rows = table.rejects.metrics["input_rows"] if table.rejects else 0
    errors = [
        f"{finding_counts[rule]} {rule}" for rule in FATAL_RULES if finding_counts[rule]
    ]
    if table.input_rows not in (None, draft.row_count + rejected_rows):
        errors.append(
            f"{draft.row_count} rows and {rejected_rows} rejects from {table.input_rows} input rows"
        )
    return {
        "table_name": draft.spec.name,
        "row_count": draft.row_count - draft.metrics["added_members"],
        "unknown_rows": draft.metrics["unknown_rows"],
        "input_rows": table.input_rows,
        "rejected_rows": rejected_rows,
        "repeated_keys": finding_counts["repeated"],
        "orphan_rows": orphan_rows,
        "values_out_of_bounds": sum(finding_counts[rule] for rule in BOUND_RULES),
        "error": "; ".join(errors) or None,
    }
