"""Load a database through a table name mapping, with control totals to verify what was read."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import total
from martwright.model.spec import LONG, TEXT, INTEGER_TOTAL, TableSpec
from martwright.model.staging import DATABASES, SOURCE_SYSTEM_BY_TABLE
from martwright.plans.audit import COLUMN_AUDIT, LOAD_AUDIT, Run
from martwright.plans.database_load import check_database
from martwright.plans.publication import publish_source
from martwright.sources.jdbc import JdbcDatabase
from martwright.sources.sqlite import SqliteDatabase
from martwright.storage.namespace import Namespace

# The value to sum for each column type. Doubles are excluded because their sum depends on row order.
_CONTROL_VALUES = {LONG.type: F.col, TEXT.type: F.length}


def load_mapped_tables(
    staging: Namespace,
    system: str,
    database: SqliteDatabase | JdbcDatabase,
    table_names: Mapping[str, str],
) -> DataFrame:
    """Like ``load_database``, but read each staging table from the table or view mapped to it in ``table_names``.

    Columns bind by position, so a wrong mapping with the right column count would load silently. The returned column
    audit therefore has each column's non-null count and the exact sum of its integers or string lengths. These are
    collected during the copy, even if the load is then rejected. A missing source table raises an error.
    """
    if unknown_tables := sorted(
        name for name in table_names if SOURCE_SYSTEM_BY_TABLE.get(name) != system
    ):
        raise ValueError(
            f"the {system} system fills no staging table named {', '.join(unknown_tables)}"
        )
    run = Run(staging)
    with run.recording_errors(LOAD_AUDIT, source=system):
        checked_source = check_database(
            run, system, replace(database, table_names=table_names), _control_totals
        )
    if not publish_source(run, checked_source):
        staging.create(DATABASES[system])

    records = [
        {
            **table_record,
            "column_name": column,
            "source_name": table_names.get(draft.spec.name, draft.spec.name),
            "value_count": draft.metrics[f"count_of_{column}"],
            "value_total": draft.metrics.get(f"total_of_{column}"),
        }
        for draft, table_record in zip(
            checked_source.drafts, checked_source.audit_records()
        )
        for column in draft.spec.columns
    ]
    run.record(COLUMN_AUDIT, records)
    return run.recorded(COLUMN_AUDIT)


def _control_totals(spec: TableSpec) -> dict[str, Column]:
    counts = {f"count_of_{name}": F.count(name) for name in spec.columns}
    totals = {
        f"total_of_{name}": total(
            _CONTROL_VALUES[field.type](name).cast(INTEGER_TOTAL.type)
        )
        for name, field in spec.fields.items()
        if field.type in _CONTROL_VALUES
    }
    return counts | totals
