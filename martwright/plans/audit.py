"""Audit tables and run tracking. Every load writes to the audit namespace of its target."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.model.spec import (
    DATE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    INTEGER_TOTAL,
    TableSpec,
)
from martwright.session import run_in_parallel, create_small_df
from martwright.storage.namespace import Namespace

log = logging.getLogger(__name__)

_AUDIT_FIELDS = {"run_id": TEXT, "attempt": INT, "logged_at": TIMESTAMP}

# One row per table and staging load. Rows with a null source mark the start and end of a refresh.
LOAD_AUDIT = TableSpec(
    "load_audit",
    {
        **_AUDIT_FIELDS,
        "source": TEXT,
        "table_name": TEXT,
        "status": TEXT,
        "rows_read": LONG,
        "null_key_rows": LONG,
        "repeated_keys": LONG,
        "bad_flags": LONG,
        "orphan_rows": LONG,
        "rows_loaded": LONG,
        "rows_total": LONG,
        "error": TEXT,
    },
)

FILE_AUDIT = TableSpec(
    "file_audit",
    {
        **_AUDIT_FIELDS,
        "source_table": TEXT,
        "file_name": TEXT,
        "data_lines": LONG,
        "bad_lines": LONG,
        "status": TEXT,
        "rows_loaded": LONG,
        "rows_total": LONG,
    },
)

BUILD_AUDIT = TableSpec(
    "build_audit",
    {
        **_AUDIT_FIELDS,
        "table_name": TEXT,
        "status": TEXT,
        "row_count": LONG,
        "unknown_rows": LONG,
        "input_rows": LONG,
        "rejected_rows": LONG,
        "repeated_keys": LONG,
        "orphan_rows": LONG,
        "values_out_of_bounds": LONG,
        "error": TEXT,
    },
)

# One row per attempt at the end-to-end load (sources to staging to warehouse) for a load date.
CYCLE_AUDIT = TableSpec(
    "cycle_audit",
    {
        **_AUDIT_FIELDS,
        "load_date": DATE,
        "status": TEXT,
        "failed_source": TEXT,
        "error": TEXT,
    },
)

# One row per column of a mapped load, with control totals that the source owner can reconcile against.
COLUMN_AUDIT = TableSpec(
    "column_audit",
    {
        **_AUDIT_FIELDS,
        "table_name": TEXT,
        "column_name": TEXT,
        "source_name": TEXT,
        "status": TEXT,
        "rows_read": LONG,
        "rows_loaded": LONG,
        "value_count": LONG,
        "value_total": INTEGER_TOTAL,
    },
)

# The individual keys and values behind the counts above.
FINDINGS = TableSpec(
    "findings",
    {
        **_AUDIT_FIELDS,
        "table_name": TEXT,
        "rule": TEXT,
        "column_name": TEXT,
        "parent_table": TEXT,
        "key_text": TEXT,
        "row_count": LONG,
    },
)


@dataclass(frozen=True)
class Run:
    """One attempt at loading ``target``. A resumed run keeps its ID and increments ``attempt``."""

    target: Namespace
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    attempt: int = 1

    @classmethod
    def resume(cls, target: Namespace) -> "Run":
        """Return the next attempt of the last refresh if it did not finish, otherwise a new run."""
        target.audit.create([LOAD_AUDIT])
        latest = (
            target.audit.read(LOAD_AUDIT)
            .filter("source IS NULL")
            .orderBy(F.desc("logged_at"))
            .first()
        )
        if latest is None or latest.status == "finished":
            return cls(target)
        return cls(target, latest.run_id, latest.attempt + 1)

    def record(self, spec: TableSpec, records: Sequence[Mapping[str, Any]]) -> None:
        """Append a small batch of records to an audit table."""
        self.record_rows(
            spec, create_small_df(self.target.spark, records, spec.schema).coalesce(1)
        )

    def record_rows(self, spec: TableSpec, df: DataFrame) -> None:
        """Append a DataFrame of any size to an audit table, adding the run ID, attempt and timestamp."""
        audit_cols = {
            "run_id": F.lit(self.run_id),
            "attempt": F.lit(self.attempt),
            "logged_at": F.now(),
        }
        self.target.audit.append(spec, df.withColumns(audit_cols))

    def record_load(
        self,
        table_results: Sequence[Mapping[str, Any]],
        file_results: DataFrame | None = None,
    ) -> None:
        """Record a staging load's results per table and, if it read a feed, per file."""
        writes = [partial(self.record, LOAD_AUDIT, table_results)]
        if file_results is not None:
            writes.append(partial(self.record_rows, FILE_AUDIT, file_results))
        run_in_parallel(self.target.spark, *writes)

    def recorded(self, spec: TableSpec) -> DataFrame:
        """Return this attempt's rows from an audit table, without the run metadata columns."""
        df = self.target.audit.read(spec)
        return df.filter(
            (df.run_id == self.run_id) & (df.attempt == self.attempt)
        ).drop(*_AUDIT_FIELDS)

    @contextmanager
    def recording_errors(self, spec: TableSpec, **context: object) -> Iterator[None]:
        """If the block raises, write a 'failed' audit record with the ``context`` fields and re-raise."""
        try:
            yield
        except Exception as error:
            log.error("loading %s failed: %s", self.target.name, error)
            self.record(
                spec,
                [
                    {
                        **context,
                        "status": "failed",
                        "error": f"{type(error).__name__}: {error}",
                    }
                ],
            )
            raise
