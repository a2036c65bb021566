"""Build or refresh the star schema (write-audit-publish): stage all tables, validate them together, then publish."""

import datetime
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import total
from martwright.model import warehouse as model
from martwright.model.spec import TableSpec
from martwright.plans import calendar, dimensions, facts
from martwright.plans.audit import BUILD_AUDIT, Run
from martwright.plans.validation import BuiltTable, validate, write_metrics
from martwright.session import (
    map_in_parallel,
    once_per_key,
    run_in_parallel,
    tune_for_facts,
)
from martwright.sources.base import SourceTables
from martwright.storage.namespace import Draft, Namespace
from martwright.storage.scratch import materialize_measuring


class InvalidWarehouseError(RuntimeError):
    """Raised when the new tables fail validation. The previous tables remain published."""


def load_warehouse(
    source: SourceTables,
    warehouse: Namespace,
    load_date: datetime.date | None = None,
    tables: Iterable[TableSpec] = model.WAREHOUSE_TABLES.values(),
) -> DataFrame:
    """Load ``source`` into a new or existing ``warehouse`` and return one audit row per table.

    Versioned dimensions ingest unprocessed extracts up to ``load_date`` (default: all) and preserve their
    surrogate keys; see ``get_load_window`` for late-arriving extracts. Current-value dimensions are
    upserted. The calendar and the facts are rebuilt. Readers see the previous warehouse until every
    table has passed validation, so a failed or interrupted run is safe to retry.

    Requesting a subset of ``tables`` also loads the dimensions they reference. A late-arriving extract can
    remove versions, so it also triggers a reload of the stored tables that reference its dimension.
    """
    tune_for_facts(source.spark)
    run = Run(warehouse)
    with run.recording_errors(BUILD_AUDIT):
        builder = _WarehouseBuilder(source, warehouse, load_date, tables)
        built_tables = map_in_parallel(source.spark, builder.table, builder.specs)
        records = validate(run, built_tables, source)

    if errors := [
        f"{record['table_name']}: {record['error']}"
        for record in records
        if record["error"]
    ]:
        run.record(BUILD_AUDIT, [{**record, "status": "failed"} for record in records])
        raise InvalidWarehouseError("; ".join(errors))
    warehouse.publish(table.draft for table in built_tables)
    warehouse.audit.publish(table.rejects for table in built_tables if table.rejects)
    run.record(BUILD_AUDIT, [{**record, "status": "published"} for record in records])
    return run.recorded(BUILD_AUDIT)


def _get_parent_tables(spec: TableSpec) -> set[TableSpec]:
    return {model.WAREHOUSE_TABLES[key.parent] for key in spec.foreign_keys}


class _WarehouseBuilder:
    """Writes each table's draft once. A table that depends on a dimension reads that dimension's draft."""

    def __init__(
        self,
        source: SourceTables,
        warehouse: Namespace,
        load_date: datetime.date | None,
        tables: Iterable[TableSpec],
    ):
        self._source = source
        self._warehouse = warehouse
        self._asked = set(tables)
        self._window = once_per_key(
            lambda spec: dimensions.get_load_window(spec, source, warehouse, load_date)
        )
        self._periods_of = once_per_key(self._count_periods)
        self._calendar_of = once_per_key(self._calendar_days)
        self.specs = self._with_related(self._asked)
        self.table = once_per_key(self._write)

    def _with_related(self, tables: set[TableSpec]) -> list[TableSpec]:
        """Return ``tables`` and all tables that must be loaded with them, in dependency order."""
        related = tables.union(*map(_get_parent_tables, tables))
        if not related.isdisjoint(model.CALENDAR_DIMENSIONS):
            related.update(model.CALENDAR_DIMENSIONS)
        for spec in set(model.WAREHOUSE_TABLES.values()) - related:
            scd_parents = [
                parent
                for parent in _get_parent_tables(spec) & tables
                if self._warehouse.mark(parent.name)
            ]
            if any(
                self._window(parent).redoes_first_day for parent in scd_parents
            ) and self._warehouse.has(spec.name):
                related.add(spec)
        if related != tables:
            return self._with_related(related)
        return [spec for spec in model.WAREHOUSE_TABLES.values() if spec in related]

    def _count_periods(self, source: SourceTables) -> tuple[DataFrame, dict[str, int]]:
        """Compute the periods the calendar must cover and the row counts of their source tables in one pass."""
        loaded_facts = [spec for spec in self.specs if spec in model.FACTS]
        fact_specs = (
            loaded_facts
            if self._asked.isdisjoint(model.CALENDAR_DIMENSIONS)
            else model.FACTS
        )
        table_names = [calendar.get_period_source_table(spec) for spec in fact_specs]
        count_exprs = {
            name: total(F.when(F.col("table_name") == name, F.col("row_count")))
            for name in table_names
        }
        return materialize_measuring(
            calendar.count_rows_by_period(source, table_names), "periods", **count_exprs
        )

    def _calendar_days(self, source: SourceTables) -> DataFrame:
        """Generate dates for the loaded facts' years, plus the stored calendar's years if any fact is not reloaded."""
        periods_df, _ = self._periods_of(source)
        years_df = periods_df.select("year")
        if any(spec not in self.specs for spec in model.FACTS) and self._warehouse.has(
            model.DIM_YEAR.name
        ):
            years_df = years_df.union(self._warehouse.read(model.DIM_YEAR))
        return calendar.generate_calendar_days(years_df)

    def _count_input(self, spec: TableSpec) -> int:
        _, row_counts = self._periods_of(self._source)
        return facts.count_input_rows(
            spec, self._source, row_counts.get(facts.get_input_spec(spec).name)
        )

    def _write(self, spec: TableSpec) -> BuiltTable:
        if spec in model.FACTS:
            return self._write_fact(spec)
        if spec in model.CALENDAR_DIMENSIONS:
            return BuiltTable(
                self._stage(
                    spec,
                    calendar.build_calendar_dimension(
                        spec, self._calendar_of(self._source)
                    ),
                )
            )
        return BuiltTable(self._write_dimension(spec))

    def _write_dimension(self, spec: TableSpec) -> Draft:
        existing_df = self._warehouse.read_if_present(spec)
        if existing_df is not None:
            existing_df = dimensions.without_unknown_member(spec, existing_df)
        if not spec.business_key:
            return self._stage(
                spec,
                dimensions.build_current_dimension(spec, self._source, existing_df),
            )
        window = self._window(spec)
        versions_df = dimensions.build_versioned_dimension(
            spec, self._source, self._members, existing_df, window
        )
        return self._stage(spec, versions_df).marked(window.mark)

    def _write_fact(self, spec: TableSpec) -> BuiltTable:
        fact_rows = facts.fact_rows(spec, self._source, self._members)
        tasks = [
            partial(self._stage, spec, fact_rows.accepted),
            partial(self._count_input, spec),
        ]
        if fact_rows.rejected is not None:
            rejects_spec = facts.get_rejects_spec(spec)
            rejected_df = fact_rows.rejected.select(rejects_spec.columns)
            tasks.append(
                partial(
                    self._warehouse.audit.stage,
                    rejects_spec,
                    rejected_df,
                    input_rows=total("row_count"),
                )
            )
        return BuiltTable(*run_in_parallel(self._source.spark, *tasks))

    def _members(self, spec: TableSpec) -> DataFrame:
        return dimensions.without_unknown_member(spec, self.table(spec).draft.rows)

    def _stage(self, spec: TableSpec, df: DataFrame) -> Draft:
        return self._warehouse.stage(
            spec, dimensions.with_unknown_member(spec, df), **write_metrics(spec)
        )
