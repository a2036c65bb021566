"""Replay all dated extracts with the all-or-nothing semantics of the staging loads."""

import datetime
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model.spec import DATE, TableSpec
from martwright.model.staging import DATABASES, STAGING_TABLES, SOURCE_SYSTEM_BY_TABLE
from martwright.operators.joins import lookup, union_all
from martwright.operators.key_checks import key_findings
from martwright.plans.audit import LOAD_AUDIT, Run
from martwright.plans.database_load import FATAL_FINDINGS, flag_findings
from martwright.plans.publication import FATAL_COUNTS, CheckedSource
from martwright.session import map_in_parallel
from martwright.sources.landing import DATED_POOLS, Landing, get_pool_tables
from martwright.storage.inspection import count_dataframe_rows
from martwright.storage.namespace import Draft, Namespace

REPLAY_AUDIT = TableSpec(
    "replay_audit", {**LOAD_AUDIT.fields, "extract_date": DATE, "visible_extract": DATE}
)

_DATED_TABLES = [
    STAGING_TABLES[name] for pool in DATED_POOLS for name in get_pool_tables(pool)
]
_DAYS_PER_AUDIT_WRITE = 16


def replay_source_loads(
    spark: SparkSession, folder: str, staging: Namespace | None = None
) -> DataFrame:
    """Refresh each system's dated staging tables from every extract in date order.

    Return one row per extract date and table, with its system's load status and the extract and row
    count visible to readers afterwards. After a failure, these are from the last successful load.
    """
    landing = Landing(spark, folder)
    run = Run(staging or Namespace.scratch(spark, "staging"))
    run.target.create(_DATED_TABLES)
    run.target.audit.create([REPLAY_AUDIT])

    replay = _Replay(run, landing)
    for days in batched(landing.extract_dates(), _DAYS_PER_AUDIT_WRITE):
        replay.load(days)
    return run.recorded(REPLAY_AUDIT).selectExpr(
        "extract_date",
        "table_name",
        "source AS source_system",
        "rows_read",
        "status",
        "visible_extract",
        "rows_total AS visible_rows",
    )


class _Replay:
    """Stages and validates all extracts in one pass, so that each daily load only has to publish its partitions."""

    def __init__(self, run: Run, landing: Landing):
        self._run = run
        self._landing = landing
        self._copies = dict(
            zip(
                _DATED_TABLES,
                map_in_parallel(landing.spark, self._copy_extracts, _DATED_TABLES),
            )
        )
        self._counts = self._check_extracts()
        self._visible: dict[str, datetime.date] = {}

    def load(self, days: Sequence[datetime.date]) -> None:
        """Load the days in order, and audit the state visible to readers after each one."""
        records, visible_dfs = [], []
        for day in days:
            day_records = self._load_day(day)
            records += day_records
            visible_dfs += [
                self._run.target.read(record["table_name"]) for record in day_records
            ]
        row_counts = count_dataframe_rows(visible_dfs)
        self._run.record(
            REPLAY_AUDIT,
            [
                {**record, "rows_total": count}
                for record, count in zip(records, row_counts)
            ],
        )

    def _load_day(self, day: datetime.date) -> list[dict]:
        sources = [self._extract_of(system, day) for system in DATABASES]
        valid_sources = [source for source in sources if not source.error]
        self._run.target.publish(
            draft for source in valid_sources for draft in source.drafts
        )
        self._visible.update((source.name, day) for source in valid_sources)
        return [
            {
                **record,
                "extract_date": day,
                "visible_extract": self._visible.get(source.name),
            }
            for source in sources
            for record in source.audit_records()
        ]

    def _extract_of(self, system: str, day: datetime.date) -> CheckedSource:
        drafts, counts = [], {}
        for spec, draft in self._copies.items():
            if SOURCE_SYSTEM_BY_TABLE[spec.name] == system:
                counts[spec.name] = self._counts[spec.name, day]
                partition_path = f"{draft.folder}/extract_date={day}"
                drafts.append(
                    self._run.target.adopt(
                        spec, partition_path, counts[spec.name]["rows_read"]
                    )
                )
        return CheckedSource(system, drafts, counts)

    def _copy_extracts(self, spec: TableSpec) -> Draft:
        fields = {**spec.fields, "extract_date": DATE}
        key = ("extract_date", *spec.key)
        partitioned_spec = replace(
            spec, fields=fields, key=key, partition_by="extract_date"
        )
        return self._run.target.stage(
            partitioned_spec, self._landing.extracts(spec.name)
        )

    def _check_extracts(self) -> dict[tuple[str, datetime.date], dict[str, int]]:
        """Validate the staged extracts and return audit counts keyed by table name and extract date."""
        tables = {draft.spec: draft.rows for draft in self._copies.values()}
        findings = union_all(
            [key_findings(tables, unique=tables), *flag_findings(tables)]
        )
        findings = findings.withColumn(
            "extract_date", F.substring_index("key_text", "|", 1).cast("date")
        )
        tagged_dfs = [
            df.selectExpr(f"'{spec.name}' AS table_name", "extract_date")
            for spec, df in tables.items()
        ]

        extract_key = ["table_name", "extract_date"]
        metric_names = ("rows_read", *FATAL_COUNTS)
        row_counts = (
            union_all(tagged_dfs)
            .groupBy(extract_key)
            .agg(F.count("*").alias("rows_read"))
        )
        fatal_counts = findings.groupBy(extract_key).agg(*map(F.expr, FATAL_FINDINGS))
        counts = defaultdict(lambda: dict.fromkeys(metric_names, 0))
        for row in lookup(row_counts, fatal_counts, extract_key).fillna(0).collect():
            counts[row.table_name, row.extract_date] = {
                name: row[name] for name in metric_names
            }
        return counts
