"""A catalog database of external Parquet tables, updated with the write-audit-publish pattern.

New data is first written to its own folder, a *draft*, which no table points to. Once the caller
has validated its drafts, publishing records their folders in a small manifest, the *release* file,
and then repoints the tables with ``ALTER TABLE ... SET LOCATION``.

A crash before the release file exists changes nothing. A later crash is recovered from when the
namespace is next opened, which also restores the tables in a session without a persistent metastore.
Nothing is overwritten or deleted, so readers of the previous version are unaffected. Only one
application at a time may write to a namespace.
"""

import atexit
import dataclasses
import json
import logging
import threading
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.functions.sql_text import identifier, quote_literal
from martwright.model.spec import TableSpec
from martwright.operators.binding import (
    cast_to_schema,
    bind_by_name,
    coerce_types_strict,
)
from martwright.session import map_in_parallel
from martwright.storage.folders import Folder
from martwright.storage.placement import Placement, register_table, repoint_table
from martwright.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

_RELEASE_NAME = "{:012d}.json"
_STORED_AS_INTEGERS = ("int", "bigint", "date", "decimal")


@dataclass(frozen=True)
class Draft:
    """Staged data that is written but not yet published.

    A partial draft replaces only its own partitions and those whose values ``replaces`` lists. ``mark``
    is the load's progress marker, such as a batch ID, and is published together with the data.
    """

    spark: SparkSession
    spec: TableSpec
    folder: str
    metrics: Mapping[str, Any]
    replaces: tuple[int, ...] | None = None
    mark: str | None = None

    def marked(self, mark: object) -> "Draft":
        """Return a copy of this draft with the given progress marker."""
        return dataclasses.replace(self, mark=None if mark is None else str(mark))

    @cached_property
    def rows(self) -> DataFrame:
        """The staged rows, read back for validation."""
        return self.spark.read.schema(self.spec.schema).parquet(self.folder)

    @property
    def row_count(self) -> int:
        """The number of rows written."""
        return self.metrics["row_count"]


class Namespace:
    """The tables of catalog database ``name``, with their files under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = Folder(spark, location).make()
        self._audit: Namespace | None = None
        self._lock = threading.RLock()
        self._append_locks: dict[str, threading.Lock] = {}
        self._releases = Folder(spark, f"{self.location}/releases")
        self._releases.make()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {quote_literal(self.location)}"
        )

        # A release is only written once the catalog is in sync with the previous release.
        releases = self._releases.names()
        self._release_number = (
            int(releases[-1].removesuffix(".json")) if releases else 0
        )
        self._placements = self._read_release(self._release_number)
        previous_release = self._read_release(self._release_number - 1)
        existing_tables = self.tables() if previous_release else []
        self._registered = {
            table: previous_release[table]
            for table in existing_tables
            if table in previous_release
        }
        self._update_catalog()

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Namespace":
        """Create an empty namespace in the shared scratch folder that lasts until the application exits."""
        namespace = cls(
            spark, f"{label}_{uuid.uuid4().hex}", new_scratch_path(spark, label)
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(namespace._unregister_scratch)
        return namespace

    @property
    def audit(self) -> "Namespace":
        """The companion namespace for audit tables, which is unaffected by a reset of this one."""
        with self._lock:
            self._audit = self._audit or Namespace(
                self.spark, f"{self.name}_audit", f"{self.location}/audit"
            )
            return self._audit

    def tables(self) -> list[str]:
        """List all tables in the catalog database, including those created elsewhere and excluding views."""
        database = identifier(self.name)
        tables = self.spark.sql(f"SHOW TABLES IN {database}").collect()
        views = self.spark.sql(f"SHOW VIEWS IN {database}").collect() if tables else []
        return sorted(
            {row.tableName for row in tables if not row.isTemporary}
            - {row.viewName for row in views if not row.isTemporary}
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return table in self._placements or self.spark.catalog.tableExists(
            self._qualified(table)
        )

    def read(self, table: TableSpec | str) -> DataFrame:
        """Read a table's published rows. Given a ``TableSpec``, return the columns in declared order."""
        if isinstance(table, str):
            return self.spark.table(self._qualified(table))
        df = self.spark.table(self._qualified(table.name))
        return df.select(table.columns) if table.partition_by else df

    def read_if_present(self, spec: TableSpec) -> DataFrame | None:
        """Read a table's published rows, or return None if it does not exist yet."""
        return self.read(spec) if self.has(spec.name) else None

    def mark(self, table: str) -> str | None:
        """Return the progress marker that a table was published with, if any."""
        placement = self._placements.get(table)
        return placement.mark if placement else None

    def create(self, specs: Iterable[TableSpec]) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        with self._lock:
            missing = [spec for spec in specs if not self.has(spec.name)]
            self._release(
                {
                    spec.name: Placement.of(spec, self._empty_folder(spec.name))
                    for spec in missing
                }
            )

    def stage(self, spec: TableSpec, df: DataFrame, **metrics: Column) -> Draft:
        """Write a table's next version as an unpublished draft, evaluating ``metrics`` in the same pass."""
        folder = self._new_folder(spec.name)
        observation = Observation()
        aggregates = [
            metric.alias(name)
            for name, metric in {"row_count": F.count("*"), **metrics}.items()
        ]
        observed_df = df.observe(observation, *aggregates)
        cast_to_schema(observed_df, spec).write.options(
            **_get_encoding_options(spec)
        ).parquet(folder, partitionBy=spec.partition_by)
        return Draft(self.spark, spec, folder, observation.get)

    def stage_partitions(
        self, spec: TableSpec, df: DataFrame, replaces: Iterable[int] = ()
    ) -> Draft:
        """Like ``stage``, but publishing keeps the partitions that are neither in ``df`` nor in ``replaces``."""
        return dataclasses.replace(self.stage(spec, df), replaces=tuple(replaces))

    def adopt(self, spec: TableSpec, folder: str, row_count: int) -> Draft:
        """Wrap existing Parquet files as a draft. The folder need not exist if ``row_count`` is 0."""
        folder = folder if row_count else self._empty_folder(spec.name)
        return Draft(self.spark, spec, folder, {"row_count": row_count})

    def publish(self, drafts: Iterable[Draft]) -> None:
        """Publish all drafts in a single release, creating tables where needed."""
        with self._lock:
            self._release({draft.spec.name: self._place(draft) for draft in drafts})

    def replace(self, spec: TableSpec, df: DataFrame, mark: object = None) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from that table, and return the published rows."""
        self.publish([self.stage(spec, df).marked(mark)])
        return self.read(spec)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if it is missing.

        Columns are matched by name, and missing columns are filled with null. An unknown column, or a
        value that does not fit its column's type, fails the append.
        """
        if spec.partition_by:
            raise ValueError(
                f"{spec.name} is partitioned; stage and publish its partitions instead"
            )
        typed_df = coerce_types_strict(bind_by_name(df, spec), spec)
        self.create([spec])
        with self._append_locks.setdefault(spec.name, threading.Lock()):
            typed_df.write.insertInto(self._qualified(spec.name))

    def truncate(self, tables: Iterable[str]) -> None:
        """Truncate the given tables in a single release, keeping their schemas."""
        tables = list(tables)
        with self._lock:
            self._release({table: self._emptied(table) for table in tables})
        for table in tables:
            log.info("emptied table %s.%s", self.name, table)

    def reset(self) -> None:
        """Truncate every table in the namespace, including those not managed by any load."""
        self.truncate(self.tables())

    def unused_folders(self) -> list[str]:
        """List the folders of superseded versions and abandoned drafts, for cleanup by a retention policy.

        Call this only while no load is running, since in-progress drafts are listed too.
        """
        root = Folder(self.spark, f"{self.location}/data").make()
        referenced = {
            folder.removeprefix(f"{root}/").partition("/")[0]
            for placement in self._placements.values()
            for folder in (placement.folder, *placement.partitions.values())
        }
        return [
            f"{root}/{name}"
            for name in Folder(self.spark, root).names()
            if name not in referenced
        ]

    def _unregister_scratch(self) -> None:
        """Drop the scratch databases from a persistent metastore, since their folders are about to be deleted."""
        if SparkSession.getActiveSession():
            for namespace in filter(None, (self._audit, self)):
                self.spark.sql(
                    f"DROP DATABASE IF EXISTS {identifier(namespace.name)} CASCADE"
                )

    def _qualified(self, table: str) -> str:
        return f"{identifier(self.name)}.{identifier(table)}"

    def _new_folder(self, table: str) -> str:
        return f"{self.location}/data/{table}-{uuid.uuid4().hex}"

    def _empty_folder(self, table: str) -> str:
        return Folder(self.spark, self._new_folder(table)).make()

    def _place(self, draft: Draft) -> Placement:
        placement = dataclasses.replace(
            Placement.of(draft.spec, draft.folder), mark=draft.mark
        )
        if not draft.spec.partition_by:
            return placement
        staged = {
            name: f"{draft.folder}/{name}"
            for name in Folder(self.spark, draft.folder).names()
        }
        existing = self._placements.get(draft.spec.name, placement).partitions
        replaced = (
            existing
            if draft.replaces is None
            else (f"{draft.spec.partition_by}={n}" for n in draft.replaces)
        )
        if truncated := (existing.keys() - staged.keys()).intersection(replaced):
            existing = existing | dict.fromkeys(
                truncated, self._empty_folder(draft.spec.name)
            )
        return dataclasses.replace(placement, partitions=existing | staged)

    def _emptied(self, table: str) -> Placement:
        name = self._qualified(table)
        folder = self._empty_folder(table)
        if table in self._placements:
            partition_cols = self._placements[table].partition_columns
        else:
            partition_cols = [
                column.name
                for column in self.spark.catalog.listColumns(name)
                if column.isPartition
            ]
        partitions = (
            self.spark.sql(f"SHOW PARTITIONS {name}").collect()
            if partition_cols
            else []
        )
        schema = self.read(table).schema.toDDL()
        return Placement(
            schema,
            folder,
            partition_cols,
            {row.partition: folder for row in partitions},
        )

    def _read_release(self, number: int) -> dict[str, Placement]:
        manifest = (
            json.loads(self._releases.read_text(_RELEASE_NAME.format(number)))
            if number > 0
            else {}
        )
        return {table: Placement(**placement) for table, placement in manifest.items()}

    def _release(self, changes: Mapping[str, Placement]) -> None:
        self._update_catalog()
        if not changes:
            return
        placements = {**self._placements, **changes}
        manifest_json = json.dumps(
            {table: asdict(placement) for table, placement in placements.items()}
        )
        self._releases.add_text(
            _RELEASE_NAME.format(self._release_number + 1), manifest_json
        )
        self._release_number += 1
        self._placements = placements
        self._update_catalog()

    def _update_catalog(self) -> None:
        """Sync the catalog with the latest release, updating only tables whose registered placement differs."""

        def sync_table(table: str) -> None:
            name = self._qualified(table)
            placement = self._placements[table]
            if table in self._registered or self.spark.catalog.tableExists(name):
                repoint_table(self.spark, name, placement, self._registered.get(table))
            else:
                register_table(self.spark, name, placement)

        outdated = [
            table
            for table, placement in self._placements.items()
            if placement != self._registered.get(table)
        ]
        map_in_parallel(self.spark, sync_table, outdated)
        self._registered = self._placements


def _get_encoding_options(spec: TableSpec) -> dict[str, str]:
    """Return Parquet writer options that delta-encode keys, dates and amounts, and dictionary-encode the rest.

    Dictionary encoding costs a hash lookup per value, which mostly misses the CPU cache on high-cardinality columns.
    """
    int_cols = [
        name
        for name, field in spec.fields.items()
        if field.type.startswith(_STORED_AS_INTEGERS)
    ]
    return {
        "parquet.writer.version": "v2",
        **{f"parquet.enable.dictionary#{name}": "false" for name in int_cols},
    }
