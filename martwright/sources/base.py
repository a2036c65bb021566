"""Source interfaces used by loads, builds and reports."""

import datetime
from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from martwright.model.spec import TableSpec
from martwright.model.staging import Feed
from martwright.session import map_in_parallel


class Database(Protocol):
    """An operational database that is copied into staging."""

    def read_table(self, spec: TableSpec) -> DataFrame:
        """Read all rows of the source table for ``spec``, with the columns in source order."""


class FeedFiles(Protocol):
    """A source of CSV feed files."""

    def read_lines(self, feed: Feed) -> DataFrame:
        """Return one row per line: ``file_name``, 1-based ``line_no``, and ``line_bytes``."""


class SourceTables(ABC):
    """The 31 source tables in the staging schema, used to build the warehouse and the reports."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a table's current rows."""

    @abstractmethod
    def extracts(self, name: str) -> DataFrame:
        """Return all known extracts of a site, branch, employee or contact table, with ``extract_date``."""

    @abstractmethod
    def dates_of(self, name: str) -> list[datetime.date]:
        """Return a table's extract dates, oldest first."""

    def latest_extract_date(self, name: str) -> datetime.date | None:
        """Return a table's latest extract date, or None if it has no extracts."""
        return max(self.dates_of(name), default=None)

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Prepare several tables in parallel and return them keyed by name."""
        names = list(names)
        return dict(zip(names, map_in_parallel(self.spark, self.table, names)))


# A job's input: the path of a landing folder, or an existing SourceTables instance.
Source = str | SourceTables
