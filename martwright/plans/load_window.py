"""Determine which extracts still need to be merged into a history table.

A history is published with a ledger of its loaded extracts, by source table and date. Source systems can lag, so a
date may be loaded before all its extracts have arrived. The ledger distinguishes late-arriving extracts from
redelivered ones, so that none is silently skipped.
"""

import datetime
import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.history import StaleSnapshotError


class Extract(NamedTuple):
    """An extract, identified by its date and source table."""

    day: datetime.date
    table: str

    def __str__(self) -> str:
        return f"{self.table} of {self.day}"


@dataclass(frozen=True)
class LoadWindow:
    """The range of extract dates to load, and the ``ledger`` after loading them.

    ``first_day`` and ``last_day`` are inclusive, and None means unbounded. If ``redoes_first_day`` is set, the
    first day was only partially loaded before and must be reprocessed.
    """

    first_day: datetime.date | None = None
    last_day: datetime.date | None = None
    redoes_first_day: bool = False
    ledger: frozenset[Extract] = frozenset()

    @classmethod
    def after(
        cls,
        watermark: str | None,
        dates_by_table: Mapping[str, Iterable[datetime.date]],
        load_date: datetime.date | None,
        indirect: Collection[str] = (),
    ) -> "LoadWindow":
        """Return the next load window, up to ``load_date``, for a history published with ``watermark``.

        The window covers all extracts after the last loaded date. It also covers that date if it has a late extract,
        or, as a correction, if nothing newer is available. Extracts that cannot be merged raise ``StaleSnapshotError``.
        The ``indirect`` tables only feed the history through another table, so they are not required to reload a date.
        """
        cutoff_date = load_date or datetime.date.max
        available = {
            Extract(day, table)
            for table, days in dates_by_table.items()
            for day in days
            if day <= cutoff_date
        }
        loaded = _read_loaded_extracts(watermark, available)
        ledger = frozenset(loaded | available)
        if not loaded:
            return cls(None, load_date, False, ledger)

        last_loaded_date = max(loaded).day
        latest_date = max(available).day if available else cutoff_date
        if latest_date < last_loaded_date:
            raise StaleSnapshotError(
                f"history is loaded through {last_loaded_date}; cannot merge {latest_date}"
            )
        late = {
            extract for extract in available - loaded if extract.day <= last_loaded_date
        }
        if late and min(late).day < last_loaded_date:
            raise StaleSnapshotError(
                f"history is loaded through {last_loaded_date} without {min(late)}; rebuild it"
            )
        if not late and latest_date > last_loaded_date:
            return cls(
                last_loaded_date + datetime.timedelta(days=1), load_date, False, ledger
            )
        required = {
            extract
            for extract in loaded
            if extract.day == last_loaded_date and extract.table not in indirect
        }
        if missing := required - available:
            raise StaleSnapshotError(
                f"{last_loaded_date} cannot be loaded again without {min(missing)}"
            )
        return cls(last_loaded_date, load_date, bool(late), ledger)

    @property
    def mark(self) -> str:
        """The ledger serialized as JSON, to be published with the history."""
        return json.dumps(sorted(self.ledger), default=str)

    def select(self, extracts: DataFrame) -> DataFrame:
        """Filter to the rows whose ``extract_date`` is within the window."""
        if self.first_day:
            extracts = extracts.filter(F.col("extract_date") >= self.first_day)
        if self.last_day:
            extracts = extracts.filter(F.col("extract_date") <= self.last_day)
        return extracts


def _read_loaded_extracts(
    watermark: str | None, available: set[Extract]
) -> set[Extract]:
    """Parse the set of loaded extracts from a watermark.

    Version 0.1 stored only a date. In that case, assume that every available extract up to that date was loaded.
    """
    if watermark and not watermark.startswith("["):
        last_loaded_date = datetime.date.fromisoformat(watermark)
        loaded = {extract for extract in available if extract.day <= last_loaded_date}
        return (
            loaded
            if loaded and max(loaded).day == last_loaded_date
            else loaded | {Extract(last_loaded_date, "the extracts")}
        )
    return {
        Extract(datetime.date.fromisoformat(day), table)
        for day, table in json.loads(watermark or "[]")
    }
