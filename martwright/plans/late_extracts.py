"""Load incremental deliveries in which each extract is sent only once and may arrive late.

A late extract requires reprocessing its date from all of that date's extracts, but on-time systems do not resend
theirs. The warehouse therefore retains the latest extract of every dated table alongside its audit tables.
"""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model import warehouse as model
from martwright.model.spec import DATE, TableSpec
from martwright.model.staging import STAGING_TABLES, SOURCE_SYSTEM_BY_TABLE
from martwright.operators.joins import union_all
from martwright.plans.dimensions import stored_dimensions
from martwright.plans.warehouse_load import load_warehouse
from martwright.session import map_in_parallel
from martwright.sources.base import SourceTables
from martwright.sources.landing import DATED_POOLS, Landing, get_pool_tables
from martwright.storage.namespace import Draft, Namespace

_LAST_EXTRACTS = {
    name: TableSpec(
        f"{name}_last_extract", {**STAGING_TABLES[name].fields, "extract_date": DATE}
    )
    for pool in DATED_POOLS
    for name in get_pool_tables(pool)
}

# The descriptive attribute shown in the output to tell each dimension's versions apart.
_DETAIL_COLUMNS = {
    model.DIM_CUSTOMER_SITE: "city",
    model.DIM_CUSTOMER_CONTACT: "job_position_en",
    model.DIM_SALES_BRANCH: "city",
    model.DIM_SALES_REPRESENTATIVE: "position_en",
}


def load_delivery(
    delivery: SourceTables,
    warehouse: Namespace,
    load_date: datetime.date | None = None,
    tables: Iterable[TableSpec] = model.WAREHOUSE_TABLES.values(),
) -> DataFrame:
    """Run ``load_warehouse`` for a source that no longer has the extracts of earlier deliveries.

    The four versioned dimensions are always added to ``tables``. Reloading a delivery is idempotent. A new
    extract dated before a history's last loaded date raises ``StaleSnapshotError``.
    """
    source = _MergedDelivery(delivery, warehouse.audit)
    audit = load_warehouse(
        source, warehouse, load_date, {*model.VERSIONED_DIMENSIONS, *tables}
    )
    source.keep_newest(load_date or datetime.date.max)
    return audit


class _MergedDelivery(SourceTables):
    """A delivery combined with the extracts retained in ``store``. A redelivered extract replaces the stored copy."""

    def __init__(self, delivery: SourceTables, store: Namespace):
        self.spark = delivery.spark
        self._delivery = delivery
        self._store = store

    def table(self, name: str) -> DataFrame:
        return self._delivery.table(name)

    def extracts(self, name: str) -> DataFrame:
        delivered_df = self._delivery.extracts(name)
        if self.dates_of(name) == self._delivery.dates_of(name):
            return delivered_df
        return delivered_df.unionByName(self._store.read(_LAST_EXTRACTS[name]))

    def dates_of(self, name: str) -> list[datetime.date]:
        watermark = self._store.mark(_LAST_EXTRACTS[name].name)
        stored_dates = [datetime.date.fromisoformat(watermark)] if watermark else []
        return sorted({*self._delivery.dates_of(name), *stored_dates})

    def keep_newest(self, cutoff_date: datetime.date) -> None:
        """Store each table's latest extract on or before ``cutoff_date``, if it is part of this delivery."""

        def stage_latest_extract(name: str) -> Draft | None:
            latest_date = max(
                (day for day in self.dates_of(name) if day <= cutoff_date), default=None
            )
            if latest_date not in self._delivery.dates_of(name):
                return None
            latest_df = self._delivery.extracts(name).filter(
                F.col("extract_date") == latest_date
            )
            return self._store.stage(_LAST_EXTRACTS[name], latest_df).marked(
                latest_date
            )

        self._store.publish(
            filter(
                None, map_in_parallel(self.spark, stage_latest_extract, _LAST_EXTRACTS)
            )
        )


def merge_late_extracts(
    spark: SparkSession, folder: str, punctual: str = "sales"
) -> DataFrame:
    """Simulate late-arriving data: every system except ``punctual`` delivers the second-to-last extract one load late.

    Return the stored versions of the four histories after both loads. They match those of a single full load:
    late changes take effect on their extract date, and versions created only by the delay are removed.
    """
    landing = Landing(spark, folder)
    warehouse = Namespace.scratch(spark, "warehouse")
    extract_date = F.col("extract_date")
    late_date = min(landing.extract_dates()[-2:], default=None)
    is_on_time = F.col("source_table").isin(
        [name for name in _LAST_EXTRACTS if SOURCE_SYSTEM_BY_TABLE[name] == punctual]
    )
    in_first_delivery = (extract_date < late_date) | (
        (extract_date == late_date) & is_on_time
    )
    for delivery_filter in (in_first_delivery, ~in_first_delivery):
        load_delivery(
            landing.only(delivery_filter), warehouse, tables=model.VERSIONED_DIMENSIONS
        )

    def select_versions(spec: TableSpec) -> DataFrame:
        return stored_dimensions(warehouse)(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.business_key} AS member_code",
            "valid_from",
            "valid_till",
            f"{_DETAIL_COLUMNS[spec]} AS detail",
            f"{spec.key[0]} AS version_sk",
        )

    return union_all([select_versions(spec) for spec in model.VERSIONED_DIMENSIONS])
