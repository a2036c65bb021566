"""Reprocess rejected rows of the periodic facts once their late-arriving dimension members are available."""

import datetime
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.sql_text import key_text
from martwright.model.spec import TableSpec
from martwright.model.warehouse import DIM_PRODUCT, PERIODIC_FACTS
from martwright.operators.joins import lookup, semi_join, union_all
from martwright.plans.dimensions import stored_dimensions
from martwright.plans.facts import get_input_spec, get_rejects_spec
from martwright.plans.warehouse_load import load_warehouse
from martwright.session import map_in_parallel
from martwright.sources.base import SourceTables
from martwright.sources.landing import Landing
from martwright.storage.namespace import Namespace

_FACT_BY_INPUT_TABLE = {get_input_spec(fact).name: fact for fact in PERIODIC_FACTS}


def read_pending_rejects(warehouse: Namespace, fact: TableSpec) -> DataFrame:
    """Read a fact's stored rejects, excluding duplicates of accepted rows."""
    return warehouse.audit.read(get_rejects_spec(fact)).filter("reason <> 'repeated'")


def retry_rejects(
    source: SourceTables, warehouse: Namespace, load_date: datetime.date | None = None
) -> DataFrame:
    """Load new dimension members, reprocess the stored rejects, and return one audit row per table.

    Rejects that now pass move into their fact, and all its rows are re-keyed to the employee versions now known. No
    feed or staff record is read from ``source``. The result is validated and reconciled like any other load, and the
    retry is idempotent, even after an interrupted run. A fact without an employee key is only rewritten if one of
    its missing products has arrived.
    """
    product_dfs = (source.table("product"), stored_dimensions(warehouse)(DIM_PRODUCT))
    products = union_all([df.select("product_number") for df in product_dfs])

    def needs_reload(fact: TableSpec) -> bool:
        if "sales_representative_sk" in fact.fields:
            return True
        missing_products = (
            read_pending_rejects(warehouse, fact)
            .filter("reason = 'unknown_product'")
            .select("product_number")
        )
        return not semi_join(
            products, missing_products.distinct(), "product_number"
        ).isEmpty()

    facts = compress(
        PERIODIC_FACTS, map_in_parallel(source.spark, needs_reload, PERIODIC_FACTS)
    )
    return load_warehouse(_StoredInput(source, warehouse), warehouse, load_date, facts)


class _StoredInput(SourceTables):
    """A source that reconstructs the periodic facts' input from the accepted and rejected rows in the warehouse."""

    def __init__(self, source: SourceTables, warehouse: Namespace):
        self.spark = source.spark
        self._source = source
        self._warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        return (
            self._stored_rows(_FACT_BY_INPUT_TABLE[name])
            if name in _FACT_BY_INPUT_TABLE
            else self._source.table(name)
        )

    def extracts(self, name: str) -> DataFrame:
        return self._source.extracts(name)

    def dates_of(self, name: str) -> list[datetime.date]:
        return self._source.dates_of(name)

    def _stored_rows(self, fact: TableSpec) -> DataFrame:
        spec = get_input_spec(fact)
        input_columns = (
            F.col(name).cast(field.type) for name, field in spec.fields.items()
        )
        accepted_df = self._warehouse.read(fact).select(
            *input_columns, F.lit(1).alias("row_count")
        )
        # A fact is published just before its rejects, so a failure in between leaves newly accepted rows in both.
        accepted_df = accepted_df.join(
            read_pending_rejects(self._warehouse, fact), list(spec.key), "left_anti"
        )
        return accepted_df.unionByName(
            self._warehouse.audit.read(get_rejects_spec(fact)).drop("reason")
        )


def retry_fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the periodic facts with the first person extract, then retry their rejects with the later extracts.

    Return one row per fact and rejected key, with its input row count, its ``first_reason``, and its ``final_reason``
    after the retry, which is null if it was accepted.
    """
    landing = Landing(spark, folder)
    warehouse = Namespace.scratch(spark, "warehouse")
    is_first_extract = (
        F.col("extract_date")
        == landing.landed("person").agg(F.min("extract_date")).first()[0]
    )
    load_warehouse(landing.only(is_first_extract), warehouse, tables=PERIODIC_FACTS)
    initial_rejects = _get_pending_reject_keys(
        warehouse, "row_count", "reason AS first_reason"
    )
    retry_rejects(landing.only(~is_first_extract), warehouse)
    return lookup(
        initial_rejects,
        _get_pending_reject_keys(warehouse, "reason AS final_reason"),
        ["table_name", "key_text"],
    )


def _get_pending_reject_keys(warehouse: Namespace, *columns: str) -> DataFrame:
    def select_reject_keys(fact: TableSpec) -> DataFrame:
        key_expr = key_text(get_input_spec(fact).key)
        return read_pending_rejects(warehouse, fact).selectExpr(
            f"'{fact.name}' AS table_name", f"{key_expr} AS key_text", *columns
        )

    return union_all([select_reject_keys(fact) for fact in PERIODIC_FACTS])
