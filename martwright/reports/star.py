"""Star schema access for reports, backed by a stored warehouse or derived from the sources on demand."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model.spec import TableSpec
from martwright.model.warehouse import DIM_PRODUCT, FACT_ORDER_DETAILS
from martwright.operators.joins import lookup
from martwright.plans import conformed, orders
from martwright.plans.dimensions import (
    Dimensions,
    derived_dimensions,
    stored_dimensions,
)
from martwright.plans.facts import derive_fact
from martwright.sources.base import Source, SourceTables
from martwright.sources.landing import open_source
from martwright.storage.namespace import Namespace

StarSource = Source | Namespace


@dataclass(frozen=True)
class StoredStar:
    """A star schema read from a published warehouse, with no source file parsing or order header joins."""

    warehouse: Namespace

    def fact(self, spec: TableSpec) -> DataFrame:
        """Read a fact table."""
        return self.warehouse.read(spec)

    def dimension(self, spec: TableSpec) -> DataFrame:
        """Read a dimension table, excluding placeholder members."""
        return stored_dimensions(self.warehouse)(spec)

    def products(self) -> DataFrame:
        """Return all current and historical products with their product line and production cost."""
        return self.dimension(DIM_PRODUCT)

    def lines(self) -> DataFrame:
        """Return all order lines with product, quantity, amounts in cents and, if dated, year and month."""
        cents_cols = {
            f"{name}_cents": (F.col(name) * 100).cast("bigint")
            for name in ("turnover", "profit")
        }
        return self.fact(FACT_ORDER_DETAILS).withColumns(
            {**cents_cols, "product_number": F.col("line_product_number")}
        )

    def staff_sales(self) -> DataFrame:
        """Return dated lines for summing ``turnover`` by ``sales_staff_code``, ``order_year`` and ``order_month``."""
        dated_lines = self.fact(FACT_ORDER_DETAILS).filter("order_year IS NOT NULL")
        return dated_lines.withColumnRenamed("order_staff_code", "sales_staff_code")


@dataclass(frozen=True)
class DerivedStar:
    """A star schema derived from source tables, with the same interface as ``StoredStar``."""

    source: SourceTables

    def fact(self, spec: TableSpec) -> DataFrame:
        """Derive the fact rows that a warehouse load would write."""
        return derive_fact(spec, self.source, self._dimensions)

    def dimension(self, spec: TableSpec) -> DataFrame:
        """Derive the dimension members that a warehouse load would write."""
        return self._dimensions(spec)

    def products(self) -> DataFrame:
        """Return the products present in the source."""
        return conformed.products(self.source)

    def lines(self) -> DataFrame:
        """Return the order lines, joined only to their order headers."""
        return lookup(
            orders.get_order_lines(self.source),
            orders.get_dated_orders(self.source),
            "order_number",
        )

    def staff_sales(self) -> DataFrame:
        """Return one row per dated order, aggregated before the join to its header."""
        return orders.get_dated_order_totals(self.source)

    @cached_property
    def _dimensions(self) -> Dimensions:
        return derived_dimensions(self.source)


Star = StoredStar | DerivedStar


def open_star(spark: SparkSession, source: StarSource) -> Star:
    """Return a ``StoredStar`` for a ``Namespace`` and a ``DerivedStar`` for any other source."""
    return (
        StoredStar(source)
        if isinstance(source, Namespace)
        else DerivedStar(open_source(spark, source))
    )
