"""Calendar dimensions covering every year referenced by a fact table."""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import (
    date_parts,
    is_valid_month,
    is_valid_year,
    parse_date,
)
from martwright.functions.numbers import total
from martwright.model import warehouse as model
from martwright.model.spec import TableSpec
from martwright.operators.joins import union_all
from martwright.sources.base import Source, SourceTables
from martwright.sources.landing import open_source

# The period columns of each source table: either a date, or a year and an optional month.
DATE_COLUMNS = {"order_header": "order_date", "returned_item": "return_date"}
PERIOD_COLUMNS = {
    "inventory_levels": ("inventory_year", "inventory_month"),
    "product_forecast": ("year", "month"),
    "sales_target": ("sales_year", "sales_period"),
    "training": ("year", "NULL"),
    "satisfaction": ("year", "NULL"),
}


def get_period_source_table(fact: TableSpec) -> str:
    """Return the name of the source table that provides a fact's periods."""
    return (
        "order_header"
        if fact is model.FACT_ORDER_DETAILS
        else fact.name.removeprefix("fact_")
    )


def count_rows_by_period(
    source: SourceTables, table_names: Iterable[str] = (*DATE_COLUMNS, *PERIOD_COLUMNS)
) -> DataFrame:
    """Return ``row_count`` by ``table_name``, ``year`` and ``month``, including invalid periods."""

    def extract_periods(name: str, df: DataFrame) -> DataFrame:
        if name in DATE_COLUMNS:
            # Aggregate first: dates repeat, and counting strings is cheaper than parsing them.
            df = (
                df.groupBy(DATE_COLUMNS[name])
                .count()
                .withColumn("day", parse_date(DATE_COLUMNS[name]))
            )
        else:
            df = df.withColumn("count", F.lit(1))
        year, month = PERIOD_COLUMNS.get(name, ("year(day)", "month(day)"))
        period_exprs = f"bigint({year}) AS year", f"bigint({month}) AS month"
        return df.selectExpr(f"'{name}' AS table_name", *period_exprs, "count")

    periods = union_all(
        [extract_periods(name, df) for name, df in source.tables(table_names).items()]
    )
    return periods.groupBy("table_name", "year", "month").agg(
        total("count").alias("row_count")
    )


def generate_calendar_days(periods: DataFrame) -> DataFrame:
    """Generate one row per day from the first to the last valid year in ``periods`` (at most two centuries)."""
    min_year, max_year = (
        periods.filter(is_valid_year("year")).agg(F.min("year"), F.max("year")).first()
    )
    start_date = datetime.date(min_year or 1970, 1, 1)
    num_days = (datetime.date(max_year + 1, 1, 1) - start_date).days if min_year else 0
    days = periods.sparkSession.range(num_days, numPartitions=1)
    days = days.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("full_date")
    )
    return days.withColumns(
        {**date_parts("full_date"), "quarter": F.quarter("full_date")}
    )


def build_calendar_dimension(spec: TableSpec, days: DataFrame) -> DataFrame:
    """Build the date, month or year dimension, representing each period by its first day."""
    filters = {
        model.DIM_DATE: "true",
        model.DIM_MONTH_YEAR: "day = 1",
        model.DIM_YEAR: "day = 1 AND month = 1",
    }
    return days.filter(filters[spec]).select(spec.columns)


def distinct_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows of orders, returns and the three feeds for each month with data; 0 marks a missing delivery."""
    count_cols = {
        "order_header": "order_count",
        "returned_item": "return_count",
        "inventory_levels": "inventory_rows",
        "product_forecast": "forecast_rows",
        "sales_target": "target_rows",
    }
    periods = count_rows_by_period(open_source(spark, source), count_cols).filter(
        is_valid_year("year") & is_valid_month("month")
    )
    sums = (
        F.expr(f"sum(if(table_name = '{table}', row_count, 0)) AS {column}")
        for table, column in count_cols.items()
    )
    return periods.groupBy(
        F.expr("int(year) AS year"), F.expr("int(month) AS month")
    ).agg(*sums)
