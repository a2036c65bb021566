"""Employee reports: target attainment, training and job satisfaction."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import parse_date
from martwright.functions.money import money_or_zero, sum_money
from martwright.functions.numbers import safe_divide, total
from martwright.model.spec import MONEY_TOTAL
from martwright.model.warehouse import (
    DIM_SALES_REPRESENTATIVE,
    FACT_SALES_TARGET,
    FACT_SATISFACTION,
    FACT_TRAINING,
)
from martwright.operators.history import is_valid_on
from martwright.operators.joins import lookup, union_all
from martwright.plans.dimensions import derived_dimensions
from martwright.plans.facts import derive_fact
from martwright.plans.orders import get_dated_order_totals
from martwright.reports.star import StarSource, open_star
from martwright.session import map_in_parallel
from martwright.sources.base import Source
from martwright.sources.landing import open_source

# The day before and the day of an extract illustrate the version boundary; None selects the current version.
DEFAULT_AS_OF_DAYS = (datetime.date(2023, 5, 14), datetime.date(2023, 5, 15), None)


def dimension_as_of(
    spark: SparkSession,
    source: Source,
    days: Sequence[datetime.date | None] = DEFAULT_AS_OF_DAYS,
) -> DataFrame:
    """Return every employee's version as of each date in ``days``; on a change date, the new version applies."""
    employees = derived_dimensions(open_source(spark, source))(DIM_SALES_REPRESENTATIVE)
    as_of_labels = F.array(
        *(F.when(is_valid_on(day), str(day or "current")) for day in days)
    )
    columns = (
        "staff_code",
        "last_name",
        "position_en",
        "sales_office_code",
        "manager_code",
    )
    versions = employees.select(
        F.explode(as_of_labels).alias("as_of"), *columns, "valid_from", "valid_till"
    )
    return versions.filter("as_of IS NOT NULL")


def target_attainment(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compare each employee's monthly turnover with their total target, for months with sales or targets."""
    star = open_star(spark, source)
    key_cols = ["sales_staff_code", "sales_year", "sales_period"]
    targets = (
        star.fact(FACT_SALES_TARGET)
        .groupBy(key_cols)
        .agg(
            F.count("*").alias("target_count"),
            F.sum("sales_target").cast(MONEY_TOTAL.type).alias("target_total"),
        )
    )
    sales = (
        star.staff_sales()
        .filter("sales_staff_code IS NOT NULL")
        .withColumnsRenamed({"order_year": "sales_year", "order_month": "sales_period"})
        .groupBy(key_cols)
        .agg(F.sum("turnover").alias("turnover"))
    )
    turnover = money_or_zero("turnover")
    return targets.join(sales, key_cols, "full_outer").select(
        *key_cols,
        F.zeroifnull("target_count").alias("target_count"),
        "target_total",
        turnover.alias("turnover"),
        safe_divide(turnover, F.col("target_total")).alias("attainment"),
    )


def satisfaction_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of satisfaction ratings per year and position held on 1 January."""
    source = open_source(spark, source)
    dimensions = derived_dimensions(source)
    group_cols = ["year", "position_en"]
    ratings = (
        derive_fact(FACT_SATISFACTION, source, dimensions)
        .join(dimensions(DIM_SALES_REPRESENTATIVE), "sales_representative_sk")
        .groupBy(*group_cols, "satisfaction_type_code")
        .agg(F.count("*").alias("rating_count"))
    )
    share = F.col("rating_count") / F.sum("rating_count").over(
        Window.partitionBy(group_cols)
    )
    return lookup(
        ratings, source.table("satisfaction_type"), "satisfaction_type_code"
    ).select(
        *group_cols,
        "satisfaction_type_code",
        "satisfaction_type_description",
        "rating_count",
        share.alias("share"),
    )


def courses_per_representative(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each current representative's training and list the codes of courses not yet attended."""
    source = open_source(spark, source)
    key_col = "sales_representative_code"
    training = (
        derive_fact(FACT_TRAINING, source)
        .groupBy(key_col)
        .agg(
            F.count("*").alias("attendance_count"),
            F.max("year").alias("last_year"),
            F.collect_set(F.col("course_code").cast("bigint")).alias("attended"),
        )
    )
    # Both collected sets are bounded by the course list, which an output row may need to hold in full anyway.
    all_courses = (
        source.table("course")
        .select(F.sort_array(F.collect_set("course_code")))
        .scalar()
    )
    attended = F.coalesce("attended", F.array())
    return lookup(
        source.table("sales_representative").select(key_col).distinct(),
        training,
        key_col,
    ).select(
        key_col,
        F.zeroifnull("attendance_count").alias("attendance_count"),
        F.size(attended).cast("bigint").alias("course_count"),
        "last_year",
        F.array_join(
            F.array_except(all_courses, attended).cast("array<string>"), ","
        ).alias("missing_courses"),
    )


def representative_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per employee and year with their sales, returns, targets, courses and ratings.

    Returned units are attributed to the year of the return date. The five inputs are unioned and
    aggregated rather than joined, so combining them takes a single shuffle.
    """
    source = open_source(spark, source)
    dimensions = derived_dimensions(source)
    facts = (FACT_SALES_TARGET, FACT_TRAINING, FACT_SATISFACTION)
    targets, training, ratings = map_in_parallel(
        spark, lambda fact: derive_fact(fact, source, dimensions), facts
    )
    returns = (
        source.table("returned_item")
        .withColumn("year", F.year(parse_date("return_date")))
        .join(source.table("order_details"), "order_detail_code")
        .join(source.table("order_header"), "order_number")
    )
    staff_key = "sales_staff_code AS staff_code"
    representative_key = "sales_representative_code AS staff_code"
    events = [
        get_dated_order_totals(source).selectExpr(
            staff_key, "order_year AS year", "1 AS orders", "turnover", "profit"
        ),
        returns.selectExpr(staff_key, "year", "return_quantity"),
        targets.selectExpr(staff_key, "sales_year AS year", "sales_target"),
        training.selectExpr(representative_key, "year", "1 AS courses"),
        ratings.selectExpr(representative_key, "year", "1 AS ratings"),
    ]
    return (
        union_all(events)
        .filter("staff_code IS NOT NULL AND year IS NOT NULL")
        .groupBy("staff_code", "year")
        .agg(
            F.count("orders").alias("order_count"),
            sum_money("turnover").alias("turnover"),
            sum_money("profit").alias("profit"),
            total("return_quantity").alias("returned_units"),
            sum_money("sales_target").alias("target_total"),
            F.count("courses").alias("course_count"),
            F.count("ratings").alias("rating_count"),
        )
    )
