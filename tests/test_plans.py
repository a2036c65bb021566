"""Tests that the physical plans scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from martwright.jobs import JOB_GROUPS
from martwright.model import warehouse as model
from martwright.operators.history import build_history, lookup_version
from martwright.operators.joins import lookup, prepare_for_skew_join
from martwright.plans.calendar import count_rows_by_period
from martwright.plans.dimensions import derived_dimensions
from martwright.plans.facts import derive_fact
from martwright.plans.warehouse_jobs import fact_returned_item
from martwright.reports.customers import top_products_by_segment
from martwright.reports.sales import sales_by_line_quarter
from martwright.session import map_in_parallel
from martwright.sources.landing import Landing
from tests.support import settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark's default AQE skew join handling, with thresholds scaled down from hundreds of megabytes to test size.
SMALL_SKEW_LIMITS = {
    **NO_BROADCASTS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_share(df):
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_reports_avoid_cross_joins_single_partition_shuffles_and_python_udfs(
    spark, odd_folder, capsys
):
    source = Landing(spark, odd_folder)
    reports = JOB_GROUPS["Reports"]
    flagged_operators = {
        (report.__name__, operator)
        for report, df in zip(
            reports,
            map_in_parallel(spark, lambda report: report(spark, source), reports),
        )
        for operator in re.findall(
            r"Cartesian|NestedLoop|SinglePartition|Python|InPandas",
            get_query_plan(df, capsys),
        )
    }
    # Only the course codes are shuffled to a single partition, because a result row may need to list them all.
    assert flagged_operators == {("courses_per_representative", "SinglePartition")}


def test_sales_by_line_quarter_prunes_columns_and_does_not_force_broadcast(
    spark, odd_folder, capsys
):
    with settings(spark, NO_BROADCASTS):
        plan = get_query_plan(sales_by_line_quarter(spark, odd_folder), capsys)
    assert "Broadcast" not in plan
    assert "ReadSchema: struct<order_number:bigint,order_date:string>" in plan
    assert "ReadSchema: struct<product_number:bigint,product_type_code:bigint>" in plan


def test_latest_extract_filter_is_pushed_down(spark, odd_folder, capsys):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (pushed_filters,) = re.findall(
            "PushedFilters: .*",
            get_query_plan(Landing(spark, odd_folder).table("sales_staff"), capsys),
        )
    assert (
        "EqualTo(source_table,sales_staff)" in pushed_filters
        and "EqualTo(extract_date," in pushed_filters
    )


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, odd_folder, capsys
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(top_products_by_segment(spark, odd_folder), capsys),
    )


def test_fact_table_scan_prunes_partitions_by_year(
    spark, odd_folder, namespace, capsys
):
    fact_returned_item(spark, odd_folder, namespace)
    plan = get_query_plan(
        namespace.read(model.FACT_RETURNED_ITEM).where("return_year = 2023"), capsys
    )
    assert re.search(r"PartitionFilters: .*return_year#\d+ = 2023", plan)


def test_calendar_aggregates_date_strings_before_parsing(spark, odd_folder, capsys):
    plan = get_query_plan(
        count_rows_by_period(Landing(spark, odd_folder), ["order_header"]), capsys
    )
    before_shuffle, _, after_shuffle = plan.partition(") Exchange")
    assert "RLIKE" in after_shuffle and "RLIKE" not in before_shuffle


def test_returns_fact_codegen_stays_below_jit_method_size_limit(
    spark, odd_folder, capsys
):
    source = Landing(spark, odd_folder)
    get_dimension = derived_dimensions(source)
    with settings(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}):
        derive_fact(
            model.FACT_RETURNED_ITEM,
            source,
            lambda spec: F.broadcast(get_dimension(spec)),
        ).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have code 0."""
    df = spark.range(120_000, numPartitions=16)
    return df.selectExpr(
        "xxhash64(id) AS payload",
        "if(id % 3 = 0, 0, id) AS code",
        "DATE '2020-06-01' AS day",
    )


def test_join_to_aggregated_table_splits_skewed_key_across_tasks(spark, hot_rows):
    aggregated_df = spark.range(5000).groupBy(F.expr("id % 1000 AS code")).count()
    with settings(spark, SMALL_SKEW_LIMITS):
        assert largest_partition_share(lookup(hot_rows, aggregated_df, "code")) > 1 / 3
        assert (
            largest_partition_share(
                lookup(hot_rows, prepare_for_skew_join(aggregated_df), "code")
            )
            < 1 / 8
        )


def test_version_lookup_splits_skewed_key_across_tasks(spark, hot_rows):
    extract_date_expr = "make_date(2015 + id div 100, 1, 1) AS extract_date"
    snapshots_df = spark.range(1000).selectExpr(
        "id % 100 AS code", extract_date_expr, "id"
    )
    history_df = prepare_for_skew_join(build_history(snapshots_df, ["code"]))
    with settings(spark, SMALL_SKEW_LIMITS):
        assert (
            largest_partition_share(
                lookup_version(
                    hot_rows, history_df, ("code", "code"), "day", {"value": "id"}
                )
            )
            < 1 / 8
        )
