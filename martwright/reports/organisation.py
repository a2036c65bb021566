"""Reports on the management hierarchy of current sales representatives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import money_or_zero
from martwright.operators.hierarchy import resolve_hierarchy, compute_subtree_totals
from martwright.operators.joins import lookup
from martwright.plans.orders import get_order_lines, aggregate_by_order
from martwright.sources.base import Source, SourceTables
from martwright.sources.landing import open_source


def manager_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each representative's hierarchy root, depth and number of direct reports.

    A reporting chain is 'rooted' if it ends at someone without a manager, 'orphaned' if it ends at someone
    whose manager is unknown, and 'loop' if it contains a cycle.
    """
    edges = _get_reporting_lines(open_source(spark, source))
    direct_reports = (
        edges.filter("parent <> node").groupBy(F.col("parent").alias("node")).count()
    )
    return lookup(resolve_hierarchy(edges), direct_reports, "node").selectExpr(
        "node AS sales_representative_code",
        "status AS chain_status",
        "top AS top_code",
        "depth",
        "zeroifnull(count) AS direct_reports",
    )


def team_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each representative's own turnover and a team total that adds all direct and indirect reports."""
    source = open_source(spark, source)
    sales = (
        aggregate_by_order(get_order_lines(source))
        .join(source.table("order_header"), "order_number")
        .groupBy(F.col("sales_staff_code").alias("node"))
        .agg(F.sum("turnover").alias("turnover"))
    )
    measures = {
        "people": F.lit(1).cast("bigint"),
        "turnover": money_or_zero("turnover"),
    }
    teams = compute_subtree_totals(
        lookup(_get_reporting_lines(source), sales, "node").withColumns(measures),
        list(measures),
    )
    return teams.select(
        F.col("node").alias("sales_representative_code"),
        F.col("total_people").alias("team_size"),
        F.col("turnover").alias("own_turnover"),
        money_or_zero("total_turnover").alias("team_turnover"),
    )


def _get_reporting_lines(source: SourceTables) -> DataFrame:
    representatives = source.table("sales_representative")
    return representatives.selectExpr(
        "sales_representative_code AS node", "manager_code AS parent"
    ).distinct()
