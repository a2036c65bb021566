"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
exceeds that of the input, and the algorithm converges in a few iterations even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import prepare_for_skew_join
from martwright.storage.scratch import materialize, materialize_measuring


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Given an edge list, label each non-isolated ``node`` with the smallest node of its ``component``."""
    edges = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = edges.filter("high > low")
    while True:
        edges = materialize(edges.distinct(), "links")
        # Converged when every component is a star: a node with a smaller neighbour has no other neighbour.
        unconverged_count = F.count_if(
            (F.col("component") < F.col("node")) & (F.col("degree") > 1)
        )
        labels, metrics = materialize_measuring(
            _find_min_neighbours(edges), "labels", unsettled=unconverged_count
        )
        if not metrics["unsettled"]:
            return labels.select("node", "component")
        edges = _small_star(_large_star(edges, labels))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("component"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    labelled_edges = edges.join(labels.withColumnRenamed("node", "low"), "low")
    return labelled_edges.select("high", F.col("component").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return edges.join(prepare_for_skew_join(min_neighbours), "high").selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )
