"""Customer segmentation by clustering rather than manual assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model.warehouse import AGE_BANDS
from martwright.operators.clustering import k_means
from martwright.plans.conformed import compute_age_shares
from martwright.sources.base import Source
from martwright.sources.landing import open_source


def cluster_headquarters_by_age(
    spark: SparkSession, source: Source, groups: int = 4
) -> DataFrame:
    """Cluster headquarters with k-means on their sales shares by age band, normalised to sum to one.

    ``distance`` is the distance from each headquarters to its cluster centroid.
    """
    shares_df = compute_age_shares(open_source(spark, source)).fillna(0)
    total_share = F.expr(" + ".join(AGE_BANDS))
    normalised_df = shares_df.filter(total_share > 0).withColumns(
        {band: F.col(band) / total_share for band in AGE_BANDS}
    )
    clustered_df = k_means(
        normalised_df, AGE_BANDS, groups, order_by=["age21_30", "customer_codemr"]
    )
    return clustered_df.select("customer_codemr", "cluster_id", "distance")
