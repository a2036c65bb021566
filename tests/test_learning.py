"""Tests that the models beat simple baselines on holdout data, avoid data leakage and are deterministic."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martwright.learning.demand import (
    select_decay_factor,
    forecast_demand,
    learn_demand_forecast,
)
from martwright.learning.return_risk import (
    ReturnRiskModel,
    get_labelled_order_lines,
    learn_return_risk,
)
from martwright.learning.segments import cluster_headquarters_by_age
from martwright.operators.clustering import k_means
from martwright.sources.landing import Landing
from tests.support import (
    make_df,
    collect_row_counts,
    get_sample_folder,
    settings,
    run_reference_sql,
)


class ModifiedLandingFolder(Landing):
    """A landing folder that applies a transformation to one table on read."""

    def __init__(self, spark, folder, name, transform):
        super().__init__(spark, folder)
        self._changes = {name: transform}

    def table(self, name):
        return self._changes.get(name, lambda df: df)(super().table(name))


@pytest.fixture(scope="module")
def folder():
    return get_sample_folder("sf0.01")


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def load_last_year_order_lines(folder):
    query = """-- uses: priced_lines
        SELECT order_detail_code AS order_code,
            EXISTS (FROM returned_item AS r WHERE r.order_detail_code = priced_lines.order_detail_code) AS came_back,
            coalesce((unit_price - unit_sale_price) / nullif(unit_price, 0), 0) AS discount
        FROM priced_lines WHERE order_year = (SELECT max(order_year) FROM priced_lines)"""
    return (
        run_reference_sql(folder, query)
        .to_pandas()
        .set_index("order_code")
        .sort_index()
    )


def collect_risk_scores(df):
    return (
        df.select("order_code", "was_returned", "risk")
        .toPandas()
        .set_index("order_code")
        .sort_index()
    )


def test_return_risk_beats_discount_baseline_without_label_leakage(
    spark, namespace, folder
):
    lines = load_last_year_order_lines(folder)
    scored = collect_risk_scores(learn_return_risk(spark, folder, namespace))
    assert scored.was_returned.equals(lines.came_back)
    assert (
        area_under_curve(lines.came_back, scored.risk)
        >= area_under_curve(lines.came_back, lines.discount) + 0.1
    )

    rescored_df = ReturnRiskModel.load(namespace).score(
        get_labelled_order_lines(Landing(spark, folder))
    )
    assert collect_risk_scores(rescored_df).risk[scored.index].equals(scored.risk)

    holdout_keys_df = make_df(spark, "order_detail_code bigint", zip(lines.index))
    masked_source = ModifiedLandingFolder(
        spark,
        folder,
        "returned_item",
        lambda df: df.join(holdout_keys_df, "order_detail_code", "left_anti"),
    )
    assert collect_risk_scores(learn_return_risk(spark, masked_source)).risk.equals(
        scored.risk
    )


def test_return_risk_scores_all_edge_case_lines_even_without_returns(spark, odd_folder):
    for source in (
        odd_folder,
        ModifiedLandingFolder(
            spark, odd_folder, "returned_item", lambda df: df.limit(0)
        ),
    ):
        scored = collect_risk_scores(learn_return_risk(spark, source))
        assert (
            scored.index.equals(load_last_year_order_lines(odd_folder).index)
            and scored.risk.between(0, 1).all()
        )


def load_monthly_units(folder):
    query = """-- uses: priced_lines
        SELECT product_number, order_year * 12 + order_month AS month, sum(greatest(quantity, 0))::BIGINT AS units
        FROM priced_lines SEMI JOIN product USING (product_number) WHERE order_date IS NOT NULL GROUP BY ALL"""
    return (
        run_reference_sql(folder, query)
        .to_pandas()
        .set_index(["product_number", "month"])
        .units
    )


def collect_forecasts(df):
    pdf = df.toPandas()
    return pdf.set_index(
        ["product_number", pdf.order_year * 12 + pdf.order_month]
    ).sort_index()


def test_demand_forecast_beats_naive_baseline_without_data_leakage(spark, folder):
    units = load_monthly_units(folder)
    forecasts = collect_forecasts(learn_demand_forecast(spark, folder))
    last_observed = units.xs(forecasts.index.levels[1].min() - 1, level="month")
    baseline = last_observed.reindex(
        forecasts.index.get_level_values(0), fill_value=0
    ).to_numpy()
    assert (forecasts.predicted_units - forecasts.actual_units).abs().sum() < 0.8 * (
        baseline - forecasts.actual_units
    ).abs().sum()

    holdout_orders = run_reference_sql(
        folder,
        "-- uses: read_orders\nSELECT order_number FROM read_orders WHERE order_date >= '2024-10-01'",
    )
    doubled_quantity = F.when(
        F.col("order_number").isin(holdout_orders[0].to_pylist()), 2
    ).otherwise(1) * F.col("quantity")
    modified_source = ModifiedLandingFolder(
        spark,
        folder,
        "order_details",
        lambda df: df.withColumn("quantity", doubled_quantity),
    )
    modified_forecasts = collect_forecasts(
        learn_demand_forecast(spark, modified_source)
    )
    assert modified_forecasts.actual_units.equals(2 * forecasts.actual_units)
    assert modified_forecasts.predicted_units.equals(forecasts.predicted_units)


def test_every_edge_case_product_gets_three_finite_forecasts(spark, odd_folder):
    units = load_monthly_units(odd_folder)
    forecasts = collect_forecasts(learn_demand_forecast(spark, odd_folder))
    products = sorted(
        run_reference_sql(odd_folder, "SELECT product_number FROM product")[
            0
        ].to_pylist()
    )
    last_month = units.index.levels[1].max()
    assert list(forecasts.index) == [
        (product, month)
        for product in products
        for month in range(last_month - 2, last_month + 1)
    ]
    assert list(forecasts.actual_units) == list(
        units.reindex(forecasts.index, fill_value=0)
    )
    assert (
        np.isfinite(forecasts.predicted_units).all()
        and (forecasts.predicted_units >= 0).all()
    )


def test_forecast_extrapolates_seasonality_and_handles_new_products(spark):
    sales = [(1, "garden", month, 10 * (1 + month % 12)) for month in range(1, 31)]
    sales += [(2, "tools", 30, 4)]
    history_df = make_df(
        spark, "product_number bigint, family string, month int, units bigint", sales
    )
    catalogue_df = make_df(
        spark,
        "product_number bigint, family string",
        [(1, "garden"), (2, "tools"), (3, "toys")],
    )
    expected = {
        (1, 31, 80.0),
        (1, 32, 90.0),
        (2, 31, 4.0),
        (2, 32, 4.0),
        (3, 31, 0.0),
        (3, 32, 0.0),
    }
    assert (
        set(
            collect_row_counts(
                forecast_demand(history_df, catalogue_df, origin=30, horizon=2)
            )
        )
        == expected
    )


def test_forecast_does_not_dampen_yearly_peak_or_steep_growth(spark):
    sales = [(1, "booming", month, 4 ** (month // 12)) for month in range(12, 48)]
    sales += [
        (2, "festive", month, 900 if month % 12 == 0 else 10) for month in range(12, 48)
    ]
    history_df = make_df(
        spark, "product_number bigint, family string, month int, units bigint", sales
    )
    catalogue_df = history_df.select("product_number", "family").distinct()
    assert set(
        collect_row_counts(
            forecast_demand(history_df, catalogue_df, origin=47, horizon=1)
        )
    ) == {(1, 48, 256.0), (2, 48, 900.0)}


def test_backtest_selects_fast_decay_for_level_shift_and_no_decay_for_noise(spark):
    def fit_decay_factor(units_fn):
        sales = [
            (product, "all", month, units_fn(product, month))
            for product in (0, 1)
            for month in range(1, 31)
        ]
        history_df = make_df(
            spark,
            "product_number bigint, family string, month int, units bigint",
            sales,
        )
        return select_decay_factor(
            history_df,
            history_df.select("product_number", "family").distinct(),
            origin=30,
            horizon=1,
        )

    assert (
        fit_decay_factor(lambda product, month: 10 + 80 * (product == (month > 27)))
        == 0.1
    )
    assert (
        fit_decay_factor(lambda product, month: 10 + 80 * (product == month % 2)) == 1.0
    )


def load_age_distributions(folder):
    shares = run_reference_sql(
        folder, "-- uses: pivot_age_bands\nFROM pivot_age_bands"
    ).to_pandas()
    shares = shares.set_index("customer_codemr").fillna(0).sort_index()
    return shares.div(shares.sum(axis=1), axis=0)[shares.sum(axis=1) > 0]


def distances_to_centroids(points, labels):
    return np.sqrt(
        ((points - points.groupby(labels).transform("mean")) ** 2).sum(axis=1)
    )


def collect_clusters(spark, folder):
    return (
        cluster_headquarters_by_age(spark, folder)
        .toPandas()
        .set_index("customer_codemr")
        .sort_index()
    )


def test_clusters_beat_quantile_baseline_and_are_independent_of_partitioning(
    spark, folder
):
    points = load_age_distributions(folder)
    clusters = collect_clusters(spark, folder)
    assert set(clusters.cluster_id) == {1, 2, 3, 4}
    assert np.allclose(
        clusters.distance,
        distances_to_centroids(points, clusters.cluster_id),
        rtol=0,
        atol=1e-7,
    )

    buckets = np.array_split(
        points.sort_values("age21_30", kind="stable").index.to_numpy(), 4
    )
    baseline = pd.Series(
        {code: bucket_id for bucket_id, bucket in enumerate(buckets) for code in bucket}
    )
    assert (clusters.distance**2).sum() < (
        distances_to_centroids(points, baseline) ** 2
    ).sum()

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_clusters(spark, folder).cluster_id.equals(clusters.cluster_id)


def test_every_point_is_assigned_to_nearest_centroid(spark):
    points = load_age_distributions(get_sample_folder("sf0.1"))
    clusters = collect_clusters(spark, get_sample_folder("sf0.1"))
    centroids = points.groupby(clusters.cluster_id).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index[distances.argmin(axis=1)]) == list(clusters.cluster_id)


def test_k_means_reinitializes_empty_cluster(spark):
    points_df = make_df(
        spark, "code int, x double", enumerate([0.0, 0.0, 1.0, 8.0, 10.0, 10.0])
    )
    clusters = dict(
        k_means(points_df, ["x"], 3, order_by=["code"])
        .select("x", "cluster_id")
        .collect()
    )
    assert clusters == {0.0: 1, 1.0: 1, 8.0: 2, 10.0: 3}


def test_clustering_handles_small_edge_case_dataset(spark, odd_folder):
    points = load_age_distributions(odd_folder)
    clusters = collect_clusters(spark, odd_folder)
    assert clusters.index.equals(points.index)
    assert np.allclose(
        clusters.distance,
        distances_to_centroids(points, clusters.cluster_id),
        rtol=0,
        atol=1e-7,
    )


@pytest.mark.parametrize(
    "job", [learn_return_risk, learn_demand_forecast, cluster_headquarters_by_age]
)
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).isEmpty()
