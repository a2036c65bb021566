"""Monthly demand forecasting: a per-product level multiplied by its product line's seasonal trend.

Individual products sell too irregularly to estimate their own seasonality, so seasonality and growth
are estimated per product line (the ``family`` column). A product's level is its exponentially weighted
share of that curve, with the decay factor selected by backtesting on the latest observed months.
Fitting uses only aggregations, in a fixed number of passes. Each family has one row per calendar
month, which bounds the size of every window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_index
from martwright.operators.joins import lookup
from martwright.plans.conformed import products
from martwright.plans.orders import get_dated_lines
from martwright.sources.base import Source
from martwright.sources.landing import open_source
from martwright.storage.scratch import materialize, materialize_measuring

# Candidate decay factors: the weight of a month's sales in a product's level, relative to the following month.
DECAY_FACTORS = [tenths / 10 for tenths in range(1, 11)]

# Round forecasts to remove floating-point noise from nondeterministic summation order across tasks.
_DECIMALS = 4


def learn_demand_forecast(
    spark: SparkSession, source: Source, held_out_months: int = 3
) -> DataFrame:
    """Forecast the held-out months from earlier sales and return predicted and actual units per product."""
    source = open_source(spark, source)
    # Wrap the product line in a struct so that products with a null line still match on the join key.
    products_df = products(source).select(
        "product_number", F.struct("product_line_code").alias("family")
    )
    sales_df = (
        get_dated_lines(source)
        .groupBy(
            "product_number", month_index("order_year", "order_month").alias("month")
        )
        .agg(F.sum(F.greatest("quantity", F.lit(0))).alias("units"))
        .join(products_df, "product_number")
    )
    sales_df, metrics = materialize_measuring(
        sales_df, "monthly-units", last=F.zeroifnull(F.max("month"))
    )
    origin = metrics["last"] - held_out_months

    forecast_df = forecast_demand(
        sales_df.filter(F.col("month") <= origin), products_df, origin, held_out_months
    )
    return lookup(
        forecast_df.filter("month > 0"), sales_df, ["product_number", "month"]
    ).selectExpr(
        "product_number",
        "int((month - 1) div 12) AS order_year",
        "(month - 1) % 12 + 1 AS order_month",
        "zeroifnull(units) AS actual_units",
        "predicted_units",
    )


def forecast_demand(
    history_df: DataFrame, products_df: DataFrame, origin: int, horizon: int
) -> DataFrame:
    """Return ``predicted_units`` for each product in ``products_df`` for ``horizon`` months after ``origin``.

    ``history_df`` contains ``units`` per ``product_number`` and ``month`` (a ``month_index``) up to
    ``origin``. Both DataFrames must include ``family``. Products with no sales are forecast as zero.
    """
    history_df = history_df.filter("units > 0")
    decay_factor = select_decay_factor(history_df, products_df, origin, horizon)
    return _forecast_by_decay_factor(
        history_df, products_df, origin, horizon, [decay_factor]
    ).drop("memory")


def select_decay_factor(
    history_df: DataFrame, products_df: DataFrame, origin: int, horizon: int
) -> float:
    """Return the decay factor with the lowest backtest error over the last ``horizon`` months up to ``origin``.

    Ties are broken in favour of the largest factor (slowest decay).
    """
    backtest_origin = origin - horizon
    backtest_df = _forecast_by_decay_factor(
        history_df.filter(F.col("month") <= backtest_origin),
        products_df,
        backtest_origin,
        horizon,
        DECAY_FACTORS,
    )
    actuals_df = history_df.filter(F.col("month") > backtest_origin).select(
        "product_number", "month", "units"
    )
    abs_error = F.abs(F.col("predicted_units") - F.zeroifnull("units"))
    errors = (
        lookup(backtest_df, actuals_df, ["product_number", "month"])
        .groupBy("memory")
        .agg(F.sum(abs_error))
        .collect()
    )
    return (
        max(errors, key=lambda row: (-round(row[1], 2), row.memory)).memory
        if errors
        else DECAY_FACTORS[-1]
    )


def _forecast_by_decay_factor(
    history_df: DataFrame,
    products_df: DataFrame,
    origin: int,
    horizon: int,
    decay_factors: Sequence[float],
) -> DataFrame:
    """Forecast as in ``forecast_demand``, with one row per product, month and decay factor (``memory``)."""
    decay_factor_col = F.explode(F.lit(list(decay_factors)))
    monthly_df = _with_seasonal_trend(
        _build_family_monthly_series(history_df, origin, horizon), origin
    ).withColumn("memory", decay_factor_col)
    curves_df = materialize(_with_exposure(monthly_df, origin), "demand-curves")

    # A product's level is its weighted sales divided by the weighted family curve since its first sale.
    levels_df = history_df.join(curves_df, ["family", "month"]).groupBy(
        "product_number", "memory"
    )
    levels_df = levels_df.agg(
        F.try_divide(
            F.sum(_decay_weight(origin) * F.col("units")), F.max("exposure")
        ).alias("level")
    )

    forecast_grid_df = lookup(
        products_df.withColumn("memory", decay_factor_col),
        levels_df,
        ["product_number", "memory"],
    )
    forecast_grid_df = forecast_grid_df.withColumn(
        "month", F.explode(F.sequence(F.lit(origin + 1), F.lit(origin + horizon)))
    )
    units = F.col("level") * F.col("curve")
    predicted_units = F.round(
        F.when(units < float("inf"), units).otherwise(0.0), _DECIMALS
    ).alias("predicted_units")
    return lookup(forecast_grid_df, curves_df, ["family", "month", "memory"]).select(
        "product_number", "month", "memory", predicted_units
    )


def _build_family_monthly_series(
    history_df: DataFrame, origin: int, horizon: int
) -> DataFrame:
    """Build monthly ``units`` per family from its first sale, filling gaps with zero and future months with null."""
    next_sale_month = F.lead("month").over(
        Window.partitionBy("family").orderBy("month")
    )
    return (
        history_df.groupBy("family", "month")
        .agg(F.sum("units").alias("units"))
        .withColumn("gap_end", F.coalesce(next_sale_month - 1, F.lit(origin + horizon)))
        .selectExpr(
            "family", "units", "posexplode(sequence(month, gap_end)) AS (offset, month)"
        )
        .selectExpr(
            "family",
            "month",
            f"CASE WHEN offset = 0 THEN units WHEN month <= {origin} THEN 0 END AS units",
        )
    )


def _with_seasonal_trend(monthly_df: DataFrame, origin: int) -> DataFrame:
    """Add a ``curve`` column: trend multiplied by seasonality."""
    family_window = Window.partitionBy("family")
    units = F.col("units")

    # Measure growth year over year so that seasonality cancels out.
    monthly_df = monthly_df.withColumn(
        "year_ago",
        F.when(
            units.isNotNull(), F.lag(units, 12).over(family_window.orderBy("month"))
        ),
    )
    yoy_growth = F.try_divide(
        F.sum(F.when(F.isnotnull("year_ago"), units)).over(family_window),
        F.sum("year_ago").over(family_window),
    )
    yoy_growth = F.when(yoy_growth > 0, yoy_growth).otherwise(1.0)
    monthly_df = monthly_df.withColumn(
        "trend", F.pow(yoy_growth, (F.col("month") - origin) / 12)
    )

    detrended_mean = F.avg(F.try_divide(units, "trend"))
    seasonality = F.coalesce(
        detrended_mean.over(Window.partitionBy("family", F.col("month") % 12)),
        detrended_mean.over(family_window),
    )
    return monthly_df.withColumn("curve", F.col("trend") * seasonality)


def _with_exposure(monthly_df: DataFrame, origin: int) -> DataFrame:
    """Add an ``exposure`` column: the decay-weighted sum of the curve from each month to the origin."""
    weighted_curve = F.when(
        F.isnotnull("units"), _decay_weight(origin) * F.col("curve")
    )
    exposure = F.sum(weighted_curve).over(
        Window.partitionBy("family", "memory").orderBy(F.desc("month"))
    )
    return monthly_df.select(
        "family", "month", "memory", "curve", exposure.alias("exposure")
    )


def _decay_weight(origin: int) -> Column:
    return F.pow("memory", origin - F.col("month"))
