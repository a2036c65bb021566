"""Predict the probability that an order line is returned.

A logistic regression uses the line's discount, quantity and price, plus the historical return rates
of its product, product type, order method and site (target encoding). The rates are joined in from
tables, so the model has only a few coefficients regardless of the number of products and sites.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.model.spec import DOUBLE, INT, LONG, TEXT, TableSpec
from martwright.operators.joins import flatten_snowflake, lookup
from martwright.plans.orders import get_dated_lines
from martwright.session import map_in_parallel, create_small_df
from martwright.sources.base import Source, SourceTables
from martwright.sources.landing import open_source
from martwright.storage.namespace import Namespace
from martwright.storage.scratch import materialize, materialize_measuring

# Maps each feature to the parent feature whose rate is the smoothing prior for categories with few lines.
CATEGORICAL_FEATURES = {
    "product_type_code": None,
    "product_number": "product_type_code",
    "order_method_code": None,
    "retailer_site_code": None,
}
_PRIOR_LINES = 100

RISK_WEIGHTS = TableSpec(
    "return_risk_weights", {"term": TEXT, "weight": DOUBLE}, key=("term",)
)
RETURN_COUNTS = {
    feature: TableSpec(
        f"returns_by_{feature}",
        {feature: LONG, "held_out": INT, "lines": LONG, "returns": LONG},
        key=(feature, "held_out"),
    )
    for feature in CATEGORICAL_FEATURES
}

# Training uses out-of-fold rates, with folds assigned per order, to prevent target leakage.
# Scoring uses rates from all folds.
_NUM_FOLDS = 5
_NO_FOLD = -1

_REGULARISATION = 1e-4
_TOLERANCE = 1e-10

# Fitting usually converges in a few dozen iterations. Reaching this limit raises an error.
_MAX_ITERATIONS = 1000

# Round weights so that nondeterministic gradient summation order across tasks does not affect scores.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class ReturnRiskModel:
    """A fitted model: return counts per categorical feature, and feature weights plus 'intercept' and 'base_rate'."""

    counts: Mapping[str, DataFrame]
    weights: Mapping[str, float]

    @classmethod
    def train(cls, lines_df: DataFrame, models: Namespace) -> "ReturnRiskModel":
        """Fit the model on the output of ``get_labelled_order_lines`` and save it to ``models``."""
        lines_df = lines_df.withColumn(
            "held_out",
            F.pmod(F.xxhash64("order_number"), F.lit(_NUM_FOLDS)).cast("int"),
        )
        line_count, return_count = lines_df.agg(
            F.count("*"), F.count_if("was_returned")
        ).first()
        staged_tables = map_in_parallel(
            models.spark,
            lambda feature: models.stage(
                RETURN_COUNTS[feature], _count_returns_by_fold(lines_df, feature)
            ),
            CATEGORICAL_FEATURES,
        )
        counts = {
            feature: staged_table.rows
            for feature, staged_table in zip(CATEGORICAL_FEATURES, staged_tables)
        }

        weights = {"base_rate": (return_count + 1) / (line_count + 2)}
        if 0 < return_count < line_count:
            weights |= _fit_weights(
                *_with_features(lines_df, counts, weights["base_rate"])
            )
        records = [{"term": term, "weight": weight} for term, weight in weights.items()]
        weights_df = create_small_df(
            models.spark, records, RISK_WEIGHTS.schema
        ).coalesce(1)
        models.publish([*staged_tables, models.stage(RISK_WEIGHTS, weights_df)])
        return cls(counts, weights)

    @classmethod
    def load(cls, models: Namespace) -> "ReturnRiskModel":
        """Load the most recently saved model from ``models``."""
        counts = {feature: models.read(spec) for feature, spec in RETURN_COUNTS.items()}
        return cls(counts, dict(models.read(RISK_WEIGHTS).collect()))

    def score(self, lines_df: DataFrame) -> DataFrame:
        """Add a ``risk`` column. Fall back to the base rate if the training data did not contain both classes."""
        base_rate = self.weights["base_rate"]
        if "intercept" not in self.weights:
            return lines_df.withColumn("risk", F.lit(base_rate))
        features_df, feature_cols = _with_features(
            lines_df.withColumn("held_out", F.lit(_NO_FOLD)), self.counts, base_rate
        )
        log_odds = sum(
            (F.col(name) * self.weights[name] for name in feature_cols),
            F.lit(self.weights["intercept"]),
        )
        return features_df.select(
            *lines_df.columns, (1 / (1 + F.exp(-log_odds))).alias("risk")
        )


def get_labelled_order_lines(source: SourceTables) -> DataFrame:
    """Return dated order lines with the model's input columns and the ``was_returned`` label."""
    returned_df = (
        source.table("returned_item")
        .select("order_detail_code", F.lit(True).alias("returned"))
        .distinct()
    )
    lines_df = flatten_snowflake(
        get_dated_lines(source),
        (source.table("product"), "product_number"),
        (returned_df, "order_detail_code"),
    )
    return lines_df.selectExpr(
        "order_detail_code AS order_code",
        "order_number",
        "order_year",
        *CATEGORICAL_FEATURES,
        "quantity",
        "list_cents",
        "sale_cents",
        "returned IS NOT NULL AS was_returned",
    )


def learn_return_risk(
    spark: SparkSession, source: Source, models: Namespace | None = None
) -> DataFrame:
    """Train on all but the latest order year and return risk scores and actual labels for that year."""
    lines_df = get_labelled_order_lines(open_source(spark, source))
    lines_df, metrics = materialize_measuring(
        lines_df, "labelled-lines", last_year=F.max("order_year")
    )
    is_test_year = F.col("order_year") == metrics["last_year"]
    model = ReturnRiskModel.train(
        lines_df.filter(~is_test_year), models or Namespace.scratch(spark, "models")
    )
    return model.score(lines_df.filter(is_test_year)).select(
        "order_code", "was_returned", "risk"
    )


def _count_returns_by_fold(lines_df: DataFrame, feature: str) -> DataFrame:
    """Count lines and returns per category of ``feature``, both overall and excluding each fold in turn."""
    fold_counts_df = lines_df.groupBy(feature, "held_out").agg(
        F.count("*").alias("lines"), F.count_if("was_returned").alias("returns")
    )
    empty_fold_df = (
        fold_counts_df.select(feature)
        .distinct()
        .select(feature, F.lit(_NO_FOLD), F.lit(0), F.lit(0))
    )
    out_of_fold_counts = {
        name: F.sum(name).over(Window.partitionBy(feature)) - F.col(name)
        for name in ("lines", "returns")
    }
    return fold_counts_df.union(empty_fold_df).withColumns(out_of_fold_counts)


def _with_features(
    lines_df: DataFrame, counts: Mapping[str, DataFrame], base_rate: float
) -> tuple[DataFrame, list[str]]:
    feature_exprs: dict[str, Column] = {
        "discount": F.expr(
            "least(greatest(zeroifnull(try_divide(list_cents - sale_cents, list_cents)), -1), 1)"
        ),
        "log_quantity": F.expr("log(greatest(quantity, 1))"),
        "log_price": F.expr("log(greatest(sale_cents, 1))"),
    }
    for feature, parent_feature in CATEGORICAL_FEATURES.items():
        prior = F.col(f"{parent_feature}_rate") if parent_feature else F.lit(base_rate)
        smoothed_rate = (F.zeroifnull("returns") + prior * _PRIOR_LINES) / (
            F.zeroifnull("lines") + _PRIOR_LINES
        )
        lines_df = lookup(lines_df, counts[feature], [feature, "held_out"])
        lines_df = lines_df.withColumn(f"{feature}_rate", smoothed_rate).drop(
            "lines", "returns"
        )
        feature_exprs[f"{feature}_odds"] = F.expr(
            f"log({feature}_rate / (1 - {feature}_rate))"
        )
    return lines_df.withColumns(feature_exprs), list(feature_exprs)


def _fit_weights(features_df: DataFrame, feature_cols: list[str]) -> dict[str, float]:
    """Fit a logistic regression to convergence on all lines, using the same features as scoring."""
    training_df = materialize(
        features_df.select(
            *feature_cols, F.col("was_returned").cast("double").alias("label")
        ),
        "examples",
    )
    estimator = LogisticRegression(
        regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    model = estimator.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            training_df
        )
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the return risk model did not converge in {_MAX_ITERATIONS} passes"
        )
    weights = {
        "intercept": model.intercept,
        **dict(zip(feature_cols, model.coefficients)),
    }
    return {
        term: round(float(weight), _WEIGHT_DECIMALS) for term, weight in weights.items()
    }
