"""Models that impute a trip's rider class and duration.

Both are linear models over features derived from a few binned inputs. Trips with identical inputs are aggregated
into weighted examples, so every trip contributes while the number of bins bounds the training set size. The models
are trained on the months before a cut-off, saved to the warehouse, and evaluated on the months from the cut-off on.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.trips import (
    duration_s,
    has_both_positions,
    has_valid_duration,
    rider_class,
    trip_distance_m,
)
from spokehouse.operators.checkpoints import Materialized, materialize_with_stats
from spokehouse.operators.history import read_current_trips
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.workspace import unique_id

HOLDOUT_FROM = "202409"

# Longer distances indicate bad coordinates and are treated as missing.
_MAX_RIDE_DISTANCE_M = 100_000
# Fallback prediction when there is no training data.
_DEFAULT_DURATION_S = 900.0

_TRIP_KEY = ["source_id", "yyyymm", "ride_id", "start_time"]

# Features are SQL expressions over the input columns; booleans are cast to 0 or 1, and nulls become 0.
_RIDER_INPUT_COLUMNS = ["log_seconds", "log_metres", "is_electric", "weekday_hour"]
_RIDER_FEATURES = [
    "log_seconds",
    "log_metres",
    "IF(log_metres > 0, least(greatest(log_metres - log_seconds, ln(0.5)), ln(6)), 0)",
    "log_metres = 0",
    "log_metres IS NULL",
    "is_electric",
    "weekday_hour IS NULL",
    *(
        f"{trig_func}({harmonic} * pi() * weekday_hour / 12)"
        for harmonic in (1, 2, 3, 4)
        for trig_func in ("sin", "cos")
    ),
]
_DURATION_INPUT_COLUMNS = ["log_metres", "is_electric", "weekday_hour", "rider_class"]
_DURATION_FEATURES = [
    "log_metres",
    *(f"greatest(log_metres - ln({knot_m}), 0)" for knot_m in (100, 400, 1600)),
    "log_metres = 0",
    "log_metres IS NULL",
    "log_metres > 0 AND is_electric",
    "rider_class = 'casual'",
    "rider_class = 'unknown'",
    "weekday_hour IS NULL",
]

LinearModel = LogisticRegressionModel | LinearRegressionModel

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """Out-of-sample predictions, the saved model's path (None without training data) and evaluation metrics."""

    predictions: DataFrame
    model_folder: str | None
    quality: dict[str, float | None]


def with_model_inputs(trips: DataFrame) -> DataFrame:
    """Add the model input columns. Log values are rounded to the nearest 0.1; ``weekday_hour`` is null at weekends."""
    distance_m = F.when(has_both_positions(), trip_distance_m())
    return trips.withColumns(
        {"rider_class": rider_class(), "seconds": duration_s(), "metres": distance_m}
    ).selectExpr(
        "*",
        "rint(10 * ln(seconds)) / 10 AS log_seconds",
        f"IF(metres <= {_MAX_RIDE_DISTANCE_M}, rint(10 * ln(1 + metres)) / 10, NULL) AS log_metres",
        "contains(lower(rideable_type), 'electric') AS is_electric",
        "IF(weekday(date(start_time)) < 5, hour(start_time), NULL) AS weekday_hour",
    )


def member_probability(model: LogisticRegressionModel | None) -> Column:
    """Return the probability that the rider is a member. Requires the columns from :func:`with_model_inputs`."""
    return (
        F.lit(0.5)
        if model is None
        else 1 / (1 + F.exp(-_linear_score(model, _RIDER_FEATURES)))
    )


def predicted_duration_s(model: LinearRegressionModel | None) -> Column:
    """Return the predicted duration, clipped to [1 s, 1 day]. Requires the columns from :func:`with_model_inputs`."""
    if model is None:
        return F.lit(_DEFAULT_DURATION_S)
    return F.least(
        F.greatest(F.exp(_linear_score(model, _DURATION_FEATURES)), F.lit(1)),
        F.lit(86_400),
    )


def fit_rider_model(
    trips: DataFrame, warehouse: Warehouse, holdout_from: str = HOLDOUT_FROM
) -> FitResult:
    """Fit the classifier and predict ``p_member`` for valid-duration trips that are held out or of unknown class."""
    valid_trips = with_model_inputs(trips.filter(has_valid_duration())).selectExpr(
        "*", "double(rider_class = 'member') AS label"
    )
    is_training = (F.col("yyyymm") < holdout_from) & F.expr("rider_class <> 'unknown'")
    training_set = _build_training_set(
        valid_trips.filter(is_training).groupBy(*_RIDER_INPUT_COLUMNS, "label").count(),
        _RIDER_FEATURES,
    )
    model, model_path = _fit_and_save(
        LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="count"),
        training_set,
        warehouse,
        "rider",
    )

    predictions = materialize_with_stats(
        valid_trips.filter(~is_training).select(
            *_TRIP_KEY, "rider_class", member_probability(model).alias("p_member")
        ),
        as_parquet=True,
        classes="size(collect_set(nullif(rider_class, 'unknown')))",
    )
    metrics = {
        "area_under_roc": (
            _area_under_roc(predictions.rows)
            if predictions.metrics["classes"] == 2
            else None
        )
    }
    logger.info("rider class model on held-out months: %s", metrics)
    return FitResult(predictions.rows, model_path, metrics)


def fit_duration_model(
    trips: DataFrame, warehouse: Warehouse, holdout_from: str = HOLDOUT_FROM
) -> FitResult:
    """Fit the duration model and score held-out trips with both positions, including those without an end time.

    The target is log duration, which makes speed effects multiplicative and limits the influence of outliers such
    as unreturned bikes. The error is reported alongside a baseline that always predicts the geometric mean.
    """
    is_eligible = (
        F.isnotnull("start_time")
        & has_both_positions()
        & (has_valid_duration() | F.isnull("end_time"))
    )
    eligible_trips = with_model_inputs(trips.filter(is_eligible))
    is_before_holdout = F.col("yyyymm") < holdout_from
    grouped = eligible_trips.filter(
        is_before_holdout & F.isnotnull("end_time")
    ).groupBy(*_DURATION_INPUT_COLUMNS)
    aggregated_trips = grouped.agg(
        F.expr("avg(ln(seconds)) AS label"), F.count("*").alias("count")
    )
    training_set = _build_training_set(aggregated_trips, _DURATION_FEATURES)
    estimator = LinearRegression(regParam=1e-4, solver="normal", weightCol="count")
    model, model_path = _fit_and_save(estimator, training_set, warehouse, "duration")

    predictions = materialize_with_stats(
        eligible_trips.filter(~is_before_holdout).select(
            *_TRIP_KEY,
            F.col("seconds").alias("actual_s"),
            predicted_duration_s(model).alias("predicted_s"),
        ),
        as_parquet=True,
        median_error_s="approx_percentile(abs(predicted_s - actual_s), 0.5)",
        baseline_median_error_s=f"approx_percentile(abs(exp({training_set.metrics['mean_label']}) - actual_s), 0.5)",
    )
    logger.info("trip duration model on held-out months: %s", predictions.metrics)
    return FitResult(predictions.rows, model_path, predictions.metrics)


def _cast_features_to_double(features: list[str]) -> list[str]:
    return [f"coalesce(double({feature}), 0)" for feature in features]


def _build_training_set(
    aggregated_trips: DataFrame, features: list[str]
) -> Materialized:
    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(_cast_features_to_double(features))})")
    )
    examples = aggregated_trips.select(
        feature_vector.alias("features"), "label", "count"
    )
    return materialize_with_stats(
        examples, mean_label="coalesce(sum(label * count) / sum(count), 0)"
    )


def _fit_and_save(
    estimator: Estimator,
    training_set: Materialized,
    warehouse: Warehouse,
    model_name: str,
) -> tuple[LinearModel, str] | tuple[None, None]:
    """Fit a model and save it to a new directory in the warehouse."""
    if training_set.count == 0:
        logger.warning("no trips to train the %s model on", model_name)
        return None, None
    model = estimator.fit(training_set.rows)
    model_path = warehouse.folder("models", model_name, unique_id())
    model.save(model_path)
    return model, model_path


def _linear_score(model: LinearModel, features: list[str]) -> Column:
    """Build the linear predictor as a column expression, so scoring uses codegen and allocates no vectors."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{weight!r}d * {feature}"
        for weight, feature in zip(
            weights, _cast_features_to_double(features), strict=True
        )
    )
    return F.expr(" + ".join(terms)) + model.intercept


def _area_under_roc(predictions: DataFrame) -> float:
    labelled = predictions.filter("rider_class <> 'unknown'")
    scores = labelled.groupBy(
        F.expr("rint(1000 * p_member) AS score"),
        F.expr("double(rider_class = 'member') AS label"),
    )
    return BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count"
    ).evaluate(scores.count())


def member_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the rider is a member from trip features, for trips outside the training set."""
    return fit_rider_model(
        read_current_trips(spark, data_dir), Warehouse.scratch(spark)
    ).predictions


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for trips from September 2024 onwards."""
    return fit_duration_model(
        read_current_trips(spark, data_dir), Warehouse.scratch(spark)
    ).predictions
