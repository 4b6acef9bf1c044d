"""Capacity planning for storage and backup windows: forecast backup size and duration from past runs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.numbers import zero_if_null
from tablewarden.functions.times import (
    MICROSECOND,
    timestamp_ntz_literal,
    units_between,
)
from tablewarden.operators.skew import HotKeys, skew_join
from tablewarden.plans.backups.history import duration_ms, succeeded
from tablewarden.sources.vault import FULL

MICROSECONDS_PER_DAY = timedelta(days=1) / MICROSECOND

# Knots of the piecewise linear duration curve, in log(1 + KB). Fixed overhead dominates small backups.
SIZE_KNOTS = (0, 6, 8, 10, 12, 14, 16)

# Shrinkage prior: a per-database correction gets half weight at this number of runs.
PRIOR_RUNS = 2.0
RIDGE_PENALTY = 1e-4

# Cap on predicted log(1 + ms), above any real duration, that keeps extreme extrapolations finite.
MAX_LOG_MS = 45.0


def forecast_backup_growth(runs: DataFrame, horizon: datetime) -> DataFrame:
    """Fit a least-squares trend to each database's full backup sizes and forecast the size at ``horizon``.

    The slope and forecast are null unless there are backups with at least two distinct start times.
    """
    full_backups = runs.filter(
        succeeded() & (F.col("backup_type") == FULL) & F.isnotnull("file_size_kb")
    )
    # Measure time from the horizon so the intercept is the forecast. Integer microseconds avoid rounding.
    offset_us = units_between(
        timestamp_ntz_literal(horizon), F.col("started_at"), MICROSECOND
    )
    has_trend = F.min("started_at") < F.max("started_at")
    return full_backups.groupBy("database_name").agg(
        F.count("*").alias("observations"),
        F.when(
            has_trend, F.regr_slope("file_size_kb", offset_us) * MICROSECONDS_PER_DAY
        ).alias("kb_per_day"),
        F.when(has_trend, F.regr_intercept("file_size_kb", offset_us)).alias(
            "forecast_kb"
        ),
    )


def get_runs_with_duration(runs: DataFrame) -> DataFrame:
    """Return successful runs with a non-negative size and duration, with the duration as ``actual_ms``."""
    valid_runs = runs.filter(
        succeeded()
        & (F.col("file_size_kb") >= 0)
        & (F.col("ended_at") >= F.col("started_at"))
    )
    return valid_runs.select(
        "run_id",
        "database_name",
        "backup_type",
        "started_at",
        "file_size_kb",
        duration_ms().alias("actual_ms"),
    )


@dataclass(frozen=True)
class DurationModel:
    """Fleet-wide regression of log duration on size, type and hour, with per-database linear corrections.

    ``corrections`` has one row per database, so it is kept as a DataFrame. A positive ``slowness``
    means the database takes longer than the fleet for a backup of the same size.
    """

    fleet: LinearRegressionModel
    corrections: DataFrame

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_ms``. Databases not seen in training fall back to the fleet-wide prediction."""
        fleet_predictions = self.fleet.transform(_add_features(runs)).drop("features")
        joined_df = skew_join(
            fleet_predictions,
            self.corrections,
            ["database_name"],
            "left",
            HotKeys(runs, ["database_name"]),
        )
        log_ms = F.col("fleet_log_ms") + zero_if_null(
            F.expr("slowness + slope * (log_size - usual_log_size)")
        )
        clamped_log_ms = F.least(F.greatest(log_ms, F.lit(0.0)), F.lit(MAX_LOG_MS))
        return joined_df.select(
            *runs.columns, F.expm1(clamped_log_ms).alias("predicted_ms")
        )


def fit_duration_model(train_df: DataFrame) -> DurationModel:
    """Fit the model on a non-empty result of ``get_runs_with_duration``, using one aggregation per model level."""
    features_df = _add_features(train_df).withColumn("log_ms", F.log1p("actual_ms"))
    regression = LinearRegression(
        labelCol="log_ms",
        predictionCol="fleet_log_ms",
        solver="normal",
        regParam=RIDGE_PENALTY,
        standardization=False,
    )
    fleet_model = regression.fit(features_df)
    residual = F.col("log_ms") - F.col("fleet_log_ms")
    run_count = F.count("*")
    per_database = fleet_model.transform(features_df).groupBy("database_name")
    corrections = per_database.agg(
        (F.sum(residual) / (run_count + PRIOR_RUNS)).alias("slowness"),
        (
            F.covar_pop(residual, "log_size")
            / (F.var_pop("log_size") + PRIOR_RUNS / run_count)
        ).alias("slope"),
        F.avg("log_size").alias("usual_log_size"),
    )
    return DurationModel(fleet_model, corrections)


def backtest_durations(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on runs before ``cutoff`` and predict the rest. Return no rows if the training set is empty."""
    valid_runs = get_runs_with_duration(runs)
    is_before_cutoff = F.col("started_at") < timestamp_ntz_literal(cutoff)
    train_df = valid_runs.filter(is_before_cutoff)
    test_df = valid_runs.filter(~is_before_cutoff)
    if train_df.isEmpty():
        predictions = test_df.limit(0).withColumn("predicted_ms", F.lit(0.0))
    else:
        predictions = fit_duration_model(train_df).predict(test_df)
    return predictions.select("run_id", "actual_ms", "predicted_ms")


def _add_features(runs: DataFrame) -> DataFrame:
    feature_exprs = [
        *[f"greatest(log_size - {knot}, 0)" for knot in SIZE_KNOTS],
        f"double(backup_type = '{FULL}')",
        *[f"double(start_hour = {hour})" for hour in range(24)],
    ]
    enriched_runs = runs.withColumns(
        {"log_size": F.log1p("file_size_kb"), "start_hour": F.hour("started_at")}
    )
    return enriched_runs.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )
