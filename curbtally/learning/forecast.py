"""Forecast each segment's ticket count for the last report year from the preceding years.

All segments share one linear model. It is trained to predict a year from the previous three, then applied one year
ahead. Its features are counts with single-month spikes capped, since a spike is a poor predictor of the next year.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.operators.materialize import checkpoint, checkpoint_with_metrics
from curbtally.operators.yearly import REPORT_YEARS, count_by_year
from curbtally.plans.tickets import read_clean_tagged_tickets
from curbtally.plans.time_series import count_by_month

log = logging.getLogger(__name__)

_LOOKBACK_YEARS = 3


@dataclass(frozen=True)
class ForecastResult:
    """Predictions and total absolute errors for the model and a baseline (each segment's historical mean)."""

    predictions: DataFrame
    weights: list[float]
    model_error: float
    mean_error: float


def forecast_last_year(matched_tickets: DataFrame) -> ForecastResult:
    """Predict the last report year for every segment with earlier tickets. That year is held out for evaluation."""
    *past_years, target_year = REPORT_YEARS
    past_total = F.expr(" + ".join(f"y{year}" for year in past_years))
    segments = checkpoint(
        _build_yearly_features(matched_tickets).filter(past_total > 0)
    )
    weights = _fit(segments, past_years[-1])
    predicted = F.greatest(
        sum(weight * lag for weight, lag in zip(weights, _lag_features(target_year))),
        F.lit(0.0),
    )
    scored, errors = checkpoint_with_metrics(
        segments.withColumn("predicted", predicted),
        model=F.sum(F.abs(F.col("predicted") - F.col(f"y{target_year}"))),
        mean=F.sum(F.abs(past_total / len(past_years) - F.col(f"y{target_year}"))),
    )
    log.info(
        "Absolute error for %s: forecast %s, mean of earlier years %s",
        target_year,
        errors["model"],
        errors["mean"],
    )
    predictions = scored.select(
        "physicalid", f"y{past_years[-1]}", f"y{target_year}", "predicted"
    )
    return ForecastResult(
        predictions, weights, errors["model"] or 0.0, errors["mean"] or 0.0
    )


def _build_yearly_features(matched_tickets: DataFrame) -> DataFrame:
    """Build yearly counts plus ``calm_<year>``, which caps the peak month at about twice the second highest."""
    peak_excess = F.expr("greatest(months[0] - 2 * coalesce(get(months, 1), 0) - 2, 0)")
    yearly_counts = (
        count_by_month(matched_tickets)
        .groupBy(
            "physicalid", F.expr(f"{REPORT_YEARS[0]} + month_no div 12 AS issue_year")
        )
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sort_array(F.collect_list("tickets"), asc=False).alias("months"),
        )
        .withColumn("calm", F.col("tickets") - peak_excess)
    )
    capped_counts = {
        f"calm_{year}": F.expr(f"sum(if(issue_year = {year}, calm, 0))")
        for year in REPORT_YEARS[:-1]
    }
    return count_by_year(yearly_counts, ["physicalid"], **capped_counts)


def _lag_features(year: int) -> list[Column]:
    return [
        F.col(f"calm_{lag_year}").cast("double")
        for lag_year in range(year - _LOOKBACK_YEARS, year)
    ]


def _fit(segments: DataFrame, year: int) -> list[float]:
    """Fit weighted least squares in one aggregation, lightly regularized toward the naive last-year forecast.

    The variance of a count grows with its magnitude, so each segment is weighted by the inverse of its level.
    Otherwise a few high-volume segments would dominate the fit.
    """
    features = _lag_features(year)
    label = F.col(f"y{year}")
    level = 1 + sum(features) / _LOOKBACK_YEARS
    sums = segments.agg(
        *(
            F.zeroifnull(F.sum(a * b / level))
            for a in features
            for b in (*features, label)
        )
    ).first()
    normal_equations = np.array(sums).reshape(_LOOKBACK_YEARS, _LOOKBACK_YEARS + 1)
    ridge_penalty = np.eye(_LOOKBACK_YEARS)
    weights = np.linalg.solve(
        normal_equations[:, :-1] + ridge_penalty,
        normal_equations[:, -1] + ridge_penalty[-1],
    )
    # Round to remove floating-point noise caused by the order in which partial sums are merged.
    return weights.round(6).tolist()


def segment_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tagged segment's 2019 count from earlier years and return it with the actual counts.

    Logs the errors of the forecast and of the four-year mean baseline.
    """
    return forecast_last_year(read_clean_tagged_tickets(spark, data_dir)).predictions
