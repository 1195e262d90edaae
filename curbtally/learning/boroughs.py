"""Predict a ticket's borough from its precinct, officer and street.

The model is naive Bayes. Training is a single aggregation that produces a table with one row per feature value, so
the model scales with the number of streets and officers. Scoring joins that table to the tickets.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.addresses import BOROUGHS, borough_code
from curbtally.functions.names import street_key
from curbtally.operators.lookups import HotKeys, Lookup
from curbtally.operators.materialize import (
    checkpoint_with_metrics,
    observe,
    estimate_row_bytes,
    materialize_as_parquet,
)
from curbtally.sources.tables import read_table

log = logging.getLogger(__name__)

# Labelled tickets whose summons number is divisible by this are held out to measure the accuracy.
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class ClassificationResult:
    """Each ticket's label, dataset split and prediction, along with the holdout accuracy."""

    predictions: DataFrame
    accuracy: float | None


class BoroughModel:
    """Naive Bayes classifier trained on raw tickets labelled with a ``borocode``."""

    def __init__(self, train_df: DataFrame):
        features = _feature_columns()
        observations = train_df.select(
            "borocode", F.posexplode(F.array(features)).alias("clue", "value")
        )
        counts = observations.groupBy("clue", "value").agg(
            *(
                F.count_if(F.col("borocode") == code).alias(f"in_{code}")
                for code in BOROUGHS
            )
        )
        row_bytes = estimate_row_bytes(counts.schema)
        self._counts, metrics = checkpoint_with_metrics(
            counts,
            **{
                f"size_{index}": F.sum(F.when(F.col("clue") == index, row_bytes))
                for index in range(len(features))
            },
            **{
                f"in_{code}": F.sum(F.when(F.col("clue") == 0, F.col(f"in_{code}")))
                for code in BOROUGHS
            },
        )
        self._sizes = [metrics[f"size_{index}"] or 0 for index in range(len(features))]
        smoothed_counts = {code: (metrics[f"in_{code}"] or 0) + 1 for code in BOROUGHS}
        self._priors = {
            code: count / sum(smoothed_counts.values())
            for code, count in smoothed_counts.items()
        }

    def predict(self, tickets: DataFrame) -> DataFrame:
        """Add the most likely borough as ``predicted``. Missing and unseen feature values do not affect the score."""
        scored = features = tickets.withColumns(
            {f"_value_{index}": col for index, col in enumerate(_feature_columns())}
        )
        score_terms = {
            code: [f"{math.log(prior)}D"] for code, prior in self._priors.items()
        }
        total_count_sql = " + ".join(f"in_{code}" for code in BOROUGHS)
        for index, size_bytes in enumerate(self._sizes):
            # Log lift of each borough given the feature value, smoothed with one pseudo-count split by the priors.
            log_lifts = (
                f"ln((in_{code} / {prior}D + 1) / ({total_count_sql} + 1)) AS _lift_{index}_{code}"
                for code, prior in self._priors.items()
            )
            key = f"_value_{index}"
            lift_df = self._counts.filter(f"clue = {index} AND value != ''").selectExpr(
                f"value AS {key}", *log_lifts
            )
            scored = Lookup(lift_df, size_bytes).join(
                scored, [key], "left", HotKeys(features, [key])
            )
            for code, terms in score_terms.items():
                terms.append(f"coalesce(_lift_{index}_{code}, 0)")
        candidates = ", ".join(
            f"struct({' + '.join(terms)} AS score, {code}L AS code)"
            for code, terms in score_terms.items()
        )
        return scored.select(
            *tickets.columns, F.expr(f"greatest({candidates}).code AS predicted")
        )


def classify_boroughs(tickets: DataFrame) -> ClassificationResult:
    """Train on most of the tickets with a known county, test on the rest, and predict a borough for all."""
    split = (
        F.when(F.isnull("borocode"), "unlabelled")
        .when(F.col("summons_number") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    dataset = tickets.withColumn(
        "borocode", borough_code(F.col("violation_county"))
    ).withColumn("row_use", split)
    predictions = BoroughModel(dataset.filter("row_use = 'train'")).predict(dataset)
    observed, metrics = observe(
        predictions.select("summons_number", "borocode", "row_use", "predicted"),
        accuracy=F.expr("avg(if(row_use = 'test', int(predicted = borocode), NULL))"),
    )
    materialized = materialize_as_parquet(observed)
    log.info("Borough accuracy on held-out tickets: %s", metrics.get["accuracy"])
    return ClassificationResult(materialized, metrics.get["accuracy"])


def _feature_columns() -> list[Column]:
    return [
        F.col("violation_precinct"),
        F.col("issuer_code"),
        F.trim(street_key("street_name")),
    ]


def borough_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticket's borough from precinct, officer and street, even if its county is missing or unknown.

    ``row_use`` holds the ticket's dataset split: train, test or unlabelled. The holdout accuracy is logged.
    """
    return classify_boroughs(read_table(spark, data_dir, "parking_tickets")).predictions
