"""Impute revenue missing from the metadata export."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.models.evaluation import (
    TRAIN_BEFORE,
    Evaluated,
    evaluate,
    released_before,
    rmse,
)
from cinefold.scratch import snapshot

_NUMERIC_FEATURES = ("budget", "popularity", "vote_count", "vote_average", "runtime")


def _build_features() -> Column:
    """Build the feature vector, with a log transform and a presence indicator per numeric feature.

    The other features matter more when budget is missing, so interaction terms give them separate
    weights for that case.
    """
    terms = ["belongs_to_collection IS NOT NULL"]
    for name in _NUMERIC_FEATURES:
        log_expr = f"if({name} > 0, ln({name}), 0)"
        terms += [log_expr, f"({name} > 0) <=> true"]
        if name != "budget":
            terms.append(f"if(budget > 0, 0, {log_expr})")
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({term})' for term in terms)})")
    )


def impute_revenue(metadata: DataFrame, train_before: date = TRAIN_BEFORE) -> Evaluated:
    """Fit a log-revenue regression on older films with known revenue and predict for the rest.

    Predictions are clamped to the training range. RMSE is measured on the log scale.
    """
    known_revenue = F.when(F.col("revenue") > 0, F.col("revenue"))
    train_label = F.expr("if(train, ln(known_revenue), NULL)")
    films = snapshot(
        metadata.select(
            "row_no",
            "kaggle_id",
            known_revenue.alias("known_revenue"),
            (known_revenue.isNotNull() & released_before(train_before)).alias("train"),
            _build_features().alias("features"),
        ),
        low=F.min(train_label),
        mean=F.avg(train_label),
        high=F.max(train_label),
    )
    low, mean, high = (films.figures[name] or 0.0 for name in ("low", "mean", "high"))
    holdout = films.data.filter("NOT train")
    if low == high:
        predictions = holdout.withColumn("prediction", F.lit(mean))
    else:
        training = films.data.filter("train").withColumn("label", train_label)
        predictions = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(training)
            .transform(holdout)
        )
    predicted_revenue = F.exp(
        F.least(F.greatest("prediction", F.lit(low)), F.lit(high))
    )
    return evaluate(
        "impute_revenue",
        predictions.select(
            "row_no",
            "kaggle_id",
            "known_revenue",
            predicted_revenue.alias("predicted_revenue"),
        ),
        model_rmse=rmse(F.ln("known_revenue") - F.ln("predicted_revenue")),
        mean_rmse=rmse(F.ln("known_revenue") - mean),
    )
