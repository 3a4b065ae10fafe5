"""A quality score from a regularised quadratic discriminant.

Good and bad texts are each modelled as a Gaussian over transformed text statistics. Each covariance
is shrunk towards the pooled one and towards a sphere (Friedman, "Regularized Discriminant Analysis",
JASA 1989). Fitting is one aggregate over all labelled rows. The inverse Cholesky factors are
computed once and become constants of a native expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import column
from cinefold.llm.tables import unique_column_name

# Shares that enter as log-odds: the count, what it is a share of, and the made-up counts of both
# that are added so that a text of a few words looks ordinary rather than extreme.
SHARE_FEATURES = (
    ("n_symbols", "word_chars", 0, 10),
    ("n_upper", "n_letters", 1, 30),
    ("n_punctuation", "word_chars", 1, 30),
    ("n_repeat_words", "n_words", 0, 5),
    ("n_dup_lines", "n_lines", 0, 5),
    ("n_distinct_words", "n_words", 4, 5),
)
SHARE_FLOOR = 0.02
MIN_SPREAD = 0.01


def transform_features(stats: Column) -> list[Column]:
    """The statistics on scales where they are closer to normal. Missing counts are 0."""

    def ratio(part: str, whole: str, extra_part: int, extra_whole: int) -> Column:
        return (F.zeroifnull(stats[part]) + extra_part) / (
            F.zeroifnull(stats[whole]) + extra_whole
        )

    shares = [ratio(*share) for share in SHARE_FEATURES]
    return [
        *(F.log((share + SHARE_FLOOR) / (1 - share + SHARE_FLOOR)) for share in shares),
        F.log(ratio("word_chars", "n_words", 50, 10)),
        F.log1p(F.zeroifnull(stats["n_words"])),
    ]


@dataclass(frozen=True)
class Gaussian:
    """One class. ``whitening`` is the inverse of the Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, point: Column) -> Column:
        """The log of prior times density, but for a constant that all classes share."""
        offsets = (self.whitening @ self.mean).tolist()
        whitened = [
            sum(point[n] * factor for n, factor in enumerate(row[: axis + 1]))
            - offsets[axis]
            for axis, row in enumerate(self.whitening.tolist())
        ]
        peak = math.log(self.prior) + float(np.log(self.whitening.diagonal()).sum())
        return peak - sum(F.pow(axis, 2) for axis in whitened) / 2


@dataclass(frozen=True)
class Discriminant:
    """The Gaussians of the bad and the good class, or neither if one had no examples."""

    good_share: float
    classes: tuple[Gaussian, ...] = ()

    def probability(self, point: Column) -> Column:
        if not self.classes:
            return F.lit(self.good_share)
        bad, good = (model.log_density(point) for model in self.classes)
        return 1 / (1 + F.exp(bad - good))


def fit_quality_classifier(
    labelled: DataFrame,
    *,
    stats_col: str = "stats",
    label_col: str = "quality",
    pooling: float = 0.05,
    sphering: float = 0.05,
) -> Discriminant:
    """Fit on all rows whose label is 1 (good) or 0 (bad), repeated ones included.

    ``pooling`` and ``sphering`` are the shares by which each covariance moves towards the pooled
    one and towards the features' overall variances. The second keeps it invertible even for a
    single example or a constant feature. If a class has no example, every text gets the smoothed
    share of good labels, which is 0.5 without any.
    """
    label = column(label_col)
    features = transform_features(column(stats_col))
    points = labelled.filter(label.isin(0, 1)).select(
        label.alias("label"), F.array(*features).alias("x")
    )
    axes = range(len(features))
    means = F.array(*(F.expr(f"avg(x[{a}])") for a in axes))
    products = F.array(
        *(F.expr(f"avg(x[{min(a, b)}] * x[{max(a, b)}])") for a in axes for b in axes)
    )
    moments = sorted(
        points.groupBy("label").agg(F.count("*"), means, products).collect()
    )

    total = sum(row[1] for row in moments)
    good_share = (sum(row[1] for row in moments if row.label == 1) + 1) / (total + 2)
    if len(moments) < 2:
        return Discriminant(good_share)
    priors = np.array([1 - good_share, good_share])
    centres = np.array([row[2] for row in moments])
    squares = np.array([row[3] for row in moments]).reshape(2, len(axes), len(axes))
    covariances = squares - centres[:, :, None] * centres[:, None, :]
    pooled = np.tensordot(priors, covariances, 1)
    overall = pooled.diagonal() + priors @ (centres - priors @ centres) ** 2
    sphere = np.diag(np.maximum(overall, MIN_SPREAD))
    shrunk = (1 - sphering) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + sphering * sphere
    whitenings = np.linalg.inv(np.linalg.cholesky(shrunk))
    return Discriminant(good_share, tuple(map(Gaussian, priors, centres, whitenings)))


def score_quality(
    docs: DataFrame, model: Discriminant, stats_col: str = "stats", out: str = "score"
) -> DataFrame:
    """Add or replace ``out``, the probability that a text is good.

    Each row is scored on its own. Null statistics score like those of an empty text.
    """
    point = unique_column_name(docs, "transformed_statistics")
    placed = docs.withColumn(point, F.array(*transform_features(column(stats_col))))
    return placed.withColumn(out, model.probability(F.col(point))).drop(point)
