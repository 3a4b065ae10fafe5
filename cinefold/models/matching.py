"""Record linkage between pages and metadata rows, based on attributes rather than ids.

A pair's score depends only on its agreement pattern across title, release date, running time and
production company, and never decreases with more agreement. It is therefore enough to index the first
metadata row per blocking key: one lookup per pattern finds the best match in the whole table. The
cost stays linear even if most films share a title.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.text import extract_entry_names, normalize_title
from cinefold.models.evaluation import (
    TRAIN_BEFORE,
    Evaluated,
    evaluate,
    released_before,
)
from cinefold.operators.fuzzy import fuzzy_match_names
from cinefold.operators.rows import dedup_keep_first
from cinefold.operators.skew import salted_join
from cinefold.parallel import run_concurrently
from cinefold.scratch import materialize, snapshot

# Match levels: titles are a fuzzy (1) or exact (2) match; dates match on the year (1) or exactly (2).
_MATCH_LEVEL_COLUMNS = ("on_title", "on_date", "on_minutes", "on_company")
_FEATURE_EXPRS = (
    "on_title > 0",
    "on_title > 1",
    "on_date > 0",
    "on_date > 1",
    "on_minutes > 0",
    "on_company > 0",
)


def _name(title_col: str) -> Column:
    return F.nullif(
        normalize_title(F.replace(title_col, F.lit("&"), F.lit("and"))), F.lit("")
    )


def _build_blocking_keys(df: DataFrame) -> DataFrame:
    """Explode each row into combinations of its known attributes, with match levels and a hashed ``key``.

    Combinations without a title need at least two attributes, as one alone is not selective enough.
    """
    date_keys_expr = "array(NULL, string(year(release_date)), string(release_date))"
    return (
        df.selectExpr("*", f"posexplode({date_keys_expr}) AS (on_date, day)")
        .selectExpr(
            "*", "posexplode(array(NULL, nullif(minutes, 0))) AS (on_minutes, length)"
        )
        .selectExpr(
            "*",
            "explode_outer(array_append(array_distinct(companies), NULL)) AS company",
        )
        .withColumn("on_company", F.isnotnull("company").cast("int"))
        .filter(
            "(on_date = 0 OR day IS NOT NULL) AND (on_minutes = 0 OR length IS NOT NULL)"
        )
        .filter("name IS NOT NULL OR sign(on_date) + on_minutes + on_company > 1")
        .withColumn(
            "key", F.xxhash64(F.to_json(F.struct("name", "day", "length", "company")))
        )
    )


def _find_candidates(pages: DataFrame, films: DataFrame) -> DataFrame:
    """Return the first matching row per page and pattern, with match levels and a ground-truth label."""
    title_matches = fuzzy_match_names(pages, films, max_distance=1)
    with_title = salted_join(pages, title_matches, "name", by="pos").withColumns(
        {"name": F.col("other_name"), "on_title": 2 - F.col("edit_distance")}
    )
    without_title = pages.withColumns({"name": F.lit(None), "on_title": F.lit(0)})
    page_keys = _build_blocking_keys(
        with_title.select(*without_title.columns).union(without_title)
    )
    probes = materialize(
        page_keys.select("key", "pos", "train", "imdb_id", *_MATCH_LEVEL_COLUMNS)
    )
    film_keys = dedup_keep_first(_build_blocking_keys(films), ["key"], ["row_no"])
    index = materialize(
        film_keys.selectExpr("key", "row_no", "imdb_id AS film_imdb_id")
    )
    return (
        salted_join(probes, index, "key", by="pos")
        .groupBy(
            "pos", "train", "row_no", F.expr("int(imdb_id <=> film_imdb_id) AS label")
        )
        .agg(*(F.max(level).alias(level) for level in _MATCH_LEVEL_COLUMNS))
    )


def _with_confidence(candidates: DataFrame, has_positive_labels: bool) -> DataFrame:
    """Fit logistic regression on the training candidates and return the holdout with ``confidence``."""
    features = F.expr(
        f"array({', '.join(f'double({predicate})' for predicate in _FEATURE_EXPRS)})"
    )
    holdout = candidates.filter("NOT train")
    if not has_positive_labels:
        return holdout.withColumn("confidence", F.lit(0.0))
    # There are only 72 combinations of match levels and label, so fit on a small count-weighted table.
    pattern_counts = materialize(
        candidates.filter("train").groupBy(*_MATCH_LEVEL_COLUMNS, "label").count()
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=1e-3,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(_FEATURE_EXPRS), [0.0] * len(_FEATURE_EXPRS)
        ),
    ).fit(pattern_counts.withColumn("features", array_to_vector(features)))
    terms = [
        f"if({predicate}, {weight}D, 0D)"
        for predicate, weight in zip(_FEATURE_EXPRS, model.coefficients.toArray())
    ]
    log_odds = F.expr(" + ".join(terms)) + model.intercept
    return holdout.withColumn("confidence", 1 / (1 + F.exp(-log_odds)))


def learn_source_matching(
    pages: DataFrame,
    metadata: DataFrame,
    train_before: date = TRAIN_BEFORE,
    min_confidence: float = 0.5,
) -> Evaluated:
    """Train on older pages, using IMDb ids as ground truth, and match the rest to metadata rows."""
    page_attributes = pages.filter("imdb_id IS NOT NULL").select(
        "pos",
        "imdb_id",
        released_before(train_before).alias("train"),
        _name("title").alias("name"),
        "release_date",
        F.col("running_time").alias("minutes"),
        "companies",
    )
    title_variants = F.array_distinct(
        F.array(F.lit(None), _name("title"), _name("original_title"))
    )
    film_attributes = metadata.select(
        "row_no",
        "imdb_id",
        F.explode(title_variants).alias("name"),
        "release_date",
        F.col("runtime").alias("minutes"),
        extract_entry_names(F.col("production_companies")).alias("companies"),
    )
    pages, films = run_concurrently(
        pages.sparkSession,
        lambda: materialize(page_attributes),
        lambda: materialize(film_attributes),
    )
    candidates = snapshot(
        _find_candidates(pages, films), taught=F.expr("count_if(train AND label = 1)")
    )
    scored = _with_confidence(candidates.data, candidates.figures["taught"] > 0)
    confident_matches = scored.filter(F.col("confidence") >= min_confidence)
    best_matches = dedup_keep_first(
        confident_matches, ["pos"], [F.desc("confidence"), "row_no"]
    )
    film_ids = films.selectExpr("imdb_id", "true AS found").distinct()
    predictions = (
        pages.filter("NOT train")
        .join(film_ids, "imdb_id", "left")
        .join(best_matches, "pos", "left")
        .selectExpr(
            "pos",
            "found <=> true AS has_partner",
            "row_no AS matched_row_no",
            "confidence",
            "label",
        )
    )
    result = evaluate(
        "learn_source_matching",
        predictions,
        precision=F.avg("label"),
        recall=F.expr("try_divide(count_if(label = 1), count_if(has_partner))"),
    )
    return Evaluated(result.predictions.drop("label"), result.scores)
