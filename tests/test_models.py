"""Tests for the models on held-out rows of the sample catalog and on edge-case rows."""

from __future__ import annotations

import json
import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinefold.models import genres, key_synonyms, matching, revenue, shapes
from cinefold.operators.records import parse_records
from cinefold.plans.ratings import SCALE_COLUMNS, rating_counts, valid_ratings
from cinefold.queries.catalog import Catalog
from cinefold.queries.statements import build_sql_statement
from tests.comparison import assert_rows, connect

SPLIT_RATINGS_SQL = f"""
    SELECT
        user_id,
        movie_id,
        rating,
        count(*) OVER own >= 5
            AND row_number() OVER (own ORDER BY epoch_s DESC, movie_id DESC) = 1 AS held_out
    FROM ({build_sql_statement("current_ratings")})
    WINDOW own AS (PARTITION BY user_id)"""


@pytest.fixture
def sample(spark, sample_dir) -> Catalog:
    return Catalog(spark, sample_dir)


@pytest.fixture
def odd(spark, odd_dir) -> Catalog:
    return Catalog(spark, odd_dir)


@pytest.fixture
def many_raters(spark):
    """Return ratings from 1,000 users who each rate the same six films."""
    return spark.range(6_000).selectExpr(
        "id DIV 6 AS user_id",
        "id % 6 AS movie_id",
        "(1 + pmod(hash(id), 10)) / 2 AS rating",
        "1L AS epoch_s",
    )


def test_genre_model_beats_baseline_and_ignores_case(sample):
    result = genres.predict_genre(sample.metadata())
    assert result.scores["model_accuracy"] > result.scores["commonest_accuracy"] + 0.3
    mixed_case_df = sample.metadata().withColumn(
        "overview", F.translate("overview", "aeiou", "AEIOU")
    )
    assert_rows(
        genres.predict_genre(mixed_case_df).predictions, result.predictions.collect()
    )


def test_rarest_word_in_large_vocabulary_determines_genre(spark):
    common_words = " ".join(f"w{n}" for n in range(140_000))
    films = [
        ("Drama", 2000, common_words),
        ("Drama", 2000, common_words),
        ("War", 2000, "trench"),
        (None, 2020, "TRENCH"),
    ]
    metadata_df = spark.createDataFrame(
        enumerate(films), "kaggle_id long, film struct<g: string, y: int, o: string>"
    )
    metadata_df = metadata_df.selectExpr(
        "kaggle_id",
        "kaggle_id AS row_no",
        "make_date(film.y, 1, 1) AS release_date",
        "film.o AS overview",
        """concat("[{'name': '", film.g, "'}]") AS genres""",
    )
    assert_rows(genres.predict_genre(metadata_df).predictions, [(3, None, "War")])


def test_models_handle_empty_training_set(odd):
    recent_df = odd.metadata().where("release_date > DATE '2010-01-01'")
    assert (
        revenue.impute_revenue(recent_df).predictions.count() == recent_df.count() > 0
    )
    predicted_genres_df = (
        genres.predict_genre(recent_df).predictions.select("predicted_genre").distinct()
    )
    assert_rows(predicted_genres_df, [(None,)])


def test_films_are_assigned_to_nearest_centroid(sample):
    clusters = shapes.cluster_rating_distributions(sample.ratings())
    counts_df = rating_counts(valid_ratings(sample.ratings()))
    films_pdf = clusters.films.join(counts_df, "movie_id").toPandas()
    features = (
        films_pdf[list(SCALE_COLUMNS)].to_numpy()
        / films_pdf.n_ratings.to_numpy()[:, None]
    )
    centroids = (
        clusters.centres.orderBy("cluster_no")
        .toPandas()[list(SCALE_COLUMNS)]
        .to_numpy()
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5 and films_pdf.n_ratings.min() >= 20
    assert np.mean(squared_distances.argmin(axis=1) == films_pdf.cluster_no) > 0.98
    assert (
        squared_distances.min(axis=1).sum()
        < 0.6 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_matching_without_ids_has_high_precision_and_recall(sample):
    result = matching.learn_source_matching(sample.pages(), sample.metadata())
    pairs_sql = f"SELECT pos, row_no FROM ({build_sql_statement('match_sources')})"
    true_pairs = set(connect(sample.data_dir).sql(pairs_sql).fetchall())
    predictions = result.predictions.collect()
    matches = [row for row in predictions if row.matched_row_no is not None]
    n_correct = sum((row.pos, row.matched_row_no) in true_pairs for row in matches)
    assert all(row.has_partner == (row.pos in dict(true_pairs)) for row in predictions)
    assert all(0.5 <= row.confidence <= 1 for row in matches)
    scores = {
        "precision": n_correct / len(matches),
        "recall": n_correct / sum(row.has_partner for row in predictions),
    }
    assert result.scores == pytest.approx(scores)
    assert min(scores.values()) > 0.9


def test_numbered_keys_avoid_all_pairs_comparison(spark, monkeypatch):
    pages = [
        (n, json.dumps({f"Award {n % 500}": f"Prize {n}", "title": f"T{n}"}))
        for n in range(1_500)
    ]
    parsed_df = parse_records(spark.createDataFrame(pages, "page long, rec string"))
    original_candidate_pairs = key_synonyms._candidate_pairs
    pair_counts = {}

    def collect_suggestions(threshold: float) -> list:
        def spy_candidate_pairs(cells, profiles, n_pages, _):
            pairs_df = original_candidate_pairs(cells, profiles, n_pages, threshold)
            pair_counts[threshold] = pairs_df.count()
            return pairs_df

        monkeypatch.setattr(key_synonyms, "_candidate_pairs", spy_candidate_pairs)
        return sorted(key_synonyms.suggest_key_synonyms(parsed_df).collect())

    assert collect_suggestions(0.33) == collect_suggestions(0.0)
    assert pair_counts[0.0] == 500 * 499 // 2 and pair_counts[0.33] < 5 * 500
