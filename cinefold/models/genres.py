"""Predict a film's primary genre from its overview."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.text import extract_entry_names, words
from cinefold.models.evaluation import (
    TRAIN_BEFORE,
    Evaluated,
    evaluate,
    released_before,
)
from cinefold.operators.skew import Salting, salted_join
from cinefold.plans.metadata import deduplicate_metadata
from cinefold.scratch import materialize


def predict_genre(
    metadata: DataFrame, train_before: date = TRAIN_BEFORE, smoothing: float = 0.3
) -> Evaluated:
    """Train naive Bayes on the first listed genre of older films and predict it for the rest.

    The model is a table of counts per word and genre, so it retains the full vocabulary. Words are
    deduplicated per overview so that long overviews do not dominate. The prediction is the most
    likely genre among those sharing a word with the film. It falls back to the most frequent genre,
    or null if the training set is empty.
    """
    genre = F.get(extract_entry_names(F.col("genres")), 0)
    films = materialize(
        deduplicate_metadata(metadata)
        .filter("trim(overview) != ''")
        .select(
            "kaggle_id",
            genre.alias("genre"),
            (genre.isNotNull() & released_before(train_before)).alias("train"),
            F.array_distinct(words(F.col("overview"))).alias("words"),
        )
    )
    training = films.filter("train")
    holdout = films.filter("NOT train")
    genre_stats = training.groupBy("genre").agg(
        F.count("*").alias("n_films"), F.sum(F.size("words")).alias("n_words")
    )
    majority_genre = F.lit(
        genre_stats.agg(F.expr("min(struct(-n_films, genre)).genre")).first()[0]
    ).cast("string")

    film_words = holdout.select("kaggle_id", F.explode("words").alias("word"))
    top_genres = _predict_top_genres(
        film_words, _fit_naive_bayes(training, genre_stats, smoothing)
    )
    known_genre = F.col("known_genre")
    return evaluate(
        "predict_genre",
        holdout.join(top_genres, "kaggle_id", "left").select(
            "kaggle_id",
            F.col("genre").alias("known_genre"),
            F.coalesce("likeliest", majority_genre).alias("predicted_genre"),
        ),
        model_accuracy=F.avg((known_genre == F.col("predicted_genre")).cast("int")),
        commonest_accuracy=F.avg((known_genre == majority_genre).cast("int")),
    )


def _fit_naive_bayes(
    training: DataFrame, genre_stats: DataFrame, smoothing: float
) -> DataFrame:
    """Compute, per word and genre, the genre's log ``prior``, the log probability of an ``unseen`` word,
    and this word's ``lift`` over that baseline."""
    genre_words = training.select("genre", F.explode("words").alias("word"))
    counts = materialize(genre_words.groupBy("genre", "word").count())
    vocab_size = counts.select("word").distinct().count()
    return salted_join(counts, genre_stats, "genre", by="word").select(
        *("word", "genre", F.log("n_films").alias("prior")),
        F.log(smoothing / (F.col("n_words") + smoothing * vocab_size)).alias("unseen"),
        # Decimal sums are order-independent, which keeps tie-breaking deterministic.
        F.log1p(F.col("count") / smoothing).cast("decimal(8, 6)").alias("lift"),
    )


def _predict_top_genres(film_words: DataFrame, model: DataFrame) -> DataFrame:
    salting = Salting.measure(film_words, "word")
    in_vocab_counts = (
        salting.join(film_words, model, "kaggle_id", "left_semi")
        .groupBy("kaggle_id")
        .count()
    )
    return (
        salting.join(film_words, model, "kaggle_id")
        .groupBy("kaggle_id", "genre", "prior", "unseen")
        .agg(F.sum("lift").alias("lift"))
        .join(in_vocab_counts, "kaggle_id")
        .groupBy("kaggle_id")
        .agg(
            F.expr(
                "min(struct(-(prior + count * unseen + lift), genre)).genre AS likeliest"
            )
        )
    )
