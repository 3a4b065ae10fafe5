"""Reports that combine the film table, its credits and the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.operators.ordering import number_rows
from cinefold.operators.rows import dedup_keep_first, top_per_group
from cinefold.operators.skew import salted_join, estimate_partitions
from cinefold.operators.statistics import quantile, rank_frequencies
from cinefold.plans.metadata import film_genres, deduplicate_metadata
from cinefold.plans.ratings import (
    current_ratings_by_user,
    current_ratings,
    rating_date,
    rating_totals,
    valid_ratings,
)
from cinefold.scratch import materialize, snapshot


def top_films_by_genre(
    metadata: DataFrame, ratings: DataFrame, k: int = 10, damping: int = 25
) -> DataFrame:
    """Return the top ``k`` films per genre by Bayesian average. ``damping`` weights the global mean."""
    totals = snapshot(
        rating_totals(current_ratings(ratings), F.col("movie_id").alias("kaggle_id")),
        mean=F.expr("sum(rating_sum) / sum(n_ratings)"),
    )
    prior = damping * (totals.figures["mean"] or 0.0)
    scored = (
        film_genres(metadata)
        .join(totals.data, "kaggle_id")
        .select(
            F.explode("genres").alias("genre"),
            "kaggle_id",
            "title",
            F.col("n_ratings").alias("n_users"),
            ((F.col("rating_sum") + prior) / (F.col("n_ratings") + damping)).alias(
                "score"
            ),
        )
    )
    top_films = top_per_group(scored, ["genre"], [F.desc("score"), "kaggle_id"], k)
    return top_films.select("genre", "place", "kaggle_id", "title", "n_users", "score")


def finance_rollup(films: DataFrame) -> DataFrame:
    """Roll up budget, revenue and the exact median return by decade and language, with subtotals.

    ``films`` is the film table with ``row_no``. Each film counts once, if both amounts are known.
    """
    financials = deduplicate_metadata(
        films.filter("budget > 0 AND revenue > 0")
    ).selectExpr(
        "int(year(release_date) DIV 10 * 10) AS decade",
        "original_language",
        "budget",
        "revenue",
        "revenue / budget AS value",
    )
    keys = ["grain", "decade", "original_language"]
    by_grain = financials.selectExpr(
        "stack(3, 'decade_language', decade, original_language, 'decade', decade, NULL,"
        f" 'total', NULL, NULL) AS ({', '.join(keys)})",
        "budget",
        "revenue",
        "value",
    )
    frequencies = by_grain.groupBy(*keys, "value").agg(
        F.count("*").alias("n"),
        F.sum("budget").alias("budget"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        rank_frequencies(frequencies, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_films"),
            F.sum("budget").alias("total_budget"),
            F.sum("revenue").alias("total_revenue"),
            quantile(0.5).alias("median_return"),
        )
    )


def director_track_record(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate film count, career span, revenue and audience rating per director.

    ``films`` is the film table with ``row_no``. Co-directors each receive full credit for a film.
    """
    deduplicated = dedup_keep_first(
        films.filter("imdb_id IS NOT NULL"), ["imdb_id"], ["row_no"]
    )
    names = F.array_remove(
        F.array_distinct(F.transform("director", lambda name: F.trim(name))), ""
    )
    director_films = materialize(
        deduplicated.select(
            F.explode(names).alias("person"),
            "imdb_id",
            "kaggle_id",
            "release_date",
            "revenue",
        )
    )
    totals = rating_totals(valid_ratings(ratings), F.col("movie_id").alias("kaggle_id"))
    return (
        salted_join(director_films, totals, "kaggle_id", by="imdb_id", how="left")
        .groupBy("person")
        .agg(
            F.count("*").alias("n_films"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
            F.sum("revenue").alias("total_revenue"),
            F.zeroifnull(F.sum("n_ratings")).alias("n_ratings"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
        )
    )


def sequel_performance(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare each film with the previous release in its collection, excluding undated films.

    ``films`` is the film table with ``row_no``. The revenue ratio is null unless both revenues are known.
    """
    collection_id = F.nullif(
        F.regexp_extract("belongs_to_collection", "'id': ([0-9]+)", 1), F.lit("")
    )
    members = deduplicate_metadata(films).select(
        "kaggle_id",
        collection_id.alias("collection_id"),
        "release_date",
        "title",
        "revenue",
    )
    totals = rating_totals(valid_ratings(ratings), F.col("movie_id").alias("kaggle_id"))
    enriched = members.dropna(subset=["collection_id", "release_date"]).join(
        totals, "kaggle_id", "left"
    )
    enriched = materialize(
        enriched.withColumn("mean_rating", F.col("rating_sum") / F.col("n_ratings"))
    )
    ranked = number_rows(enriched, ["collection_id"], ["release_date", "kaggle_id"])
    previous = ranked.selectExpr(
        *("collection_id", "place + 1 AS place"),
        *("revenue AS previous_revenue", "mean_rating AS previous_mean_rating"),
    )
    return ranked.join(previous, ["collection_id", "place"], "left").selectExpr(
        *("kaggle_id", "collection_id", "int(place) AS place", "title", "revenue"),
        *("zeroifnull(n_ratings) AS n_ratings", "mean_rating"),
        "if(revenue > 0 AND previous_revenue > 0, revenue / previous_revenue, NULL) AS revenue_ratio",
        "previous_mean_rating",
    )


def rater_profiles(metadata: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summarize each user's activity, mean rating, top genre and the all-user mean for their films.

    The partition count for every sort and aggregation of ratings scales with the number of ratings.
    """
    ratings_snapshot = snapshot(
        current_ratings_by_user(ratings).sortWithinPartitions("user_id")
    )
    latest_ratings = ratings_snapshot.data
    num_partitions = estimate_partitions(ratings, ratings_snapshot.rows)
    genres = film_genres(metadata).selectExpr("kaggle_id AS movie_id", "genres")
    film_stats = latest_ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("film_mean")
    )
    film_stats = film_stats.join(genres, "movie_id", "left")
    enriched = salted_join(
        latest_ratings, film_stats, "movie_id", by="user_id", tasks=num_partitions
    )
    user_stats = (
        latest_ratings.repartition(num_partitions, "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_films"),
            F.avg("rating").alias("mean_rating"),
            F.count_distinct(rating_date()).alias("active_days"),
        )
    )
    user_preferences = (
        enriched.repartition(num_partitions, "user_id")
        .select(
            "user_id", "film_mean", F.posexplode_outer("genres").alias("index", "genre")
        )
        .groupBy("user_id", "genre")
        .agg(
            F.count("genre").alias("n"),
            F.expr("sum(if(index > 0, 0, film_mean)) AS crowd_sum"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("crowd_sum").alias("crowd_sum"),
            F.expr("min(struct(-n, genre)).genre AS top_genre"),
        )
    )
    return user_stats.join(user_preferences, "user_id").selectExpr(
        *user_stats.columns, "crowd_sum / n_films AS crowd_mean", "top_genre"
    )
