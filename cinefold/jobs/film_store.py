"""Co-bucketed film and rating tables that can be joined without shuffling the ratings.

Both tables are hash-bucketed by film id. A hot key (a film with a large share of all ratings) would
skew its bucket and the task that reads it. Rows for hot keys are stored in unbucketed tables
instead, spread over many files, and joined in place to their few matching film rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import typed_literal
from cinefold.operators.joins import left_enrich
from cinefold.operators.skew import Salting, shuffle_partitions
from cinefold.parallel import run_concurrently
from cinefold.plans.movies import build_movies_with_ratings
from cinefold.scratch import snapshot
from cinefold.sources.buckets import BucketSpec
from cinefold.sources.warehouse import Warehouse

HOT_FILMS = "hot_film_ids"

# Join key column -> (bucketed table, hot-key table).
_TABLES = {
    "kaggle_id": ("movies_by_film", "hot_movies"),
    "movie_id": ("ratings_by_film", "hot_ratings"),
}


@dataclass(frozen=True)
class FilmStore:
    """Bucketed copies of ``movies`` and ``ratings`` in a warehouse. Each update is a single commit."""

    warehouse: Warehouse

    def rebuild(
        self, movies: DataFrame, ratings: DataFrame, n_buckets: int | None = None
    ) -> None:
        """Rewrite both tables. ``n_buckets`` defaults to the number of shuffle partitions.

        Hot keys are detected here, so rerun this if the key distribution changes. ``ratings`` is
        scanned three times, one of which reads only the film ids.
        """
        films = snapshot(movies)
        saltings = Salting.measure(ratings, "movie_id"), Salting.measure(
            films.data, "kaggle_id"
        )
        hot_keys = list({film_id for salting in saltings for film_id in salting.hot})
        hot_keys_df = movies.sparkSession.range(1, numPartitions=1).select(
            F.explode(typed_literal(hot_keys, "array<long>"))
        )
        dfs_by_key = {"kaggle_id": films.data, "movie_id": ratings}
        with self.warehouse.draft() as staging:
            staging.replace(HOT_FILMS, hot_keys_df.toDF("film_id"))
            tables = _write_bucketed_tables(
                dfs_by_key, hot_keys, n_buckets or shuffle_partitions(ratings), staging
            )
            self.warehouse.commit(staging, replace=[HOT_FILMS, *tables])
        films.release()

    def append_ratings(self, ratings: DataFrame) -> None:
        """Append ratings to their buckets, shuffling only the new rows."""
        with self.warehouse.draft() as staging:
            self.warehouse.commit(
                staging,
                append=_write_bucketed_tables(
                    {"movie_id": ratings}, *self._layout(), staging
                ),
            )

    def replace_movies(self, movies: DataFrame) -> None:
        """Overwrite the film table using the bucket layout of the stored ratings."""
        with self.warehouse.draft() as staging:
            self.warehouse.commit(
                staging,
                replace=_write_bucketed_tables(
                    {"kaggle_id": movies}, *self._layout(), staging
                ),
            )

    def per_film(
        self, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``combine(movies, ratings)``, which must process each film id independently."""
        movies, hot_movies, ratings, hot_ratings = self.warehouse.read_together(
            *_TABLES["kaggle_id"], *_TABLES["movie_id"]
        )
        return combine(movies, ratings).unionByName(combine(hot_movies, hot_ratings))

    def movies_with_ratings(self) -> DataFrame:
        """Return each film with its count for each rating value."""
        return self.per_film(
            partial(build_movies_with_ratings, salting=Salting("kaggle_id"))
        )

    def ratings_with(self, *film_columns: str) -> DataFrame:
        """Left join ratings to ``film_columns``: one row per matching film row, with nulls if unmatched."""

        def enrich_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
            films = movies.select("kaggle_id", *film_columns)
            return left_enrich(
                ratings, films, "movie_id", "kaggle_id", Salting("movie_id")
            )

        return self.per_film(enrich_ratings)

    def _layout(self) -> tuple[list[int | None], int]:
        hot_keys = [row.film_id for row in self.warehouse.read(HOT_FILMS).collect()]
        return (
            hot_keys,
            self.warehouse.current(_TABLES["movie_id"][0])[-1].buckets.n_buckets,
        )


def _write_bucketed_tables(
    dfs_by_key: dict[str, DataFrame],
    hot_keys: list[int | None],
    n_buckets: int,
    staging: Warehouse,
) -> list[str]:
    """Write each DataFrame, keyed by its film id column, to ``staging`` and return the table names."""
    writes = []
    for key, df in dfs_by_key.items():
        # Cast to long, since equal ids of different types would hash to different buckets.
        df = df.withColumn(key, F.col(key).cast("long"))
        is_hot = Salting(key, hot_keys).is_hot
        writes.append(
            partial(
                staging.replace,
                _TABLES[key][0],
                df.filter(~is_hot),
                buckets=BucketSpec(key, n_buckets),
            )
        )
        writes.append(partial(staging.replace, _TABLES[key][1], df.filter(is_hot)))
    run_concurrently(staging.spark, *writes)
    return [name for key in dfs_by_key for name in _TABLES[key]]
