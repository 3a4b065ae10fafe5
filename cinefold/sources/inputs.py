"""The Parquet input tables of a film catalog and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The fields of the metadata export, in file order. All are ingested as strings.
METADATA_FIELDS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

# The fields of a rating, in file order, and the header line of rating files.
RATING_FIELDS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "epoch_s": "bigint",
}
RATING_HEADER = "userId,movieId,rating,timestamp"

_METADATA = ", ".join(f"{name} string" for name in METADATA_FIELDS)
_RATING = ", ".join(f"{name} {data_type}" for name, data_type in RATING_FIELDS.items())
_FILES = "file_no bigint, content string"

SCHEMAS = {
    "wiki_records": "pos bigint, rec string",
    "film_metadata": f"row_no bigint, {_METADATA}",
    "ratings": _RATING,
    "wiki_updates": "scrape_no bigint, scraped_at timestamp_ntz, rec string",
    "metadata_updates": f"update_no bigint, exported_at timestamp_ntz, {_METADATA}",
    "rating_feed": f"feed_no bigint, received_at timestamp_ntz, {_RATING}",
    "wiki_files": _FILES,
    "metadata_files": _FILES,
    "rating_files": _FILES,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
