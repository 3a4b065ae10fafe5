"""Resolve the current version of each page and metadata row after incremental updates.

Initial rows have a null timestamp and sequence number, so they sort as the oldest. Deletes are kept
as tombstones (``removed`` is true), so a late-arriving older version cannot restore the film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.operators.ordering import running_total, build_validity_periods
from cinefold.operators.reconcile import diff_tables
from cinefold.operators.records import parse_records
from cinefold.operators.rows import dedup_keep_first
from cinefold.operators.skew import salted_join
from cinefold.plans import metadata, movies, rules, wiki
from cinefold.plans.ratings import valid_ratings
from cinefold.scratch import materialize

_IS_VALID_UPDATE = "kaggle_id IS NOT NULL AND (reason IS NULL OR reason = 'adult')"


def _as_initial_versions(df: DataFrame, time_col: str, sequence_col: str) -> DataFrame:
    return df.selectExpr(
        "*",
        f"CAST(NULL AS timestamp_ntz) AS {time_col}",
        f"bigint(NULL) AS {sequence_col}",
    )


def initial_page_versions(pages: DataFrame) -> DataFrame:
    """Convert ``clean_wiki`` rows to the initial version of each page."""
    return _as_initial_versions(pages.drop("pos"), "scraped_at", "scrape_no")


def page_versions(updates: DataFrame, corrected: bool = False) -> DataFrame:
    """Clean page updates, keeping only films with an IMDb ID."""
    pages = wiki.clean_pages(
        parse_records(updates), ("scraped_at", "scrape_no"), corrected
    )
    return pages.filter("imdb_id IS NOT NULL")


def newest_pages(versions: DataFrame) -> DataFrame:
    """Return the latest scrape of each film, breaking ties by highest ``scrape_no``."""
    return dedup_keep_first(
        versions, ["imdb_id"], [F.desc("scraped_at"), F.desc("scrape_no")]
    )


def initial_metadata_versions(cleaned_metadata: DataFrame) -> DataFrame:
    """Convert each film's first ``clean_metadata`` row to its initial version."""
    rows = metadata.deduplicate_metadata(cleaned_metadata).drop("row_no")
    return _as_initial_versions(rows, "exported_at", "update_no").withColumn(
        "removed", F.lit(False)
    )


def metadata_versions(updates: DataFrame) -> DataFrame:
    """Return valid metadata updates, treating rows flagged as adult as tombstones."""
    valid_updates = metadata.validate_metadata(updates).filter(_IS_VALID_UPDATE)
    return valid_updates.selectExpr(
        *rules.METADATA_COLUMNS,
        "exported_at",
        "update_no",
        "reason IS NOT NULL AS removed",
    )


def ignored_metadata_updates(updates: DataFrame) -> DataFrame:
    """Return the raw updates rejected by ``metadata_versions``, with the rejection reason."""
    rejected = metadata.validate_metadata(updates).filter(f"NOT ({_IS_VALID_UPDATE})")
    return rejected.selectExpr(
        "raw.*", "coalesce(reason, 'missing_id') AS reason", "column_name"
    )


def newest_metadata(versions: DataFrame) -> DataFrame:
    """Return the latest version or tombstone of each film, breaking ties by highest ``update_no``."""
    return dedup_keep_first(
        versions, ["kaggle_id"], [F.desc("exported_at"), F.desc("update_no")]
    )


def current_movies(pages: DataFrame, latest_metadata: DataFrame) -> DataFrame:
    """Build the film table from ``newest_pages`` and ``newest_metadata``, one row per ``kaggle_id``."""
    return movies.build_movies(pages, latest_metadata.filter("NOT removed"))


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two ``current_movies`` tables and return the changed films and columns."""
    return diff_tables(old, new, "kaggle_id").selectExpr(
        "kaggle_id",
        "change_type",
        "changed_columns",
        "coalesce(new, old).title AS title",
    )


def metadata_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each film's title, budget and revenue. A delete ends a period."""
    tracked_cols = ["title", "budget", "revenue"]
    states = dedup_keep_first(
        versions, ["kaggle_id", "exported_at"], [F.desc("update_no")]
    )
    states = states.withColumns(
        {name: F.expr(f"if(removed, NULL, {name})") for name in tracked_cols}
    )
    periods = build_validity_periods(
        states, "kaggle_id", "exported_at", ["removed", *tracked_cols]
    )
    return periods.filter("NOT removed").drop("removed")


def ratings_as_of(feed: DataFrame, periods: DataFrame) -> DataFrame:
    """As-of join valid rating events to ``metadata_history`` on arrival time and add ``status``.

    The status is ``listed`` within a period, ``removed`` after one, ``not_yet`` before the first,
    and ``unknown`` if there are none. Ratings and changes are sorted into one timeline, and each rating
    is matched to the latest preceding change. This avoids a per-film Cartesian product of the two.
    """
    changes = [
        periods.selectExpr("kaggle_id", "0 AS turn", "'not_yet' AS status").distinct(),
        periods.selectExpr(
            "kaggle_id", "1 AS turn", "'removed' AS status", "valid_to AS moment"
        ).dropna(),
        periods.drop("valid_to").selectExpr(
            "*", "2 AS turn", "'listed' AS status", "valid_from AS moment"
        ),
    ]
    timeline = valid_ratings(feed).selectExpr(
        "movie_id AS kaggle_id",
        "3 AS turn",
        "received_at AS moment",
        "feed_no",
        "rating",
    )
    for change in changes:
        timeline = timeline.unionByName(change, allowMissingColumns=True)
    order = ["kaggle_id", "moment", "turn", "feed_no"]
    is_change = F.isnotnull("status")
    numbered = materialize(
        running_total(timeline, [], order, is_change.cast("int"), "change_no")
    )

    state = F.struct("status", "valid_from", "title", "budget", "revenue")
    rating_events = numbered.filter(~is_change).selectExpr(
        "change_no", "feed_no", "kaggle_id AS movie_id", "rating"
    )
    change_events = numbered.filter(is_change).select(
        "change_no", "kaggle_id", state.alias("state")
    )
    return (
        salted_join(rating_events, change_events, "change_no", by="feed_no", how="left")
        .withColumn("state", F.expr("if(kaggle_id = movie_id, state, NULL)"))
        .select("feed_no", "movie_id", "rating", "state.*")
        .fillna({"status": "unknown"})
    )
