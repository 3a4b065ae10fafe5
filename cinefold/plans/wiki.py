"""Transform semi-structured scraped pages into one typed row per film.

``records`` is a DataFrame with a parsed ``rec`` column and a ``pos`` that gives the scrape order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.variants import (
    variant_to_string,
    variant_to_string_array,
    variant_to_text,
)
from cinefold.operators import cleaning
from cinefold.operators.columns import select_columns
from cinefold.operators.records import (
    filter_by_keys,
    fold_keys_to_map,
    merge_synonym_keys,
    put_key,
    value_at,
)
from cinefold.operators.rows import dedup_keep_first
from cinefold.plans import rules

# Source keys for the typed page columns.
TYPED_KEYS = (
    "imdb_id",
    *rules.STRING_COLUMNS,
    *rules.FREE_TEXT_KEYS,
    *rules.LIST_COLUMNS.values(),
)


@cache
def string_at(key: str) -> Column:
    """Return the record's value for ``key`` if it is a string, otherwise null."""
    return variant_to_string(value_at(key))


@cache
def strings_at(key: str) -> Column:
    """Return the record's value for ``key`` as an array of strings."""
    return variant_to_string_array(value_at(key))


@cache
def text_at(key: str) -> Column:
    """Return the record's value for ``key`` flattened to a single string."""
    return variant_to_text(value_at(key))


def with_title_id(records: DataFrame) -> DataFrame:
    """Add ``imdb_id``, extracted from the page's IMDb link, or null if the link has no ID."""
    with_link = records.withColumn("imdb_id", string_at("imdb_link"))
    return cleaning.extract_id(with_link, "imdb_id", rules.TITLE_ID_PATTERN, "imdb_id")


def filter_film_records(records: DataFrame) -> DataFrame:
    """Filter to film records and add ``imdb_id``."""
    return with_title_id(filter_by_keys(records, **rules.FILM_KEYS))


def first_per_film(films: DataFrame) -> DataFrame:
    """Deduplicate by ``imdb_id``, keeping the earliest row. Null IDs are treated as one film."""
    return dedup_keep_first(films, ["imdb_id"], ["pos"])


def deduplicate_film_records(records: DataFrame) -> DataFrame:
    """Return the first record of each film, with its number of ``copies`` in the scrape."""
    first_values = {
        key: F.min_by(string_at(key), "pos").alias(key) for key in ("url", "title")
    }
    return (
        filter_film_records(records)
        .groupBy("imdb_id")
        .agg(
            F.min("pos").alias("pos"),
            *first_values.values(),
            F.count("*").alias("copies"),
        )
        .select("pos", "imdb_id", *first_values, "copies")
    )


def canonicalize_keys(records: DataFrame) -> DataFrame:
    """Merge the synonyms in each record into their canonical keys."""
    return merge_synonym_keys(records, rules.KEY_SYNONYMS)


def fold_alt_titles(records: DataFrame) -> DataFrame:
    """Move the alternate titles of each record into the map column ``alt_titles``."""
    return fold_keys_to_map(records, rules.ALT_TITLE_KEYS, "alt_titles")


def normalize_film_records(records: DataFrame) -> DataFrame:
    """Return film records with canonical keys, ``alt_titles`` and ``imdb_id`` in ``rec``."""
    films = canonicalize_keys(fold_alt_titles(filter_film_records(records)))
    imdb_id = F.coalesce(F.col("imdb_id").cast("variant"), F.parse_json(F.lit("null")))
    films = put_key(films, "alt_titles", F.to_variant_object("alt_titles"))
    return put_key(films, "imdb_id", imdb_id).drop("alt_titles")


def with_page_columns(films: DataFrame, corrected: bool = False) -> DataFrame:
    """Add the typed page columns to film records that have canonical keys.

    If ``corrected`` is true, also parse the dates and running times that the default rules miss.
    """
    columns = {key: string_at(key) for key in rules.STRING_COLUMNS}
    columns |= {
        name: text_at(key)
        for name, key in zip(rules.PARSED_COLUMNS, rules.FREE_TEXT_KEYS)
    }
    columns |= {name: strings_at(key) for name, key in rules.LIST_COLUMNS.items()}
    return (
        films.withColumns(columns)
        .transform(cleaning.normalize_money, "box_office", "box_office")
        .transform(cleaning.normalize_money, "budget", "budget", citations=True)
        .transform(
            cleaning.normalize_dates, "release_date", "release_date", all_days=corrected
        )
        .transform(
            cleaning.normalize_duration, "running_time", "running_time", hours=corrected
        )
    )


def clean_pages(
    records: DataFrame, keep: Sequence[str] = ("pos",), corrected: bool = False
) -> DataFrame:
    """Return one typed row per film record, including duplicates, plus the input columns in ``keep``."""
    pages = with_page_columns(
        canonicalize_keys(filter_film_records(records)), corrected
    )
    return select_columns(pages, [*keep, *rules.PAGE_COLUMNS])


def clean_wiki(
    records: DataFrame, keep: Sequence[str] = ("pos",), corrected: bool = False
) -> DataFrame:
    """Return one typed row per film. Only columns used downstream are parsed and shuffled."""
    return first_per_film(clean_pages(records, keep, corrected))
