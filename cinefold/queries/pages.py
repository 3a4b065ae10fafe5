"""Queries that filter, normalise and parse the scraped wiki pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.variants import (
    variant_to_string_array,
    variant_text_kind,
    variant_to_text,
)
from cinefold.jobs import cleaning as jobs
from cinefold.operators import cleaning, records
from cinefold.operators.columns import evaluate_once, stack
from cinefold.operators.rows import drop_null_rows
from cinefold.plans import rules, wiki
from cinefold.queries.catalog import Catalog
from cinefold.sources.warehouse import Warehouse

_MONEY_COLUMNS = {rules.BOX_OFFICE: "box_office", rules.BUDGET: "budget"}


def _texts_for_key(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """Return ``pos`` and ``text`` for JSON objects with a string or list under the given canonical key."""
    objects_df = wiki.canonicalize_keys(Catalog(spark, data_dir).objects())
    return drop_null_rows(
        evaluate_once(objects_df, "text", wiki.text_at(key)).drop("rec"), "text"
    )


def clean_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per film, with synonym keys merged and amounts, date and running time parsed."""
    warehouse = Warehouse.temporary(spark)
    jobs.store_clean_pages(Catalog(spark, data_dir).records(), warehouse)
    return warehouse.read(jobs.CLEAN_PAGES).selectExpr("pos", *rules.PAGE_COLUMNS)


def filter_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a director and an IMDb link, excluding TV series but keeping duplicates."""
    films_df = records.filter_by_keys(
        Catalog(spark, data_dir).records(), **rules.FILM_KEYS
    )
    return films_df.select("pos", wiki.string_at("title").alias("title"))


def extract_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's IMDb link and the ID extracted from it."""
    with_id_df = wiki.with_title_id(Catalog(spark, data_dir).objects())
    return with_id_df.select(
        "pos", wiki.string_at("imdb_link").alias("imdb_link"), "imdb_id"
    )


def select_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate film records by IMDb ID, returning the first record and the occurrence count."""
    return wiki.deduplicate_film_records(Catalog(spark, data_dir).records())


def merge_synonym_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source key that takes precedence, and its values, for each object and canonical key."""
    resolved_df = records.explain_synonym_merge(
        Catalog(spark, data_dir).objects(), ["pos"], rules.KEY_SYNONYMS
    )
    return resolved_df.withColumn(
        "entries", variant_to_string_array(F.col("value"))
    ).drop("value")


def fold_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each object's alternate titles from twenty source keys and count the remaining keys."""
    alt_titles_df = wiki.fold_alt_titles(Catalog(spark, data_dir).objects())
    alt_keys = F.sort_array(F.map_keys("alt_titles"))
    alt_texts = F.transform(
        alt_keys, lambda key: variant_to_text(F.try_element_at("alt_titles", key))
    )
    return alt_titles_df.select(
        "pos",
        alt_keys.alias("alt_keys"),
        alt_texts.alias("alt_texts"),
        F.size("rec").alias("other_keys"),
    )


def fold_keys_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each film record's map of alternate titles into one row per entry."""
    films_df = wiki.fold_alt_titles(
        wiki.filter_film_records(Catalog(spark, data_dir).records())
    )
    exploded_df = films_df.select(
        "pos", "imdb_id", F.explode("alt_titles").alias("alt_key", "alt_title")
    )
    return cleaning.flatten_text(exploded_df, ["alt_title"])


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table with one column per distinct key and return its non-null values in long format."""
    warehouse = Warehouse.temporary(spark)
    jobs.store_wide_records(Catalog(spark, data_dir).objects(), warehouse)
    value = F.col("value")
    return records.unpivot_table(warehouse.read(jobs.WIDE_RECORDS)).select(
        "pos",
        "field",
        variant_text_kind(value).alias("kind"),
        variant_to_string_array(value).alias("entries"),
    )


def prune_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scraped films without sparse columns (90% null) and report whether each column was kept."""
    return jobs.store_pruned_pages(
        Catalog(spark, data_dir).records(), Warehouse.temporary(spark)
    )


def flatten_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each object's four free-text fields to strings, concatenating list values."""
    objects_df = wiki.canonicalize_keys(Catalog(spark, data_dir).objects())
    free_text_df = records.records_to_table(objects_df, rules.FREE_TEXT_KEYS)
    return cleaning.flatten_text(free_text_df, rules.PARSED_COLUMNS)


def collapse_money_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each range in the box office strings with its upper bound."""
    return cleaning.collapse_money_ranges(
        _texts_for_key(spark, data_dir, rules.BOX_OFFICE), "text"
    )


def strip_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove citation markers from the budget strings."""
    return cleaning.strip_citations(
        _texts_for_key(spark, data_dir, rules.BUDGET), "text"
    )


def extract_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw box office string with the first dollar amount it contains."""
    return cleaning.extract_money(
        _texts_for_key(spark, data_dir, rules.BOX_OFFICE), "text", "token"
    )


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the box office and budget strings into dollar amounts, keeping the matched token."""
    text_cols = {
        f"{name}_text": wiki.text_at(key) for key, name in _MONEY_COLUMNS.items()
    }
    amounts_df = Catalog(spark, data_dir).objects().withColumns(text_cols)
    fields = {}
    for key, name in _MONEY_COLUMNS.items():
        amounts_df = cleaning.normalize_money(
            amounts_df, f"{name}_text", name, citations=key == rules.BUDGET
        )
        fields[key] = {
            "text": F.col(f"{name}_text"),
            "token": F.col(f"{name}_token"),
            "dollars": F.col(name),
        }
    return drop_null_rows(stack(amounts_df, ["pos"], "field", fields), "text").drop(
        "text"
    )


def extract_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release date string with the first date it contains, unparsed."""
    return cleaning.extract_date_text(
        _texts_for_key(spark, data_dir, rules.RELEASE_DATE), "text", "token"
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each release date string using both the default and the corrected rules."""
    return (
        _texts_for_key(spark, data_dir, rules.RELEASE_DATE)
        .transform(cleaning.normalize_dates, "text", "release_date")
        .transform(cleaning.normalize_dates, "text", "full_date", all_days=True)
        .selectExpr("pos", "release_date_token AS token", "release_date", "full_date")
    )


def extract_duration_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each running time string into hours, trailing minutes and standalone minutes."""
    return cleaning.extract_duration_parts(
        _texts_for_key(spark, data_dir, rules.RUNNING_TIME), "text"
    )


def normalize_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each running time string into minutes, both with the default rules and with hours included."""
    return (
        extract_duration_parts(spark, data_dir)
        .transform(cleaning.normalize_duration, "text", "running_time")
        .transform(cleaning.normalize_duration, "text", "full_minutes", hours=True)
        .select("pos", "hour_part", "minute_part", "running_time", "full_minutes")
    )
