"""Jobs that write the cleaned and quarantined data for each source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import typed_literal, sanitize_column_names
from cinefold.operators import records as ragged
from cinefold.plans import metadata, rules, wiki
from cinefold.plans.ratings import invalid_rating_reason
from cinefold.plans.wiki_profile import column_sparsity
from cinefold.scratch import materialize, snapshot
from cinefold.sources.targets import LoadAudit
from cinefold.sources.warehouse import Route, Warehouse

CLEAN_PAGES = "clean_pages"
SCRAPED_PAGES = "scraped_pages"
PRUNED_PAGES = "pruned_pages"
WIDE_RECORDS = "wide_records"
WIDE_RECORD_KEYS = "wide_record_keys"
CLEAN_METADATA = "clean_metadata"
QUARANTINED_METADATA = "quarantined_metadata"
VALID_RATINGS = "valid_ratings"
QUARANTINED_RATINGS = "quarantined_ratings"


class BadMetadataError(ValueError):
    """Raised when metadata values fail type conversion. ``rows`` lists them in the ``quarantine`` schema."""

    def __init__(self, rows: DataFrame, n_rows: int) -> None:
        first = rows.orderBy("row_no").first()
        super().__init__(
            f"Cannot convert {first.column_name} {first.raw_value!r} in row {first.row_no}."
            f" Rows with such a value: {n_rows}."
        )
        self.rows = rows


def validate_metadata_types(raw_df: DataFrame) -> None:
    """Raise ``BadMetadataError`` if a value fails type conversion. Adult and corrupt rows are ignored."""
    invalid = snapshot(metadata.quarantine(raw_df).filter("reason = 'bad_value'"))
    if invalid.rows:
        raise BadMetadataError(invalid.data, invalid.rows)


def _find_dense_keys(films: DataFrame) -> list[str]:
    """Find the keys that are not sparse after deduplication, without shuffling their values."""
    deduped = snapshot(wiki.first_per_film(ragged.mask_values(films)))
    keys = ragged.find_dense_keys(deduped.data, deduped.rows)
    deduped.release()
    return keys


def store_clean_pages(
    records: DataFrame, warehouse: Warehouse, corrected: bool = False
) -> LoadAudit:
    """Write ``clean_pages``: the typed columns of ``clean_wiki``, followed by the other dense keys.

    Other keys, including ``alt_titles``, become variant columns unless they are at least 90% null
    after deduplication. Each page is parsed once and pruned before the shuffle.
    """
    films = snapshot(ragged.drop_json_nulls(wiki.normalize_film_records(records)))
    extra_keys = [
        key for key in _find_dense_keys(films.data) if key not in wiki.TYPED_KEYS
    ]
    typed_cols = ["pos", *rules.PAGE_COLUMNS]
    pages = wiki.with_page_columns(films.data, corrected).select(
        *typed_cols, *ragged.key_columns(extra_keys, typed_cols)
    )
    audit = warehouse.replace(CLEAN_PAGES, wiki.first_per_film(pages))
    films.release()
    return audit


def append_scrape(
    records: DataFrame, warehouse: Warehouse, delivery: int, corrected: bool = False
) -> LoadAudit:
    """Clean a scrape as in ``store_clean_pages`` and append it idempotently to ``scraped_pages``.

    Dense keys are computed per scrape. Known keys reuse their columns. New keys evolve the schema, with
    column metadata recording the original ``key`` and the delivery that introduced it (``since``).
    Rows are null in columns their scrape did not retain. Existing rows are not rewritten.
    """
    label = f"delivery-{delivery:d}"
    if existing_load := warehouse.find(SCRAPED_PAGES, label):
        return existing_load.audit
    films = snapshot(ragged.drop_json_nulls(wiki.normalize_film_records(records)))
    keys = [key for key in _find_dense_keys(films.data) if key not in wiki.TYPED_KEYS]
    typed_cols = ["delivery", "pos", *rules.PAGE_COLUMNS]
    existing_cols = (
        ragged.column_keys(warehouse.read(SCRAPED_PAGES))
        if warehouse.exists(SCRAPED_PAGES)
        else {}
    )
    names = {key: name for name, key in existing_cols.items()}
    names |= sanitize_column_names(
        (key for key in keys if key not in names), [*typed_cols, *existing_cols]
    )
    extra_cols = (
        ragged.value_at(key).alias(names[key], metadata={"key": key, "since": delivery})
        for key in keys
    )
    pages = wiki.with_page_columns(films.data, corrected).withColumn(
        "delivery", F.lit(delivery)
    )
    audit = warehouse.append(
        SCRAPED_PAGES,
        wiki.first_per_film(pages.select(*typed_cols, *extra_cols)),
        label,
        evolve=True,
    )
    films.release()
    return audit


def store_pruned_pages(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write ``pruned_pages``: the unparsed film records with sparse columns dropped.

    Returns each column's null count and whether it was retained.
    """
    films = materialize(wiki.normalize_film_records(records))
    keys = _find_dense_keys(films)
    deduped = snapshot(wiki.first_per_film(ragged.mask_values(films, keep=keys)))
    warehouse.replace(
        PRUNED_PAGES, ragged.records_to_table(deduped.data.drop("imdb_id"), keys)
    )
    return column_sparsity(films, deduped.data, deduped.rows)


def store_wide_records(records: DataFrame, warehouse: Warehouse) -> LoadAudit:
    """Write ``wide_records`` with one column per key, plus a mapping of column names to original keys."""
    wide_df = ragged.records_to_table(records)
    entries = F.explode(
        typed_literal(ragged.column_keys(wide_df), "map<string,string>")
    )
    mapping_df = warehouse.spark.range(1, numPartitions=1).select(
        entries.alias("column_name", "key")
    )
    warehouse.replace(WIDE_RECORD_KEYS, mapping_df)
    return warehouse.replace(WIDE_RECORDS, wide_df)


def store_clean_metadata(
    raw_df: DataFrame, warehouse: Warehouse, strict: bool = False
) -> dict[str, LoadAudit]:
    """Split the export into ``clean_metadata`` and ``quarantined_metadata`` in a single pass.

    With ``strict``, a type conversion error fails the job before anything is written. Adult
    and corrupt rows are excluded from that check.
    """
    if strict:
        validate_metadata_types(raw_df)
    validated_df = metadata.validate_metadata(raw_df)
    routes = [
        Route(QUARANTINED_METADATA, F.isnotnull("reason"), metadata.QUARANTINE_COLUMNS),
        Route(CLEAN_METADATA, F.isnull("reason"), metadata.CLEAN_COLUMNS),
    ]
    raw_if_quarantined = F.when(F.isnotnull("reason"), F.col("raw"))
    return warehouse.write(
        validated_df.withColumn("raw", raw_if_quarantined), routes, "replace"
    )


def store_validated_ratings(
    ratings: DataFrame, warehouse: Warehouse
) -> dict[str, LoadAudit]:
    """Split the ratings into ``valid_ratings`` and ``quarantined_ratings`` in a single pass."""
    routes = [
        Route(QUARANTINED_RATINGS, F.isnotnull("reason"), [*ratings.columns, "reason"]),
        Route(VALID_RATINGS, F.isnull("reason"), ratings.columns),
    ]
    return warehouse.write(
        ratings.withColumn("reason", invalid_rating_reason()), routes, "replace"
    )


def store_bridge_tables(
    cleaned_df: DataFrame, warehouse: Warehouse
) -> dict[str, LoadAudit]:
    """Write a ``kaggle_id, entry, place`` bridge table for each list-like field, named after the field."""
    routes = [
        Route(field, F.col("field") == field, ["kaggle_id", "entry", "place"])
        for field in rules.LIST_LIKE_FIELDS
    ]
    return warehouse.write(metadata.build_bridge_rows(cleaned_df), routes, "replace")
