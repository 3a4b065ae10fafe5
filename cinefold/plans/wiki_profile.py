"""Profile the keys and free-text formats of the scraped pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.dates import DATE_FORMATS
from cinefold.functions.durations import DURATION_FORMATS
from cinefold.functions.money import MONEY_FORMATS
from cinefold.functions.names import typed_literal
from cinefold.functions.variants import variant_to_text
from cinefold.operators import checks, profile
from cinefold.operators.cleaning import flatten_text, clean_money_text
from cinefold.operators.columns import min_non_null_count
from cinefold.operators.records import count_non_null_by_key, explode_records, value_at
from cinefold.operators.sketches import distinct_sketch
from cinefold.plans import rules, wiki
from cinefold.scratch import materialize

KNOWN_FORMATS = {
    rules.BOX_OFFICE: MONEY_FORMATS,
    rules.BUDGET: MONEY_FORMATS,
    rules.RELEASE_DATE: DATE_FORMATS,
    rules.RUNNING_TIME: DURATION_FORMATS,
}


def select_free_text(films: DataFrame) -> DataFrame:
    """Select the four free-text fields of canonicalized records as variant columns named by key."""
    return films.select(
        "pos", "imdb_id", *(value_at(key).alias(key) for key in rules.FREE_TEXT_KEYS)
    )


def extract_free_text(records: DataFrame) -> DataFrame:
    """Return the ``select_free_text`` columns for the first record of each film."""
    return wiki.first_per_film(
        select_free_text(wiki.canonicalize_keys(wiki.filter_film_records(records)))
    )


def _unpivot_free_text(free_text: DataFrame) -> DataFrame:
    return free_text.unpivot("pos", list(rules.FREE_TEXT_KEYS), "field", "value")


def _preprocess_texts(texts: DataFrame) -> DataFrame:
    """Apply the same preprocessing as the parsers to the flattened text columns."""
    texts = clean_money_text(texts, rules.BOX_OFFICE, rules.BOX_OFFICE)
    return clean_money_text(texts, rules.BUDGET, rules.BUDGET, citations=True)


def find_non_string_cells(free_text: DataFrame) -> DataFrame:
    """Return the ``extract_free_text`` cells that are not plain strings."""
    return checks.find_non_strings(_unpivot_free_text(free_text), "value").drop("value")


def format_coverage(free_text: DataFrame) -> DataFrame:
    """Count the ``extract_free_text`` values that match each known format."""
    texts = flatten_text(free_text, rules.FREE_TEXT_KEYS)
    return profile.pattern_coverage(_preprocess_texts(texts), KNOWN_FORMATS)


def find_unmatched_texts(free_text: DataFrame) -> DataFrame:
    """Return the ``extract_free_text`` values that match no known format, both raw and preprocessed."""
    keys = rules.FREE_TEXT_KEYS
    raw_text_map = F.map_from_arrays(
        typed_literal(keys, "array<string>"), F.array(*keys)
    )
    texts = flatten_text(free_text, keys).withColumn("as_written", raw_text_map)
    return checks.find_unmatched(_preprocess_texts(texts), KNOWN_FORMATS).selectExpr(
        "pos", "field", "as_written[field] AS raw_text", "tested_text"
    )


def text_shapes(free_text: DataFrame) -> DataFrame:
    """Group the ``extract_free_text`` values by field and text shape."""
    texts = flatten_text(_unpivot_free_text(free_text), ["value"])
    return profile.shape_profile(texts, ["field"], "value", "pos")


def column_sparsity(
    films: DataFrame, retained: DataFrame, n_retained: int
) -> DataFrame:
    """For each key in normalized ``films``, count its nulls in ``retained`` and flag if it is kept."""
    all_keys = films.select(
        F.explode(F.map_keys("rec")).alias("field"), F.lit(0).alias("n_filled")
    )
    required_key = films.sparkSession.sql("SELECT 'imdb_id', 0")
    non_null_count = F.sum("n_filled")
    return (
        count_non_null_by_key(retained)
        .union(all_keys)
        .union(required_key)
        .groupBy(F.col("field").alias("column_name"))
        .agg(
            F.lit(n_retained).cast("bigint").alias("n_rows"),
            (n_retained - non_null_count).alias("n_nulls"),
            (non_null_count >= min_non_null_count(n_retained)).alias("kept"),
        )
    )


def key_drift(base: DataFrame, later: DataFrame) -> DataFrame:
    """Compare key frequencies between two scrapes of JSON objects and flag added or removed keys."""
    combined = base.selectExpr("rec", "true AS in_base").union(
        later.selectExpr("rec", "false")
    )
    # Append a null key to every object so the totals are computed in the same pass.
    counts = materialize(
        combined.selectExpr(
            "explode(array_append(map_keys(rec), NULL)) AS field", "in_base"
        )
        .groupBy("field")
        .agg(
            F.expr("count_if(in_base) AS n_base"),
            F.expr("count_if(NOT in_base) AS n_later"),
        )
    )
    totals = (
        counts.filter("field IS NULL").select(F.struct("n_base", "n_later")).scalar()
    )
    return counts.filter("field IS NOT NULL").withColumns(
        {
            "base_share": F.try_divide("n_base", totals["n_base"]),
            "later_share": F.try_divide("n_later", totals["n_later"]),
            "status": F.expr("if(n_base = 0, 'new', if(n_later = 0, 'gone', 'both'))"),
        }
    )


def field_cardinality(records: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct text value counts per scraped key and export field."""
    wiki_values = explode_records(records).select(
        F.lit("wiki_records").alias("table_name"),
        "field",
        variant_to_text(F.col("value")).alias("value"),
    )
    string_cols = [
        name for name, data_type in raw_metadata.dtypes if data_type == "string"
    ]
    labelled_metadata = raw_metadata.withColumn("table_name", F.lit("film_metadata"))
    return (
        wiki_values.union(
            labelled_metadata.unpivot("table_name", string_cols, "field", "value")
        )
        .filter("value IS NOT NULL")
        .groupBy("table_name", "field")
        .agg(
            F.count("*").alias("n_values"),
            F.hll_sketch_estimate(distinct_sketch("value")).alias("approx_distinct"),
        )
    )
