"""Operators for semi-structured records, stored in a ``rec`` map of original keys to JSON values.

Unlike a struct, a map preserves keys that differ only in case and distinguishes a missing key
from one whose value is JSON null.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import (
    column,
    typed_literal,
    quoted,
    sanitize_column_names,
)
from cinefold.operators.columns import MAX_NULL_SHARE, evaluate_once, min_non_null_count

RECORD_TYPE = "map<string,variant>"
MAX_COLUMNS = 10_000

Synonyms = Mapping[str, Sequence[str]]

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Spark's JSON parsers ignore trailing content. To detect it, the input is wrapped in an array and
# followed by this sentinel, which is only reached if there is none. It is random to prevent spoofing.
_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_with_sentinel(df: DataFrame, col: str) -> Column:
    """Wrap the JSON string in ``col`` as ``[<json>, [<sentinel>]]``.

    Also allows duplicate keys (last value wins), which Spark only supports via a session config.
    If the config is disabled before execution, the job fails instead of dropping those records.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    duplicates_allowed = F.isnotnull(F.from_json(F.lit('{"a": 1, "a": 2}'), "variant"))
    prefix = F.when(duplicates_allowed, "[").otherwise(
        F.raise_error(f"Keep {ALLOW_DUPLICATE_KEYS_CONF} turned on.")
    )
    return F.concat(prefix, column(col), F.lit(f',["{_END_SENTINEL}"]]'))


def parse_json(df: DataFrame, col: str, out: str, data_type: str) -> DataFrame:
    """Parse ``col`` into ``out``, which is null unless the input is a single JSON value of ``data_type``."""
    fully_parsed = F.try_variant_get("_pair", "$[1][0]", "string") == _END_SENTINEL
    value = F.when(fully_parsed, F.try_variant_get("_pair", "$[0]", data_type))
    return evaluate_once(
        df.withColumn("_pair", F.try_parse_json(_wrap_with_sentinel(df, col))),
        out,
        value,
    ).drop("_pair")


def parse_json_elements(df: DataFrame, col: str, out: str) -> DataFrame:
    """Parse ``col`` into the array ``out``, which is null unless the input is a single JSON array.

    Each element is a separate variant, so the array can exceed Spark's variant size limit.
    """
    parsed = F.from_json(
        _wrap_with_sentinel(df, col), "array<array<variant>>", _STRICT_JSON
    )
    fully_parsed = F.get(F.get("_pair", 1), 0).try_cast("string") == _END_SENTINEL
    return evaluate_once(
        df.withColumn("_pair", parsed), out, F.when(fully_parsed, F.get("_pair", 0))
    ).drop("_pair")


def parse_records(df: DataFrame) -> DataFrame:
    """Parse the JSON string in ``rec`` into a map. Anything other than an object becomes null."""
    return parse_json(df, "rec", "rec", RECORD_TYPE)


def value_at(key: str) -> Column:
    """Return the record's value for ``key``, or null if the key is missing."""
    return F.try_element_at("rec", F.lit(key))


def has_keys(
    any_of: Sequence[str] = (), all_of: Sequence[str] = (), none_of: Sequence[str] = ()
) -> Column:
    """Check that ``rec`` is non-null and meets the key conditions. JSON nulls count as present."""
    conditions = [
        F.isnotnull("rec"),
        *(F.map_contains_key("rec", key) for key in all_of),
    ]
    conditions += [~F.map_contains_key("rec", key) for key in none_of]
    if any_of:
        conditions.append(
            F.arrays_overlap(
                F.map_keys("rec"), typed_literal(list(any_of), "array<string>")
            )
        )
    return reduce(and_, conditions)


def filter_by_keys(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep records that have at least one of ``any_of``, all of ``all_of`` and none of ``none_of``."""
    return df.filter(has_keys(any_of, all_of, none_of))


def _filter_map_keys(keys: Sequence[str], keep: bool) -> Column:
    key_array = typed_literal(list(keys), "array<string>")
    return F.map_filter("rec", lambda key, _: F.array_contains(key_array, key) == keep)


def fold_keys_to_map(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Move ``keys`` from each record into the map column ``out``, which is null if none are present."""
    extracted = F.when(has_keys(any_of=keys), _filter_map_keys(keys, keep=True))
    return df.withColumns({out: extracted, "rec": _filter_map_keys(keys, keep=False)})


def put_key(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Set ``key`` to the variant ``value`` in every record where that value is not null."""
    updated = F.map_concat(
        _filter_map_keys([key], keep=False), F.create_map(F.lit(key), value)
    )
    return df.withColumn(
        "rec", F.when(value.isNotNull(), updated).otherwise(F.col("rec"))
    )


def _drop_overridden_synonyms(synonyms: Synonyms) -> Column:
    """Return the record without keys that are overridden by a higher-priority synonym."""
    priority_lists = [[*sources, canonical] for canonical, sources in synonyms.items()]
    higher_priority_keys = {
        key: keys[:rank]
        for keys in priority_lists
        for rank, key in enumerate(keys)
        if rank
    }
    override_map = typed_literal(higher_priority_keys, "map<string,array<string>>")

    def is_highest_priority(key: Column, _: Column) -> Column:
        is_overridden = F.arrays_overlap(
            F.try_element_at(override_map, key), F.map_keys("rec")
        )
        return ~F.equal_null(is_overridden, F.lit(True))

    return F.map_filter("rec", is_highest_priority)


def _canonical_key(key: Column, synonyms: Synonyms) -> Column:
    canonical_names = {
        name: target
        for target, sources in synonyms.items()
        for name in (*sources, target)
    }
    return F.try_element_at(typed_literal(canonical_names, "map<string,string>"), key)


def merge_synonym_keys(df: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Canonicalize keys using ``synonyms``, which lists each key's sources, highest priority first.

    The first source present takes precedence, even if its value is JSON null. The canonical key
    itself has the lowest priority. Values are never combined.
    """
    renamed = F.transform_keys(
        _drop_overridden_synonyms(synonyms),
        lambda key, _: F.coalesce(_canonical_key(key, synonyms), key),
    )
    return df.withColumn("rec", renamed)


def explain_synonym_merge(
    df: DataFrame, id_cols: Sequence[str], synonyms: Synonyms
) -> DataFrame:
    """Return a ``field, source_key, value`` row for each value that ``merge_synonym_keys`` selects."""
    return (
        df.select(
            *id_cols,
            F.explode(_drop_overridden_synonyms(synonyms)).alias("source_key", "value"),
        )
        .select(
            *id_cols,
            _canonical_key(F.col("source_key"), synonyms).alias("field"),
            "source_key",
            "value",
        )
        .filter("field IS NOT NULL")
    )


def explode_records(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Explode records to long format, with one ``id_cols, field, value`` row per map entry."""
    return df.select(*id_cols, F.explode("rec").alias("field", "value"))


def count_non_null_by_key(df: DataFrame) -> DataFrame:
    """Count each key's values, excluding JSON nulls, and return ``field, n_filled``."""
    non_null_count = F.expr("count_if(NOT is_variant_null(value)) AS n_filled")
    return explode_records(df).groupBy("field").agg(non_null_count)


def find_dense_keys(
    df: DataFrame, n_rows: int, max_null_share: float = MAX_NULL_SHARE
) -> list[str]:
    """Return the keys that ``prune_sparse_columns`` would keep, without building a wide table."""
    return _collect_keys(
        count_non_null_by_key(df).filter(
            f"n_filled >= {min_non_null_count(n_rows, max_null_share)}"
        )
    )


def _collect_keys(fields: DataFrame) -> list[str]:
    keys = [
        row.field
        for row in fields.select("field").orderBy("field").take(MAX_COLUMNS + 1)
    ]
    if len(keys) > MAX_COLUMNS:
        raise ValueError(
            f"More than {MAX_COLUMNS} keys: use record_cells, not a wide table."
        )
    return keys


def key_columns(keys: Sequence[str], reserved_names: Sequence[str]) -> list[Column]:
    """Build one variant column per key, with a sanitized name and the original key in its metadata."""
    names = sanitize_column_names(keys, reserved_names)
    return [
        value_at(key).alias(name, metadata={"key": key}) for key, name in names.items()
    ]


def drop_json_nulls(df: DataFrame) -> DataFrame:
    """Remove keys whose value is JSON null, so that lookups return SQL null."""
    return df.withColumn(
        "rec", F.map_filter("rec", lambda _, value: ~F.is_variant_null(value))
    )


def mask_values(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Reduce record size by replacing values with ``true``, except JSON nulls and keys in ``keep``."""
    unmasked_keys = typed_literal(list(keep), "array<string>")
    placeholder = F.lit(True).cast("variant")

    def mask_value(key: Column, value: Column) -> Column:
        return F.when(
            F.array_contains(unmasked_keys, key) | F.is_variant_null(value), value
        ).otherwise(placeholder)

    return df.withColumn("rec", F.transform_values("rec", mask_value))


def records_to_table(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Flatten ``rec`` into one variant column per key. Missing keys and JSON nulls become null.

    Omitting ``keys`` triggers a job to discover them. Use ``column_keys`` to recover the original keys.
    """
    if keys is None:
        keys = _collect_keys(
            df.select(F.explode(F.map_keys("rec")).alias("field")).distinct()
        )
    id_cols = [name for name in df.columns if name != "rec"]
    return drop_json_nulls(df).select(
        *map(quoted, id_cols), *key_columns(keys, id_cols)
    )


def column_keys(df: DataFrame) -> dict[str, str]:
    """Map each column created by ``records_to_table`` to its original key."""
    return {
        field.name: field.metadata["key"]
        for field in df.schema
        if "key" in field.metadata
    }


def unpivot_table(df: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Unpivot the output of ``records_to_table`` to the long format used by ``explode_records``."""
    keys = column_keys(df)
    values = F.expr(f"CAST(array({', '.join(map(quoted, keys))}) AS array<variant>)")
    record = F.map_from_arrays(
        typed_literal(list(keys.values()), "array<string>"), values
    )
    id_cols = [quoted(name) for name in df.columns if name not in keys]
    unpivoted = df.select(*id_cols, F.explode(record).alias("field", "value"))
    return unpivoted if keep_nulls else unpivoted.filter("value IS NOT NULL")
