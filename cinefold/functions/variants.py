"""Inspect and convert variant columns that may hold a string, a string array or any other JSON value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.functions.names import typed_literal

_KINDS = {
    "STRING": "string",
    "ARRAY": "list",
    "OBJECT": "object",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def variant_kind(value: Column) -> Column:
    """Classify as ``string``, ``list``, ``object``, ``boolean``, ``number`` or ``null`` (also if missing)."""
    type_name = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    kinds = typed_literal(_KINDS, "map<string,string>")
    return F.coalesce(F.try_element_at(kinds, type_name), F.lit("number"))


def variant_text_kind(value: Column) -> Column:
    """Like ``variant_kind``, but classify objects, booleans and numbers as ``other``."""
    return F.regexp_replace(variant_kind(value), "object|boolean|number", "other")


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string, not just castable to one."""
    return F.startswith(F.schema_of_variant(value), F.lit("STRING"))


def json_null_to_sql_null(value: Column) -> Column:
    """Convert JSON null to SQL null, leaving other values unchanged."""
    return F.when(~F.is_variant_null(value), value)


def variant_to_string(value: Column) -> Column:
    """Return the value if it is a string, otherwise null."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def variant_to_array(value: Column) -> Column:
    """Convert a JSON array to ``array<variant>``. Return null for other types."""
    return F.try_variant_get(value, "$", "array<variant>")


def variant_to_string_array(value: Column) -> Column:
    """Wrap a string in an array, or keep an array's strings in order. Return null for other types."""
    singleton = F.when(is_string(value), F.array(value))
    return F.coalesce(singleton, F.filter(variant_to_array(value), is_string)).cast(
        "array<string>"
    )


def variant_to_text(value: Column, separator: str = " ") -> Column:
    """Return a string unchanged, or join an array's strings. Return null for other types."""
    return F.array_join(variant_to_string_array(value), separator)
