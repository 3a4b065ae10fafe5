"""Helpers for data-derived column names and typed literals."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from decimal import Decimal
from functools import lru_cache
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


@lru_cache(maxsize=1024)
def column(name: str) -> Column:
    """Reference a column by its exact name, escaping special characters."""
    return F.col(quoted(name))


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single literal of ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sanitize_column_names(
    keys: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each key to a unique lowercase identifier, even if keys differ only in case."""
    used = {name.lower() for name in reserved}
    names = {}
    for key in keys:
        base_name = re.sub("[^a-z0-9]+", "_", key.lower()).strip("_") or "field"
        name, suffix = base_name, 1
        while name in used:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used.add(name)
        names[key] = name
    return names


def value_label(value: Any) -> str:
    """Format a value as a column name. Floats use fixed-point notation, such as ``0.5`` and ``4.0``."""
    if not isinstance(value, float):
        return str(value)
    text = format(Decimal(repr(value + 0.0)), "f")
    return text if "." in text else f"{text}.0"
