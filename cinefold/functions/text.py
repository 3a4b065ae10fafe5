"""Text normalization and tokenization for grouping and matching."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.functions.patterns import replace_all

# Matches the single- or double-quoted name of an entry in a stringified list.
NAMED_ENTRY = r"""'name': ('[^']*'|"[^"]*")"""


def text_shape(text: Column) -> Column:
    """Mask ASCII digit runs as ``9`` and ASCII letter runs as ``a``: ``$1.5 million`` becomes ``$9.9 a``."""
    return replace_all(replace_all(text, "[0-9]+", "9"), "[A-Za-z]+", "a")


def normalize_title(title: Column) -> Column:
    """Lowercase a title, drop parentheticals like ``(1999 film)`` and keep only ASCII alphanumerics."""
    return F.lower(replace_all(title, r"\([^()]*\)|[^A-Za-z0-9]", ""))


def extract_entry_names(text: Column) -> Column:
    """Extract the non-empty names, in order, from text such as ``[{'id': 18, 'name': 'Drama'}]``."""
    quoted_names = F.regexp_extract_all(text, F.lit(NAMED_ENTRY), 1)
    names = F.transform(
        quoted_names, lambda name: F.substring(name, 2, F.length(name) - 2)
    )
    return F.array_remove(names, "")


def words(text: Column) -> Column:
    """Tokenize text into an ordered array of words, lowercasing only ASCII letters."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
