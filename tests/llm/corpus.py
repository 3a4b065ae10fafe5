"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.tables import SCHEMAS

SYLLABLES = {
    "aa": "ka lo mi ta ne ru so pa li".split(),
    "bb": "sch ung ei ber zu ä ich en st".split(),
    "cc": "eau é ou que ment ç ai on le".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34",
    "no\xa0break\u2003here ÄB äb AB ab İ ß",
    "\U0001f600 \ufeffmark nul\x00inside \x1c\x85",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "la la la la la la la",
    "x" * 300_000,
    " ".join(f"w{n % 40_000}" for n in range(120_000)),
]

# Names that collide with the operators' own columns, some differing only in case.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "id",
    "Size",
    "count",
    "value",
    "kind",
    "weight",
    "set_id",
    "set",
    "digest",
    "language",
    "spans",
    "overlap",
    "attached_key",
    "attached_value",
    "found_so_far",
    "transformed_statistics",
    "_salt",
    "a.b",
)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of random words in one of three synthetic languages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[n : n + 9]).capitalize() + "." for n in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def corrupt_text(text: str, kind: int) -> str:
    """One of four kinds of deliberately corrupted text."""
    words = text.split()
    return [
        " | ".join(words),
        " ".join(word + "$$$" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(words[:4] * (len(words) // 4)),
    ][kind % 4]


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def make_full_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the full ``documents`` schema from (ID, text, language, source) tuples."""
    return spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or None) for row in rows], SCHEMAS["documents"]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_doc_id(df: DataFrame, col_name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(
            df.select("doc_id", col_name).collect(), key=lambda row: row[0]
        )
    ]
