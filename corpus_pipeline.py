"""Build a training mix from raw documents: filter by language, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the directory containing the corpus tables. Extra columns pass through regardless of their names,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.decontamination import drop_contaminated
from cinefold.llm.jaccard_join import drop_near_duplicates
from cinefold.llm.language_id import fit_language_identifier, filter_identified_language
from cinefold.llm.mixing import apply_mix, cyclic_weights, plan_mix
from cinefold.llm.personal_data import find_personal_data, redact
from cinefold.llm.queries import SOURCE_WEIGHTS
from cinefold.llm.tables import read_table, unique_column_name
from cinefold.operators.skew import repartition_small_input
from cinefold.scratch import intermediate_tables, snapshot


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``.

    Duplicate rows and rows with a null ``lang`` are classified like any other. The model is trained on
    every ``lang`` value; an error is raised if there are too many for it to fit on an executor.
    """
    return filter_identified_language(docs, fit_language_identifier(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the smallest ID in each group.

    Null IDs sort last. Texts with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or a whole shorter item. Keep null texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with ``<KIND>`` placeholders and update ``n_chars``. Rows without PII are unchanged."""
    spans_col = unique_column_name(docs, "spans")
    redacted_df = find_personal_data(docs, out=spans_col).withColumn(
        "text", redact(F.col("text"), F.col(spans_col))
    )
    n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(spans_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources (null last) with cyclic weights 1, 2, 3, 1, ..., using each row at most three times.

    Adds or overwrites ``copy_no``, which numbers the copies of each row.
    """
    return apply_mix(docs, plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        with intermediate_tables() as retained_snapshots:
            stage_snapshot = snapshot(stage(spark, docs, sf_dir))
            retained_snapshots.append(stage_snapshot)
        if previous_snapshot:
            previous_snapshot.release()
        docs = repartition_small_input(stage_snapshot.data, "doc_id")
        previous_snapshot = stage_snapshot
    return previous_snapshot.data
