"""Run all data quality checks on the three sources in a single job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import typed_literal
from cinefold.operators import records as ragged
from cinefold.parallel import run_concurrently
from cinefold.plans import metadata, movies, reconciliation, wiki, wiki_profile
from cinefold.plans.ratings import invalid_ratings
from cinefold.plans.rules import PAGE_COLUMNS
from cinefold.scratch import snapshot
from cinefold.sources.warehouse import Warehouse

SUMMARY = "summary"


def quality_report(
    records: DataFrame, raw_metadata: DataFrame, ratings: DataFrame, report: Warehouse
) -> DataFrame:
    """Write each check's flagged rows to a table named after the check, plus a ``summary`` table.

    Returns the summary: ``check_name, flagged, passed``. Invalid data never fails the job. The
    parsed pages, deduplicated pages and matched pairs are materialized once and reused across checks.
    """
    films = snapshot(
        ragged.mask_values(wiki.normalize_film_records(records), keep=wiki.TYPED_KEYS)
    )
    deduped = snapshot(wiki.first_per_film(films.data))
    pages = wiki.with_page_columns(deduped.data).select("pos", *PAGE_COLUMNS)
    matches = snapshot(
        movies.match_sources(pages, metadata.clean_metadata(raw_metadata))
    )
    free_text = wiki_profile.select_free_text(deduped.data)
    sparsity = wiki_profile.column_sparsity(films.data, deduped.data, deduped.rows)
    checks = {
        "find_non_strings": wiki_profile.find_non_string_cells(free_text),
        "find_unmatched": wiki_profile.find_unmatched_texts(free_text),
        "prune_sparse_columns": sparsity.filter("NOT kept"),
        "quarantine_metadata": metadata.quarantine(raw_metadata),
        "validate_ratings": invalid_ratings(ratings),
        "find_mismatches": reconciliation.find_title_mismatches(matches.data),
        "find_missing": reconciliation.find_missing_values(matches.data),
        "find_conflicts": reconciliation.find_date_conflicts(matches.data),
        "constant_columns": reconciliation.constant_film_columns(matches.data).filter(
            "is_constant"
        ),
    }
    audits = run_concurrently(
        report.spark, *(partial(report.replace, *check) for check in checks.items())
    )
    for materialized in (films, deduped, matches):
        materialized.release()

    counts = typed_literal(
        {audit.target: audit.rows_loaded for audit in audits}, "map<string,bigint>"
    )
    summary = report.spark.range(1, numPartitions=1).select(
        F.explode(counts).alias("check_name", "flagged")
    )
    report.replace(SUMMARY, summary.withColumn("passed", F.col("flagged") == 0))
    return report.read(SUMMARY)
