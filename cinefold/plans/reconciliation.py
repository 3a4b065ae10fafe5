"""Reconciliation reports on agreement between the sources and data lost when merging them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.text import normalize_title
from cinefold.operators import checks, profile, reconcile
from cinefold.operators.columns import stack
from cinefold.operators.fuzzy import fuzzy_match_names
from cinefold.operators.graph import connected_components
from cinefold.operators.ordering import number_rows
from cinefold.operators.records import has_keys
from cinefold.operators.rows import keep_where_equal
from cinefold.operators.skew import salted_join
from cinefold.plans import movies, rules, wiki
from cinefold.plans.metadata import validate_metadata, deduplicate_metadata
from cinefold.plans.ratings import rating_date, rating_totals, valid_ratings
from cinefold.scratch import materialize, snapshot

# Maps each stage of the film job to the names of its input and output row counts.
_STAGES = {
    "wiki_parse": ("records", "objects"),
    "wiki_filter": ("objects", "film_records"),
    "wiki_dedup": ("film_records", "pages"),
    "metadata_adult": ("export_rows", "not_adult"),
    "metadata_types": ("not_adult", "typed"),
    "match": ("typed", "pairs"),
    "conflicts": ("pairs", "films"),
}


def find_title_mismatches(matches: DataFrame) -> DataFrame:
    """Return matched pairs with differing or missing titles."""
    title_cols = ("title_wiki", "title_kaggle")
    return reconcile.find_mismatches(matches, *title_cols).select(
        "row_no", "imdb_id", *title_cols
    )


def find_missing_values(matches: DataFrame) -> DataFrame:
    """Return matched pairs that lack a metadata title or a parseable wiki release date."""
    required = ["title_kaggle", "release_date_wiki"]
    missing = checks.find_missing(
        matches.select("row_no", "imdb_id", "kaggle_id", *required), required
    )
    return missing.select("row_no", "column_name", "imdb_id", "kaggle_id")


def find_date_conflicts(matches: DataFrame) -> DataFrame:
    """Return the false matches excluded from the film table for conflicting release dates."""
    return reconcile.find_conflicts(matches, movies.is_false_match()).select(
        "row_no",
        "pos",
        "imdb_id",
        "title_wiki",
        "title_kaggle",
        "release_date_wiki",
        "release_date_kaggle",
    )


def paired_values(matches: DataFrame) -> DataFrame:
    """Pair the budget, revenue and release date from both sources for plotting."""
    revenue = reconcile.Comparison(F.col("box_office"), F.col("revenue"), fill=0)
    epoch_days = (F.unix_date("release_date_wiki"), F.unix_date("release_date_kaggle"))
    comparisons = {
        "budget": reconcile.Comparison(
            F.col("budget_wiki"), F.col("budget_kaggle"), fill=0
        ),
        "revenue": revenue,
        "revenue_below_billion": revenue._replace(x_below=1e9),
        "release_date": reconcile.Comparison(*epoch_days),
    }
    points = reconcile.comparison_pairs(matches, ["row_no"], comparisons)
    return points.withColumnsRenamed({"x": "wiki_value", "y": "metadata_value"})


def source_agreement(matches: DataFrame) -> DataFrame:
    """Summarize source agreement on runtime, budget and revenue, and count the zeros filled."""
    return reconcile.summarize_agreement(
        movies.drop_false_matches(matches), rules.FALLBACKS
    )


def constant_film_columns(matches: DataFrame) -> DataFrame:
    """Report whether each film table column, and the export's ``video`` flag, is constant."""
    return profile.constant_columns(movies.reconcile(matches, "video"))


def flag_frequencies(raw_metadata: DataFrame, films: DataFrame) -> DataFrame:
    """Return ranked value counts for the export's two flags and the film table's original language."""
    counts_by_column = {
        "adult": profile.value_counts(raw_metadata, "adult"),
        "video": profile.value_counts(
            keep_where_equal(raw_metadata, "adult", "False"), "video"
        ),
        "original_language": profile.value_counts(
            films, "original_language", dropna=False
        ),
    }
    labelled_counts = (
        counts.selectExpr(f"'{name}' AS column_name", f"{name} AS text_value", "n_rows")
        for name, counts in counts_by_column.items()
    )
    order = [F.desc("n_rows"), F.asc_nulls_last("text_value")]
    return number_rows(reduce(DataFrame.union, labelled_counts), ["column_name"], order)


def stage_row_counts(records: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """Count the input and output rows of each filter, deduplication and join in the film job."""
    flagged = wiki.with_title_id(records).withColumns(
        {"parsed": F.isnotnull("rec"), "film": has_keys(**rules.FILM_KEYS)}
    )
    scrape = snapshot(
        wiki.with_page_columns(wiki.canonicalize_keys(flagged))
        .groupBy("parsed", "film", "imdb_id")
        .agg(
            F.count("*").alias("n"),
            F.min_by("release_date", "pos").alias("release_date"),
        ),
        records=F.sum("n"),
        objects=F.expr("sum(if(parsed, n, 0))"),
        film_records=F.expr("sum(if(film, n, 0))"),
        pages=F.count_if("film"),
    )
    export = snapshot(
        validate_metadata(raw_metadata).select(
            "row_no", "imdb_id", "release_date", "reason"
        ),
        export_rows=F.count("*"),
        not_adult=F.expr("count_if(reason IS NULL OR reason = 'bad_value')"),
        typed=F.expr("count_if(reason IS NULL)"),
    )
    counts = {
        name: F.lit(n or 0).cast("bigint")
        for name, n in (scrape.figures | export.figures).items()
    }
    totals = (
        movies.match_sources(
            scrape.data.filter("film"), export.data.filter("reason IS NULL")
        )
        .agg(
            F.count("*").alias("pairs"),
            (F.count("*") - F.count_if(movies.is_false_match())).alias("films"),
        )
        .withColumns(counts)
    )
    stages = {
        name: {"rows_in": F.col(a), "rows_out": F.col(b)}
        for name, (a, b) in _STAGES.items()
    }
    return stack(totals, [], "stage", stages).withColumn(
        "rows_dropped", F.expr("rows_in - rows_out")
    )


def key_coverage(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    """Classify each ``imdb_id`` join key as unmatched, matched once or matched multiple times."""
    source_keys = metadata.selectExpr("imdb_id", "kaggle_id", "false AS is_page").union(
        pages.selectExpr("imdb_id", "NULL", "true")
    )
    status = (
        F.when(F.col("metadata_rows") == 0, "wiki_only")
        .when(~F.col("in_wiki"), "metadata_only")
        .when(F.col("metadata_rows") == 1, "matched")
        .otherwise("multiplied")
    )
    return (
        source_keys.groupBy("imdb_id")
        .agg(
            F.bool_or("is_page").alias("in_wiki"),
            F.count_if(~F.col("is_page")).alias("metadata_rows"),
            F.count_distinct("kaggle_id").alias("film_ids"),
        )
        .withColumn("status", status)
    )


def orphan_ratings(
    ratings: DataFrame, films: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return rated IDs missing from the film table, marked ``unmatched`` if they are in the export."""
    rating_counts = (
        ratings.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"))
    )
    metadata_ids = metadata.selectExpr(
        "kaggle_id AS movie_id", "'unmatched' AS reason"
    ).distinct()
    return (
        rating_counts.join(
            films.selectExpr("kaggle_id AS movie_id").distinct(),
            "movie_id",
            "left_anti",
        )
        .join(metadata_ids, "movie_id", "left")
        .fillna("unknown", ["reason"])
    )


def ratings_before_release(ratings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return films with valid ratings dated before release. A high count suggests an incorrect ID."""
    daily_totals = rating_totals(
        valid_ratings(ratings), F.col("movie_id").alias("kaggle_id"), rating_date()
    )
    early_count = F.when(F.col("rated_on") < F.col("release_date"), F.col("n_ratings"))
    return (
        daily_totals.join(deduplicate_metadata(metadata), "kaggle_id")
        .groupBy("kaggle_id", "release_date")
        .agg(
            F.min("rated_on").alias("first_day"),
            F.sum(early_count).alias("n_early"),
            F.sum("n_ratings").alias("n_ratings"),
        )
        .filter("n_early > 0")
    )


def find_conflicting_duplicates(pages: DataFrame) -> DataFrame:
    """Return ``clean_pages`` rows dropped by deduplication that differ from the retained first row."""
    with_id = materialize(pages.filter("imdb_id IS NOT NULL"))
    row = F.struct(*rules.PAGE_COLUMNS)
    key_stats = with_id.groupBy("imdb_id").agg(
        F.min("pos").alias("kept_pos"), F.count("*").alias("n")
    )
    duplicates = materialize(
        salted_join(with_id, key_stats.filter("n > 1"), "imdb_id", by="pos")
    )
    retained = duplicates.filter("pos = kept_pos").select("imdb_id", row.alias("old"))
    dropped = duplicates.filter("pos != kept_pos").select(
        "pos", "imdb_id", "kept_pos", row.alias("new")
    )
    diff_cols = reconcile.differing_columns(
        [pages.schema[name] for name in rules.PAGE_COLUMNS]
    )
    return (
        salted_join(dropped, retained, "imdb_id", by="pos")
        .select("pos", "imdb_id", "kept_pos", diff_cols.alias("differing_columns"))
        .filter("size(differing_columns) > 0")
    )


def correction_impact(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the film rows that corrected date and duration parsing would add, remove or change.

    Only ``runtime`` can change, since the wiki release date is used only to detect false matches.
    """
    corrected = wiki.with_page_columns(
        wiki.canonicalize_keys(wiki.filter_film_records(records)), corrected=True
    )
    combined = wiki.with_page_columns(
        corrected.selectExpr(
            "pos",
            "imdb_id",
            "rec",
            "release_date AS full_date",
            "running_time AS minutes",
        )
    )
    was_excluded = movies.is_false_match().eqNullSafe(True)
    is_excluded = movies.is_false_match("full_date").eqNullSafe(True)
    change_type = (
        F.when(was_excluded, "added").when(is_excluded, "removed").otherwise("changed")
    )
    return (
        movies.match_sources(wiki.first_per_film(combined), metadata)
        .withColumn("corrected_runtime", F.col("runtime"))
        .transform(reconcile.fill_from_fallback, "runtime", "running_time")
        .transform(reconcile.fill_from_fallback, "corrected_runtime", "minutes")
        .filter(
            (was_excluded != is_excluded)
            | (~was_excluded & ~F.equal_null("runtime", "corrected_runtime"))
        )
        .select(
            "row_no",
            "imdb_id",
            change_type.alias("change_type"),
            F.when(~was_excluded, F.col("runtime")).alias("runtime"),
            F.when(~is_excluded, F.col("corrected_runtime")).alias("corrected_runtime"),
        )
    )


def link_by_title(
    pages: DataFrame, metadata: DataFrame, max_distance: int = 2, max_years: int = 1
) -> DataFrame:
    """Fuzzy-match each page to a metadata row by title and year, with nulls if none is close enough.

    The best match has the smallest edit distance, with ties broken by year difference, then ``row_no``.
    """
    match_cols = [
        normalize_title(F.col("title")).alias("name"),
        F.year("release_date").alias("year"),
    ]
    page_titles = materialize(pages.select("pos", *match_cols))
    candidates = materialize(
        metadata.select("row_no", "kaggle_id", *match_cols)
        .filter("name != '' AND year IS NOT NULL")
        .groupBy("name", "year")
        .agg(
            F.min("row_no").alias("row_no"),
            F.min_by("kaggle_id", "row_no").alias("kaggle_id"),
        )
    )
    year_range = F.explode(F.expr(f"sequence(year - {max_years}, year + {max_years})"))
    probes = page_titles.filter("name != ''").select("name", year_range.alias("year"))
    best_matches = (
        fuzzy_match_names(probes, candidates, max_distance, on=["year"])
        .join(
            candidates.withColumnRenamed("name", "other_name"), ["other_name", "year"]
        )
        .withColumn("page_year", year_range)
        .groupBy("name", "page_year")
        .agg(
            F.expr(
                "min(struct(edit_distance, abs(year - page_year), row_no, kaggle_id)) AS best"
            )
        )
        .selectExpr("concat(page_year, ':', name) AS title_key", "best")
    )
    page_keys = page_titles.selectExpr("pos", "concat(year, ':', name) AS title_key")
    return salted_join(
        page_keys, best_matches, "title_key", by="pos", how="left"
    ).select("pos", "best.row_no", "best.kaggle_id", "best.edit_distance")


def find_duplicate_clusters(metadata: DataFrame) -> DataFrame:
    """Cluster rows connected by shared IDs and return ``row_no, cluster_id, cluster_size``.

    Graph nodes are IMDb IDs, and edges link each one to the smallest with the same ``kaggle_id``.
    Most films have one IMDb ID and add no edge, so the iterations process only conflicting IDs.
    """
    ids = materialize(
        metadata.selectExpr(
            "row_no", "kaggle_id", "if(startswith(imdb_id, 'tt'), imdb_id, NULL) AS a"
        )
    )
    min_imdb_ids = ids.groupBy("kaggle_id").agg(F.min("a").alias("b"))
    node = F.expr("coalesce(a, b, concat('film ', kaggle_id), concat('row ', row_no))")
    id_pairs = salted_join(ids, min_imdb_ids, "kaggle_id", by="row_no", how="left")
    rows = materialize(id_pairs.withColumn("node", node))
    labelled = salted_join(
        rows,
        connected_components(rows.filter("a != b")),
        "node",
        by="row_no",
        how="left",
    )
    members = materialize(
        labelled.selectExpr("row_no", "coalesce(component, node) AS component")
    )
    clusters = members.groupBy("component").agg(
        F.min("row_no").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return salted_join(members, clusters, "component", by="row_no").drop("component")
