"""Queries that ingest raw files and load tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.variants import variant_kind
from cinefold.jobs import etl, ingest
from cinefold.jobs.cleaning import BadMetadataError
from cinefold.jobs.rating_files import Batching, Chunk, log_chunk, sync_ratings
from cinefold.operators.joins import left_enrich
from cinefold.parallel import run_concurrently
from cinefold.plans.movies import build_movies_with_ratings
from cinefold.plans.wiki import string_at
from cinefold.queries.catalog import Catalog
from cinefold.scratch import materialize, scratch_location
from cinefold.sources import csv_files, json_files, targets
from cinefold.sources.blocks import list_files
from cinefold.sources.csv_files import (
    header_differences,
    write_fact_csv,
    write_text_csv,
)
from cinefold.sources.database import Database
from cinefold.sources.deliveries import replace_file_name_with_number, unpack_files
from cinefold.sources.inputs import (
    METADATA_FIELDS,
    RATING_FIELDS,
    RATING_HEADER,
    read_input,
)
from cinefold.sources.json_files import write_json_lines
from cinefold.sources.warehouse import Warehouse

JDBC_CONF_PREFIX = "spark.cinefold.jdbc."

# Low enough that even small files are split across multiple tasks.
SMALL_BLOCK_BYTES = 16 << 10

_EXTENSIONS = {"wiki_files": "json", "metadata_files": "csv", "rating_files": "csv"}
_COMPRESSED_EXTENSIONS = {
    "wiki_files": "json.zst",
    "metadata_files": "csv.bz2",
    "rating_files": "csv.gz",
}


def _unpack_archive(
    spark: SparkSession, data_dir: str, name: str, extension: str | None = None
) -> str:
    archive_df = read_input(spark, data_dir, name)
    return unpack_files(
        archive_df, scratch_location(spark, name), extension or _EXTENSIONS[name]
    )


def _prepare_delivery(
    spark: SparkSession, data_dir: str, kinds: Mapping[str, str] = _EXTENSIONS
) -> etl.Delivery:
    steps = (
        partial(_unpack_archive, spark, data_dir, name, extension)
        for name, extension in kinds.items()
    )
    return etl.Delivery(*run_concurrently(spark, *steps))


def _summarize_pages(pages: DataFrame) -> DataFrame:
    list_fields = F.map_filter("rec", lambda _, value: variant_kind(value) == "list")
    null_fields = F.map_filter("rec", lambda _, value: F.is_variant_null(value))
    field_maps = {
        "fields": F.col("rec"),
        "list_fields": list_fields,
        "null_fields": null_fields,
    }
    return replace_file_name_with_number(pages).select(
        *("file_no", "pos.place"),
        *(
            F.sort_array(F.map_keys(field_map)).alias(name)
            for name, field_map in field_maps.items()
        ),
        *(string_at(key).alias(key) for key in ("title", "imdb_link")),
    )


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON files and report each object's exact keys and which hold lists or nulls."""
    warehouse = Warehouse.temporary(spark)
    ingest.load_pages(_unpack_archive(spark, data_dir, "wiki_files"), warehouse)
    return _summarize_pages(warehouse.read(ingest.RAW_PAGES))


def scan_arrays_in_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same result as ``scan_json_records``, splitting each JSON array across tasks."""
    path = _unpack_archive(spark, data_dir, "wiki_files")
    scanned_df = json_files.scan_json_records(
        spark, path, block_bytes=SMALL_BLOCK_BYTES
    )
    return _summarize_pages(scanned_df.filter("accepted"))


def scan_export_in_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metadata export to CSV and read it back, splitting each file across tasks."""
    export_df = read_input(spark, data_dir, "film_metadata").drop("row_no")
    path = write_text_csv(export_df, scratch_location(spark, "export").path)
    scanned_df = csv_files.scan_text_csv(
        spark, path, METADATA_FIELDS, block_bytes=SMALL_BLOCK_BYTES
    )
    return scanned_df.filter("accepted").select(*METADATA_FIELDS)


def scan_text_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metadata files and return the accepted records with their values as strings."""
    warehouse = Warehouse.temporary(spark)
    ingest.load_metadata(_unpack_archive(spark, data_dir, "metadata_files"), warehouse)
    return replace_file_name_with_number(warehouse.read(ingest.RAW_METADATA)).drop(
        "row_no", "header"
    )


def scan_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files and return each line's four parsed values, or its raw text if malformed."""
    warehouse = Warehouse.temporary(spark)
    ingest.load_ratings(_unpack_archive(spark, data_dir, "rating_files"), warehouse)
    accepted_df, rejected_df = map(
        warehouse.read, (ingest.RATINGS, ingest.REJECTED_RATINGS)
    )
    lines_df = replace_file_name_with_number(
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    )
    return lines_df.selectExpr(
        "file_no", "bad_line IS NULL AS accepted", *RATING_FIELDS, "bad_line"
    )


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job on the input files and return the stored films with their rating counts."""
    return _load_and_read_films(spark, _prepare_delivery(spark, data_dir))


def compressed_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same result as ``run_etl`` from files compressed with Zstandard, bzip2 and gzip."""
    return _load_and_read_films(
        spark, _prepare_delivery(spark, data_dir, _COMPRESSED_EXTENSIONS)
    )


def _load_and_read_films(spark: SparkSession, delivery: etl.Delivery) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    etl.run_etl(delivery, warehouse)
    return build_movies_with_ratings(
        warehouse.read(etl.MOVIES), warehouse.read(ingest.RATINGS)
    )


def resume_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the job halfway through the rating files, resume it and return row counts per source."""
    warehouse = Warehouse.temporary(spark)
    delivery = _prepare_delivery(spark, data_dir)
    files_df = read_input(spark, data_dir, "rating_files").select("file_no")
    half_count = files_df.count() // 2
    etl.run_etl(
        delivery,
        warehouse,
        files_per_batch=max(half_count, 1),
        max_batches=min(half_count, 1),
    )
    etl.run_etl(delivery, warehouse, mode="resume")
    # Resuming a completed job is a no-op.
    etl.run_etl(delivery, warehouse, mode="resume")
    return _count_rows_by_source(
        warehouse.read(etl.MOVIES), warehouse.read(ingest.RATINGS), files_df
    )


def _count_rows_by_source(
    movies: DataFrame, ratings: DataFrame, files: DataFrame, suffix: str = ""
) -> DataFrame:
    """Count stored rows and distinct films for the film table and for each rating file."""
    film_counts_df = movies.selectExpr(
        f"'movies{suffix}' AS table_name",
        "bigint(NULL) AS file_no",
        "count(1) AS stored_rows",
        "count(DISTINCT kaggle_id) AS films",
    )
    aggs = F.count("*").alias("stored_rows"), F.count_distinct("movie_id").alias(
        "films"
    )
    per_file_df = files.join(
        replace_file_name_with_number(ratings.groupBy("file_name").agg(*aggs)),
        "file_no",
        "left",
    )
    return film_counts_df.union(
        per_file_df.selectExpr(
            f"'ratings{suffix}'",
            "file_no",
            "zeroifnull(stored_rows)",
            "zeroifnull(films)",
        )
    )


def ratings_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files in chunks and return each file's line counts and cumulative load progress."""
    files = list_files(spark, _unpack_archive(spark, data_dir, "rating_files"))
    batching = Batching(
        files=min(
            read_input(spark, data_dir, "rating_files").count() // 3 + 1,
            etl.FILES_PER_BATCH,
        )
    )
    return replace_file_name_with_number(
        sync_ratings(files, Warehouse.temporary(spark), batching).files()
    ).selectExpr(
        "file_no",
        "rows_added AS stored_rows",
        "rejected_lines",
        "chunk_no",
        "rows_from",
        "rows_to",
    )


def rerun_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one delivery, then overwrite it with a second built from the base tables.

    Return the films and rating counts stored after the overwrite.
    """
    warehouse = Warehouse.temporary(spark)
    etl.run_etl(_prepare_delivery(spark, data_dir), warehouse)

    catalog = Catalog(spark, data_dir)
    staging_dir = scratch_location(spark, "second-delivery")
    pages_df = catalog.table("wiki_records").orderBy("pos")
    export_df = catalog.export().orderBy("row_no")
    delivery_paths = run_concurrently(
        spark,
        lambda: write_json_lines(pages_df.select("rec"), (staging_dir / "pages").path),
        lambda: write_text_csv(export_df.drop("row_no"), (staging_dir / "export").path),
        lambda: write_fact_csv(
            catalog.ratings(), (staging_dir / "ratings").path, RATING_HEADER
        ),
    )
    etl.run_etl(
        etl.Delivery(*delivery_paths, json_lines=True), warehouse, mode="overwrite"
    )

    ratings_df = warehouse.read(ingest.RATINGS)
    counts_df = ratings_df.groupBy("movie_id").agg(F.count("*").alias("stored_ratings"))
    films_df = left_enrich(
        warehouse.read(etl.MOVIES), counts_df, "kaggle_id", "movie_id"
    )
    return films_df.fillna({"stored_ratings": 0}).selectExpr(
        "*", f"{ratings_df.count()}L AS total_ratings"
    )


def strict_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in strict mode, retrying in lenient mode if it fails on invalid metadata.

    Return the invalid values and each table's row count after the strict run and at the end.
    """
    warehouse = Warehouse.temporary(spark)
    delivery = _prepare_delivery(spark, data_dir)

    def count_table_rows(stage: str) -> DataFrame:
        rows = [
            (
                stage,
                name,
                None,
                None,
                warehouse.read(name).count() if warehouse.exists(name) else None,
            )
            for name in (etl.MOVIES, ingest.RATINGS)
        ]
        schema = "kind string, name string, file_no long, raw_value string, n_rows long"
        return spark.createDataFrame(rows, schema)

    try:
        etl.run_etl(delivery, warehouse, strict=True)
        report_df = count_table_rows("after_strict")
    except BadMetadataError as error:
        invalid_df = error.rows.selectExpr(
            "'bad_value' AS kind", "column_name", "raw.file_name", "raw_value"
        )
        invalid_df = replace_file_name_with_number(invalid_df)
        report_df = count_table_rows("after_strict").union(
            invalid_df.groupBy(*invalid_df.columns).count()
        )
        etl.run_etl(delivery, warehouse)
    return report_df.union(count_table_rows("final"))


def load_export_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metadata export in four CSV layouts and load it, matching columns by header name.

    Return each record with the differences between its header and the expected one.
    """
    warehouse = Warehouse.temporary(spark)
    staging_dir = scratch_location(spark, "export").path
    export_df = read_input(spark, data_dir, "film_metadata")
    insert_index = METADATA_FIELDS.index("genres") + 1
    layouts = [
        METADATA_FIELDS,
        METADATA_FIELDS[::-1],
        [*METADATA_FIELDS[:insert_index], "row_no", *METADATA_FIELDS[insert_index:]],
        ["budget AS Budget" if name == "budget" else name for name in METADATA_FIELDS],
    ]
    for index, layout in enumerate(layouts):
        write_text_csv(
            export_df.filter(F.pmod("row_no", len(layouts)) == index).selectExpr(
                *layout
            ),
            staging_dir,
        )
    ingest.load_metadata(staging_dir, warehouse, by_header=True)
    accepted_df, rejected_df = map(
        warehouse.read, (ingest.RAW_METADATA, ingest.REJECTED_METADATA)
    )
    records_df = accepted_df.unionByName(
        rejected_df.filter("bad_text IS NOT NULL"), allowMissingColumns=True
    )
    return records_df.select(*header_differences(METADATA_FIELDS), *METADATA_FIELDS)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ratings to CSV, bulk load the files and return the loaded table."""
    warehouse = Warehouse.temporary(spark)
    staging_dir = scratch_location(spark, "ratings").path
    write_fact_csv(read_input(spark, data_dir, "ratings"), staging_dir, RATING_HEADER)
    ingest.load_ratings(staging_dir, warehouse, own_export=True)
    return warehouse.read(ingest.RATINGS).select(*RATING_FIELDS)


def _create_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.cinefold.jdbc.*``, or an embedded one if no URL is set."""
    keys = [key for key in spark.conf.getAll if key.startswith(JDBC_CONF_PREFIX)]
    options = {key.removeprefix(JDBC_CONF_PREFIX): spark.conf.get(key) for key in keys}
    if url := options.pop("url", None):
        return Database(spark, url, options)
    return Database.embedded(spark, f"catalog_{uuid.uuid4().hex}")


def load_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load films and raw ratings into a SQL database and return each stored film with its rating count."""
    catalog = Catalog(spark, data_dir)
    database = _create_database(spark)
    movies_df = catalog.movies()
    etl.load_catalog(movies_df, catalog.ratings(), database)
    stored_movies_df = database.read(etl.MOVIES, movies_df.schema, split_on="kaggle_id")
    counts_df = (
        database.read(ingest.RATINGS, split_on="epoch_s").groupBy("movie_id").count()
    )
    return left_enrich(stored_movies_df, counts_df, "kaggle_id", "movie_id").selectExpr(
        "imdb_id",
        "kaggle_id",
        "title",
        "overview",
        "budget",
        "release_date",
        "starring",
        "zeroifnull(count) AS stored_ratings",
    )


def etl_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job against a SQL database and summarise both target tables by film ID."""
    database = _create_database(spark)
    etl.run_etl(_prepare_delivery(spark, data_dir), database, table_suffix="_auto")
    films_df = database.read("movies_auto", split_on="kaggle_id")
    films_df = films_df.selectExpr("kaggle_id AS movie_id", "title", "1 AS film")
    combined_df = database.read("ratings_auto", split_on="epoch_s").unionByName(
        films_df, allowMissingColumns=True
    )
    return combined_df.groupBy(F.col("movie_id").alias("film_id")).agg(
        F.count("film").alias("movie_rows"),
        F.min("title").alias("title"),
        F.count_if(F.isnull("film")).alias("rating_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.max("epoch_s").alias("last_epoch_s"),
    )


def resume_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a database load after its first chunk of ratings, then resume it.

    Return the stored row counts at the interruption and after completion.
    """
    database = _create_database(spark)
    delivery = _prepare_delivery(spark, data_dir)
    files_df = read_input(spark, data_dir, "rating_files").select("file_no")
    run_job = partial(etl.run_etl, delivery, database, table_suffix="_auto")

    def interrupt_load(chunk: Chunk) -> None:
        log_chunk(chunk)
        raise InterruptedError(f"The load was stopped after {chunk.rows_to} ratings.")

    def count_stored_rows() -> DataFrame:
        films_df = database.read("movies_auto", split_on="kaggle_id")
        df = _count_rows_by_source(
            films_df,
            database.read("ratings_auto", split_on="epoch_s"),
            files_df,
            "_auto",
        )
        return df.withColumn("key", F.struct("table_name", "file_no"))

    with suppress(InterruptedError):
        run_job(files_per_batch=1, on_chunk=interrupt_load)
    partial_counts_df = materialize(
        count_stored_rows().selectExpr("key", "stored_rows AS rows_at_stop")
    )
    run_job(mode="resume")
    # Resuming a completed job is a no-op.
    run_job(mode="resume")
    return count_stored_rows().join(partial_counts_df, "key").drop("key")


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the cleaned metadata table and read it back."""
    warehouse = Warehouse.temporary(spark)
    targets.create_table(Catalog(spark, data_dir).metadata(), warehouse, "metadata")
    return warehouse.read("metadata")


def _build_ratings_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    for name in ("ratings", "rating_feed"):
        ratings_df = read_input(spark, data_dir, name).select(*RATING_FIELDS)
        targets.append_table(ratings_df, warehouse, ingest.RATINGS)
    return warehouse


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the base ratings and then the rating feed to the ratings table, and read it back."""
    return _build_ratings_warehouse(spark, data_dir).read(ingest.RATINGS)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the base ratings and the feed, and return each load's target and row count from the audit log."""
    return targets.read_load_audit(_build_ratings_warehouse(spark, data_dir)).select(
        "target", "rows_loaded"
    )
