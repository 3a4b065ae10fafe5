"""Command-line interface: ``python -m cinefold <command>``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from cinefold.jobs import etl, ingest, quality, upserts
from cinefold.jobs.cleaning import BadMetadataError, append_scrape
from cinefold.jobs.film_store import FilmStore
from cinefold.jobs.ingest import RATINGS, ExportLayoutError
from cinefold.queries.catalog import Catalog
from cinefold.queries.registry import all_queries
from cinefold.session import build_session
from cinefold.sources.database import Database
from cinefold.sources.inputs import METADATA_FIELDS
from cinefold.sources.targets import TableExistsError
from cinefold.sources.warehouse import Warehouse
from cinefold.streaming.ratings import load_rating_files


def _build_database(args: argparse.Namespace) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(build_session(), args.url, properties, connections=args.connections)


def _run_etl_command(args: argparse.Namespace) -> None:
    """Read the raw files and load the film table and ratings into a warehouse or database."""
    paths = args.wiki, args.metadata, args.ratings
    etl.run_etl(
        etl.Delivery(*paths, args.json_lines, args.metadata_fields, args.by_header),
        (
            _build_database(args)
            if args.url
            else Warehouse(build_session(), args.warehouse)
        ),
        mode=args.mode,
        strict=args.strict,
        corrected=args.corrected,
        table_suffix=args.table_suffix,
        files_per_batch=args.files_per_batch,
        batch_bytes=args.batch_bytes,
        max_batches=args.max_batches,
    )


def _publish(args: argparse.Namespace) -> None:
    """Load a warehouse's film table and ratings into a SQL database."""
    etl.publish(
        Warehouse(build_session(), args.warehouse),
        _build_database(args),
        args.table_suffix,
    )


def _run_refresh_command(args: argparse.Namespace) -> None:
    """Refresh a warehouse's film table with new scrapes and metadata updates."""
    catalog = Catalog(build_session(), args.data)
    updates = catalog.table("wiki_updates"), catalog.table("metadata_updates")
    upserts.refresh_movies(
        *updates, Warehouse(catalog.spark, args.warehouse), args.corrected
    )


def _run_add_scrape_command(args: argparse.Namespace) -> None:
    """Clean a scrape and append it to a warehouse's pages, adding a column for each new key."""
    warehouse = Warehouse(build_session(), args.warehouse)
    with warehouse.draft() as staging:
        ingest.load_pages(args.wiki, staging, args.json_lines)
        append_scrape(
            staging.read(ingest.RAW_PAGES),
            warehouse,
            int(args.delivery),
            args.corrected,
        )
        warehouse.append(
            ingest.REJECTED_PAGES,
            staging.read(ingest.REJECTED_PAGES),
            f"delivery-{args.delivery}",
        )


def _run_bucket_command(args: argparse.Namespace) -> None:
    """Write copies of a warehouse's films and ratings, bucketed by film id for shuffle-free joins."""
    warehouse = Warehouse(build_session(), args.warehouse)
    FilmStore(warehouse).rebuild(
        *warehouse.read_together(etl.MOVIES, RATINGS), args.buckets
    )


def _run_watch_command(args: argparse.Namespace) -> None:
    """Stream new rating files from a folder into a warehouse, appending each exactly once."""
    warehouse = Warehouse(build_session(), args.warehouse)
    load_rating_files(args.folder, warehouse, args.every).awaitTermination()


def _run_quality_command(args: argparse.Namespace) -> None:
    """Run all data quality checks and write the flagged rows to a report folder."""
    catalog = Catalog(build_session(), args.data)
    report = Warehouse(catalog.spark, args.report)
    summary = quality.quality_report(
        catalog.records(), catalog.export(), catalog.ratings(), report
    )
    summary.show(truncate=False)


def _run_query_command(args: argparse.Namespace) -> None:
    """Run a predefined query and show its result, or write it to a new Parquet folder."""
    result = all_queries()[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _run_list_command(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cinefold")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], **required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    warehouse_help = "folder of stored tables"
    data_help = "folder of Parquet input tables"

    source_options = {
        "wiki": "JSON files of scraped pages",
        "metadata": "CSV files of the metadata export",
        "ratings": "CSV files of ratings",
    }
    etl_parser = add_command("etl", _run_etl_command, **source_options)
    target_group = etl_parser.add_mutually_exclusive_group(required=True)
    add = etl_parser.add_argument
    target_group.add_argument("--warehouse", help=warehouse_help)
    target_group.add_argument("--url", help="JDBC URL")
    add(
        "--mode",
        choices=etl.MODES,
        default="create",
        help="what to do about an earlier run",
    )
    add(
        "--strict",
        action="store_true",
        help="stop if a value of the export does not convert",
    )
    add(
        "--json-lines",
        action="store_true",
        help="pages are one object per line, not arrays",
    )
    add(
        "--by-header",
        action="store_true",
        help="find the export's columns by name, not by position",
    )
    add(
        "--metadata-fields",
        nargs="+",
        default=METADATA_FIELDS,
        help="the export's columns",
    )
    add("--corrected", action="store_true", help="also read days 1 to 9, and hours")
    add(
        "--files-per-batch",
        type=int,
        default=etl.FILES_PER_BATCH,
        help="rating files per load",
    )
    add("--batch-bytes", type=int, help="bytes of rating files per load")
    add("--max-batches", type=int, help="stop after this many loads of ratings")

    for subparser in (
        etl_parser,
        add_command("publish", _publish, warehouse=warehouse_help, url="JDBC URL"),
    ):
        add = subparser.add_argument
        add(
            "--properties",
            type=Path,
            help="JSON file with the user, password and other options",
        )
        add("--connections", type=int, default=8, help="connections that write at once")
        add(
            "--table-suffix",
            default="",
            help="added to the name of each table in the database",
        )

    add = add_command(
        "refresh", _run_refresh_command, data=data_help, warehouse=warehouse_help
    ).add_argument
    add("--corrected", action="store_true", help="give this if the first load had it")

    scrape_options = {
        "wiki": source_options["wiki"],
        "delivery": "the scrape's number",
        "warehouse": warehouse_help,
    }
    add = add_command(
        "add-scrape", _run_add_scrape_command, **scrape_options
    ).add_argument
    add(
        "--json-lines",
        action="store_true",
        help="pages are one object per line, not arrays",
    )
    add("--corrected", action="store_true", help="also read days 1 to 9, and hours")

    add = add_command(
        "bucket", _run_bucket_command, warehouse=warehouse_help
    ).add_argument
    add("--buckets", type=int, help="by default as many as a shuffle has partitions")

    add = add_command(
        "watch",
        _run_watch_command,
        folder="where files arrive",
        warehouse=warehouse_help,
    ).add_argument
    add("--every", help='keep running at this interval, such as "1 minute"')

    add_command(
        "quality",
        _run_quality_command,
        data=data_help,
        report="folder for the flagged rows",
    )

    add = add_command("query", _run_query_command, data=data_help).add_argument
    add("name", choices=all_queries(), metavar="name", help="see the command list")
    add("--output", help="new folder for the result")

    add_command("list", _run_list_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Loads and model scores are logged to stderr."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cinefold").setLevel(logging.INFO)
    try:
        args.run(args)
    except (TableExistsError, ExportLayoutError, BadMetadataError) as error:
        raise SystemExit(f"{error} Nothing was changed.") from None
