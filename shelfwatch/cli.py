"""Command-line interface for scheduled jobs. Exits with a non-zero status if a job fails."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.defaults import SHOP_URL
from shelfwatch.plans.catalog.archive import archive_history, list_backup_folders
from shelfwatch.plans.catalog.database_load import load_into_database, load_with_summary
from shelfwatch.plans.catalog.load import IngestFunction, CatalogLoad
from shelfwatch.plans.catalog.repair import (
    merge_duplicate_products,
    repair_current_values,
)
from shelfwatch.plans.intake.admission import admit_lines, admit_pages, admit_records
from shelfwatch.plans.market.shares import publish_report, publish_report_to_database
from shelfwatch.reports import discover_queries
from shelfwatch.schemas import CATALOG_TABLES, STREAMED_TABLES
from shelfwatch.session import build_session
from shelfwatch.sources.database import Database, Names
from shelfwatch.sources.inputs import (
    read_input,
    read_landing_folder,
    read_stream,
    stream_landing_folder,
)
from shelfwatch.sources.store import Store, make_timestamped_write_id
from shelfwatch.streaming import catalog, intake, market, prices

_APPEND_TABLES = (*CATALOG_TABLES, "market_share", *STREAMED_TABLES)

_READ_LISTINGS_STREAM = partial(read_stream, table="raw_listings")
_READ_PAGES_STREAM = partial(read_stream, table="result_pages")

# Maps each streaming job name to its builder and source reader.
_STREAMS = {
    "catalog-load": (catalog.catalog_load, _READ_LISTINGS_STREAM),
    "page-load": (catalog.page_load, _READ_PAGES_STREAM),
    "landing-load": (catalog.landing_load, stream_landing_folder),
    "page-extraction": (intake.page_extraction, _READ_PAGES_STREAM),
    "distinct-listings": (intake.distinct_listings, _READ_LISTINGS_STREAM),
    "price-drop-alerts": (prices.price_drop_alerts, _READ_LISTINGS_STREAM),
    "price-tracker": (prices.price_tracker, _READ_LISTINGS_STREAM),
    "daily-keyword-stats": (market.daily_keyword_stats, _READ_LISTINGS_STREAM),
    "market-share": (market.market_share, _READ_LISTINGS_STREAM),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfwatch").setLevel(logging.INFO)
    args.run(args)


def _list(args: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in discover_queries().items():
        print(f"{name:28}{_get_doc_summary(query)}")


def _query(args: argparse.Namespace) -> None:
    """Run a read-only query against a store."""
    result = discover_queries()[args.name](_get_or_create_session(args), args.store)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _load(args: argparse.Namespace) -> None:
    """Load records, saved pages or JSON lines into the catalog. Rerun to resume a failed load."""
    store = _store(args)
    input_df, ingest = _resolve_input(store.spark, args)
    load = CatalogLoad.begin(input_df, store, args.time, args.id, ingest)
    if args.database and args.summary:
        load_with_summary(
            load.listings, _load_database_config(args), args.time, load.load_id
        ).show()
    elif args.database:
        load_into_database(
            load.listings, _load_database_config(args), args.time, load.load_id
        )
    elif args.summary:
        load.run().summary().show()
    else:
        load.run()


def _publish(args: argparse.Namespace) -> None:
    """Append the market share report to the market_share table."""
    if args.database:
        publish_report_to_database(_load_database_config(args), args.time)
    else:
        publish_report(_store(args), args.time)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job over a landing folder, resuming from its last checkpoint."""
    store = _store(args)
    build_job, read_source = _STREAMS[args.job]
    job_options = (
        {"shop_url": args.shop_url} if read_source is _READ_PAGES_STREAM else {}
    )
    job = build_job(
        read_source(store.spark, args.input, files_per_batch=args.files_per_batch),
        store,
        **job_options,
    )
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.run()


def _archive(args: argparse.Namespace) -> None:
    """Archive deduplicated history into monthly folders and print the backup paths of replaced folders."""
    store = _store(args)
    archive_history(store.read("sku_history"), store)
    print(*list_backup_folders(store), sep="\n")


def _merge_duplicates(args: argparse.Namespace) -> None:
    """Merge duplicate product rows by product code."""
    merge_duplicate_products(_store(args), args.id).show()


def _repair(args: argparse.Namespace) -> None:
    """Repair current prices and ratings from the history table."""
    outcomes = repair_current_values(
        _store(args), args.time, make_timestamped_write_id("repair", args.time)
    )
    outcomes.groupBy("price_outcome", "rating_outcome").count().show()


def _compact(args: argparse.Namespace) -> None:
    """Compact a table's small writes into one and print the superseded paths."""
    table = _store(args).table(args.table)
    table.compact(args.id)
    print(*table.superseded_paths(), sep="\n")


def _create_tables(args: argparse.Namespace) -> None:
    """Create any missing catalog and market share tables in a database."""
    database = _load_database_config(args)
    for name in (*CATALOG_TABLES, "market_share"):
        database.create(name)


def _resolve_input(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, IngestFunction]:
    if args.json_lines:
        return read_landing_folder(spark, args.json_lines), partial(
            admit_lines, strict=args.strict
        )
    if args.pages:
        pages = read_input(spark, args.pages, "result_pages")
        return pages, partial(admit_pages, strict=args.strict, shop_url=args.shop_url)
    return read_input(spark, args.records, "raw_listings"), partial(
        admit_records, strict=args.strict
    )


def _get_or_create_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.local)


def _store(args: argparse.Namespace) -> Store:
    return Store(_get_or_create_session(args), args.store)


def _load_database_config(args: argparse.Namespace) -> Database:
    """Build a ``Database`` from a JSON config file, which keeps passwords off the command line."""
    properties = json.loads(Path(args.database).read_text(encoding="utf-8"))
    names = Names(properties.pop("tables", {}), properties.pop("columns", {}))
    return Database(
        _get_or_create_session(args), properties.pop("url"), properties, names=names
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwatch", description="Analytics for scraped shop listings."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run in this process instead of on a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options = {
        "--store": {"help": "the folder of the tables"},
        "--database": {
            "metavar": "FILE",
            "help": "a JSON file with a JDBC url and properties such as user",
        },
        "--time": {
            "type": datetime.fromisoformat,
            "help": "the time of this run, such as 2025-07-01T00:00",
        },
        "--id": {
            "help": "a name for this run; a run that repeats it only finishes what is left"
        },
        "--shop-url": {
            "default": SHOP_URL,
            "help": "what to put before the links on a page",
        },
    }

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(option, required=True, **options[option])
        return subparser

    add_command("list", _list)

    query = add_command("query", _query, "--store")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are printed",
    )

    load = add_command("load", _load, "--store", "--time")
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--records", help="Parquet files of scraped text records")
    source.add_argument("--pages", help="Parquet files of saved result pages")
    source.add_argument("--json-lines", help="a folder of JSON-lines files")
    load.add_argument("--id", **options["--id"])
    load.add_argument("--database", **options["--database"])
    load.add_argument(
        "--strict", action="store_true", help="fail instead of setting bad input aside"
    )
    load.add_argument(
        "--summary",
        action="store_true",
        help="count and sum the whole tables afterwards",
    )
    load.add_argument("--shop-url", **options["--shop-url"])

    target = add_command("publish", _publish, "--time").add_mutually_exclusive_group(
        required=True
    )
    target.add_argument("--store", **options["--store"])
    target.add_argument("--database", **options["--database"])

    stream = add_command("stream", _stream, "--store")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--input", required=True, help="the folder in which the files arrive"
    )
    stream.add_argument(
        "--every", help="keep running, at an interval such as '2 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--shop-url", **options["--shop-url"])

    add_command("archive", _archive, "--store")
    add_command("repair", _repair, "--store", "--time")
    add_command("merge-duplicates", _merge_duplicates, "--store", "--id")
    add_command("compact", _compact, "--store", "--id").add_argument(
        "table", choices=_APPEND_TABLES
    )
    add_command("create-tables", _create_tables, "--database")
    return parser
