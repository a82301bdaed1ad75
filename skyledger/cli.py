"""Command-line interface for scheduled jobs and ad hoc inspection of a store."""

import argparse
import dataclasses
import datetime
import json
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from skyledger.catalog import QUERIES
from skyledger.plans.database import jobs as database_jobs
from skyledger.plans.database.importing import import_store
from skyledger.plans.load.landing import read_handled_files, load_new_files
from skyledger.plans.load.replay import release_quarantined
from skyledger.plans.maintenance.cascade import update_codes, delete_codes
from skyledger.plans.maintenance.layout import compact, compact_small_files
from skyledger.plans.maintenance.merging import remove_copies
from skyledger.plans.maintenance.units import convert_miles
from skyledger.schemas import AIRLINES, AIRPORTS, CITIES, FLIGHTS
from skyledger.scratch import materialize
from skyledger.session import build_session
from skyledger.sources.dataset import IN_PLACE_SETTING
from skyledger.sources.jdbc import SETTINGS_PREFIX, Database, get_configured_database
from skyledger.sources.landing import LandingFolder, has_new_files
from skyledger.sources.store import Store
from skyledger.streaming.landing import stream_incoming_flights
from skyledger.streaming.sinks import run_available_now

# The exit status of ``discover`` when there is nothing to load, for a scheduler to branch on.
NOTHING_NEW = 3

_DIMENSIONS = {table.name: table for table in (AIRPORTS, AIRLINES)}
_ATTACHABLE = {table.name: table for table in (FLIGHTS, AIRPORTS, AIRLINES, CITIES)}
_MAINTENANCE_JOBS = {
    "release-quarantine": release_quarantined,
    "remove-copies": remove_copies,
    "convert-miles": convert_miles,
    "compact": compact,
    "merge-small-files": lambda store: compact_small_files(store, FLIGHTS),
}


def _discover(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the CSV files in the landing folder, and exit with status 3 if none is new."""
    files_df = LandingFolder(spark, args.landing).discover(
        read_handled_files(Store(spark, args.store))
    )
    files_df.orderBy("file_path").show(args.rows, truncate=False)
    return 0 if has_new_files(files_df) else NOTHING_NEW


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new files as one batch, and print a JSON summary."""
    result = load_new_files(spark, args.landing, args.store, args.date, args.skip_known)
    print(json.dumps(dataclasses.asdict(result)))


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the flights files under incoming/ into the store."""
    while True:
        run_available_now(
            stream_incoming_flights(
                LandingFolder(spark, args.landing), Store(spark, args.store)
            )
        )
        if args.every is None:
            return
        time.sleep(args.every)


def _attach(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add existing Parquet data to a table of the store without copying it."""
    Store(spark, args.store).attach({_ATTACHABLE[args.table]: args.paths})


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a table, or the names of all tables."""
    store = Store(spark, args.store)
    if args.table is None:
        print(*sorted(store.tables), sep="\n")
        return
    if args.table not in store.tables:
        raise SystemExit(f"{store.root} has no table {args.table}.")
    df = store.read(store.tables[args.table])
    (df.orderBy(args.top, ascending=False) if args.top else df).show(
        args.rows, truncate=False
    )


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a maintenance job on the stored flights."""
    _MAINTENANCE_JOBS[args.job](Store(spark, args.store))


def _delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete airports or airlines, cascading to their flights."""
    codes_df = spark.createDataFrame([(code,) for code in args.codes], "iata string")
    delete_codes(
        Store(spark, args.store), _DIMENSIONS[args.table], materialize(codes_df)
    )


def _recode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update airport or airline codes, cascading to their flights."""
    changes_df = spark.createDataFrame(args.changes, "old_iata string, iata string")
    update_codes(
        Store(spark, args.store), _DIMENSIONS[args.table], materialize(changes_df)
    )


def _list_retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders no longer referenced by any table."""
    for folder in Store(spark, args.store).retired_folders():
        print(folder)


def _stage_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the database's four staging tables with the files outside loaded/, if there are any."""
    staged = database_jobs.stage_new_files(
        _get_database(spark), LandingFolder(spark, args.landing)
    )
    print(json.dumps({"skipped": not staged, "files_staged": staged}))


def _report_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print flight hours per airline from the database."""
    database_jobs.hours_by_airline(_get_database(spark)).show(args.rows, truncate=False)


def _import_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the database's flights, airports, airlines and cities into a new store."""
    import_store(_get_database(spark), Store(spark, args.store))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a store or a dataset folder."""
    spark.conf.set(IN_PLACE_SETTING, str(args.in_place).lower())
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _get_database(spark: SparkSession) -> Database:
    if database := get_configured_database(spark):
        return database
    raise SystemExit(f"Name the database in the setting {SETTINGS_PREFIX}url.")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no equals sign")
    return key, value


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0]


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. Call ``run(spark, args)`` on the result to execute the command."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Load, check and analyse flight data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_options = {
        "--landing": {
            "required": True,
            "help": "the folder into which senders deliver CSV files",
        },
        "--store": {"required": True, "help": "the folder of the store"},
        "--rows": {
            "type": int,
            "default": 20,
            "help": "how many rows to print (default: 20)",
        },
        "--conf": {
            "type": _parse_key_value,
            "action": "append",
            "default": [],
            "help": "a Spark setting, as NAME=VALUE",
        },
    }

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--conf"):
            subparser.add_argument(option, **shared_options[option])
        return subparser

    add_command("discover", _discover, "--landing", "--store", "--rows")
    load = add_command("load", _load, "--landing", "--store")
    load.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        default=datetime.date.today(),
        help="default: today",
    )
    load.add_argument(
        "--skip-known",
        action="store_true",
        help="add only flights that the store lacks, once each",
    )
    follow = add_command("follow", _follow, "--landing", "--store")
    follow.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; default: stop when caught up",
    )
    attach = add_command("attach", _attach, "--store")
    attach.add_argument("table", choices=_ATTACHABLE)
    attach.add_argument("paths", nargs="+")
    show = add_command("show", _show, "--store", "--rows")
    show.add_argument("table", nargs="?")
    show.add_argument(
        "--top",
        metavar="COLUMN",
        help="print the rows with the highest values in this column",
    )
    add_command("maintain", _maintain, "--store").add_argument(
        "job", choices=_MAINTENANCE_JOBS
    )
    delete = add_command("delete", _delete, "--store")
    delete.add_argument("table", choices=_DIMENSIONS)
    delete.add_argument("codes", nargs="+")
    recode = add_command("recode", _recode, "--store")
    recode.add_argument("table", choices=_DIMENSIONS)
    recode.add_argument("changes", nargs="+", type=_parse_key_value, metavar="OLD=NEW")
    add_command("retired", _list_retired, "--store")
    add_command("stage-database", _stage_database, "--landing")
    add_command("report-database", _report_database, "--rows")
    add_command("import-database", _import_database, "--store")
    query = add_command("query", _query, "--rows")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("--data", required=True, help="a store or a dataset folder")
    query.add_argument(
        "--in-place",
        action="store_true",
        help="commit its writes to that folder; default: a dry run",
    )
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    query.epilog = "\n".join(
        f"{name}\n    {_docstring_summary(function)}"
        for name, function in QUERIES.items()
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    with build_session(settings=dict(args.conf)) as spark:
        return args.run(spark, args) or 0
