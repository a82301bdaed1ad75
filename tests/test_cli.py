"""End-to-end tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from skyledger.cli import NOTHING_NEW, parse_arguments
from skyledger.plans.maintenance.totals import read_totals
from skyledger.schemas import FLIGHTS, RAW_FLIGHTS, ROUTE_COLUMNS
from skyledger.sources.dataset import IN_PLACE_SETTING
from skyledger.sources.jdbc import embedded_database
from skyledger.sources.store import Store
from tests.compare import assert_rows
from tests.rows import (
    DATASET_TABLES,
    FLIGHT_HEADER,
    airline,
    airport,
    make_csv_line,
    make_raw_flight,
    make_flight,
    seed_store,
    to_arrow,
    make_df_from_tuples,
    write_dataset,
    write_files,
)

LANDING_FILES = {
    "incoming/flights_1.csv": [FLIGHT_HEADER, make_csv_line()],
    "incoming/airlines.csv": ["iata,name", "XA,Example Air"],
}


@pytest.fixture
def run(spark, capsys, configure):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""
    configure(IN_PLACE_SETTING, "false")

    def run_command(*argv):
        args = parse_arguments(list(map(str, argv)))
        return args.run(spark, args) or 0, capsys.readouterr().out

    return run_command


def test_end_to_end_from_empty_store_to_report(spark, run, tmp_path):
    existing_dir = write_dataset(
        tmp_path / "existing", airports=[airport("AAA"), airport("BBB")]
    )
    store_args = ("--store", tmp_path / "store")
    load_args = (
        "--landing",
        write_files(tmp_path / "landing", LANDING_FILES),
        *store_args,
    )

    run("attach", *store_args, "airports", f"{existing_dir}/airports.parquet")
    assert run("discover", *load_args)[0] == 0
    assert (
        json.loads(run("load", *load_args, "--date", "2024-10-03")[1])["files_loaded"]
        == 2
    )
    assert "flights_quarantine" in run("show", *store_args)[1].split()
    assert (
        "Example Air"
        in run("show", *store_args, "flight_time_chart", "--top", "summary_time")[1]
    )

    # Streaming and batch loads each skip files the other has already loaded.
    write_files(
        tmp_path / "landing",
        {
            "incoming/flights_2.csv": [
                FLIGHT_HEADER,
                make_csv_line(),
                make_csv_line("BBB-AAA"),
            ]
        },
    )
    run("follow", *load_args)
    assert "flights_1.csv" not in run("show", *store_args, "file_log")[1]
    assert run("discover", *load_args)[0] == NOTHING_NEW

    run("maintain", *store_args, "remove-copies")
    assert "table=flights/month=2024-01-01" in run("retired", *store_args)[1]
    run(
        "query",
        "airline_flight_time_report",
        "--data",
        tmp_path / "store",
        "--output",
        tmp_path / "report",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "report")), [("XA", "Example Air", 4, 4.04)]
    )


def test_query_is_dry_run_without_in_place_flag(run, tmp_path):
    cities = [{"id": 7, "name": None}]
    airports = [airport("AAA", city="Beta")]
    query_args = (
        "query",
        "register_new_cities",
        "--data",
        write_dataset(tmp_path, cities=cities, raw_airports=airports),
    )
    files_before = sorted(tmp_path.iterdir())
    assert "|8  |Beta|true" in run(*query_args)[1]
    assert sorted(tmp_path.iterdir()) == files_before
    assert "|8  |Beta|true" in run(*query_args, "--in-place")[1]
    assert "|8  |Beta|false" in run(*query_args)[1]


def test_in_place_totals_refresh_counts_each_batch_once(spark, run, tmp_path):
    data_dir = tmp_path / "month end"

    def write_batch(num_records: int) -> None:
        base_tables = {
            "airports": [airport("AAA"), airport("BBB")],
            "airlines": [airline("XA")],
            "flights": [make_flight()],
        }
        write_dataset(
            data_dir, raw_flights=[make_raw_flight()] * num_records, **base_tables
        )

    def refresh_totals() -> int:
        run("query", "refresh_airline_totals", "--data", data_dir, "--in-place")
        return read_totals(Store(spark, str(data_dir))).first().n_flights

    write_batch(2)
    assert [refresh_totals(), refresh_totals()] == [3, 3]
    write_batch(10)
    assert refresh_totals() == 13


def test_totals_refresh_processes_only_new_files(spark, run, tmp_path):
    base_tables = {
        "airports": [airport("AAA"), airport("BBB")],
        "airlines": [airline("XA")],
        "flights": [make_flight()],
    }
    for table in DATASET_TABLES:
        (tmp_path / f"{table.name}.parquet").mkdir()
        pq.write_table(
            to_arrow(table, base_tables.get(table.name, [])),
            tmp_path / f"{table.name}.parquet/0.parquet",
        )

    def refresh_totals() -> int:
        run("query", "refresh_airline_totals", "--data", tmp_path, "--in-place")
        return read_totals(Store(spark, str(tmp_path))).first().n_flights

    for file_number, expected_total in ((1, 3), (2, 5)):
        latest_file = tmp_path / f"raw_flights.parquet/{file_number}.parquet"
        pq.write_table(to_arrow(RAW_FLIGHTS, [make_raw_flight()] * 2), latest_file)
        assert refresh_totals() == expected_total
    latest_file.touch()
    assert refresh_totals() == 5


def test_quarantine_replay_rejects_in_place_flag(run, tmp_path):
    with pytest.raises(ValueError, match="release-quarantine"):
        run("query", "replay_quarantined_flights", "--data", tmp_path, "--in-place")
    assert not list(tmp_path.iterdir())


def test_recode_and_delete_cascade_to_flights(spark, run, store):
    seed_store(store, [make_flight("AAA-BBB"), make_flight("AAA-CCC")])
    run("recode", "--store", store.root, "airports", "AAA=NEW")
    run("delete", "--store", store.root, "airports", "BBB")
    assert_rows(
        Store(spark, store.root).read(FLIGHTS).select(*ROUTE_COLUMNS), [("NEW", "CCC")]
    )


def test_database_staging_and_reporting(spark, run, configure, tmp_path):
    with pytest.raises(SystemExit, match="spark.skyledger.jdbc.url"):
        run("report-database")
    with embedded_database(spark) as database:
        configure("spark.skyledger.jdbc.url", database.url)
        run("stage-database", "--landing", write_files(tmp_path / "new", LANDING_FILES))
        already_loaded_dir = write_files(
            tmp_path / "old", {"loaded/flights.csv": [FLIGHT_HEADER]}
        )
        assert (
            '"skipped": true'
            in run("stage-database", "--landing", already_loaded_dir)[1]
        )
        assert [
            database.count_rows(f"temp_{name}")
            for name in ("flights", "airlines", "airports")
        ] == [1, 1, 0]

        flights_df = make_df_from_tuples(
            spark,
            [("XA", 22, 3)],
            AIRLINE="string",
            DEPARTURE_HOUR="int",
            ARRIVAL_HOUR="int",
        )
        database.replace_rows("flights", flights_df, "AIRLINE VARCHAR(2)")
        database.replace_rows("airlines", database.read_table("temp_airlines"))
        assert "|XA  |Example Air|5 " in run("report-database")[1]


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["query", "--help"])
    assert (
        "airport_pagerank\n    The importance of each airport"
        in capsys.readouterr().out
    )
