"""Check that maintenance on a month-partitioned store is idempotent and rewrites only affected partitions."""

import pytest
from pyspark.sql import DataFrameWriter

from skyledger.plans.load.catch_up import load_drops
from skyledger.plans.load.staging import Batch
from skyledger.plans.maintenance import cascade, merging, totals
from skyledger.plans.maintenance.layout import (
    compact,
    get_file_sizes,
    repartition_for_write,
    compact_small_files,
)
from skyledger.plans.maintenance.retraction import retract
from skyledger.plans.maintenance.units import convert_miles
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    FLIGHTS,
    RAW_AIRLINES,
    RAW_AIRPORTS,
    RAW_FLIGHTS,
    ROUTE_COLUMNS,
    Table,
)
from tests.compare import assert_rows
from tests.rows import (
    airport,
    parse_date,
    make_raw_flight,
    make_flight,
    make_table_df,
    seed_store,
    make_df_from_tuples,
)

CANDIDATES = Table("candidates", {**FLIGHTS.columns, "drop_date": "date"})
JANUARY, DECEMBER = {"2024-01-01"}, {"2023-12-01"}


@pytest.fixture
def stocked(store):
    """Seed the store with two identical January AAA-BBB flights and one December AAA-CCC flight."""
    return seed_store(
        store,
        [
            make_flight(),
            make_flight(),
            make_flight("AAA-CCC", flight_date="2023-12-01", flight_number=9),
        ],
    )


@pytest.fixture
def december_untouched(stocked):
    folders_before = stocked.folders(FLIGHTS, DECEMBER)
    yield
    assert stocked.folders(FLIGHTS, DECEMBER) == folders_before


@pytest.fixture
def candidates(spark):
    versions = [
        (1, 5, "2024-03-03"),
        (1, 6, "2024-02-03"),
        (2, 7, "2024-03-03"),
        (2, 8, "2024-02-03"),
    ]
    rows = [
        make_flight(flight_number=number, arrival_delay=delay, drop_date=drop_date)
        for number, delay, drop_date in versions
    ]
    return make_table_df(spark, CANDIDATES, rows)


def select_arrival_delays(flights_df):
    return flights_df.select("flight_number", "arrival_delay")


def test_append_unseen_inserts_earliest_version_of_new_flights(
    stocked, candidates, december_untouched
):
    assert_rows(
        select_arrival_delays(merging.append_unseen(stocked, candidates)), [(2, 8)]
    )
    assert merging.append_unseen(stocked, candidates).isEmpty()
    assert_rows(
        select_arrival_delays(stocked.read(FLIGHTS)), [(1, 0), (1, 0), (2, 8), (9, 0)]
    )


def test_corrections_upsert_latest_version_and_replace_duplicates(
    stocked, candidates, december_untouched
):
    for expected_outcome in ("inserted", "updated"):
        outcomes_df = merging.apply_corrections(stocked, candidates).select(
            "flight_number", "outcome"
        )
        assert_rows(outcomes_df, [(1, "updated"), (2, expected_outcome), (9, "kept")])
        assert_rows(
            select_arrival_delays(stocked.read(FLIGHTS)), [(1, 5), (2, 7), (9, 0)]
        )


def test_deduplication_keeps_conflicting_versions(spark, stocked):
    stocked.append(
        FLIGHTS, make_table_df(spark, FLIGHTS, [make_flight(arrival_delay=3)])
    )
    assert_rows(
        merging.remove_copies(stocked).select("copies", "versions"),
        [(2, 2), (1, 2), (1, 1)],
    )
    assert_rows(select_arrival_delays(stocked.read(FLIGHTS)), [(1, 0), (1, 3), (9, 0)])


def test_airport_delete_cascades_to_flights(spark, stocked, december_untouched):
    cascade.delete_codes(
        stocked,
        AIRPORTS,
        make_df_from_tuples(spark, [("BBB",), ("BBB",), (None,)], iata="string"),
    )
    assert_rows(stocked.read(AIRPORTS).select("iata"), [("AAA",), ("CCC",)])
    assert_rows(stocked.read(FLIGHTS).select(*ROUTE_COLUMNS), [("AAA", "CCC")])


def test_airline_update_and_delete_cascade_to_flights(spark, stocked):
    cascade.update_codes(
        stocked,
        AIRLINES,
        make_df_from_tuples(spark, [("XA", "XB")], old_iata="string", iata="string"),
    )
    assert_rows(stocked.read(FLIGHTS).select("airline"), [("XB",)] * 3)
    cascade.delete_codes(stocked, stocked.tables["airlines"], stocked.read(AIRLINES))
    assert stocked.read(FLIGHTS).isEmpty() and stocked.read(AIRLINES).isEmpty()


def test_two_airports_can_swap_codes(spark, stocked):
    swap_df = make_df_from_tuples(
        spark, [("AAA", "BBB"), ("BBB", "AAA")], old_iata="string", iata="string"
    )
    cascade.update_codes(stocked, AIRPORTS, swap_df)
    assert_rows(
        stocked.read(FLIGHTS).select(*ROUTE_COLUMNS),
        [("BBB", "AAA"), ("BBB", "AAA"), ("BBB", "CCC")],
    )
    assert stocked.read(AIRPORTS).filter("iata = 'AAA'").first().name == "BBB Field"


def test_rejects_code_changes_that_are_not_one_to_one(spark, stocked):
    version_before = stocked.version
    for changes in (
        [("AAA", "BBB")],
        [("AAA", "NEW"), ("AAA", "TWO")],
        [("AAA", None)],
        [("AAA", "LONG")],
    ):
        with pytest.raises(ValueError, match="one to one"):
            cascade.update_codes(
                stocked,
                AIRPORTS,
                make_df_from_tuples(spark, changes, old_iata="string", iata="string"),
            )
    assert stocked.version == version_before


def test_detects_only_unambiguous_code_changes(spark):
    names_by_code = {
        "AAA": "Clear",
        "BBB": "Twin",
        "CCC": "Twin",
        "DDD": "Torn",
        "EEE": "Rival",
        "FFF": "Other rival",
    }
    incoming_rows = [
        ("A2A", "Clear"),
        ("A2A", "Clear"),
        ("BBB", "Clear"),
        ("LONG", "Clear"),
        ("B2B", "Twin"),
    ]
    incoming_rows += [
        ("D2D", "Torn"),
        ("D3D", "Torn"),
        ("E2E", "Rival"),
        ("E2E", "Other rival"),
    ]
    stored_df = make_table_df(
        spark,
        AIRPORTS,
        [airport(code, name=name) for code, name in names_by_code.items()],
    )
    incoming_df = make_table_df(
        spark, RAW_AIRPORTS, [airport(code, name=name) for code, name in incoming_rows]
    )
    assert_rows(cascade.detect_code_changes(stored_df, incoming_df), [("AAA", "A2A")])


def test_convert_miles_is_idempotent(spark, stocked, december_untouched):
    stocked.append(
        FLIGHTS,
        make_table_df(spark, FLIGHTS, [make_flight(flight_number=2, distance=691)]),
    )
    assert_rows(convert_miles(stocked), [("XA", 4, 1, 1)])
    assert_rows(convert_miles(stocked), [("XA", 4, 0, 0)])
    distances_df = stocked.read(FLIGHTS).selectExpr("double(distance)", "is_long_haul")
    assert_rows(distances_df, [(1112.057, True), *[(500.0, False)] * 3])


def test_compacts_partitions_and_tables_over_folder_limit(
    spark, stocked, december_untouched
):
    stocked.append(FLIGHTS, make_table_df(spark, FLIGHTS, [make_flight()] * 3))
    stocked.append(AIRPORTS, make_table_df(spark, AIRPORTS, [airport("NEW")]))
    compact(stocked, max_folders=1)
    compacted_dfs = stocked.read(FLIGHTS, JANUARY), stocked.read(AIRPORTS)
    assert [(df.count(), len(df.inputFiles())) for df in compacted_dfs] == [
        (5, 1),
        (4, 1),
    ]


def test_merge_into_totals_is_idempotent(spark, stocked):
    totals.build_totals(stocked)
    batch_df = make_table_df(
        spark, FLIGHTS, [make_flight(departure_delay=30, arrival_hour=None)]
    )
    assert [
        totals.merge_into_totals(stocked, batch_df, "batch-1") for _ in range(2)
    ] == [True, False]
    expected = [
        ("XA", parse_date("2024-01-01"), 3, 0, 1, 4, 10.0),
        ("XA", parse_date("2023-12-01"), 1, 0, 0, 2, 0.0),
    ]
    assert_rows(totals.read_totals(stocked), expected)


def test_compacts_only_partitions_with_small_files(spark, stocked):
    for _ in range(2):
        stocked.append(FLIGHTS, make_table_df(spark, FLIGHTS, [make_flight()]))
    rows_before = stocked.read(FLIGHTS).collect()
    december_folders = stocked.folders(FLIGHTS, {"2023-12-01"})
    compact_small_files(stocked, FLIGHTS, target_bytes=1000)
    assert len(get_file_sizes(stocked, FLIGHTS)["2024-01-01"]) == 3
    compact_small_files(stocked, FLIGHTS)
    assert len(get_file_sizes(stocked, FLIGHTS)["2024-01-01"]) == 1
    assert stocked.folders(FLIGHTS, {"2023-12-01"}) == december_folders
    assert_rows(stocked.read(FLIGHTS), rows_before)


def test_load_drops_uses_concurrent_writers_and_restores_session_config(
    spark, stocked, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer, path):
        if "table=flights" in path:
            writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(writer, path)

    raw_flights_df = make_table_df(spark, RAW_FLIGHTS, [make_raw_flight()])
    batch = Batch(
        raw_flights_df,
        make_table_df(spark, RAW_AIRPORTS, []),
        make_table_df(spark, RAW_AIRLINES, []),
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    load_drops(stocked, batch)
    assert len(writer_limits) == 3 and min(writer_limits) >= 12
    assert spark.conf.get(config_key) == "0"


def test_retract_requires_loaded_drop_and_is_idempotent(spark, stocked):
    rows_before = stocked.read(FLIGHTS).collect()
    raw_flights_df = make_table_df(spark, RAW_FLIGHTS, [make_raw_flight()])
    assert not retract(stocked, raw_flights_df, parse_date("2024-02-03"))
    load_drops(
        stocked,
        Batch(
            raw_flights_df,
            make_table_df(spark, RAW_AIRPORTS, []),
            make_table_df(spark, RAW_AIRLINES, []),
        ),
    )
    assert [
        retract(stocked, raw_flights_df, parse_date("2024-02-03")) for _ in range(2)
    ] == [True, False]
    assert_rows(stocked.read(FLIGHTS), rows_before)


@pytest.mark.parametrize("merge", [merging.append_unseen, merging.apply_corrections])
def test_merge_writes_one_file_per_month_regardless_of_shuffle_partitions(
    spark, stocked, configure, merge
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    months = [f"2024-0{month}-01" for month in (3, 4, 5)]
    rows = [
        make_flight(flight_date=date, flight_number=number, drop_date="2024-06-03")
        for date in months
        for number in range(40)
    ]
    merge(stocked, make_table_df(spark, CANDIDATES, rows))
    file_sizes = get_file_sizes(stocked, FLIGHTS)
    assert [len(file_sizes[month]) for month in months] == [1, 1, 1]
    assert stocked.read(FLIGHTS, months).count() == len(rows)


def test_large_month_partition_is_written_by_multiple_tasks(spark, store, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    flights_df = make_table_df(
        spark, FLIGHTS, [make_flight(flight_number=number) for number in range(4000)]
    ).repartition(8)
    assert (
        store.append(FLIGHTS, repartition_for_write(flights_df, FLIGHTS)).count()
        == 4000
    )
    assert len(get_file_sizes(store, FLIGHTS)["2024-01-01"]) > 2
