"""Check that loads write every row exactly once across interruptions and reruns."""

import pytest

from skyledger.plans.load.catch_up import LOAD_LOG, load_drops
from skyledger.plans.load.commit import CONFLICT_STATS, commit_batch
from skyledger.plans.load.landing import LoadResult, load_new_files
from skyledger.plans.load.replay import release_quarantined
from skyledger.plans.load.staging import Batch, stage_batch
from skyledger.plans.reports.flight_time import FLIGHT_TIME_CHART
from skyledger.schemas import (
    AIRPORTS,
    AIRPORTS_QUARANTINE,
    FLIGHTS,
    FLIGHTS_QUARANTINE,
    FLIGHTS_REJECTED,
    HANDLED_FILES,
    RAW_AIRLINES,
    RAW_AIRPORTS,
    RAW_FLIGHTS,
    REJECTION_FIELDS,
    STAGING_TABLES,
    TEMP_FLIGHTS,
)
from skyledger.sources.files import FileSystem
from skyledger.sources.store import Store
from tests.compare import assert_rows
from tests.rows import (
    FLIGHT_HEADER,
    airline,
    airport,
    make_csv_line,
    parse_date,
    make_raw_flight,
    make_flight,
    make_table_df,
    seed_store,
    write_files,
)

TODAY = parse_date("2024-10-03")
TOMORROW = parse_date("2024-10-04")

LANDING_FILES = {
    "incoming/flights_1.csv": [
        FLIGHT_HEADER,
        make_csv_line("AAA-NEW", flight_number="2"),
        make_csv_line("AAA-NEW", flight_number="2"),
        make_csv_line("AAA-???", flight_number="3"),
        make_csv_line(flight_number="4", flight_date="never"),
    ],
    "incoming/airports_1.csv": [
        "iata,name,city,latitude,longitude",
        "NEW,New Field,Nowhere,1,1",
        "AAA,A,Alpha,0,0",
    ],
    "incoming/manifest.csv": ["files", "2"],
}


def make_batch(spark, flights=(), airports=(), airlines=()) -> Batch:
    rows_by_table = {
        RAW_FLIGHTS: flights,
        RAW_AIRPORTS: airports,
        RAW_AIRLINES: airlines,
    }
    return Batch(
        *(
            make_table_df(spark, table, rows).coalesce(1)
            for table, rows in rows_by_table.items()
        )
    )


def test_load_recovers_from_failure_before_each_commit(
    spark, store, tmp_path, monkeypatch
):
    seed_store(store, [make_flight()])
    landing_dir = write_files(tmp_path / "landing", LANDING_FILES)
    original_rename = FileSystem.rename
    attempted_paths = set()

    def fail_on_first_attempt(fs, temp_path, manifest_path):
        if manifest_path not in attempted_paths:
            attempted_paths.add(manifest_path)
            raise ConnectionError
        original_rename(fs, temp_path, manifest_path)

    monkeypatch.setattr(FileSystem, "rename", fail_on_first_attempt)
    result = None
    while result is None:
        try:
            result = load_new_files(spark, landing_dir, store.root, TODAY)
        except ConnectionError:
            assert len(attempted_paths) < 20, "The restarts make no progress."

    final_store = Store(spark, store.root)
    assert not result.skipped and [result.chart_folder] == final_store.folders(
        FLIGHT_TIME_CHART
    )
    assert_rows(final_store.read(FLIGHT_TIME_CHART), [("XA", "XA Air", 3, 6, 6.06)])
    assert_rows(final_store.read(FLIGHTS).select("flight_number"), [(1,), (2,), (2,)])
    assert_rows(
        final_store.read(FLIGHTS_QUARANTINE).select(*REJECTION_FIELDS),
        [("destination airport not found", TODAY)],
    )
    assert_rows(
        final_store.read(FLIGHTS_REJECTED).select(*REJECTION_FIELDS),
        [("flight_date is null", TODAY)],
    )
    assert_rows(
        final_store.read(AIRPORTS).select("iata"),
        [("AAA",), ("BBB",), ("CCC",), ("NEW",)],
    )
    assert_rows(final_store.read(AIRPORTS_QUARANTINE).select("iata"), [("NEW",)])
    assert_rows(
        final_store.read(CONFLICT_STATS).select("staged", "conflicted", "inserted"),
        [(2, 1, 1), (0, 0, 0)],
    )
    assert_rows(
        final_store.read(HANDLED_FILES).select("file_path"),
        [(path,) for path in LANDING_FILES],
    )
    assert final_store.read(final_store.tables["cancelled_pct_by_airport"]).count() == 2
    assert not any(final_store.folders(table) for table in STAGING_TABLES)

    assert load_new_files(spark, landing_dir, store.root, TOMORROW) == LoadResult(
        skipped=True
    )
    assert Store(spark, store.root).version == final_store.version


def test_restaging_overwrites_staged_batch(spark, store):
    stage_batch(store, make_batch(spark, [make_raw_flight(flight_number="1")]))
    stage_batch(store, make_batch(spark, [make_raw_flight(flight_number="2")]))
    assert_rows(store.read(TEMP_FLIGHTS).select("flight_number"), [(2,)])


def test_skip_known_deduplicates_flights(spark, store):
    records = [make_raw_flight(flight_number=number) for number in ("1", "2", "2", "?")]
    stage_batch(
        seed_store(store, [make_flight()]), make_batch(spark, records), skip_known=True
    )
    commit_batch(store, TODAY)
    assert_rows(store.read(FLIGHTS).select("flight_number"), [(1,), (2,)])
    assert store.read(FLIGHTS_REJECTED).count() == 1


def test_partial_commit_blocks_staging_and_resumes_with_original_date(spark, store):
    stage_batch(
        seed_store(store),
        make_batch(spark, [make_raw_flight(), make_raw_flight(airline="??")]),
    )
    commit_batch(store, TODAY, stop_after="flights")
    assert store.read(FLIGHTS).count() == 1 and not store.folders(FLIGHTS_QUARANTINE)
    with pytest.raises(RuntimeError, match="partly committed"):
        stage_batch(store, make_batch(spark))

    reopened_store = Store(spark, store.root)
    assert commit_batch(reopened_store, TOMORROW)
    assert not commit_batch(reopened_store, TOMORROW)
    assert reopened_store.read(FLIGHTS).count() == 1
    assert_rows(
        reopened_store.read(FLIGHTS_QUARANTINE).select(*REJECTION_FIELDS),
        [("airline not found", TODAY)],
    )


def test_drops_load_once_and_late_arriving_codes_release_quarantined_flights(
    spark, store
):
    march = parse_date("2024-03-03")
    april = parse_date("2024-04-03")
    march_records = [
        make_raw_flight("AAA-NEW", distance=None, drop_date=march),
        make_raw_flight("AAA-NEW", airline="??", drop_date=march),
    ]
    april_records = [
        make_raw_flight("AAA-NEW", drop_date=april),
        make_raw_flight(tail_number=None, drop_date=april),
    ]
    load_drops(
        seed_store(store),
        make_batch(spark, march_records, airlines=[airline("XB", drop_date=march)]),
    )
    load_drops(
        store,
        make_batch(
            spark,
            march_records + april_records,
            airports=[airport("NEW", 0, 1, drop_date=april)],
        ),
    )
    assert_rows(
        store.read(LOAD_LOG),
        [(march, 0, 1, 2, 0, 0, 2, 0, 0), (april, 1, 0, 2, 1, 0, 0, 1, 1)],
    )

    for _ in range(2):
        release_quarantined(store)
        assert_rows(
            store.read(FLIGHTS).selectExpr("double(distance)"), [(500.0,), (111.195,)]
        )
        assert_rows(
            store.read(FLIGHTS_QUARANTINE).select(*REJECTION_FIELDS),
            [("airline not found", march)],
        )
