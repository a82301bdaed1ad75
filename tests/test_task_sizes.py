"""Tests that jobs holding rows in memory scale by task count rather than task size."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, col, expr, input_file_name, regexp_extract

from skyledger import scratch
from skyledger.catalog import QUERIES
from skyledger.plans.load.catch_up import LOAD_LOG, load_drops
from skyledger.plans.load.staging import Batch
from skyledger.plans.maintenance.layout import get_file_sizes, compact_small_files
from skyledger.schemas import FLIGHTS, RAW_AIRLINES, RAW_AIRPORTS, RAW_FLIGHTS, Table
from tests.compare import assert_rows
from tests.rows import make_raw_flight, make_flight, make_table_df, seed_store


@pytest.fixture
def stage_widths(spark):
    """Provide a function that runs a job and returns its result and the task count of each stage."""

    def run_job(job):
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result = job()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return result, [
            info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
        ]

    return run_job


@pytest.fixture
def large_delivery(spark, tmp_path, configure, monkeypatch):
    """Write a dataset with one duplicate flight that far exceeds the target task size but fits in one input split."""
    flight_numbers_df = spark.range(30_001, numPartitions=1).select(
        (col("id") % 30_000).cast("string").alias("flight_number")
    )
    flights_df = flight_numbers_df.crossJoin(
        broadcast(
            make_table_df(spark, RAW_FLIGHTS, [make_raw_flight()]).drop("flight_number")
        )
    )
    flights_df.write.parquet(f"{tmp_path}/raw_flights.parquet")
    for table in (RAW_AIRPORTS, RAW_AIRLINES):
        make_table_df(spark, table, []).write.parquet(
            f"{tmp_path}/{table.name}.parquet"
        )
    configure("spark.sql.files.minPartitionNum", "1")
    monkeypatch.setattr(scratch, "_TASK_BYTES", 2**13, raising=False)
    return str(tmp_path)


@pytest.fixture
def many_months(spark, tmp_path, configure, monkeypatch):
    """Provide a function that writes 6,000 flight variants, round-robin over 40 months, to a single-split file."""
    configure("spark.sql.files.minPartitionNum", "1")
    monkeypatch.setattr(scratch, "_TASK_BYTES", 2**13)

    def write_flights(table, base_row):
        overrides = {
            "flight_number": col("id"),
            "flight_date": expr("add_months(DATE '2020-01-15', int(id % 40))"),
        }
        df = spark.range(6_000, numPartitions=1).crossJoin(
            broadcast(make_table_df(spark, table, [base_row]))
        )
        df = df.withColumns(
            {name: value.cast(table.columns[name]) for name, value in overrides.items()}
        )
        df.drop("id").write.option("parquet.block.row.count.limit", 2_000).parquet(
            f"{tmp_path}/mixed"
        )
        return f"{tmp_path}/mixed"

    return write_flights


def count_rows_per_write_task(flights_df):
    task_id = regexp_extract(input_file_name(), r"/part-(\d+)", 1)
    return [
        count
        for _, count in flights_df.select(task_id.alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def test_multi_month_drops_are_loaded_in_small_tasks(spark, store, many_months):
    raw_flights_df = spark.read.parquet(many_months(RAW_FLIGHTS, make_raw_flight()))
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    load_drops(
        seed_store(store, []),
        Batch(
            raw_flights_df,
            make_table_df(spark, RAW_AIRPORTS, []),
            make_table_df(spark, RAW_AIRLINES, []),
        ),
    )
    assert_rows(
        store.read(LOAD_LOG).select("delivered", "committed", "flights_after"),
        [(6_000, 6_000, 6_000)],
    )
    assert count_rows_per_write_task(store.read(FLIGHTS)) == [2_000] * 3
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )


def test_multi_month_append_uses_small_tasks(spark, store, many_months):
    appended_df = store.append(
        FLIGHTS, spark.read.parquet(many_months(FLIGHTS, make_flight()))
    )
    assert count_rows_per_write_task(appended_df) == [2_000] * 3


def test_attached_flights_are_partitioned_by_month_in_small_tasks(store, many_months):
    store.attach({FLIGHTS: [many_months(FLIGHTS, make_flight())]})
    assert (
        count_rows_per_write_task(store.replace(FLIGHTS, store.read(FLIGHTS)))
        == [2_000] * 3
    )


def test_partition_rewrite_does_not_split_large_file(
    spark, store, many_months, stage_widths
):
    flights_df = spark.read.parquet(many_months(FLIGHTS, make_flight()))
    store.append(
        FLIGHTS,
        flights_df.withColumn("flight_date", expr("DATE '2024-01-15'")).coalesce(1),
    )
    rewritten_df, task_counts = stage_widths(
        lambda: store.replace(FLIGHTS, store.read(FLIGHTS))
    )
    assert task_counts == [1] and rewritten_df.count() == 6_000


def test_large_file_is_written_with_multiple_row_groups(spark, store, tmp_path):
    store.append(
        Table("numbers", {"id": "bigint"}), spark.range(1_200_000, numPartitions=1)
    )
    (parquet_path,) = tmp_path.rglob("part-*.parquet")
    assert pq.ParquetFile(parquet_path).num_row_groups == 3


def test_staged_rows_are_counted_in_small_tasks(spark, large_delivery, stage_widths):
    rows, task_counts = stage_widths(
        lambda: QUERIES["extract_and_stage"](spark, large_delivery).collect()
    )
    assert ("temp_flights", 30_001, 30_000) in rows
    assert max(task_counts) > 12
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_compaction_uses_one_task_per_month_without_shuffle(spark, store, stage_widths):
    months = ["2024-01-01", "2024-02-01", "2024-03-01"]
    for _ in range(2):
        store.append(
            FLIGHTS,
            make_table_df(
                spark, FLIGHTS, [make_flight(flight_date=month) for month in months]
            ),
        )
    expected = store.read(FLIGHTS).collect()
    _, task_counts = stage_widths(lambda: compact_small_files(store, FLIGHTS))
    assert task_counts == [3]
    assert [len(sizes) for sizes in get_file_sizes(store, FLIGHTS).values()] == [
        1,
        1,
        1,
    ]
    assert_rows(store.read(FLIGHTS), expected)


def test_compaction_keeps_attached_rows_exactly_once(spark, store, tmp_path):
    flights_df = make_table_df(
        spark,
        FLIGHTS,
        [make_flight(flight_date="2024-01-01"), make_flight(flight_date="2024-02-01")],
    )
    flights_df.union(
        make_table_df(spark, FLIGHTS, [make_flight(flight_date="2024-03-01")])
    ).write.parquet(f"{tmp_path}/older")
    store.attach({FLIGHTS: [f"{tmp_path}/older"]})
    for _ in range(2):
        store.append(FLIGHTS, flights_df)
    expected = store.read(FLIGHTS).collect()
    compact_small_files(store, FLIGHTS)
    assert [len(sizes) for sizes in get_file_sizes(store, FLIGHTS).values()] == [
        1,
        1,
        1,
    ]
    assert_rows(store.read(FLIGHTS), expected)


def test_duplicate_keys_are_detected_in_small_tasks(
    spark, large_delivery, stage_widths
):
    rows, task_counts = stage_widths(
        lambda: QUERIES["check_primary_keys"](spark, large_delivery).collect()
    )
    assert [(row.table_name, row.row_count, row.variants) for row in rows] == [
        ("raw_flights", 2, 1)
    ]
    assert max(task_counts) > 12
