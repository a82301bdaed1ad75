"""Tests that intermediate results are written to storage shared by all executors."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.scratch import materialize, new_scratch_path, workspace
from skyledger.sources.jdbc import embedded_database


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession for a cluster with remote executors."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(path.startswith(checkpoint_uri) for path in files)


def test_workspace_cleans_up_only_its_own_tables(spark):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "skyledger"
    existing_df = materialize(spark.range(2))
    paths_before = set(scratch_dir.iterdir())
    with workspace(spark) as save:
        result_df = materialize(save(spark.range(5)).filter("id > 1"))
        assert len(set(scratch_dir.iterdir()) - paths_before) == 2
    assert len(set(scratch_dir.iterdir()) ^ paths_before) == 1
    assert (existing_df.count(), result_df.count()) == (2, 3)


def test_small_table_file_count_is_bounded_without_adaptive_coalescing(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(
        "spark.sql.shuffle.partitions", str(5 * spark.sparkContext.defaultParallelism)
    )
    counts_df = materialize(spark.range(1000).groupBy("id").count())
    assert (
        counts_df.count() == 1000
        and len(counts_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    )


def test_scratch_paths_are_unique_under_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (new_scratch_path(session, "rows") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/skyledger/rows-"
    )


def test_cluster_session_does_not_fall_back_to_local_storage():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "rows")
    with pytest.raises(
        RuntimeError, match="spark.skyledger.jdbc.url"
    ), embedded_database(make_fake_cluster_session({})):
        pass
