"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import changed_setting, is_local
from skyledger.sources.files import NO_CHECKSUM_OPTIONS

CheckpointFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TARGET_FILE_BYTES = 2**26
_TASK_BYTES = 2**23
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing else uses."""
    return f"{_get_checkpoint_dir(spark)}/skyledger/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so that they are computed only once.

    This truncates lineage and survives executor loss. Unlike ``DataFrame.checkpoint``, the copy is columnar
    and has a known size, so downstream steps can prune columns and pick join strategies from actual sizes.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Materialize a high-cardinality aggregation, where nearly every input row is its own group.

    Such tasks hold their entire input in memory, at roughly 20 times its Parquet size. To bound task
    size, the number of tasks scales with the input, both before and after the shuffle.
    """
    spark = rows.sparkSession
    known_bytes = sum(
        size for size in _estimate_input_sizes(rows) if size < _UNKNOWN_SIZE_BYTES
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), known_bytes // _TASK_BYTES
    )
    with small_splits(spark), changed_setting(
        spark, "spark.sql.shuffle.partitions", str(num_partitions)
    ):
        return materialize(rows)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file split size so that each task's rows fit in memory."""
    split_bytes = min(
        _TASK_BYTES, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    with changed_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        yield


@contextmanager
def workspace(spark: SparkSession, **options: str) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints intermediate results to a directory that is deleted on exit.

    The job's final result must not depend on these checkpoints, so call ``materialize`` on it inside the block.
    Each step's shuffle files are cleaned up as soon as it is written, which limits disk usage to one step's worth.
    ``options`` are passed to the Parquet writer.
    """
    workspace_dir = new_scratch_path(spark, "steps")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(workspace_dir)
    with changed_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        try:
            yield lambda rows: _write_and_read(
                rows, f"{workspace_dir}/{uuid.uuid4().hex}", **options
            )
        finally:
            hadoop_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(hadoop_path, True)


def _write_and_read(rows: DataFrame, path: str, **options: str) -> DataFrame:
    # Parquet has its own checksums, so skip the .crc sidecar files on mounted file systems.
    _coalesce_small_partitions(rows).write.options(
        **NO_CHECKSUM_OPTIONS, **options
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _coalesce_small_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to avoid writing one small file per shuffle partition when AQE coalescing is disabled."""
    spark = rows.sparkSession
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        return rows
    num_files = max(
        spark.sparkContext.defaultParallelism,
        sum(_estimate_input_sizes(rows)) // _TARGET_FILE_BYTES,
    )
    return (
        rows.repartition(num_files)
        if 2 * num_files < int(spark.conf.get("spark.sql.shuffle.partitions"))
        else rows
    )


def _estimate_input_sizes(rows: DataFrame) -> list[int]:
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    ]
