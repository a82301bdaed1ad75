"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile longer methods, so fall back from whole-stage to per-operator codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load generates more classes than the default of 100, and a stream reuses its classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A commit caches its batch only briefly, so compression would cost more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Sketch aggregates keep a buffer per route; the default of 128 would trigger sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Streams keep state per aircraft, so use RocksDB to avoid having to fit it on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "skyledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` adds to them or overrides them."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
