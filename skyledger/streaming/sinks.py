"""Streaming sinks that write micro-batches to the store exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct
from pyspark.sql.streaming import DataStreamWriter

from skyledger.schemas import Table
from skyledger.sources.store import Change, Replace, Store


def build_store_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    build_changes: Callable[[DataFrame], Sequence[Change]],
) -> DataStreamWriter:
    """Build a writer that commits ``build_changes(batch_df)`` once per micro-batch.

    The batch ID is committed with its rows, so a batch replayed after a restart is detected.
    The checkpoint is kept inside the store, since neither is valid without the other.
    ``build_changes`` may persist the batch, which is unpersisted after the commit.
    The caller sets the trigger and starts the query.
    """
    query_id_key = f"stream/{name}/checkpoint"
    batch_id_key = f"stream/{name}/batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark stores the query ID in the checkpoint, so it identifies which checkpoint the batch IDs belong to.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        store.refresh()
        last_batch_id = store.mark(batch_id_key)
        if last_batch_id is not None and (
            query_id != store.mark(query_id_key) or batch_id < last_batch_id
        ):
            raise RuntimeError(
                f"The checkpoint of {name} doesn't match the store; it was lost or replaced."
            )
        if batch_id == last_batch_id:
            # The batch is already committed, but Spark rebuilds its state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        try:
            store.commit(
                *build_changes(batch_df),
                marks={query_id_key: query_id, batch_id_key: batch_id},
            )
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )


def build_upsert_writer(
    aggregated_df: DataFrame, store: Store, table: Table, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation into ``table``."""
    value_struct = struct(*(name for name in table.columns if name not in keys))

    def upsert_batch(updates_df: DataFrame) -> list[Change]:
        if table.monthly_by and store.folders(table):
            # Finding the affected partitions evaluates the batch, so cache it to run the aggregation only once.
            updates_df.persist()
        months = store.months_touched(table, updates_df)
        existing_df = store.read(table, months).select(*keys, value_struct.alias("old"))
        joined_df = existing_df.join(
            updates_df.select(*keys, value_struct.alias("new")), list(keys), "full"
        )
        return [
            Replace(
                table,
                joined_df.withColumn("now", coalesce("new", "old")).select(
                    *keys, "now.*"
                ),
                months,
            )
        ]

    return build_store_writer(
        aggregated_df, store, table.name, upsert_batch
    ).outputMode("update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
