"""Exactly-once upserts from a stream into a keyed table."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.session import is_local, temporary_settings
from ledgerclose.sources.folders import Folder
from ledgerclose.sources.keyed_table import KeyedTable

# State never expires, so store it on disk instead of the heap. Session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session config at startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class IngestOptions:
    """Trigger and batch size options for ingesting new files.

    By default the query processes all available files and stops. With an ``interval`` such as
    ``"1 minute"``, it polls for new files at that interval until stopped.
    """

    interval: str | None = None
    files_per_batch: int | None = None


CATCH_UP = IngestOptions()


def deduplicate_stream(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by key, storing only the keys as state.

    Spark has no map-side combine for streaming deduplication. Rows are therefore deduplicated per
    input split first, so at most one row per key and split reaches the global deduplication.
    """
    with_split_id = df.withColumn("_split", F.spark_partition_id())
    return (
        with_split_id.dropDuplicates([*keys, "_split"])
        .drop("_split")
        .dropDuplicates(keys)
    )


def upsert_stream(
    stream: DataFrame,
    table: KeyedTable,
    folder: Folder,
    intake: IngestOptions,
    transform_batch: Callable[[DataFrame, int], DataFrame] = lambda batch, _: batch,
    delete_where: Column | None = None,
    output_mode: str = "update",
    task_factor: float | None = None,
) -> DataFrame:
    """Upsert each transformed micro-batch into the table, and return the table when the query ends.

    Progress is saved in the folder's ``checkpoint`` directory. Merges are idempotent by batch ID,
    so a batch that Spark replays after a restart leaves the table unchanged.

    A stream that aggregates in its scan stage can set ``task_factor`` to keep tasks small. It
    multiplies the usual partition count for both the state and the file scans.
    """
    if table.commits and not folder.has("checkpoint"):
        raise RuntimeError(
            f"{folder.path} holds a table but no checkpoint; use a new folder"
        )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            drain_batch(batch)
        else:
            table.merge(batch_id, transform_batch(batch, batch_id), delete_where)

    trigger = (
        {"processingTime": intake.interval}
        if intake.interval
        else {"availableNow": True}
    )
    with _QUERY_START_LOCK, temporary_settings(
        folder.spark, _state_settings(folder.spark, task_factor)
    ):
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(merge_batch)
            .trigger(**trigger)
            .start(checkpointLocation=f"{folder.path}/checkpoint")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def drain_batch(batch: DataFrame) -> None:
    """Fully consume a replayed batch, because Spark commits its state only when it is read."""
    batch.write.format("noop").mode("overwrite").save()


def _state_settings(spark: SparkSession, task_factor: float | None) -> dict[str, str]:
    settings = {
        key: spark.conf.get(key, value) for key, value in STATE_STORE_DEFAULTS.items()
    }
    partitions_key = "spark.sql.shuffle.partitions"
    if is_local(spark):
        # Each batch opens and commits one state store per partition, so having more partitions
        # than cores only adds overhead.
        settings[partitions_key] = str(spark.sparkContext.defaultParallelism)
    if task_factor:
        num_tasks = ceil(
            task_factor
            * int(settings.get(partitions_key) or spark.conf.get(partitions_key))
        )
        settings[partitions_key] = settings["spark.sql.files.minPartitionNum"] = str(
            num_tasks
        )
    return settings
