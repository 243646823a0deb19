"""Incrementally maintained result tables fed by Structured Streaming.

Each micro-batch is merged into the stored result with ``foreachBatch``: the
batch is aggregated, combined with the current result by key (an upsert
written as a full outer join), and the new result is committed as the
version named after the batch id.  When a restarted query replays a batch
whose version is already committed, the batch is skipped, so rows are
neither lost (the stream checkpoint tracks the files read) nor counted twice.
The result tables are aggregates (one row per key), so rewriting them per
batch costs far less than the batch itself on a large stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.sources import store

BatchStep = Callable[[DataFrame, "DataFrame | None", int], "dict[str, DataFrame]"]


def file_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in ``landing_dir``, read oldest first, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing_dir))


def version_name(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def fold_batch(batch: DataFrame, batch_id: int, result_root: str, step: BatchStep,
               result_name: str = "result") -> bool:
    """Merge one micro-batch into the stored result; a batch already committed is skipped.

    Returns whether the batch was applied.
    """
    spark = batch.sparkSession
    if store.has_version(spark, result_root, version_name(batch_id)):
        return False
    current = store.read_committed_or_none(spark, result_root, result_name)
    store.commit_tables(spark, result_root, step(batch, current, batch_id), version=version_name(batch_id))
    return True


def maintain(stream: DataFrame, result_root: str, checkpoint_dir: str, step: BatchStep,
             result_name: str = "result", available_now: bool = True) -> StreamingQuery:
    """Start a query that folds every micro-batch into the result table under ``result_root``.

    ``step(batch, current, batch_id)`` returns the tables to commit for the
    batch; it must include ``result_name`` (the new full result) and may add
    per-batch side outputs.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fold_batch(batch, batch_id, result_root, step, result_name)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_result(spark: SparkSession, result_root: str, result_name: str = "result") -> DataFrame | None:
    return store.read_committed_or_none(spark, result_root, result_name)
