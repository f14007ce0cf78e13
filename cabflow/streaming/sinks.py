"""Exactly-once sinks for micro-batches.

``foreachBatch`` output is written to ``<sink>/batch_id=<n>`` with overwrite:
when a batch is replayed after a failure (the checkpoint records which
batches committed), it replaces its own earlier partial output instead of
adding to it, so every row lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def batch_writer(sink: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def start_batch_sink(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into an idempotent per-batch Parquet sink."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(sink, transform))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batch_sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All rows a per-batch sink holds, without the batch folders as a column."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(sink)
