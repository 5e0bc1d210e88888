"""Exactly-once streaming sinks: custom `foreachBatch`, Parquet append and complete-mode overwrite."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txnrisk.sources.batch_log import BatchId, BatchLog
from txnrisk.sources.outputs import OutputFolder
from txnrisk.workspace import exists, small_table

SMALL_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a callable that reads its current output."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read its result."""
        self.query.awaitTermination()
        return self.result()


def get_output_log(
    spark: SparkSession, folder: str, name: str, schema: str, **options
) -> BatchLog:
    """Return the batch log for a job's Parquet output table `name`."""
    return BatchLog(
        spark, OutputFolder(folder).path(f"{name}/batch="), schema, **options
    )


def read_stream_output(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a stream's Parquet output, or return an empty DataFrame if no batch has been written yet."""
    empty_df = small_table(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(path).select(empty_df.columns)
        if exists(spark, path)
        else empty_df
    )


def _build_stream_writer(
    stream_df: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", OutputFolder(folder).path("checkpoint")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    stream_df: DataFrame,
    folder: str,
    interval: str | None,
    batch_handler: Callable[[DataFrame, BatchId], None],
) -> StreamingQuery:
    """Call `batch_handler` on each micro-batch. The handler must be idempotent, as batches may be replayed."""
    query_id_future: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_handler(batch_df, BatchId(query_id_future.result(), batch_number))

    query = (
        _build_stream_writer(stream_df, folder, interval)
        .foreachBatch(process_batch)
        .start()
    )
    query_id_future.set_result(query.id)
    return query


def append_to_table(
    stream_df: DataFrame, folder: str, name: str, interval: str | None
) -> StreamJob:
    """Append a stream to a Parquet table using Spark's transactional file sink."""
    path = OutputFolder(folder).path(name)
    query = (
        _build_stream_writer(stream_df, folder, interval).format("parquet").start(path)
    )
    return StreamJob(
        query,
        lambda: read_stream_output(stream_df.sparkSession, path, stream_df.schema),
    )


def _limit_state_partitions(stream_df: DataFrame) -> DataFrame:
    """Rebind the stream to an isolated session that limits the number of state partitions committed per batch."""
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    isolated_session.conf.set("spark.sql.shuffle.partitions", SMALL_STATE_PARTITIONS)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def overwrite_each_batch(
    aggregated_df: DataFrame, folder: str, name: str, interval: str | None
) -> StreamJob:
    """Overwrite a small table with the complete result of a streaming aggregation after each micro-batch."""
    output_folder = OutputFolder(folder)

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        output_folder.write_table(name, batch_df)

    writer = _build_stream_writer(
        _limit_state_partitions(aggregated_df), folder, interval
    )
    query = writer.outputMode("complete").foreachBatch(overwrite_table).start()
    return StreamJob(
        query,
        lambda: read_stream_output(
            aggregated_df.sparkSession, output_folder.path(name), aggregated_df.schema
        ),
    )
