"""Cluster utilities for shared storage, caching intermediate data and controlling parallelism."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.errors import MissingInputError, TxnRiskError

MAX_SKETCHES = 16_384
SMALL_BATCH_BYTES = 4 << 20

_RUN_NAME = f"txnrisk-{uuid.uuid4().hex}"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TABLES_TO_RELEASE: ContextVar[list[DataFrame]] = ContextVar("tables to release")

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_CONF_LOCK = Lock()
# Per session: the number of active `small_batches` contexts and the original config value to restore.
_BATCH_CONF_REFCOUNTS: dict[SparkSession, tuple[int, str | None]] = {}


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise TxnRiskError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnrisk-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in this process's subfolder of the shared checkpoint folder."""
    return f"{_get_shared_folder(spark)}/{_RUN_NAME}/{prefix}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` JVM objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a path or glob pattern matches anything, on any file system accessible to Spark."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path) or bool(file_system.globStatus(jvm_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern. Intended for patterns with few matches."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or []
    ]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list non-hidden, non-empty files in a `path` column, without reading their contents."""
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True).select(
        "path"
    )


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single file, overwriting it if it exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path, True)) as file:
        file.write(text.encode())


def require_path(spark: SparkSession, description: str, path: str) -> str:
    """Return the path if it exists; otherwise raise `MissingInputError` describing the expected input."""
    if not exists(spark, path):
        raise MissingInputError(f"There is no {description} at {path}.")
    return path


def cleanup_temp_folders(spark: SparkSession) -> None:
    """Delete this process's `new_temp_folder` paths, invalidating any DataFrames that read from them."""
    file_system, jvm_path = hadoop_path(
        spark, f"{_get_shared_folder(spark)}/{_RUN_NAME}"
    )
    file_system.delete(jvm_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder, so it is computed once and survives executor loss."""
    spark = rows.sparkSession
    path = new_temp_folder(spark, "table")
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[table] = path
    _TABLES_TO_RELEASE.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if path := _MATERIALIZED_PATHS.pop(table, None):
            file_system, jvm_path = hadoop_path(table.sparkSession, path)
            file_system.delete(jvm_path, True)


@contextmanager
def releasing_tables() -> Iterator[None]:
    """On exit, release the tables materialized in a block or function. Its results must not depend on them."""
    tables: list[DataFrame] = []
    token = _TABLES_TO_RELEASE.set(tables)
    try:
        yield
    finally:
        _TABLES_TO_RELEASE.reset(token)
        release(*tables)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python tuples. Using Arrow makes it a local relation that needs no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to a few MB within a `with` block. Query plans are unaffected.

    Very wide rows fill Spark's default 64 MB batches, and a worker holds several batches at once. Contexts in different
    threads may overlap; the session's original setting is restored when the last one exits.
    """
    with _BATCH_CONF_LOCK:
        ref_count, original_value = _BATCH_CONF_REFCOUNTS.get(spark) or (
            0,
            spark.conf.get(_BATCH_BYTES_CONF_KEY, None),
        )
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SMALL_BATCH_BYTES)
        _BATCH_CONF_REFCOUNTS[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _BATCH_CONF_LOCK:
            ref_count, original_value = _BATCH_CONF_REFCOUNTS.pop(spark)
            if ref_count > 1:
                _BATCH_CONF_REFCOUNTS[spark] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(_BATCH_BYTES_CONF_KEY)
            else:
                spark.conf.set(_BATCH_BYTES_CONF_KEY, original_value)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has fewer partitions than the default parallelism."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def limit_sketch_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count to limit the number of quantile sketches that a single task has to merge."""
    return rows.coalesce(MAX_SKETCHES)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so small stages do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
