"""DataFrame helpers shared by the operators: document keys, joins, Arrow UDFs and checkpointing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from txnrisk.functions.columns import evaluate_once, random_fraction
from txnrisk.llm.texts import BLOCK_BYTES, iter_block_slices, sanitize_utf8
from txnrisk.workspace import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key(*extra_cols: str) -> Column:
    """Build a join key from the document id and text hash. As a struct, it also works for null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        *extra_cols,
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one `row` per `key`. Input columns are nested in the `row` struct to avoid name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("row")).dropDuplicates(
        ["key"]
    )


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate on its grouping keys, allowing Spark to split skewed keys across tasks.

    Skew join optimisation only applies when both sides come directly from a shuffle. Passing a key through a generator
    forces the aggregate to be reshuffled; otherwise each key's rows would stay in the task holding its aggregate.
    """
    return df.join(agg_df.withColumn(keys[0], evaluate_once(keys[0])), list(keys), how)


def sample_by_id(df: DataFrame, size: int, seed: int, salt: str) -> DataFrame:
    """Sample the `size` rows with the lowest id-based random `draw`. An oversampling pre-filter keeps the sort small."""
    fraction = (size + 10 * math.sqrt(size) + 100) / max(df.count(), 1)
    candidates = df.withColumn("draw", random_fraction(seed, salt, "doc_id")).where(
        F.col("draw") < fraction
    )
    return candidates.orderBy("draw", *df.columns).limit(size)


def make_text_udf(
    func: Callable[..., Any], result_type: str, max_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create a UDF over a text column and any extra columns. `func` receives them block by block as Arrow arrays."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *extra_cols = columns
        results = [
            pa.array(
                func(
                    sanitize_utf8(texts[block]),
                    *(column[block] for column in extra_cols),
                ),
                arrow_type,
            )
            for block in iter_block_slices(texts, max_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, result_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping[str, Any]]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to Arrow-convertible values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(run, schema)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` of `text`, or contains a single row."""
    for batch in batches:
        for block in iter_block_slices(batch.column("text"), max_bytes):
            yield batch[block]


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, so it survives executor loss, and delete its upstream shuffle files.

    By default, Spark keeps shuffle files until garbage collection, so a multi-stage job would need disk space for all
    of them at once. The cleanup setting does not affect the plans or results of other queries in the session.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP, previous_value)
