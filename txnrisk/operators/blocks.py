"""Training rows packed into matrix blocks, for algorithms that make multiple passes over the data.

Each block belongs to one part. It stores either real rows (features followed by the label) or a spec for
generating synthetic rows: line segments, the number of points to sample on them, and a seed. A spec is several
times smaller than its rows, and generating them is faster than reading them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import vector
from txnrisk.operators.arrays import groups, to_matrix
from txnrisk.schema import LABEL, PART, feature_columns
from txnrisk.workspace import cached, small_batches

MAX_COLLECTED_TASKS = 64
COALESCED_TASKS = 8

# Small enough for a chunk's working set to fit in the CPU cache.
_ROWS_PER_CHUNK = 3000
# Large enough to amortize the per-block overhead on each pass.
_CONCAT_BUFFER_BYTES = 1 << 20
_TOTALS_SCHEMA = "key bigint, total binary"

# Maps a block's part, features and labels to (integer key, array) pairs that are summed by key.
BlockAggregator = Callable[
    [int, np.ndarray, np.ndarray], Iterable[tuple[int, np.ndarray]]
]


def generate_synthetic_rows(
    segments: pa.BinaryScalar, spec: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample rows uniformly between segment endpoints. Return the rows, segment indices and interpolation weights."""
    endpoints = np.frombuffer(segments.as_buffer()).reshape(2, -1, spec["width"])
    rng = np.random.default_rng(spec["seed"])
    n_draws = spec["n_draws"]
    segment_indices = rng.integers(endpoints.shape[1], size=n_draws)
    weights = rng.random(n_draws)
    rows = (endpoints[1] - endpoints[0]).take(segment_indices, axis=0)
    rows *= weights[:, None]
    rows += endpoints[0].take(segment_indices, axis=0)
    return rows, segment_indices, weights


def to_feature_vectors(payments: DataFrame) -> DataFrame:
    """Assemble valid payments into vectors that `unpacked` reads directly, so a single pass can skip packing."""
    return payments.select(
        PART, vector([*feature_columns(payments.columns), LABEL]).alias("values")
    )


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (part, matrix) pairs from batches of packed blocks or of `to_feature_vectors` output."""
    for batch in batches:
        if "values" in batch.column_names:
            rows = to_matrix(batch["values"])
            yield from (
                (part, rows[indices])
                for part, indices in groups(batch[PART].to_numpy())
            )
            continue
        for block, matrix in zip(
            batch.drop_columns("matrix").to_pylist(), batch["matrix"]
        ):
            if block["n_draws"] is None:
                yield block[PART], np.frombuffer(matrix.as_buffer()).reshape(
                    -1, block["width"]
                )
            else:
                yield block[PART], generate_synthetic_rows(matrix, block)[0]


def _concat_by_part(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Concatenate small matrices by part, flushing whenever the buffered size reaches `_CONCAT_BUFFER_BYTES`."""
    buffers, buffered_bytes = defaultdict(list), 0

    def flush() -> Iterator[tuple[int, np.ndarray]]:
        while buffers:
            part, matrices = buffers.popitem()
            yield part, np.concatenate(matrices)

    for part, matrix in unpacked(batches):
        buffers[part].append(matrix)
        buffered_bytes += matrix.nbytes
        if buffered_bytes >= _CONCAT_BUFFER_BYTES:
            yield from flush()
            buffered_bytes = 0
    yield from flush()


def _pack_blocks(
    df: DataFrame, to_matrices: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]]
) -> DataFrame:
    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in to_matrices(batches):
            yield pa.record_batch(
                {PART: [part], "width": [matrix.shape[1]], "matrix": [matrix.tobytes()]}
            )

    packed = df.mapInArrow(
        serialize_blocks, f"{PART} bigint, width bigint, matrix binary"
    )
    return packed.selectExpr("*", "bigint(NULL) AS n_draws", "bigint(NULL) AS seed")


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """Pack `to_feature_vectors` output into blocks of at most one Arrow batch each.

    A cached block is transferred to Python as one byte buffer, several times faster than its individual rows.
    """
    return _pack_blocks(vectors, unpacked)


def _sum_by_key(pairs: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for key, values in pairs:
        totals[key] = totals.get(key, 0.0) + values
    return totals


def _serialize_totals(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if totals:
        yield pa.record_batch(
            {
                "key": list(totals),
                "total": [total.tobytes() for total in totals.values()],
            }
        )


def _deserialize_totals(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (row["key"], np.frombuffer(row["total"]))
        for batch in batches
        for row in batch.to_pylist()
    )


@dataclass(frozen=True)
class SingleBlock:
    """An in-memory alternative to `CachedBlocks` for fitting within a single task. All rows belong to part 0."""

    rows: np.ndarray
    feature_names: tuple[str, ...]

    def add_up(self, aggregator: BlockAggregator) -> dict[int, np.ndarray]:
        return _sum_by_key(aggregator(0, self.rows[:, :-1], self.rows[:, -1]))

    def thinned(self, stride: int) -> nullcontext[SingleBlock]:
        return nullcontext(SingleBlock(self.rows[::stride], self.feature_names))


class CachedBlocks:
    """A context manager that caches blocks on the executors. Lost blocks are recomputed.

    While active, blocks are sent to Python in small batches, so worker memory is independent of partition size.
    """

    def __init__(self, blocks: DataFrame, feature_names: tuple[str, ...]):
        self.frame = blocks
        self.feature_names = feature_names

    def __enter__(self) -> CachedBlocks:
        with ExitStack() as stack:
            stack.enter_context(small_batches(self.frame.sparkSession))
            stack.enter_context(cached(self.frame))
            self._held = stack.pop_all()
        return self

    def __exit__(self, *_) -> None:
        self._held.close()

    @cached_property
    def _n_tasks(self) -> int:
        return self.frame.select(PART).rdd.getNumPartitions()

    def thinned(self, stride: int) -> CachedBlocks:
        """Sample rows with probability 1 / `stride` and repack them into proportionally fewer partitions."""

        def sample_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, np.ndarray]]:
            rng = np.random.default_rng(TaskContext.get().partitionId())
            for part, matrix in unpacked(batches):
                sample = matrix[rng.random(len(matrix)) * stride < 1]
                if len(sample):
                    yield part, sample

        sampled = _pack_blocks(self.frame, sample_rows).repartition(
            max(self._n_tasks // stride, COALESCED_TASKS)
        )
        return CachedBlocks(_pack_blocks(sampled, _concat_by_part), self.feature_names)

    def add_up(self, aggregator: BlockAggregator) -> dict[int, np.ndarray]:
        """Apply `aggregator` to all blocks in one pass and sum the results by key.

        Each task computes partial sums for its partition. With many partitions, a second stage merges those sums,
        so the amount collected to the driver does not grow with the data.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_results = (
                aggregator(part, rows[:, :-1], rows[:, -1])
                for part, matrix in unpacked(batches)
                for rows in np.array_split(matrix, len(matrix) // _ROWS_PER_CHUNK + 1)
            )
            yield from _serialize_totals(
                _sum_by_key(chain.from_iterable(chunk_results))
            )

        def merge_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _serialize_totals(_sum_by_key(_deserialize_totals(batches)))

        totals = self.frame.mapInArrow(aggregate_partition, _TOTALS_SCHEMA)
        if self._n_tasks > MAX_COLLECTED_TASKS:
            # Shuffle by partition id: a retried task's totals may differ by rounding, but must be routed identically.
            by_task = totals.withColumn("task", F.spark_partition_id()).repartition(
                MAX_COLLECTED_TASKS, "task"
            )
            totals = by_task.mapInArrow(merge_totals, _TOTALS_SCHEMA)
        return _sum_by_key(_deserialize_totals(totals.toArrow().to_batches()))
