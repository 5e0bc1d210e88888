"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source is a stream of randomly ordered documents, split into fixed-size blocks. With weight w, block j is
released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is assigned the released block with the
earliest deadline, so after any t slots each source's block count differs from w * t by less than one.

With integer weights the schedule is periodic, with a period equal to the sum of the weights. One period is
precomputed, and each block's slot is then derived arithmetically, without a sequential pass over the corpus.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.errors import NotEnoughDataError, TxnRiskError
from txnrisk.functions.columns import random_bits
from txnrisk.llm.frames import (
    document_key,
    deduplicate_by_key,
    checkpoint_and_clean_shuffle,
)
from txnrisk.schema import DEFAULT_SEED
from txnrisk.workspace import small_table

BLOCK_SIZE = 4096
# A source's default weight is its size raised to this power, which downweights the largest sources.
SIZE_EXPONENT = 0.5
# Non-integer weights are scaled to this total and then rounded.
RESOLUTION = 10_000
# Limits on the size of the two broadcast tables and on the number of times a document is repeated.
MAX_SOURCES = 100_000
MAX_PERIOD = 1_000_000
MAX_EPOCHS = 1_000_000

Weights = Mapping[str | None, float]


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to integers in lowest terms, rounding only if they are fractional or too large."""
    if (
        not all(weight == int(weight) for weight in weights)
        or sum(weights) > MAX_PERIOD
    ):
        total = sum(weights)
        weights = [max(1, round(weight / total * RESOLUTION)) for weight in weights]
    divisor = math.gcd(*map(int, weights))
    return [int(weight) // divisor for weight in weights]


def earliest_deadline_first(int_weights: Sequence[int]) -> list[tuple[int, int]]:
    """Return the (source, block) pair for each slot in one period. Deadline ties go to the lowest source index."""
    period, schedule = sum(int_weights), []
    waiting = [(0, source, 0) for source in range(len(int_weights))]
    released = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(
                released,
                (-(-(block + 1) * period // int_weights[source]), source, block),
            )
        _, source, block = heapq.heappop(released)
        heapq.heappush(
            waiting, ((block + 1) * period // int_weights[source], source, block + 1)
        )
        schedule.append((source, block))
    return schedule


def _with_offsets(doc_sizes: DataFrame, n_docs: int, seed: int) -> DataFrame:
    """Add each document's `offset` in its source's stream. Running sums are bucketed by random key to avoid skew."""
    n_bits = max(1, n_docs.bit_length() // 2)
    df = doc_sizes.withColumn("draw", random_bits(seed, "mixing", "key"))
    df = df.withColumn("range", F.shiftright("draw", 64 - n_bits))
    by_source = Window.partitionBy("source_no").orderBy("range")
    totals = df.groupBy("source_no", "range").agg(F.sum("size").alias("total"))
    starts = totals.select(
        "source_no",
        "range",
        (F.sum("total").over(by_source) - F.col("total")).alias("before"),
    )
    by_range = (
        Window.partitionBy("source_no", "range")
        .orderBy("draw", "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("before") + F.sum("size").over(by_range) - F.col("size")
    return df.join(starts, ["source_no", "range"]).withColumn("offset", offset)


def _target_weights(
    weights: Weights | None, source_sizes: Mapping[str | None, int]
) -> dict[str | None, float]:
    """Validate the weights and return the positive ones, sorted by source name."""
    if weights is None or not source_sizes:
        weights = {source: size**SIZE_EXPONENT for source, size in source_sizes.items()}
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise TxnRiskError("Weights must be finite and not negative.")
    sources = sorted(
        (source for source in weights if weights[source]),
        key=lambda name: (name is None, name),
    )
    if missing := [source for source in sources if source not in source_sizes]:
        raise NotEnoughDataError(
            f"These sources have a weight but no documents: {missing}."
        )
    return {source: weights[source] for source in sources}


def _build_schedule(
    docs: DataFrame,
    weights: Weights | None,
    size: Column | None,
    block_size: int,
    n_slots: int | None,
    seed: int,
) -> DataFrame:
    spark = docs.sparkSession
    size = F.greatest(F.length("text") + 1 if size is None else size, F.lit(1)).cast(
        "long"
    )
    doc_sizes = docs.select(document_key("source").alias("key"), size.alias("size"))
    doc_sizes = checkpoint_and_clean_shuffle(
        doc_sizes.groupBy("key").agg(F.max("size").alias("size"))
    )
    totals = (
        doc_sizes.groupBy(F.col("key.source").cast("string"))
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise TxnRiskError(
            f"There are more than {MAX_SOURCES} sources. Merge them into fewer before mixing."
        )
    source_sizes = {source: total for source, total, _ in totals}
    weights = _target_weights(weights, source_sizes)
    int_weights = to_integer_weights(list(weights.values()))
    schedule = earliest_deadline_first(int_weights)
    period = max(1, sum(int_weights))
    if n_slots is None:
        n_slots = sum(-(-source_sizes[source] // block_size) for source in weights)
    quotas = [n_slots // period * weight * block_size for weight in int_weights]
    for source_no, _ in schedule[: n_slots % period]:
        quotas[source_no] += block_size
    streams = [
        (name, i, int_weights[i], source_sizes[name], quotas[i])
        for i, name in enumerate(weights)
    ]
    if over_epoch_limit := [
        name for name, _, _, length, quota in streams if quota > length * MAX_EPOCHS
    ]:
        raise NotEnoughDataError(
            f"These sources would be repeated more than {MAX_EPOCHS} times: {over_epoch_limit}."
        )

    streams = small_table(
        spark,
        streams,
        "source string, source_no int, part long, length long, quota long",
    )
    slots = small_table(
        spark,
        [(*entry, i) for i, entry in enumerate(schedule)],
        "source_no int, phase long, turn long",
    )
    weighted_docs = doc_sizes.join(
        F.broadcast(streams),
        F.col("key.source").cast("string").eqNullSafe(F.col("source")),
    )
    return (
        _with_offsets(weighted_docs, sum(n_docs for _, _, n_docs in totals), seed)
        .filter("offset < quota")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, (quota - 1 - offset) div length))")
        )
        .withColumn("first", F.expr("epoch * length + offset"))
        .withColumn("last", F.expr("least(first + size, quota) - 1"))
        .withColumn(
            "block",
            F.expr(f"explode(sequence(first div {block_size}, last div {block_size}))"),
        )
        .withColumn("phase", F.expr("block % part"))
        .join(F.broadcast(slots), ["source_no", "phase"])
        .selectExpr(
            "key",
            "source",
            f"part / {period}D AS weight",
            "epoch",
            "block",
            f"block * {period} div part AS release",
            f"((block + 1) * {period} + part - 1) div part AS deadline",
            f"block div part * {period} + turn AS slot",
            f"greatest(first - block * {block_size}, 0) AS slot_offset",
            f"greatest(block * {block_size} - first, 0) AS piece_start",
            f"least((block + 1) * {block_size}, last + 1) - greatest(block * {block_size}, first) AS piece_size",
        )
    )


def schedule_blocks(
    docs: DataFrame,
    weights: Weights | None = None,
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    n_slots: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a schedule that mixes documents by `source`, with one row per document piece in a block.

    The output has doc_id, source, the source's `weight`, `epoch`, the source's `block` with its `release`, `deadline`
    and `slot`, and the piece's `slot_offset` within the block, `piece_start` within the document and `piece_size`.
    All indices are zero-based. Every slot is filled exactly.

    `size` is the document size, for example in tokens, and defaults to the character count plus one for a separator.
    Sizes that are null or below 1 are treated as 1. By default the mix is as long as all its sources combined, so a
    source weighted below its share of the data is undersampled, while the others repeat in a new epoch. Sources
    without a weight are excluded, and null is treated as its own source. Rows are deduplicated by id, text and
    source. Empty input produces an empty schedule.
    """
    pieces = _build_schedule(docs, weights, size, block_size, n_slots, seed)
    return pieces.select("key.doc_id", *pieces.columns[1:])


def mix_documents(
    docs: DataFrame,
    weights: Weights | None = None,
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    n_slots: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the `schedule_blocks` mix as whole documents, each with its starting `epoch`, `slot` and `slot_offset`.

    Existing columns with these three names are overwritten. Sort by slot and offset to get the training order.
    """
    position_cols = ["epoch", "slot", "slot_offset"]
    starts = (
        _build_schedule(docs, weights, size, block_size, n_slots, seed)
        .filter("piece_start = 0")
        .select("key", *position_cols)
    )
    return (
        deduplicate_by_key(docs.drop(*position_cols), document_key("source"))
        .join(starts, "key")
        .select("row.*", *position_cols)
    )
