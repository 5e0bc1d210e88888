"""Remove repeated substrings using a sparse suffix array built by distributed prefix doubling.

Ranking the suffix at every byte would shuffle dozens of times the corpus size in each pass. Instead, suffixes are
sampled at phrase boundaries (see `phrases`), which are consistent across identical substrings, and each phrase is
treated as one symbol (the `letter` column).

1. Rank the suffixes by their first symbol. Each pass then pairs a suffix's rank with the rank at a doubling offset
   and ranks the pairs. A suffix is dropped once it is unique, or once it is still tied past the length threshold,
   in which case every window that starts in its first phrase is repeated.
2. Rule out windows that contain a unique symbol, as they cannot be repeated.
3. Rank the remaining windows individually, which makes the result byte-exact. These are the few windows at the
   boundaries of repeats, between two sampled suffixes, and those in periodic text.

Symbols are compared by 64-bit hashes, and individual windows by 96 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import TxnRiskError
from txnrisk.llm.frames import (
    document_key,
    skew_join_aggregate,
    map_batches,
    checkpoint_and_clean_shuffle,
    rebatch_by_text_size,
)
from txnrisk.llm.phrases import PhraseChunker, window_hashes
from txnrisk.llm.texts import (
    TextBlock,
    coverage_mask,
    expand_counts,
    sizes_to_offsets,
    find_runs,
    hash_spans,
)
from txnrisk.operators.arrays import to_list_array
from txnrisk.workspace import release

MIN_BYTES = 400

_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"
# The low bits of a suffix position hold its index within the partition; the high bits hold the partition id.
_POSITION_BITS = 38
# Phrase states after prefix doubling. A witness is the single representative of a class of repeated phrases.
_UNIQUE, _TIED, _REPEATED, _WITNESS = range(4)
# XORed into a text's last symbol, so a suffix that ends there never ties with one that continues. All members of
# an equivalence class then pass the threshold together, and its first position can always be the witness.
_END_OF_TEXT = np.uint64(0xD6E8FEB86659FD93)


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list column into each element's row index and one array per field. Null lists count as empty."""
    values = lists.flatten()
    fields = values.flatten() if pa.types.is_struct(values.type) else [values]
    return expand_counts(lists.value_lengths().fill_null(0).to_numpy())[0], [
        field.to_numpy() for field in fields
    ]


def _parse_phrases(
    batches: Iterator[pa.RecordBatch], phrasing: PhraseChunker
) -> Iterator[dict]:
    position = TaskContext.get().partitionId() << _POSITION_BITS
    for batch in rebatch_by_text_size(batches):
        block = TextBlock.of(batch.column("text"))
        starts, ends, marks = phrasing.cut(block)
        counts = block.counts(starts)
        offsets = sizes_to_offsets(counts)
        symbols = hash_spans(block.data, starts, ends + phrasing.context - 1)
        last_idx = offsets[1:] - 1
        symbols[last_idx] ^= _END_OF_TEXT
        columns = {
            "letter": symbols.view(np.int64),
            "reach": phrasing.reaches(ends, np.repeat(ends[last_idx], counts)).astype(
                np.int32
            ),
            "end": (ends - np.repeat(block.starts, counts)).astype(np.int32),
            "mark": marks.astype(np.int32),
        }
        list_columns = {
            name: to_list_array(values, offsets) for name, values in columns.items()
        }
        yield {
            "key": batch.column("key"),
            "origin": position + offsets[:-1],
            **list_columns,
        }
        position += len(starts)


def _rerank(suffixes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the tied suffixes, ranked by the first position in their equivalence class.

    Aggregating before the shuffle and joining back lets Spark split a skewed class that covers much of the corpus.
    """
    classes = suffixes.groupBy(*group_cols).agg(
        F.min(F.col("origin") + F.col("phrase")).alias("rank"), F.count("*").alias("n")
    )
    return checkpoint_and_clean_shuffle(
        skew_join_aggregate(suffixes, classes.filter("n > 1"), *group_cols).select(
            "origin", "phrase", "reach", "rank"
        )
    )


def _prefix_doubling_step(tied: DataFrame, length: int) -> DataFrame:
    """Extend the ranked prefixes from `length` symbols to twice as many, or just enough to pass the threshold.

    A suffix whose partner was already dropped is also unique, and the inner join filters it out.
    """
    active = tied.filter(F.col("reach") > length).withColumnRenamed("rank", "head")
    active = active.withColumn(
        "offset", F.least(F.col("reach") - length, F.lit(length))
    )
    partners = tied.filter(F.col("reach") >= length).select(
        (F.col("origin") + F.col("phrase")).alias("partner"),
        F.col("rank").alias("tail"),
    )
    pairs = active.join(
        partners,
        F.col("origin") + F.col("phrase") + F.col("offset") == F.col("partner"),
    )
    return _rerank(pairs, "head", "tail", "offset")


def _window_ranges(
    batches: Iterator[pa.RecordBatch], phrasing: PhraseChunker
) -> Iterator[dict]:
    """Yield each phrase's range of window starts that are not known to be unique."""
    for batch in batches:
        counts = batch.column("end").value_lengths().to_numpy()
        text_idx, phrase_idx = expand_counts(counts)
        ends = batch.column("end").flatten().to_numpy()
        starts = np.where(phrase_idx == 0, 0, np.roll(ends, 1))
        finding_rows, (finding_phrases, finding_states) = _flatten_lists(
            batch.column("findings")
        )
        states = np.full(len(ends), _UNIQUE, np.int32)
        np.maximum.at(
            states,
            sizes_to_offsets(counts)[finding_rows] + finding_phrases,
            finding_states,
        )
        ends = phrasing.unrefuted_ends(
            ends, phrase_idx == counts[text_idx] - 1, states == _UNIQUE
        )
        candidate_idx = np.flatnonzero(starts < ends)
        yield {
            "key": batch.column("key").take(text_idx[candidate_idx]),
            "origin": batch.column("origin").take(text_idx[candidate_idx]),
            "start": starts[candidate_idx],
            "end": ends[candidate_idx],
            "mark": batch.column("mark").flatten().take(candidate_idx),
            "state": states[candidate_idx],
        }


def _find_candidate_ranges(texts: DataFrame, phrasing: PhraseChunker) -> DataFrame:
    """Return ranges of window starts, each either repeated or still unresolved (steps 1 and 2)."""
    parsed = checkpoint_and_clean_shuffle(
        map_batches(
            texts.filter(F.length("text") >= phrasing.window),
            partial(_parse_phrases, phrasing=phrasing),
            f"{_KEY_SCHEMA}, origin long, letter array<long>, reach array<int>, end array<int>, mark array<int>",
        )
    )
    suffixes = parsed.select(
        "origin", F.posexplode(F.arrays_zip("letter", "reach")).alias("phrase", "first")
    )
    tied = _rerank(suffixes.select("origin", "phrase", "first.*"), "letter")
    length = 1
    checkpoints = [parsed]
    findings = [tied.withColumn("state", F.lit(_TIED))]
    repeated_state = F.when(
        F.col("rank") == F.col("origin") + F.col("phrase"), _WITNESS
    ).otherwise(_REPEATED)
    while True:
        checkpoints.append(tied)
        findings.append(
            tied.filter(F.col("reach") <= length).withColumn("state", repeated_state)
        )
        if tied.filter(F.col("reach") > length).isEmpty():
            break
        tied = _prefix_doubling_step(tied, length)
        length = 2 * length
    by_text = reduce(DataFrame.unionByName, findings).groupBy("origin")
    phrase_states = by_text.agg(
        F.collect_list(F.struct("phrase", "state")).alias("findings")
    )
    ranges = checkpoint_and_clean_shuffle(
        map_batches(
            parsed.select("origin", "key", "end", "mark").join(
                phrase_states, "origin", "left"
            ),
            partial(_window_ranges, phrasing=phrasing),
            f"{_KEY_SCHEMA}, origin long, start int, end int, mark int, state int",
        )
    )
    release(*checkpoints)
    return ranges


def _expand_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[dict]:
    """Expand ranges into windows, deduplicated and counted within each block. A witness counts twice."""
    for batch in rebatch_by_text_size(batches):
        block = TextBlock.of(batch.column("text"))
        row_idx, (starts, ends, marks, states) = _flatten_lists(batch.column("ranges"))
        range_offsets = block.starts[row_idx] + starts
        covered = coverage_mask(
            len(block.data), range_offsets, range_offsets + (ends - starts) + window - 1
        )
        range_idx, window_idx = expand_counts(ends - starts)
        hashes = window_hashes(block.data[covered], window)[
            (np.cumsum(covered)[range_offsets] - 1)[range_idx] + window_idx
        ]
        hashes, first_idx, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        range_idx = range_idx[first_idx]
        yield {
            "mark": marks[range_idx],
            "hash": hashes.view(np.int64),
            "n": counts + (states[range_idx] == _WITNESS),
            "origin": batch.column("origin").take(row_idx[range_idx]),
            "start": (starts[range_idx] + window_idx[first_idx]).astype(np.int32),
        }


def _find_unique_windows(texts: DataFrame, ranges: DataFrame, window: int) -> DataFrame:
    """Return, for each text, the starts of the unresolved windows that are `unique` (step 3).

    A duplicate of an unresolved window is either unresolved too, or lies in a repeated phrase with the same mark,
    and therefore in a witness.
    """
    unresolved = ranges.filter(F.col("state") < _REPEATED)
    witnesses = ranges.filter(F.col("state") == _WITNESS).join(
        unresolved.select("mark"), "mark", "left_semi"
    )
    by_text = unresolved.unionByName(witnesses).groupBy("key")
    ranges_to_check = by_text.agg(
        F.min("origin").alias("origin"),
        F.collect_list(F.struct("start", "end", "mark", "state")).alias("ranges"),
    )
    texts_with_ranges = checkpoint_and_clean_shuffle(texts.join(ranges_to_check, "key"))
    windows = map_batches(
        texts_with_ranges,
        partial(_expand_windows, window=window),
        "mark int, hash long, n long, origin long, start int",
    )
    window_counts = windows.groupBy("mark", "hash").agg(
        F.sum("n").alias("n"),
        F.min("origin").alias("origin"),
        F.min("start").alias("start"),
    )
    unique_starts = checkpoint_and_clean_shuffle(
        window_counts.filter("n = 1")
        .groupBy("origin")
        .agg(F.collect_list("start").alias("unique"))
    )
    release(texts_with_ranges)
    return unique_starts


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[dict]:
    for batch in rebatch_by_text_size(batches):
        block = TextBlock.of(batch.column("text"))
        row_idx, (starts, ends) = _flatten_lists(batch.column("ranges"))
        is_repeated = coverage_mask(
            len(block.data),
            block.starts[row_idx] + starts,
            block.starts[row_idx] + ends,
        )
        row_idx, (unique_starts,) = _flatten_lists(batch.column("unique"))
        is_repeated[block.starts[row_idx] + unique_starts] = False
        starts, ends = find_runs(is_repeated)
        is_removed = coverage_mask(len(block.data), starts, ends + window - 1)
        starts, ends = find_runs(is_removed)
        counts = block.counts(starts)
        text_offsets = np.repeat(block.starts, counts)
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        yield {
            "doc_id": batch.column("doc_id"),
            "n_bytes": block.ends - block.starts,
            "spans": to_list_array(spans, sizes_to_offsets(counts)),
            "kept": [
                block.data[text_slice][~is_removed[text_slice]].tobytes()
                for text_slice in map(slice, block.starts, block.ends)
            ],
        }


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return doc_id, n_bytes, the removed `spans` (start, end) and the `kept` UTF-8 bytes for each row.

    A byte is removed if it lies in a window of `min_bytes` bytes that also occurs elsewhere, in the same text or
    another. Occurrences may overlap, and all of them are removed. Spans are maximal and may split a multi-byte
    character. Null text is treated as empty. Each row is a separate text regardless of its id, so duplicate rows
    count as repeats of each other.
    """
    if min_bytes < 1:
        raise TxnRiskError("A repeat must be at least one byte long.")
    texts = docs.select(document_key().alias("key"), F.col("text").cast("binary"))
    ranges = _find_candidate_ranges(texts, PhraseChunker(min_bytes))
    by_text = ranges.groupBy("key").agg(
        F.min("origin").alias("origin"),
        F.collect_set(F.struct("start", "end")).alias("ranges"),
    )
    removals = by_text.join(
        _find_unique_windows(texts, ranges, min_bytes), "origin", "left"
    )
    return map_batches(
        texts.join(removals, "key", "left").select(
            "key.doc_id", "text", "ranges", "unique"
        ),
        partial(_remove_repeated_spans, window=min_bytes),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )
