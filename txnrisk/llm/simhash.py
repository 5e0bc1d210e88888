"""Near-duplicate detection using SimHash fingerprints, bucketed by the anchor points of a covering code.

The anchors are the codewords of the Hamming code of length 31. Its covering radius is 1: every word is at most one
bit from its nearest anchor. Two words within d bits of each other are therefore both within 1 + ceil(d / 2) bits of
the anchor nearest to their midpoint. Assigning each word to all anchors within that radius and comparing the words
in each anchor's bucket therefore finds every pair (Afrati et al., 2012 and 2014).

Two fingerprints within 4 bits are within 2 in their low halves or within 1 in their high halves, so the halves are
bucketed separately. This takes about 24 anchors per fingerprint, whereas a code for all 64 bits would take hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import TxnRiskError
from txnrisk.functions.columns import literal_array
from txnrisk.llm.components import connected_components, spanning_star_edges
from txnrisk.llm.frames import (
    document_key,
    skew_join_aggregate,
    deduplicate_by_key,
    map_batches,
    checkpoint_and_clean_shuffle,
)
from txnrisk.llm.texts import expand_counts
from txnrisk.operators.arrays import to_list_array
from txnrisk.workspace import release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CODE_BITS = 31
COVERING_RADIUS = 1
# Maximum fingerprints per pack. Splitting buckets into packs spreads a skewed anchor across tasks.
PACK_SIZE = 1024

_WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LINK_BATCH_SIZE = 1 << 20


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the `fingerprint` per `key`. Each 64-bit sum packs two bit counters, aggregated before the shuffle."""
    lowercased = F.translate(F.coalesce("text", F.lit("")), _UPPER, _UPPER.lower())
    tokenized = docs.select(
        document_key().alias("key"),
        F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words"),
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    shingle = F.concat_ws(
        " ",
        *(F.get("words", F.col("start") + offset) for offset in range(shingle_words)),
    )
    hashes = tokenized.select(
        "key.*", "words", F.explode_outer(starts).alias("start")
    ).select(
        "doc_id",
        "text_hash",
        F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0).alias("hash"),
    )
    bit_sums = [
        F.expr(f"sum(shiftrightunsigned(hash, {bit}) & {1 << 32 | 1}) AS ones{bit}")
        for bit in range(32)
    ]
    low_bits = [
        f"if(2 * (ones{bit} & {(1 << 32) - 1}) > n, shiftleft(1L, {bit}), 0L)"
        for bit in range(32)
    ]
    high_bits = [
        f"if(2 * shiftright(ones{bit}, 32) > n, shiftleft(1L, {bit + 32}), 0L)"
        for bit in range(32)
    ]
    return (
        hashes.groupBy("doc_id", "text_hash")
        .agg(F.count("*").alias("n"), *bit_sums)
        .select(
            F.struct("doc_id", "text_hash").alias("key"),
            F.expr(" | ".join(low_bits + high_bits)).alias("fingerprint"),
        )
    )


def flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """Return, per syndrome, all masks of at most `radius` bits that turn a word with that syndrome into a codeword.

    The syndrome of a word is the XOR of the one-based positions of its set bits. Codewords have syndrome 0.
    """
    masks: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), weight):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << position - 1 for position in positions)
            )
    return masks


def _syndrome(word: Column) -> Column:
    parity_masks = [
        sum(
            1 << position - 1
            for position in range(1, CODE_BITS + 1)
            if position >> bit & 1
        )
        for bit in range(CODE_BITS.bit_length())
    ]
    return reduce(
        add,
        (
            F.bit_count(word.bitwiseAND(mask)) % 2 * 2**bit
            for bit, mask in enumerate(parity_masks)
        ),
    )


def _flip_masks(word: Column, radius: int) -> Column:
    return F.get(
        literal_array(flip_masks_by_syndrome(radius), "array<bigint>"), _syndrome(word)
    )


def _assign_anchors(fingerprints: DataFrame, thresholds: list[int]) -> DataFrame:
    """Return one row per fingerprint and `anchor`. Low or high halves within their threshold share an anchor."""
    halves = []
    for half, threshold in enumerate(thresholds):
        word = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(
            2**CODE_BITS - 1
        )
        assignments = fingerprints.withColumn(
            "flip", F.explode(_flip_masks(word, COVERING_RADIUS + (threshold + 1) // 2))
        )
        codeword = word.bitwiseXOR(F.col("flip"))
        if threshold == 1:
            # Words one bit apart are both assigned to each other's nearest anchor, so the smaller anchor suffices.
            assignments = assignments.filter(
                codeword <= word.bitwiseXOR(_flip_masks(word, COVERING_RADIUS)[0])
            )
        halves.append(
            assignments.select(
                (codeword + half * 2**CODE_BITS).alias("anchor"), "fingerprint"
            )
        )
    return reduce(DataFrame.unionByName, halves)


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _candidate_mask(
    anchors: np.ndarray, fingerprints: np.ndarray, max_distance: int, pack_size: int
) -> np.ndarray:
    """Return a mask of the rows that may have a match in their bucket. The batch must be sorted by anchor.

    Oversized buckets are kept unchecked, as are the first and last, which may continue in other batches.
    """
    sizes = np.unique(anchors, return_counts=True)[1]
    bucket_idx, positions = expand_counts(sizes)
    is_candidate = (
        (sizes[bucket_idx] > pack_size)
        | (bucket_idx == 0)
        | (bucket_idx == len(sizes) - 1)
    )
    rows = np.flatnonzero(~is_candidate)
    n_following = sizes[bucket_idx] - positions - 1
    for offset in range(1, n_following[rows].max(initial=0) + 1):
        rows = rows[n_following[rows] >= offset]
        matched = rows[
            _hamming_distances(fingerprints[rows], fingerprints[rows + offset])
            <= max_distance
        ]
        is_candidate[matched] = is_candidate[matched + offset] = True
    return is_candidate


def _pack_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int, pack_size: int
) -> Iterator[dict]:
    for batch in batches:
        anchors, fingerprints = (column.to_numpy() for column in batch.columns)
        is_candidate = _candidate_mask(anchors, fingerprints, max_distance, pack_size)
        anchors = anchors[is_candidate]
        fingerprints = fingerprints[is_candidate]
        _, positions = expand_counts(np.unique(anchors, return_counts=True)[1])
        pack_starts = np.flatnonzero(positions % pack_size == 0)
        yield {
            "anchor": anchors[pack_starts],
            "pack": to_list_array(fingerprints, np.append(pack_starts, len(anchors))),
        }


def _pack_by_anchor(
    assignments: DataFrame, max_distance: int, pack_size: int
) -> DataFrame:
    """Group each anchor's fingerprints into ascending packs, dropping those known to have no match in the bucket."""
    pack_fn = partial(_pack_batches, max_distance=max_distance, pack_size=pack_size)
    partitioned = assignments.repartition("anchor").sortWithinPartitions(
        "anchor", "fingerprint"
    )
    return map_batches(partitioned, pack_fn, "anchor long, pack array<long>")


def _compare_packs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[dict]:
    """Compare pairs of packs and emit only enough edges to preserve the connected components."""

    def to_star_edges(edges: list[np.ndarray]) -> dict:
        return dict(
            zip(("node", "root"), spanning_star_edges(*np.concatenate(edges, axis=1)))
        )

    edges, buffer_size = [], 0
    for batch in batches:
        for packs in zip(batch.column("lesser"), batch.column("greater")):
            left, right = (pack.values.to_numpy() for pack in packs)
            is_match = _hamming_distances(left[:, None], right) <= max_distance
            rows, columns = np.nonzero(is_match & (left[:, None] < right))
            edges.append(np.stack([left[rows], right[columns]]))
            buffer_size += len(rows) + 16
            if buffer_size >= _LINK_BATCH_SIZE:
                yield to_star_edges(edges)
                edges, buffer_size = [], 0
    if edges:
        yield to_star_edges(edges)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    pack_size: int = PACK_SIZE,
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connectivity as all distinct pairs within `max_distance` bits."""
    if not 0 <= max_distance <= 7:
        raise TxnRiskError(
            "The distance must be from 0 to 7 bits; beyond that a fingerprint visits too many anchors."
        )
    thresholds = [max_distance // 2, (max_distance - 1) // 2] if max_distance else [0]
    packs = _pack_by_anchor(
        _assign_anchors(fingerprints, thresholds), max_distance, pack_size
    )
    pairs = packs.toDF("anchor", "lesser").join(
        packs.toDF("anchor", "greater"), "anchor"
    )
    candidate_pairs = pairs.filter(F.array_min("lesser") < F.array_max("greater"))
    partitioned = candidate_pairs.repartition(
        "anchor", F.get("lesser", 0), F.get("greater", 0)
    )
    return map_batches(
        partitioned,
        partial(_compare_packs, max_distance=max_distance),
        "node long, root long",
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each document's `key` and `fingerprint`, and the key of the `first` document in its group."""
    fingerprints = checkpoint_and_clean_shuffle(
        _compute_fingerprints(docs, shingle_words)
    )
    distinct_fingerprints = checkpoint_and_clean_shuffle(
        fingerprints.select("fingerprint").distinct()
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    release(distinct_fingerprints)
    members = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = members.groupBy("root").agg(
        F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("first")
    )
    return skew_join_aggregate(members, representatives, "root")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's doc_id, 64-bit `fingerprint` and `component_id`, the smallest id in its component.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it is set in the
    XXH64 hash of more than half of the shingles, so a tie gives 0. Text shorter than a shingle forms one shingle.
    Null or empty text has fingerprint 0 and is matched like any other. Rows with the same id and text are
    deduplicated. Null ids are matched too, but become the component id only if the component has no other id.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id from each `simhash_groups` group, preserving all columns."""
    representatives = _assign_groups(docs, shingle_words, max_distance).filter(
        F.col("key") == F.col("first")
    )
    return (
        deduplicate_by_key(docs, document_key())
        .join(representatives, "key", "left_semi")
        .select("row.*")
    )
