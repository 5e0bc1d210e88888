"""Detect benchmark items in training text using BM25 retrieval (block-max WAND) and a question/answer overlap check.

Items are indexed by n-grams of `GRAM_WORDS` words, and each full text is a query. An item is retrieved when the text's
BM25 score reaches the item's *minimum score*, a lower bound on the score of any qualifying overlap. Retrieval
therefore has no false negatives, regardless of how common the leaked words are or where they occur in the text.

For scoring, items are indexed in *segments* of at most `PIECE_WORDS` words. Texts are split into passages of twice that
length with 50% overlap, so any segment in a text is fully contained in one passage. A leak's score is the maximum BM25
score over all (passage, segment) pairs, each normalised by the segment's score against itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import (
    map_batches,
    checkpoint_and_clean_shuffle,
    rebatch_by_text_size,
)
from txnrisk.llm.texts import (
    TextBlock,
    coverage_mask,
    expand_counts,
    normalize_texts,
    hash_ngrams,
    lookup_sorted,
    sizes_to_offsets,
    split_by_budget,
)
from txnrisk.llm.wand import BlockMaxIndex
from txnrisk.workspace import release, small_table

PIECE_WORDS = 32
BM25_K1, BM25_B = 1.2, 0.75
# An item's word overlaps a text if it is covered by a shared n-gram of GRAM_WORDS words.
GRAM_WORDS = 5
MIN_OVERLAP = 0.5
# Minimum overlapping words needed to flag a whole item, and to flag its question or answer alone.
MIN_ITEM_WORDS, MIN_PART_WORDS = 8, 13
# Each index is sent to every worker, so benchmarks with more words than this are searched one shard at a time.
WORDS_PER_INDEX = 1_000_000

LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
_CUT_ITEMS = (
    "item_id long, n_question_words long, pieces array<array<long>>, grams array<long>"
)
_WORDS_AT_ONCE = _PAIRS_AT_ONCE = 1 << 20
# The normalised minimum score, with a tolerance for rounding in single-precision impacts.
_AT_FLOOR = 1 - 1e-6
# High thresholds prune most of the index, so they are tried first. Scores below the last threshold round to 0.
_SCORE_THRESHOLDS = (0.4, 0.1, 1e-7)


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's `text` as a completion: the last sentence is the `answer` and the rest is the `question`."""
    text = F.coalesce("text", F.lit(""))
    question = F.nullif(
        F.regexp_extract(text, r"(?s)^.*[.?!:]\s(?=\s*+\S)", 0), F.lit("")
    )
    answer = F.substr(text, F.length(question) + 1)
    return items.select(
        "item_id", F.coalesce(question, text).alias("question"), answer.alias("answer")
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return TextBlock.of(normalize_texts(texts)).words()


def _extract_ngrams(
    words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and hash of each n-gram that does not cross a text boundary."""
    texts, positions = expand_counts(counts)
    starts = np.flatnonzero(positions + GRAM_WORDS <= counts[texts])
    return texts[starts], starts, hash_ngrams(words, GRAM_WORDS)[starts]


@dataclass(frozen=True)
class TermStatistics:
    """Benchmark-wide BM25 statistics: the `idf` of a subset of `terms`, and the mean length of all entries."""

    terms: pd.Index
    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, entries: DataFrame, idf: DataFrame, mean_length: float
    ) -> TermStatistics:
        """Collect statistics for the `terms` in `entries`, a subset of the entries passed to `_idf`."""
        idf_table = (
            idf.join(
                entries.select(F.explode("terms").alias("term")).distinct(), "term"
            )
            .toArrow()
            .sort_by("term")
        )
        return cls(
            pd.Index(idf_table["term"].to_numpy()),
            idf_table["idf"].to_numpy(),
            mean_length,
        )


def _idf(entries: DataFrame, n_entries: int) -> DataFrame:
    """Compute the `idf` of each distinct `term` in the `terms` column."""
    by_term = entries.select(
        F.explode(F.array_distinct("terms")).alias("term")
    ).groupBy("term")
    return by_term.agg(
        F.log1p((F.lit(n_entries) - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias(
            "idf"
        )
    )


def _bm25(
    idf: np.ndarray, frequencies: np.ndarray, relative_lengths: np.ndarray
) -> np.ndarray:
    return (
        idf
        * frequencies
        * (BM25_K1 + 1)
        / (frequencies + BM25_K1 * (1 - BM25_B + BM25_B * relative_lengths))
    )


def _min_overlap_words(
    lengths: np.ndarray, n_question: np.ndarray, min_overlap: float
) -> np.ndarray:
    """Return a lower bound on the overlapping words needed to flag each item, its question or its answer."""
    item_min = np.maximum(min_overlap * lengths, np.minimum(MIN_ITEM_WORDS, lengths))
    part_lengths = np.array([n_question, lengths - n_question])
    part_min = np.where(
        part_lengths >= MIN_PART_WORDS,
        np.maximum(min_overlap * part_lengths, MIN_PART_WORDS),
        np.inf,
    )
    return np.floor(np.minimum(item_min, part_min.min(axis=0)))


def _build_ngram_index(
    words: np.ndarray, lengths: np.ndarray, min_words: np.ndarray, stats: TermStatistics
) -> tuple[pd.Index, BlockMaxIndex]:
    """Return the items' distinct n-grams and an index of BM25 impacts, normalised by each item's minimum score.

    An n-gram's impact is split evenly across its words, and each word's weight is its smallest contribution. A text
    scores at least the total weight of the words it overlaps, so the minimum score sums the `min_words` lowest weights.
    """
    ngram_items, starts, hashes = _extract_ngrams(words, lengths)
    ngrams = stats.terms.get_indexer(hashes.view(np.int64))
    keys, postings, frequencies = np.unique(
        ngrams * len(lengths) + ngram_items, return_inverse=True, return_counts=True
    )
    ngrams, items = np.divmod(keys, len(lengths))
    impacts = _bm25(
        stats.idf[ngrams],
        frequencies,
        np.bincount(ngram_items)[items] / stats.mean_length,
    )
    weights = np.full(len(words), np.inf)
    contributions = (impacts / (GRAM_WORDS * frequencies))[postings]
    for offset in range(GRAM_WORDS):
        np.minimum.at(weights, starts + offset, contributions)
    word_items, ranks = expand_counts(lengths)
    min_scores = np.bincount(
        word_items,
        weights[np.lexsort((weights, word_items))] * (ranks < min_words[word_items]),
    )
    return stats.terms, BlockMaxIndex.of(ngrams, items, impacts / min_scores[items])


def _segment_items(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield item n-grams and segments. Question and answer are segmented separately if each can be flagged alone."""
    for batch in batches:
        questions, answers = (
            [
                words[start:end].view(np.int64)
                for start, end in pairwise(sizes_to_offsets(counts))
            ]
            for words, counts in map(
                _tokenize, (batch.column("question"), batch.column("answer"))
            )
        )
        segments, ngrams = [], []
        for parts in zip(questions, answers):
            ngrams.append(
                hash_ngrams(np.concatenate(parts).view(np.uint64), GRAM_WORDS).view(
                    np.int64
                )
            )
            parts = (
                parts
                if min(map(len, parts)) >= MIN_PART_WORDS
                else [np.concatenate(parts)]
            )
            part_segments = (
                np.array_split(part, max(1, -(-len(part) // PIECE_WORDS)))
                for part in parts
            )
            segments.append(list(chain.from_iterable(part_segments)))
        n_question = list(map(len, questions))
        yield {
            "item_id": batch.column("item_id"),
            "n_question_words": n_question,
            "pieces": segments,
            "grams": ngrams,
        }


@dataclass(frozen=True)
class ItemIndex:
    """A benchmark shard: concatenated item words, with BM25 indexes of `items` by n-gram and segments (`pieces`) by word."""

    item_ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    n_question_words: np.ndarray
    grams: pd.Index
    items: BlockMaxIndex
    item_of_piece: np.ndarray
    vocabulary: pd.Index
    pieces: BlockMaxIndex

    @classmethod
    def of(
        cls,
        items: pa.Table,
        word_stats: TermStatistics,
        ngram_stats: TermStatistics,
        min_overlap: float,
    ) -> ItemIndex:
        """Build the index. Segments are ordered by length so that each block has similar impacts and tight maxima."""
        segment_lists = items["pieces"].combine_chunks()
        n_segments = segment_lists.value_lengths().to_numpy()
        lengths = segment_lists.flatten().value_lengths().to_numpy()
        words = segment_lists.flatten().flatten().to_numpy()
        vocabulary = word_stats.terms
        order = np.argsort(lengths, kind="stable")
        keys = np.repeat(np.argsort(order), lengths) * len(
            vocabulary
        ) + vocabulary.get_indexer(words)
        keys, frequencies = np.unique(keys, return_counts=True)
        segments, terms = np.divmod(keys, len(vocabulary))
        impacts = _bm25(
            word_stats.idf[terms],
            frequencies,
            lengths[order][segments] / word_stats.mean_length,
        )
        offsets = sizes_to_offsets(lengths)[sizes_to_offsets(n_segments)]
        n_question = items["n_question_words"].to_numpy()
        n_words = np.diff(offsets)
        return cls(
            items["item_id"].combine_chunks(),
            words.view(np.uint64),
            offsets,
            n_question,
            *_build_ngram_index(
                words.view(np.uint64),
                n_words,
                _min_overlap_words(n_words, n_question, min_overlap),
                ngram_stats,
            ),
            expand_counts(n_segments)[0][order],
            vocabulary,
            BlockMaxIndex.of(
                terms, segments, impacts / np.bincount(segments, impacts)[segments]
            ),
        )

    def retrieve(
        self, words: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted batches of (text, item) pairs whose BM25 score reaches the item's minimum score."""
        texts, _, hashes = _extract_ngrams(words, counts)
        terms = self.grams.get_indexer(hashes.view(np.int64))
        queries, terms = np.divmod(
            np.unique((texts * len(self.grams) + terms)[terms >= 0]), len(self.grams)
        )
        pairs, n_pairs = [], 0
        for texts, items, _ in self.items.search(queries, terms, _AT_FLOOR):
            pairs.append(texts * len(self.item_ids) + items)
            n_pairs += len(items)
            if n_pairs >= _PAIRS_AT_ONCE:
                yield np.divmod(np.sort(np.concatenate(pairs)), len(self.item_ids))
                pairs, n_pairs = [], 0
        if n_pairs:
            yield np.divmod(np.sort(np.concatenate(pairs)), len(self.item_ids))

    def scores(
        self,
        words: np.ndarray,
        counts: np.ndarray,
        texts: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return the best passage-to-segment score for each (text, item) pair. The pairs must be sorted."""
        rows, positions = expand_counts(counts)
        query_idx = np.flatnonzero(np.isin(rows, texts))
        terms = self.vocabulary.get_indexer(words[query_idx].view(np.int64))
        rows, positions = (
            values[query_idx[terms >= 0]] for values in (rows, positions)
        )
        n_passages = np.maximum(-(-counts // PIECE_WORDS) - 1, 1)
        passage_ids = (
            np.clip(positions // PIECE_WORDS - [[0], [1]], 0, n_passages[rows] - 1)
            + sizes_to_offsets(n_passages)[rows]
        )
        keys = np.sort(passage_ids << 32 | terms[terms >= 0], axis=None)
        keys = keys[np.diff(keys, prepend=-1) > 0]
        passage_to_text = expand_counts(n_passages)[0]
        pairs = texts * len(self.item_ids) + items
        best_scores = np.zeros(len(items))
        for threshold in _SCORE_THRESHOLDS:
            keys = keys[np.isin(passage_to_text[keys >> 32], texts[best_scores == 0])]
            for passages, segments, scores in self.pieces.search(
                keys >> 32, keys & 0xFFFFFFFF, threshold
            ):
                hits, pair_idx = lookup_sorted(
                    pairs,
                    passage_to_text[passages] * len(self.item_ids)
                    + self.item_of_piece[segments],
                )
                np.maximum.at(best_scores, pair_idx, np.minimum(scores[hits], 1.0))
        return best_scores

    def overlaps(
        self,
        words: np.ndarray,
        counts: np.ndarray,
        texts: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Count the question words and answer words that overlap the full text, for each (text, item) pair."""
        rows, positions = expand_counts(counts)
        starts = np.flatnonzero(
            (positions + GRAM_WORDS <= counts[rows]) & np.isin(rows, texts)
        )
        text_ngram_keys = np.sort(
            hash_ngrams(words, GRAM_WORDS)[starts] + rows[starts].view(np.uint64)
        )
        lengths = self.offsets[items + 1] - self.offsets[items]
        overlap_counts = np.zeros((len(items), 2))
        for batch in split_by_budget(lengths, _WORDS_AT_ONCE):
            pairs, positions = expand_counts(lengths[batch])
            starts = np.flatnonzero(positions + GRAM_WORDS <= lengths[batch][pairs])
            ngrams = hash_ngrams(
                self.words[self.offsets[items[batch]][pairs] + positions], GRAM_WORDS
            )[starts]
            match_starts = starts[
                lookup_sorted(
                    text_ngram_keys,
                    ngrams + texts[batch][pairs[starts]].view(np.uint64),
                )[0]
            ]
            parts = 2 * pairs + (
                positions >= self.n_question_words[items[batch]][pairs]
            )
            overlapping = parts[
                coverage_mask(len(pairs), match_starts, match_starts + GRAM_WORDS)
            ]
            overlap_counts[batch] = np.bincount(
                overlapping, minlength=overlap_counts[batch].size
            ).reshape(-1, 2)
        return overlap_counts


def _search_index(
    batches: Iterator[pa.RecordBatch], index: ItemIndex, min_overlap: float
) -> Iterator[dict]:
    for batch in rebatch_by_text_size(batches):
        words, counts = _tokenize(batch.column("text"))
        for texts, items in index.retrieve(words, counts):
            overlaps = index.overlaps(words, counts, texts, items)
            lengths = index.offsets[items + 1] - index.offsets[items]
            n_question = index.n_question_words[items]
            ratios = overlaps / np.maximum(
                np.column_stack([n_question, lengths - n_question]), 1
            )
            item_leaked = overlaps.sum(axis=1) >= np.maximum(
                min_overlap * lengths, np.minimum(MIN_ITEM_WORDS, lengths)
            )
            leaks = np.flatnonzero(
                item_leaked
                | ((ratios >= min_overlap) & (overlaps >= MIN_PART_WORDS)).any(axis=1)
            )
            yield {
                "doc_id": batch.column("doc_id").take(texts[leaks]),
                "item_id": index.item_ids.take(items[leaks]),
                "score": index.scores(words, counts, texts[leaks], items[leaks]).round(
                    6
                ),
                "question_overlap": ratios[leaks, 0],
                "answer_overlap": ratios[leaks, 1],
            }


def _build_indexes(
    items: DataFrame, words_per_index: int, min_overlap: float = MIN_OVERLAP
) -> Iterator[ItemIndex]:
    """Yield index shards of at most `words_per_index` words plus one item, all using benchmark-wide statistics."""
    texts = items.selectExpr(
        "bigint(item_id) AS item_id",
        "string(question) AS question",
        "string(answer) AS answer",
    )
    segmented = map_batches(texts.distinct(), _segment_items, _CUT_ITEMS)
    segmented = checkpoint_and_clean_shuffle(
        segmented.withColumn("n_words", F.size(F.flatten("pieces"))).where(
            F.col("n_words") >= GRAM_WORDS
        )
    )
    n_items, n_segments, n_ngrams, n_words, max_item_words = segmented.agg(
        F.count("*"),
        F.sum(F.size("pieces")),
        F.sum(F.size("grams")),
        F.sum("n_words"),
        F.max("n_words"),
    ).first()
    n_shards = -(-(n_words or 0) // words_per_index)
    shard_hash = F.xxhash64("item_id", "pieces")
    while n_shards > 1:
        shard_sizes = segmented.groupBy(F.pmod(shard_hash, n_shards)).agg(
            F.sum("n_words").alias("n_words")
        )
        if shard_sizes.where(
            F.col("n_words") > words_per_index + max_item_words
        ).isEmpty():
            break
        n_shards += 1 + n_shards // 4
    words = F.explode("pieces").alias("terms")
    ngrams = F.col("grams").alias("terms")
    word_idf = _idf(segmented.select(words), n_segments)
    ngram_idf = _idf(segmented.select(ngrams), n_items)
    for shard_id in range(n_shards):
        shard = segmented.where(F.pmod(shard_hash, n_shards) == shard_id)
        word_stats = TermStatistics.of(
            shard.select(words), word_idf, n_words / n_segments
        )
        ngram_stats = TermStatistics.of(
            shard.select(ngrams), ngram_idf, n_ngrams / n_items
        )
        yield ItemIndex.of(shard.toArrow(), word_stats, ngram_stats, min_overlap)
    release(segmented)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    min_overlap: float = MIN_OVERLAP,
    words_per_index: int = WORDS_PER_INDEX,
) -> DataFrame:
    """Find items (item_id, question, answer) in `docs`, returning one `LEAKS` row per input row and leaked item.

    An item has leaked if the overlap covers at least `min_overlap` of its words (minimum `MIN_ITEM_WORDS`), or of its
    question or answer alone (minimum `MIN_PART_WORDS`). Case, punctuation and whitespace are ignored. Null text is
    treated as empty, and an empty question or answer has overlap 0. Items are deduplicated, and those shorter than
    `GRAM_WORDS` words are skipped because they could match by chance. The corpus is not shuffled.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    shard_leaks = [
        checkpoint_and_clean_shuffle(
            map_batches(
                texts,
                partial(_search_index, index=index, min_overlap=min_overlap),
                LEAKS,
            )
        )
        for index in _build_indexes(items, words_per_index, min_overlap)
    ]
    return (
        reduce(DataFrame.unionByName, shard_leaks)
        if shard_leaks
        else small_table(docs.sparkSession, [], LEAKS)
    )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's doc_id, `contaminated` flag, leaked `item_ids`, and maximum score and overlaps (0 if clean).

    Rows with the same id, including a null id, get the same result.
    """
    metric_cols = ["score", "question_overlap", "answer_overlap"]
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaked_id")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in metric_cols),
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            *(F.coalesce(name, F.lit(0.0)).alias(name) for name in metric_cols),
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows that `contamination_report` would flag, preserving all columns."""
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")
