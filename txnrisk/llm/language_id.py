"""Compression-based language identification: predict the language whose context tree gives the shortest code length.

Spark counts the n-grams of all training texts without pruning. Code lengths are additive across tree branches, so a
model too large for one worker is applied in multiple passes over subsets of the branches, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import TxnRiskError
from txnrisk.functions.columns import literal_array
from txnrisk.llm.context_tree import ALPHABET_SIZE, ContextTree
from txnrisk.llm.frames import (
    document_key,
    map_batches,
    checkpoint_and_clean_shuffle,
    rebatch_by_text_size,
    make_text_udf,
)
from txnrisk.llm.texts import (
    TextBlock,
    read_uint64_windows,
    split_by_budget,
    sanitize_utf8,
)
from txnrisk.operators.arrays import to_vectors

ORDER = 3
UNDETERMINED = "und"
MAX_LANGUAGES = 2048
# Maximum number of n-grams sent to the workers per pass. A single branch that exceeds this gets its own pass.
NGRAMS_PER_PASS = 4_000_000

# This byte never occurs in valid UTF-8, so it is safe to use as start-of-text padding.
_START_PADDING = b"\xff"
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModels:
    """Sorted language labels and a DataFrame with the count `n` of each `gram` per `lang`."""

    languages: list[str]
    counts: DataFrame
    order: int


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte in bounded chunks, along with each chunk's n-gram count per text."""
    block = TextBlock.of(texts, _START_PADDING * order)
    for chunk_start in range(order, len(block.data), _CHUNK_BYTES):
        data = block.data[chunk_start - order : chunk_start + _CHUNK_BYTES]
        ngrams = (
            read_uint64_windows(data)[:-order].byteswap() >> np.uint64(56 - 8 * order)
        ).view(np.int64)
        bounds = np.clip(
            [block.starts, block.ends], chunk_start, chunk_start + _CHUNK_BYTES
        )
        yield ngrams[data[order:] != _START_PADDING[0]], bounds[1] - bounds[0]


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[dict]:
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            for lang_batch in rebatch_by_text_size(
                [batch.filter(pc.equal(batch.column("lang"), lang))], _CHUNK_BYTES
            ):
                for ngrams, _ in _iter_ngram_chunks(
                    sanitize_utf8(lang_batch.column("text")), order
                ):
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }


def fit_languages(docs: DataFrame, order: int = ORDER) -> LanguageModels:
    """Count the byte n-grams of `text` for each `lang`. Rows with a null value or empty text are ignored."""
    if not 1 <= order <= 6:
        raise TxnRiskError("A context must have from 1 to 6 bytes.")
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = map_batches(
        labelled, partial(_count_ngrams, order=order), "lang string, gram long, n long"
    )
    counts = checkpoint_and_clean_shuffle(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise TxnRiskError(
            f"The texts are labelled with more than {MAX_LANGUAGES} languages."
        )
    return LanguageModels(languages, counts, order)


def _code_lengths(
    texts: pa.Array,
    trees: dict[int, ContextTree],
    branches: slice,
    width: int,
    order: int,
) -> pa.Array:
    """Return the code length in bits per text and language, counting only bytes encoded by the given branches."""
    bits = np.zeros((len(texts), width))
    for ngrams, counts in _iter_ngram_chunks(texts, order):
        encoded = pc.dictionary_encode(ngrams)
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        rows = np.flatnonzero(counts)
        for lang_id, tree in trees.items():
            branch_ids = lang_id * ALPHABET_SIZE + (distinct >> 8) % ALPHABET_SIZE
            lengths = np.where(
                (branches.start <= branch_ids) & (branch_ids < branches.stop),
                tree.bits(distinct),
                0.0,
            )
            bits[rows, lang_id] += np.add.reduceat(
                lengths[indices], (np.cumsum(counts) - counts)[rows]
            )
    return to_vectors(bits)


def _code_lengths_by_pass(
    models: LanguageModels, ngrams_per_pass: int
) -> Iterator[Column]:
    """Yield one column per subset of branches, holding that subset's contribution to the code lengths of `text`."""
    width = len(models.languages)
    lang_id_col = (
        F.array_position(literal_array(models.languages, "string"), F.col("lang")) - 1
    )
    counts = models.counts.select(
        (lang_id_col * ALPHABET_SIZE + F.shiftright("gram", 8) % ALPHABET_SIZE).alias(
            "branch"
        ),
        (lang_id_col * ALPHABET_SIZE + F.col("gram") % ALPHABET_SIZE).alias("symbol"),
        "gram",
        "n",
    )

    def aggregate_to_array(group_col: str, agg_expr: Column) -> np.ndarray:
        keys, values = counts.groupBy(group_col).agg(agg_expr).toArrow().columns
        return np.bincount(keys, values, width * ALPHABET_SIZE).astype(np.int64)

    byte_counts = aggregate_to_array("symbol", F.sum("n")).reshape(width, ALPHABET_SIZE)
    for branches in split_by_budget(
        aggregate_to_array("branch", F.count("*")), ngrams_per_pass
    ):
        subset = counts.filter(
            F.col("branch").between(branches.start, branches.stop - 1)
        ).select("branch", "gram", "n")
        branch_ids, ngrams, frequencies = (
            column.to_numpy() for column in subset.toArrow().columns
        )
        trees = {}
        for lang_id in range(
            branches.start // ALPHABET_SIZE, (branches.stop - 1) // ALPHABET_SIZE + 1
        ):
            mask = branch_ids // ALPHABET_SIZE == lang_id
            trees[lang_id] = ContextTree.grow(
                byte_counts[lang_id], ngrams[mask], frequencies[mask], models.order
            )
        code_length_fn = partial(
            _code_lengths,
            trees=trees,
            branches=branches,
            width=width,
            order=models.order,
        )
        yield make_text_udf(code_length_fn, "array<double>", _CHUNK_BYTES)("text")


def identify_languages(
    docs: DataFrame, models: LanguageModels, ngrams_per_pass: int = NGRAMS_PER_PASS
) -> DataFrame:
    """Return each row's doc_id, `lang_pred`, posterior `score` under a uniform prior, and `bits` per language.

    Ties are broken by language sort order. Text that is null or contains no letters is labelled `und` with a score
    of 0, as is every text if no languages were fitted.
    """
    keyed = docs.select(
        document_key().alias("key"),
        F.col("text").rlike(r"\p{L}").alias("has_letter"),
        "text",
    )
    passes = (
        _code_lengths_by_pass(models, ngrams_per_pass)
        if models.languages
        else iter([F.array().cast("array<double>")])
    )
    scored = keyed.select("key", "has_letter", next(passes).alias("bits"))
    for pass_bits in passes:
        pass_df = keyed.select("key", pass_bits.alias("more")).dropDuplicates(["key"])
        total = F.zip_with("bits", "more", lambda acc, x: acc + x)
        scored = (
            checkpoint_and_clean_shuffle(scored)
            .join(pass_df, "key")
            .select("key", "has_letter", total.alias("bits"))
        )
    languages = literal_array(models.languages, "string")
    scored = scored.withColumn("best", F.when(F.col("has_letter"), F.array_min("bits")))
    normalizer = F.aggregate(
        "bits", F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, F.col("best") - bits)
    )
    best_language = F.get(
        languages, F.array_position("bits", F.col("best")).cast("int") - 1
    )
    return scored.select(
        "key.doc_id",
        F.coalesce(best_language, F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(F.try_divide(F.lit(1.0), normalizer), F.lit(0.0)).alias("score"),
        F.map_from_arrays(languages, "bits").alias("bits"),
    )
