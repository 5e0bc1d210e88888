import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from txnrisk.llm.context_tree import ContextTree
from txnrisk.llm.language_id import fit_languages, identify_languages
from txnrisk.llm.queries import document_languages
from txnrisk.llm.tables import read_corpus_table
from txnrisk.workspace import small_table

TRAINING_ROWS = [
    ("aa", random_text(Random(1), 300)),
    ("bb", random_text(Random(2), 300, "sch ung ei ü tz ba".split())),
    ("bb", "zz"),
]


def symbols(text):
    data = b"\xff\xff\xff" + (text or "").encode()
    return Counter((data[pos - 3 : pos], data[pos]) for pos in range(3, len(data)))


def reference_code_length(training_texts, text):
    """Compute the code length in bits using PPM escape method C with exclusions, one byte at a time."""
    context_counts, bits = defaultdict(Counter), 0.0
    for (context, byte), freq in sum(map(symbols, training_texts), Counter()).items():
        for start in range(4):
            context_counts[context[start:]][byte] += freq
    for (context, byte), freq in symbols(text).items():
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(4))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= freq * math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += freq * math.log2(256 - len(excluded))
    return bits


def fit_models(spark, rows):
    return fit_languages(
        with_conflicting_columns(small_table(spark, rows, "lang string, text string"))
    )


@pytest.mark.parametrize("grams_per_pass", [10**6, 600])
def test_code_lengths_match_reference_in_single_and_multiple_passes(
    spark, grams_per_pass
):
    texts = [*EDGE_CASE_TEXTS, random_text(Random(3), 50), "schung eitz " * 200_000]
    models = fit_models(
        spark, [*TRAINING_ROWS, (None, "unlabelled"), ("cc", None), ("dd", "")]
    )
    assert models.languages == ["aa", "bb"]
    rows = collect_sorted_by_id(
        identify_languages(make_documents(spark, texts), models, grams_per_pass)
    )
    for row, text in zip(rows, texts, strict=True):
        for lang, bits in row["bits"]:
            assert bits == pytest.approx(
                reference_code_length(
                    [sample for label, sample in TRAINING_ROWS if label == lang], text
                )
            )
        has_letter = any(char.isalpha() for char in text or "")
        assert (row["lang_pred"] != "und") == has_letter == (0.5 <= row["score"] <= 1)
    assert [row["lang_pred"] for row in rows[-2:]] == ["aa", "bb"]


def test_next_byte_probabilities_sum_to_one():
    ngram_counts = symbols(TRAINING_ROWS[0][1])
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte])) for context, byte in ngram_counts]
    )
    counts = np.array(list(ngram_counts.values()))
    tree = ContextTree.grow(np.bincount(ngrams % 256, counts, 256), ngrams, counts, 3)
    for context in (b"the", b"qhe", b"qqq", b"\xff\xff\xff"):
        assert (
            2 ** -tree.bits(int.from_bytes(context) << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


def test_handles_ties_duplicate_rows_and_empty_inputs(spark):
    docs = make_documents(spark, ["same"] * 3, ids=[1, 1, None])
    tied_models = fit_models(spark, [("zz", "same"), ("yy", "same")])
    assert [
        (row.lang_pred, row.score)
        for row in identify_languages(docs, tied_models).collect()
    ] == [("yy", 0.5)] * 3
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, fit_models(spark, [])).collect()
    } == {("und", 0)}
    assert identify_languages(make_documents(spark, []), tied_models).isEmpty()


def test_predicts_language_of_held_out_documents(spark, small_data):
    docs = collect_sorted_by_id(read_corpus_table(spark, small_data, "documents"))
    rows = collect_sorted_by_id(document_languages(spark, small_data))
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, docs, strict=True)
        if row["held_out"]
    ]
    assert 0.2 < len(is_correct) / len(docs) < 0.3
    assert sum(is_correct) >= 0.97 * len(is_correct)
