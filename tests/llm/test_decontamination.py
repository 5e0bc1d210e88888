import math
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
)
from txnrisk.llm import decontamination, wand
from txnrisk.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from txnrisk.llm.queries import benchmark_contamination
from txnrisk.llm.tables import read_corpus_table
from txnrisk.workspace import small_table

ITEMS_SCHEMA = "item_id long, question string, answer string"


def brute_force_leaks(texts, items, min_overlap=0.5):
    """Yield the (doc_id, item_id) pairs that meet the overlap rule, comparing every text with every item."""
    for doc_id, words in enumerate(map(str.split, texts)):
        ngrams = {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}
        for item_id, *parts in items:
            question, answer = map(str.split, parts)
            item = question + answer
            matched = {
                pos + offset
                for pos in range(len(item))
                if tuple(item[pos : pos + 5]) in ngrams
                for offset in range(5)
            }
            n_question_matches = sum(pos < len(question) for pos in matched)
            if (
                len(matched) >= max(min_overlap * len(item), min(8, len(item)))
                or n_question_matches >= max(min_overlap * len(question), 13)
                or len(matched) - n_question_matches
                >= max(min_overlap * len(answer), 13)
            ):
                yield doc_id, item_id


def find_leaked_pairs(spark, texts, items):
    leaks = find_leaks(
        make_documents(spark, texts), small_table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert all(0 < leak.score <= 1 for leak in leaks)
    return sorted((leak.doc_id, leak.item_id) for leak in leaks)


@pytest.mark.parametrize("threshold", [0.01, 0.9, 2.0, 99.0])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(wand, "CURSORS_AT_ONCE", 500)
    rng = np.random.default_rng(1)
    impacts = (
        rng.random((40, 77))
        * (rng.random((40, 77)) < np.linspace(0.9, 0.08, 40)[:, None])
    ).astype("f4")
    query_terms = rng.random((60, 40)) < 0.15
    index = wand.BlockMaxIndex.of(*np.nonzero(impacts), impacts[impacts > 0])
    actual = [
        hit
        for hits in index.search(*np.nonzero(query_terms), threshold)
        for hit in zip(*hits)
    ]
    scores = query_terms @ impacts.astype(float)
    assert sorted(hit[:2] for hit in actual) == list(
        zip(*np.nonzero(scores >= threshold))
    )
    assert all(
        score == pytest.approx(scores[query, entry]) for query, entry, score in actual
    )


@pytest.mark.parametrize(
    ("asked", "expected"), [([0, 1], []), ([0, 1, 2], [5000, 7000])]
)
def test_low_impact_posting_lists_skip_to_pivot(asked, expected):
    accessed_blocks = set()

    class AccessTrackingArray(np.ndarray):
        def __getitem__(self, blocks):
            accessed_blocks.update(blocks.tolist())
            return np.asarray(self)[blocks]

    impacts = np.zeros((3, 8000))
    impacts[:2], impacts[2, [5000, 7000]] = 0.25, 0.5
    index = wand.BlockMaxIndex.of(*np.nonzero(impacts), impacts[impacts > 0])
    hits = replace(index, maxima=index.maxima.view(AccessTrackingArray)).search(
        np.zeros(len(asked), int), np.array(asked), 1.0
    )
    assert [entry for _, entries, _ in hits for entry in entries] == expected
    assert 3 * len(expected) <= len(accessed_blocks) <= 10 * len(expected)


def test_ngram_weights_are_independent_of_index_sharding(spark):
    # Synthetic items of varying length, in groups that share a prefix.
    prefixes = [[f"common{n % 7}x{pos}" for pos in range(10)] for n in range(30)]
    items = [
        prefix + [f"own{n}x{pos}" for pos in range(10 + n)]
        for n, prefix in enumerate(prefixes)
    ]
    items_df = small_table(
        spark, [(n, " ".join(item), None) for n, item in enumerate(items)], ITEMS_SCHEMA
    )

    def score_full_items(words_per_index):
        return {
            index.item_ids[item_idx].as_py(): score
            for index in decontamination._build_indexes(items_df, words_per_index)
            for _, item_indices, scores in index.items.search(
                *np.nonzero(np.ones((1, len(index.grams)))), 1.0
            )
            for item_idx, score in zip(item_indices, scores)
        }

    unsharded_scores = score_full_items(10**6)
    assert len(unsharded_scores) == len(items) and score_full_items(
        400
    ) == pytest.approx(unsharded_scores)


def test_score_is_normalised_by_item_bm25_self_score(spark):
    items = [random_text(Random(i), 20 + i).split() for i in range(9)]
    doc_freq = Counter(word for item in items for word in set(item))
    avg_length = np.mean(list(map(len, items)))
    impacts = {
        word: math.log(1 + (9.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
        * tf
        / (tf + 1.2 * (0.25 + 0.75 * 20 / avg_length))
        for word, tf in Counter(items[0]).items()
    }
    items_df = small_table(
        spark, [(i, " ".join(item), None) for i, item in enumerate(items)], ITEMS_SCHEMA
    )
    (leak,) = find_leaks(
        make_documents(spark, [" ".join(items[0][:15])]), items_df
    ).collect()
    assert leak.score == pytest.approx(
        sum(map(impacts.get, set(items[0][:15]))) / sum(impacts.values()), abs=1e-5
    )
    assert (leak.item_id, leak.question_overlap, leak.answer_overlap) == (0, 0.75, 0)


@pytest.mark.parametrize("words_per_index", [10**6, 500])
def test_detects_leaks_regardless_of_position_and_formatting(spark, words_per_index):
    rng = Random(1)
    items = [
        (item_id, random_text(rng, 20), random_text(rng, 15)) for item_id in range(20)
    ]
    items += [
        (20, random_text(rng, 150), "42"),
        (21, "five little words stand alone", None),
    ]
    items += [(22, "the of", "and"), (23, None, None), items[0]]
    item_texts = [f"{question}? {answer}" for _, question, answer in items]
    leak_cases = [
        (
            f"{random_text(rng, offset)} {item_texts[0]} {random_text(rng, offset % 3 * 40)}",
            0,
            1,
            1,
        )
        for offset in range(70)
    ]
    leak_cases += [
        (
            f"{random_text(rng, 100_000)}\n“{item_texts[1].upper().replace(' ', ' — ')}”",
            1,
            1,
            1,
        ),
        (f"{items[2][1]} xx {random_text(rng, 50)}", 2, 1, 0),
        (f"{random_text(rng, 50)} xx {items[3][2]}", 3, 0, 1),
        (
            " ".join(
                "xx" if pos == 10 else word
                for pos, word in enumerate(item_texts[4].split())
            ),
            4,
            0.95,
            1,
        ),
        (item_texts[20], 20, 1, 1),
        ("Five little words stand alone.", 21, 1, 0),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        " ".join(sorted(item_texts[5].split())),
        item_texts[6][:40],
        "the of and",
    ]
    docs = make_documents(spark, [text for text, *_ in leak_cases] + clean_texts)
    leaks = find_leaks(
        docs, small_table(spark, items, ITEMS_SCHEMA), words_per_index=words_per_index
    )
    expected = [(doc_id, *leak[1:]) for doc_id, leak in enumerate(leak_cases)]
    assert [
        tuple(row.values()) for row in collect_sorted_by_id(leaks.drop("score"))
    ] == expected
    clean_docs = drop_contaminated(docs, leaks)
    assert (
        clean_docs.columns,
        [row["text"] for row in collect_sorted_by_id(clean_docs)],
    ) == (docs.columns, clean_texts)


def test_detects_every_excerpt_meeting_overlap_threshold(spark):
    # Synthetic items. Several share a prefix, so those words contribute little to the score.
    rng = Random(2)
    prefix = random_text(rng, 16)
    items = [
        (item_id, f"{prefix} {random_text(rng, 16)}", random_text(rng, 14))
        for item_id in range(4)
    ]
    items += [
        (4, random_text(rng, 26), random_text(rng, 12)),
        (5, random_text(rng, 70), ""),
        (6, random_text(rng, 6), ""),
    ]
    item_words = [f"{question} {answer}".split() for _, question, answer in items]
    texts = [
        " ".join(words[start:end])
        for words in item_words
        for start, end in combinations(range(len(words) + 1), 2)
    ]
    assert find_leaked_pairs(spark, texts, items) == list(
        brute_force_leaks(texts, items)
    )


@pytest.mark.parametrize("n_alike", [0, 30])
def test_detects_fragmented_item_despite_low_score(spark, n_alike):
    # Synthetic items of 32 distinct words each, all sharing a 20-word prefix.
    prefix = [f"common{pos}" for pos in range(20)]
    items = [
        (n, " ".join(prefix + [f"own{n}x{pos}" for pos in range(12)]), "")
        for n in range(n_alike + 1)
    ]
    text = (" filler" * 70 + " ").join(
        " ".join(prefix[pos : pos + 5]) for pos in range(0, 20, 5)
    )
    prefix_idf, unique_idf = (
        math.log1p((len(items) - n + 0.5) / (n + 0.5)) for n in (len(items), 1)
    )
    expected_score = pytest.approx(
        5 * prefix_idf / (20 * prefix_idf + 12 * unique_idf), abs=1e-6
    )
    leaks = find_leaks(
        make_documents(spark, [text]), small_table(spark, items, ITEMS_SCHEMA)
    )
    assert sorted(map(tuple, leaks.collect())) == [
        (0, item_id, expected_score, 20 / 32, 0) for item_id, *_ in items
    ]


def test_retrieval_uses_bm25_score_rather_than_any_shared_ngram(spark):
    # Synthetic items: a shared 10-word prefix followed by 30 unique words.
    prefix = [f"common{pos}" for pos in range(10)]
    items = [prefix + [f"own{n}x{pos}" for pos in range(30)] for n in range(20)]
    items_df = small_table(
        spark, [(n, " ".join(item), None) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    (index,) = decontamination._build_indexes(items_df, 10**6)
    texts = [
        " ".join(words) for words in (prefix, items[3][20:25], items[4][:20], items[17])
    ]
    ((text_indices, item_indices),) = index.retrieve(
        *decontamination._tokenize(pa.array(texts))
    )
    assert list(zip(text_indices, index.item_ids.take(item_indices).to_pylist())) == [
        (2, 4),
        (3, 17),
    ]


@pytest.mark.parametrize("min_overlap", [0, 0.25, 0.5, 1])
def test_per_item_score_threshold_has_no_false_negatives(
    spark, monkeypatch, min_overlap
):
    # Synthetic items with a vocabulary small enough that n-grams repeat within and across items.
    monkeypatch.setattr(decontamination, "_PAIRS_AT_ONCE", 100)
    rng = Random(3)

    def generate_text(vocab_size, n_words):
        return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))

    items = [
        (
            n,
            *(
                generate_text(1 + n % 6, rng.randrange(min_words, 40))
                for min_words in (5, 0)
            ),
        )
        for n in range(40)
    ]
    texts = []
    for _, question, answer in items * 8:
        words = f"{question} {answer}".split()
        starts = [rng.randrange(-4, len(words)) for _ in range(rng.randrange(1, 12))]
        texts.append(
            " gap ".join(
                " ".join(words[max(pos, 0) : pos + rng.choice([5, 5, 9, 40])])
                for pos in starts
            )
        )
    (index,) = decontamination._build_indexes(
        small_table(spark, items, ITEMS_SCHEMA), 10**6, min_overlap
    )
    batches = decontamination._search_index(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})],
        index,
        min_overlap,
    )
    actual = sorted(
        pair
        for batch in batches
        for pair in zip(batch["doc_id"].to_pylist(), batch["item_id"].to_pylist())
    )
    assert actual and actual == list(brute_force_leaks(texts, items, min_overlap))


def test_handles_null_ids_duplicate_ids_and_empty_tables(spark):
    item = random_text(Random(1), 30)
    docs = make_documents(spark, [item, item, "clean", item], ids=[1, 1, 2, None])
    items = [(7, item, None)]
    report = contamination_report(
        docs, find_leaks(docs, small_table(spark, items, ITEMS_SCHEMA))
    )
    assert [row["item_ids"] for row in collect_sorted_by_id(report)] == [
        [7],
        [7],
        [],
        [7],
    ]
    assert (
        drop_contaminated(
            docs, find_leaks(docs, small_table(spark, [], ITEMS_SCHEMA))
        ).count()
        == 4
    )
    assert find_leaks(
        make_documents(spark, []), small_table(spark, items, ITEMS_SCHEMA)
    ).isEmpty()


def test_split_uses_last_sentence_as_answer(spark):
    items = small_table(
        spark,
        enumerate(["One. Why?\nBecause. ", "No stop", None]),
        "item_id long, text string",
    )
    expected = [(0, "One. Why?\n", "Because. "), (1, "No stop", None), (2, "", None)]
    assert list(map(tuple, split_question_answer(items).collect())) == expected


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, small_data
):
    def normalise(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.casefold()), ""])

    items = [
        (row.item_id, normalise(row.text))
        for row in read_corpus_table(spark, small_data, "benchmark").collect()
    ]
    texts = [
        normalise(doc["text"])
        for doc in collect_sorted_by_id(
            read_corpus_table(spark, small_data, "documents")
        )
    ]
    expected = [
        sorted(item_id for item_id, item in items if item in text) for text in texts
    ]
    assert any(expected)
    rows = collect_sorted_by_id(benchmark_contamination(spark, small_data))
    assert [(row["contaminated"], row["item_ids"]) for row in rows] == [
        (bool(ids), ids) for ids in expected
    ]
