import hashlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
)
from txnrisk.llm.queries import repeated_passages
from txnrisk.llm.repeats import remove_repeats
from txnrisk.llm.tables import read_corpus_table


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and remaining bytes of each text by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        removed = np.zeros(len(text) + 2, bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed[start + 1 : start + 1 + length] = True
        boundaries = np.flatnonzero(np.diff(removed)).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~removed[1:-1]].tobytes()


def collect_results(df):
    return [
        ([(span["start"], span["end"]) for span in row["spans"]], row["kept"])
        for row in collect_sorted_by_id(df)
    ]


def test_repeats_near_length_threshold_match_brute_force(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 200,
        "abc" * 134 + "a",
        "é" * 201,
        "word " * 500 + random_text(rng, 200) + " word" * 90,
    ]
    for length in (399, 400, 401, 450, 700):
        passage = "".join(rng.choices("abcdefgh ", k=length))
        texts += [
            f"{random_text(rng, 30)}1{passage}2",
            f"{passage}3{random_text(rng, 90)}",
            f"4{passage}",
        ]
    original = random_text(rng, 400)
    other = random_text(rng, 300)
    texts += [
        original,
        original,
        original[:1000] + "#" + original[1001:],
        "#" + original[333:760],
        f"{other} {other[:600]}",
    ]
    texts += [random_text(rng, 30_000) + original[:500]]
    assert collect_results(remove_repeats(make_documents(spark, texts))) == list(
        brute_force_remove_repeats(texts, 400)
    )


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, "abcdefghijklmnopqrstuvwxyz"), (15, "ab"), (40, "abé")]
)
def test_texts_with_shared_substrings_match_brute_force(spark, length, alphabet):
    rng, texts = Random(length), ["Q"]
    for _ in range(150):
        segments = []
        for _ in range(rng.randint(0, 4)):
            source = rng.choice(texts)
            start = rng.randint(0, len(source))
            new_text = "".join(rng.choices(alphabet, k=rng.randint(1, 2 * length)))
            periodic = new_text[: rng.randint(1, 6)] * rng.randint(1, length)
            segments.append(
                rng.choice(
                    [
                        new_text,
                        new_text,
                        periodic,
                        source,
                        source[start : start + 2 * length],
                    ]
                )[:300]
            )
        texts.append("".join(segments))
    assert collect_results(
        remove_repeats(make_documents(spark, texts), length)
    ) == list(brute_force_remove_repeats(texts, length))


def test_prefix_shared_with_truncated_copy_is_removed_from_original(spark):
    # The texts and their truncated copies are synthetic test data.
    rng = Random(2)
    texts = ["".join(rng.choices("abcdefgh ", k=900)) for _ in range(1000)]
    texts += [text[: rng.randint(400, 800)] for text in texts]
    results = zip(
        collect_results(remove_repeats(make_documents(spark, texts))),
        brute_force_remove_repeats(texts, 400),
        strict=True,
    )
    assert [
        doc_id
        for doc_id, (result, expected) in enumerate(results)
        if result != expected
    ] == []


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    texts = [
        "repeated row",
        "repeated row",
        "same id, shared end",
        "no id, shared end",
        "no id at all",
    ]
    result = remove_repeats(make_documents(spark, texts, ids=[1, 1, 1, None, None]), 8)
    assert sorted(collect_results(result)) == sorted(
        brute_force_remove_repeats(texts, 8)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, tiny_data):
    texts = [
        doc["text"]
        for doc in collect_sorted_by_id(
            read_corpus_table(spark, tiny_data, "documents")
        )
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(repeated_passages(spark, tiny_data))
    ] == [
        (
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for text, (spans, remaining) in zip(
            texts, brute_force_remove_repeats(texts, 400)
        )
    ]
