import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
)
from txnrisk.errors import TxnRiskError
from txnrisk.llm.quality_rules import WORD_PATTERN, Rule, apply_quality_rules
from txnrisk.llm.queries import rule_verdicts
from txnrisk.llm.tables import read_corpus_table


def reference_counts(text):
    def tokenize(segment):
        return re.findall(r"[^ \t-\r]+", segment)

    words = tokenize(text or "")
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def assert_counts(rows, texts):
    for row, text in zip(rows, texts, strict=True):
        expected = reference_counts(text)
        assert {name: row[name] for name in expected} == expected
        assert not (row["base_failed"] and row["kept"])


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = Random(1)
    alphabet = [
        "a",
        "b",
        "a b",
        "😀",
        "#",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        " ",
        "\x85",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 200))) for _ in range(200)]
    passage = " ".join(f"w{i}" for i in range(15))
    half_repeated_text = f"{passage} {passage} " + " ".join(f"v{i}" for i in range(30))
    texts += [
        *EDGE_CASE_TEXTS,
        half_repeated_text,
        random_text(rng, 150_000),
        "a " * 100_000,
    ]
    assert_counts(
        collect_sorted_by_id(apply_quality_rules(make_documents(spark, texts))), texts
    )


def test_rule_verdicts_match_reference_counts_and_labels(spark, small_data):
    rows = collect_sorted_by_id(rule_verdicts(spark, small_data))
    assert_counts(
        rows,
        [
            doc["text"]
            for doc in collect_sorted_by_id(
                read_corpus_table(spark, small_data, "documents")
            )
        ],
    )
    labels = {
        row.doc_id: row.quality
        for row in read_corpus_table(spark, small_data, "labels").collect()
    }
    matches = [
        row["kept"] == labels[row["doc_id"]]
        for row in rows
        if row["doc_id"] in labels and row["n_words"] >= 50
    ]
    assert sum(matches) >= 0.98 * len(matches)


def test_each_rule_rejects_only_its_target_document(spark):
    rng = Random(2)
    lines = [random_text(rng, 10) for _ in range(20)]
    failing_texts = {
        "n_words": random_text(rng, 49),
        "repeat_word_ratio": f"{lines[0]} {lines[1]} " * 5,
        "mean_word_length": " ".join(
            word * 3 if len(word) > 3 else word for word in random_text(rng, 99).split()
        ),
        "symbol_ratio": " ".join(lines) + " " + "#" * 30,
        "stop_word_ratio": " ".join(
            word for word in random_text(rng, 99).split() if len(word) > 3
        ),
        "dup_line_ratio": "".join(
            f"{line}\nmenu\nhome\n" for line in (random_text(rng, 30) for _ in range(9))
        ),
        "bullet_line_ratio": "".join(f"• {line}\n" for line in lines),
        "ellipsis_line_ratio": "".join(
            f"{line}{suffix}\n" for line, suffix in zip(lines, ["...", "… \r"] * 10)
        ),
    }
    rows = collect_sorted_by_id(
        apply_quality_rules(
            make_documents(spark, ["\n".join(lines), *failing_texts.values()])
        )
    )
    assert [(row["kept"], row["failed_rules"]) for row in rows] == [
        (True, []),
        *((False, [name]) for name in failing_texts),
    ]


def test_rules_are_configurable(spark):
    docs = make_documents(spark, ["uno due", "uno due", "tre"], ids=[1, 1, None])
    rows = collect_sorted_by_id(
        apply_quality_rules(
            docs, [Rule("stop_word_ratio", at_least=0.5)], stop_words={"uno"}
        )
    )
    assert [(row["kept"], row["base_failed"]) for row in rows] == [
        (True, False),
        (True, False),
        (False, False),
    ]
    assert apply_quality_rules(make_documents(spark, [])).isEmpty()
    with pytest.raises(TxnRiskError, match="beauty"):
        apply_quality_rules(docs, [Rule("beauty")])


def test_plan_tokenizes_once_without_python_udfs_or_shuffles(spark, tiny_data):
    filtered_df = apply_quality_rules(
        spark.read.parquet(f"{tiny_data}/documents.parquet")
    ).filter("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1
