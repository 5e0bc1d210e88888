"""Detect and redact credentials using regexes, plus a conditional random field for cases they cannot express."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import random_below
from txnrisk.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF
from txnrisk.llm.frames import sample_by_id, make_text_udf
from txnrisk.llm.secret_examples import Example, generate_examples
from txnrisk.llm.secret_features import N_FEATURES, Tokens
from txnrisk.schema import DEFAULT_SEED

# Base patterns by kind, in order: (regex, capture group of the secret, minimum length of that group).
BASE_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CRF_KIND = "crf"
KINDS = (*BASE_PATTERNS, CRF_KIND)
PLACEHOLDER = "[REDACTED]"
# Number of training examples, and the length of the sampled document passage that each one is built from.
TRAINING_EXAMPLES = 2000
PASSAGE_CHARS = 120

Span = tuple[str, int, int]


def fit_tagger(examples: Sequence[Example]) -> LinearChainCRF:
    """Fit the tagger on texts labelled with secret spans in code points. Requires at least one example."""
    tokens = Tokens.of(pa.array([text for text, _ in examples]))
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text_offset, (text, spans) in zip(tokens.block.starts, examples):
        for span in spans:
            start, end = np.searchsorted(
                tokens.starts,
                [text_offset + len(text[:bound].encode()) for bound in span],
            )
            tags[start:end] = INSIDE
            tags[start : min(start + 1, end)] = BEGIN
    return LinearChainCRF.fit(tokens.features, tags, N_FEATURES)


def fit_tagger_to_corpus(
    docs: DataFrame, n_examples: int = TRAINING_EXAMPLES, seed: int = DEFAULT_SEED
) -> LinearChainCRF:
    """Fit the tagger on synthetic credentials injected into passages from at most `n_examples` documents.

    The passages provide in-domain negatives; those that match a base pattern are excluded. If the corpus is empty,
    the tagger is trained on synthetic text only.
    """
    start = (
        random_below(
            F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1)),
            seed,
            "passage",
            "doc_id",
        )
        + 1
    )
    passages = docs.select(
        "doc_id", F.substring("text", start.cast("int"), PASSAGE_CHARS).alias("passage")
    )
    sample = [
        row.passage
        for row in sample_by_id(passages, n_examples, seed, "secrets").collect()
        if row.passage
    ]
    return fit_tagger(
        generate_examples(
            [passage for passage in sample if not find_base_spans(passage)],
            n_examples,
            seed,
        )
    )


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base pattern, excluding those whose secret is too short."""
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]


def find_tagged_spans(
    tagger: LinearChainCRF, texts: pa.Array
) -> list[tuple[int, int, int]]:
    """Return (row, start, end) for each secret in the most likely tag sequence, with offsets in code points."""
    tokens = Tokens.of(texts)
    tags = tagger.decode(tokens.features, tokens.between_texts)
    starts = tokens.starts[tags == BEGIN]
    ends = tokens.ends[(tags != OUTSIDE) & (np.append(tags[1:], OUTSIDE) != INSIDE)]
    rows = np.searchsorted(tokens.block.starts, starts, "right") - 1
    byte_offsets = np.stack([tokens.block.starts[rows], starts, ends])
    text_offsets, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(tokens.block.data & 0xC0 == 0x80), byte_offsets
    )
    return list(
        zip(
            rows.tolist(),
            (starts - text_offsets).tolist(),
            (ends - text_offsets).tolist(),
        )
    )


def _find_spans(tagger: LinearChainCRF, texts: pa.Array) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    combined_pattern = "|".join(pattern for pattern, _, _ in BASE_PATTERNS.values())
    for row in np.flatnonzero(pc.match_substring_regex(texts, combined_pattern)):
        spans_by_row[row] = find_base_spans(texts[row].as_py())
    for row, start, end in find_tagged_spans(tagger, texts):
        spans_by_row[row].append((CRF_KIND, start, end))
    return [_deduplicate_and_sort_spans(spans) for spans in spans_by_row]


def _deduplicate_and_sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start and kind, dropping CRF spans that are contained in a base span."""
    sorted_spans, max_end = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind != CRF_KIND or end > max_end:
            sorted_spans.append((kind, start, end))
            max_end = max(max_end, end)
    return sorted_spans


def _redact(
    tagger: LinearChainCRF, placeholder: str, texts: pa.Array
) -> list[str | None]:
    """Return the redacted texts, with null for unchanged ones to avoid serializing them back to the JVM."""
    redacted: list[str | None] = [None] * len(texts)
    for row, spans in enumerate(_find_spans(tagger, texts)):
        if spans:
            text = texts[row].as_py()
            segments = []
            max_end = 0
            for _, start, end in spans:
                if start >= max_end:
                    segments += [text[max_end:start], placeholder]
                max_end = max(max_end, end)
            redacted[row] = "".join([*segments, text[max_end:]])
    return redacted


def find_secrets(docs: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Return doc_id and `spans` (kind, start, end) for each row, with spans sorted by start, then in `KINDS` order.

    Offsets are zero-based code points, and ends are exclusive. Base spans cover the full regex match and are always
    included; the tagger adds spans not contained in a base span. Null text is treated as empty and has no spans.
    Does not shuffle.
    """
    find_spans_udf = make_text_udf(
        partial(_find_spans, tagger),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.select("doc_id", find_spans_udf("text").alias("spans"))


def redact_secrets(
    docs: DataFrame, tagger: LinearChainCRF, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each run of overlapping spans in `text` with one placeholder. Keeps all rows; null text stays null."""
    redact_udf = make_text_udf(partial(_redact, tagger, placeholder), "string")
    return docs.withColumn("text", F.coalesce(redact_udf("text"), "text"))
