"""Queries that run the corpus operators with default settings. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.chat import rotate_perspectives
from txnrisk.llm.decontamination import (
    contamination_report,
    find_leaks,
    split_question_answer,
)
from txnrisk.llm.language_id import fit_languages, identify_languages
from txnrisk.llm.mixing import schedule_blocks
from txnrisk.llm.quality_classifier import fit_quality_model, score_quality
from txnrisk.llm.quality_rules import apply_quality_rules
from txnrisk.llm.repeats import remove_repeats
from txnrisk.llm.secret_scan import (
    BASE_PATTERNS,
    CRF_KIND,
    find_secrets,
    fit_tagger_to_corpus,
)
from txnrisk.llm.simhash import simhash_groups
from txnrisk.llm.tables import DOCUMENT_METADATA, read_corpus_table


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: a count for each kind, a digest of the base spans, and all spans as a string."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_secrets(docs, fit_tagger_to_corpus(docs)).select(
        "doc_id",
        *map(count_spans, BASE_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != CRF_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(CRF_KIND),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and ratios, and whether it passes the quality rules."""
    results = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, which ones, and the extent of the overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    items = split_question_answer(read_corpus_table(spark, data_dir, "benchmark"))
    return contamination_report(docs, find_leaks(docs, items))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-length training schedule, weighting each source by the square root of its size."""
    return schedule_blocks(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeats of at least 400 bytes, with a digest of the remaining text."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant in the assistant role, along with the spans to train on."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score. Labels for a fifth of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_quality_model(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~held_out),
        DOCUMENT_METADATA,
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
