"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and interleave.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the `labels` and
`benchmark` tables. Stages preserve the input columns, and the last one adds each document's position in the mix. Null
text is treated as empty, duplicate rows are dropped during near-deduplication, and empty input yields an empty mix.

Run it as `spark-submit corpus_pipeline.py --data <folder of tables> --output <folder>`.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from txnrisk.llm.frames import checkpoint_and_clean_shuffle
from txnrisk.llm.mixing import mix_documents
from txnrisk.llm.quality_classifier import fit_quality_model, drop_low_quality
from txnrisk.llm.secret_scan import fit_tagger_to_corpus, redact_secrets
from txnrisk.llm.simhash import drop_near_duplicates
from txnrisk.llm.tables import DOCUMENT_METADATA, read_corpus_table
from txnrisk.session import run_job
from txnrisk.sources.outputs import OutputFolder
from txnrisk.workspace import release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on labelled documents and drop low-quality ones. Keep all if there are no labels."""
    model = fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels"), DOCUMENT_METADATA
    )
    return drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each SimHash cluster (4-word shingles, linked at Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = split_question_answer(read_corpus_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, find_leaks(docs, items))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. No documents are dropped."""
    return redact_secrets(docs, fit_tagger_to_corpus(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, each weighted by the square root of its size, into a mix as long as the input."""
    return mix_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = (
            checkpoint_and_clean_shuffle(stage(spark, docs, sf_dir)),
            docs,
        )
        release(previous_docs)
    return docs


def write_mix(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the pipeline and write the `mix` table to `folder`. Its files, sorted by name, are in training order."""
    return OutputFolder(folder).write_table(
        "mix", run(spark, sf_dir).orderBy("slot", "slot_offset")
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the pipeline from the command line and return the exit status."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="folder for the mix")
    args = parser.parse_args(argv)
    return run_job(
        "corpus pipeline", lambda spark: write_mix(spark, args.data, args.output)
    )


if __name__ == "__main__":
    sys.exit(main())
