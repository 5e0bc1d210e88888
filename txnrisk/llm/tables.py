"""Schemas and reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.tables import table_path
from txnrisk.workspace import require_path, ensure_min_partitions

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Metadata features for the quality classifier: the document's recorded length, bucketed.
# Language and source are excluded so that scores do not depend on a document's provenance.
DOCUMENT_METADATA = ("floor(log2(n_chars))",)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns. Repartition documents if there are too few files to use all cores."""
    df = spark.read.schema(SCHEMAS[name]).parquet(
        require_path(spark, f"{name} table", table_path(data_dir, name))
    )
    return ensure_min_partitions(df) if name == "documents" else df
