"""Count tokens per document in flat token files by scanning for the end-of-document token.

A flat file stores token ids contiguously and has no index. Tasks scan fixed-size blocks independently. A prefix
scan over small per-block summaries then gives each block the number of preceding documents and the end offset of
the last one, which resolves documents that span any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.errors import TxnRiskError
from txnrisk.llm.frames import map_batches, checkpoint_and_clean_shuffle
from txnrisk.llm.token_files import open_file_system

BLOCK_TOKENS = 1 << 22


def _scan_token_blocks(
    batches: Iterator[pa.RecordBatch], separator: int, dtype: np.dtype
) -> Iterator[dict]:
    for batch in batches:
        for block in batch.to_pylist():
            path = block["path"]
            start = block["first"]
            end = block["end"]
            if block["n_bytes"] % dtype.itemsize:
                raise TxnRiskError(
                    f"{path} is cut short, or its tokens do not have {dtype.itemsize} bytes."
                )
            file_system, fs_path = open_file_system(path)
            with file_system.open_input_file(fs_path) as file:
                tokens = np.frombuffer(
                    file.read_at(
                        (end - start) * dtype.itemsize, start * dtype.itemsize
                    ),
                    dtype,
                )
            doc_ends = start + np.flatnonzero(tokens == separator)
            if end == block["file_tokens"] and tokens[-1] != separator:
                doc_ends = np.append(doc_ends, end)
            if len(doc_ends):
                yield {
                    "path": [path],
                    "first": [start],
                    "file_tokens": [block["file_tokens"]],
                    "ends": [doc_ends],
                }


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return path, doc_no, first_token, n_tokens and terminated for each document in `files` (`path`, `n_bytes`).

    Documents and tokens are zero-indexed within each file, and `n_tokens` excludes the separator. Two consecutive
    separators delimit an empty document. Tokens after a file's last separator form a document with `terminated`
    set to false. Empty files and rows with nulls are skipped, duplicate file entries are counted once, and a file
    truncated mid-token raises an error.
    """
    token_bytes = np.dtype(dtype).itemsize
    blocks = (
        files.select("path", "n_bytes")
        .filter(F.col("path").isNotNull() & (F.col("n_bytes") > 0))
        .distinct()
        .withColumn(
            "file_tokens", F.expr(f"(n_bytes + {token_bytes - 1}) div {token_bytes}")
        )
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
            ),
        )
        .withColumn("end", F.least(F.col("first") + block_tokens, "file_tokens"))
    )
    # Each row is tiny but triggers a large read, so the partitions must not be coalesced by size.
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    doc_ends = checkpoint_and_clean_shuffle(
        map_batches(
            blocks.repartition(n_partitions, "path", "first"),
            partial(_scan_token_blocks, separator=separator, dtype=np.dtype(dtype)),
            "path string, first long, file_tokens long, ends array<long>",
        )
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = doc_ends.select(
        "path",
        "first",
        F.size("ends").alias("n_ends"),
        F.array_max("ends").alias("last"),
    ).select(
        "path",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
            "docs_before"
        ),
        F.coalesce(F.max("last").over(preceding_window), F.lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    return (
        doc_ends.join(offsets, ["path", "first"])
        .withColumn("previous", previous_ends)
        .select(
            "path",
            "file_tokens",
            "docs_before",
            F.posexplode(F.arrays_zip("previous", "ends")).alias("no", "doc"),
        )
        .select(
            "path",
            (F.col("docs_before") + F.col("no")).alias("doc_no"),
            (F.col("doc.previous") + 1).alias("first_token"),
            (F.col("doc.ends") - F.col("doc.previous") - 1).alias("n_tokens"),
            (F.col("doc.ends") < F.col("file_tokens")).alias("terminated"),
        )
    )
