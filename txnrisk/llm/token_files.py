"""Flat token files: contiguous token ids, with an end-of-document token after each document and no index."""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import MissingInputError, TxnRiskError
from txnrisk.llm.frames import (
    map_batches,
    checkpoint_and_clean_shuffle,
    rebatch_by_text_size,
)
from txnrisk.llm.texts import sanitize_utf8
from txnrisk.workspace import exists, require_path

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that splits text into pieces before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Tokenizer runtime and stack usage grow with piece length, so longer runs are encoded in chunks.
MAX_RUN_LENGTH = 25_000

_RUN_PATTERN = re.compile(r"\S++|\s++")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The end-of-document token id is the highest rank plus one."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a BPE rank file, defaulting to `DEFAULT_VOCABULARY` in $TOKENIZER_DIR."""
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_VOCABULARY)
        )
        if not vocab_path.is_file():
            raise MissingInputError(
                f"There is no vocabulary at {vocab_path}. Give its path or set TOKENIZER_DIR."
            )
        lines = map(bytes.split, vocab_path.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def separator(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> str:
        return "<u2" if self.separator < 1 << 16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "flat", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}
        )


def open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    remote_match = re.match(r"(?!file:)(\w+)://([^/]*)(.*)", path, re.DOTALL)
    if not remote_match:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    scheme, authority, uri_path = remote_match.groups()
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, root.rstrip("/") + uri_path


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` and `n_bytes` of the files in a directory or matching a glob, without reading their contents."""
    files = spark.read.format("binaryFile").load(
        require_path(spark, "token file", path)
    )
    return files.select("path", F.col("length").alias("n_bytes"))


def _split_long_runs(text: str) -> Iterator[str]:
    candidates = range(MAX_RUN_LENGTH, len(text), MAX_RUN_LENGTH)
    split_points = [
        pos
        for pos in candidates
        if _RUN_PATTERN.fullmatch(text, pos - MAX_RUN_LENGTH, pos + 1)
    ]
    return (text[start:end] for start, end in pairwise([0, *split_points, len(text)]))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, vocabulary: Vocabulary
) -> Iterator[dict]:
    """Write tokens to a hidden temp file and rename it on completion. A task retry overwrites the same final file."""
    blocks = rebatch_by_text_size(batches)
    first_block = next(blocks, None)
    if first_block is None:
        return
    file_system, root = open_file_system(folder)
    file_name = f"tokens-{TaskContext.get().partitionId():06d}.bin"
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    encoding = vocabulary.encoding()
    dtype = vocabulary.dtype
    n_docs = 0
    separator = np.array([vocabulary.separator], np.uint32)
    with file_system.open_output_stream(temp_path) as file:
        for block in chain([first_block], blocks):
            tokens = []
            for text in sanitize_utf8(block.column("text")).to_pylist():
                tokens += [
                    encoding.encode_to_numpy(part, disallowed_special=())
                    for part in _split_long_runs(text)
                    if part
                ]
                tokens.append(separator)
            file.write(np.concatenate(tokens).astype(dtype).tobytes())
            doc_numbers = n_docs + np.arange(len(block))
            yield {
                "doc_id": block.column("doc_id"),
                "file_name": [file_name] * len(block),
                "doc_no": doc_numbers,
            }
            n_docs += len(block)
    file_system.move(temp_path, f"{root}/{file_name}")


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenize documents into a new shared directory, one file per partition. Return doc_id, file_name and doc_no.

    Rows are not deduplicated. Null text becomes an empty document, and special-token strings are encoded as plain
    text. Texts are only split within whitespace or non-whitespace runs longer than `MAX_RUN_LENGTH`.
    """
    if exists(docs.sparkSession, folder):
        raise TxnRiskError(
            f"{folder} exists already. Token files go into a new folder."
        )
    file_system, root = open_file_system(folder)
    file_system.create_dir(root)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    write_partition = partial(_write_partition, folder=folder, vocabulary=vocabulary)
    return checkpoint_and_clean_shuffle(
        map_batches(
            texts, write_partition, "doc_id long, file_name string, doc_no long"
        )
    )
