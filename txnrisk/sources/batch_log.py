"""Streaming output tables with idempotent micro-batch appends and small-file compaction.

A *segment* is a folder holding consecutive batches of one stream, with the batch range in its name. Each batch writes
its own segment, which a replay overwrites. Once enough segments of the same level accumulate, they are compacted into
one and deleted. Readers skip incomplete segments and those superseded by a compacted one, so an interruption never
loses or duplicates rows. A run only compacts and deletes segments that it wrote itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from txnrisk.workspace import exists, hadoop_path, glob_paths, small_table

SEGMENTS_PER_MERGE = 16
# Limits how many times a row is rewritten, so compaction never blocks the stream for long.
MAX_MERGES = 3

_FINISHED = "_SUCCESS"
_MARK_FINISHED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_SEGMENT = re.compile(r"(?P<stream>.*)_(?P<first>\d+)_to_(?P<last>\d+)")


class BatchId(NamedTuple):
    """Micro-batch identifier that is stable across replays. `stream` is unique to each stream."""

    stream: str
    number: int


class _Segment(NamedTuple):
    first: int
    last: int
    n_merges: int = 0

    def name(self, stream: str) -> str:
        return f"{stream}_{self.first}_to_{self.last}"


def list_active_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List folders matching a glob pattern, excluding segments that are incomplete or superseded by compaction."""
    active_paths = [
        path for path in glob_paths(spark, pattern) if not _SEGMENT.fullmatch(path)
    ]
    committed_paths = (
        path.removesuffix(f"/{_FINISHED}")
        for path in glob_paths(spark, f"{pattern}/{_FINISHED}")
    )
    segments = filter(None, map(_SEGMENT.fullmatch, committed_paths))
    last_batch_by_stream: dict[str, int] = {}
    for segment in sorted(
        segments, key=lambda match: (int(match["first"]), -int(match["last"]))
    ):
        if int(segment["last"]) > last_batch_by_stream.get(segment["stream"], -1):
            last_batch_by_stream[segment["stream"]] = int(segment["last"])
            active_paths.append(segment.string)
    return active_paths


@dataclass
class BatchLog:
    """A table stored as segments whose paths start with `prefix`.

    For tables with updates, segments hold change records and `fold` reduces any set of changes to its net effect.
    It is applied on compaction and on read, so the cost of a batch does not depend on the table size.
    """

    spark: SparkSession
    prefix: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] = lambda df: df
    file_options: Mapping[str, object] = field(
        default_factory=lambda: {"format": "parquet"}
    )
    _own: list[_Segment] = field(default_factory=list, init=False)

    def _load(self, paths: list[str]) -> DataFrame:
        empty_df = small_table(self.spark, [], self.schema)
        return self.fold(
            self.spark.read.load(paths, schema=self.schema, **self.file_options)
            if paths
            else empty_df
        )

    def _save(self, df: DataFrame, name: str) -> None:
        df.write.save(
            self.prefix + name, mode="overwrite", **self.file_options, **_MARK_FINISHED
        )

    def _merge_own(self, stream: str) -> None:
        while len(candidates := self._own[-SEGMENTS_PER_MERGE:]) == SEGMENTS_PER_MERGE:
            if not candidates[0].n_merges == candidates[-1].n_merges < MAX_MERGES:
                return
            merged = _Segment(
                candidates[0].first, candidates[-1].last, candidates[0].n_merges + 1
            )
            paths = [self.prefix + segment.name(stream) for segment in candidates]
            self._save(self._load(paths).hint("rebalance"), merged.name(stream))
            self._own[-SEGMENTS_PER_MERGE:] = [merged]
            for path in paths:
                file_system, fs_path = hadoop_path(self.spark, path)
                file_system.delete(fs_path, True)

    def begin_with(self, initial_df: DataFrame) -> None:
        """Write the table's initial snapshot, unless one is already committed."""
        if not exists(self.spark, f"{self.prefix}start/{_FINISHED}"):
            self._save(self.fold(initial_df), "start")

    def append(self, df: DataFrame, batch_id: BatchId, is_empty: bool = False) -> None:
        """Write a batch as a segment. An empty batch is skipped unless it must overwrite a previous attempt.

        Earlier batches are already committed at this point, so they are safe to compact.
        """
        self._merge_own(batch_id.stream)
        segment = _Segment(batch_id.number, batch_id.number)
        if not is_empty or exists(
            self.spark, self.prefix + segment.name(batch_id.stream)
        ):
            self._save(df, segment.name(batch_id.stream))
            self._own.append(segment)

    def read(self, without: BatchId | None = None) -> DataFrame:
        """Read the current table, optionally excluding the output of a failed attempt at batch `without`."""
        paths = list_active_folders(self.spark, f"{self.prefix}*")
        if without:
            excluded_segment = _Segment(without.number, without.number).name(
                without.stream
            )
            paths = [path for path in paths if not path.endswith(excluded_segment)]
        return self._load(paths)
