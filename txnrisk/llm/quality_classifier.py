"""Quality classifier: a factorisation machine over hashed words, structural features and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.factorisation import FactorisationMachine, SparseRows
from txnrisk.llm.frames import sample_by_id, checkpoint_and_clean_shuffle, make_text_udf
from txnrisk.llm.texts import TextBlock, hash_ngrams, sizes_to_offsets
from txnrisk.operators.arrays import to_list_array
from txnrisk.schema import DEFAULT_SEED
from txnrisk.workspace import release

THRESHOLD = 0.3
RANK = 8
EPOCHS = 2
# Limits on the random training sample: the number of labelled documents and the total non-zero feature values.
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_VALUES = 8_000_000

_WORD_BITS = 16
_METADATA_BUCKETS = 1 << 12
# Piecewise-linear encoding: each statistic gets one 0-to-1 ramp per knot interval, so its effect can be non-linear.
_RATIO_KNOTS = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7, 1.0])
_BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
]
_BYTE_TO_CLASS = np.array(
    [
        sum(i for i, chars in enumerate(_BYTE_CLASSES, 1) if byte in chars)
        for byte in range(256)
    ]
)
_N_STATISTICS = len(_BYTE_CLASSES) + 5
_METADATA_OFFSET = 1 << _WORD_BITS
_STATISTICS_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
N_FEATURES = _STATISTICS_OFFSET + 1 + _N_STATISTICS * (len(_RATIO_KNOTS) - 1)


def _duplicate_ratio(
    hashes: np.ndarray, row_ids: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the fraction of each row's values that duplicate an earlier value in that row."""
    keys = np.sort(row_ids << 40 | (hashes >> 24).view(np.int64))
    n_duplicates = np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=n_rows)
    return n_duplicates / np.maximum(np.bincount(row_ids, minlength=n_rows), 1)


def _structural_features(
    block: TextBlock, words: np.ndarray, row_ids: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Compute statistics in [0, 1]: byte class ratios, three repetition ratios and two length features."""
    n_rows = len(block)
    n_classes = len(_BYTE_CLASSES) + 1
    n_bytes = block.ends - block.starts
    flat_indices = np.repeat(
        np.arange(n_rows) * n_classes, n_bytes
    ) + _BYTE_TO_CLASS.take(block.data)
    class_counts = np.bincount(flat_indices, minlength=n_rows * n_classes).reshape(
        n_rows, n_classes
    )
    same_row = row_ids[1:] == row_ids[:-1]
    return np.column_stack(
        [
            class_counts[:, 1:] / np.maximum(n_bytes, 1)[:, None],
            _duplicate_ratio(words, row_ids, n_rows),
            _duplicate_ratio(
                hash_ngrams(words, 2)[same_row], row_ids[1:][same_row], n_rows
            ),
            np.bincount(
                row_ids[1:][same_row & (words[1:] == words[:-1])], minlength=n_rows
            )
            / np.maximum(n_words, 1),
            n_words / np.maximum(n_bytes, 1),
            1 / np.sqrt(1 + n_words),
        ]
    )


def extract_features(texts: pa.Array, *metadata: pa.Array) -> SparseRows:
    """Extract features from full texts. Word values are relative term frequencies; `metadata` holds hashes."""
    n_rows = len(texts)
    words, n_words = TextBlock.of(pc.utf8_lower(texts)).words()
    all_rows = np.arange(n_rows)
    row_ids = np.repeat(all_rows, n_words)
    keys, counts = np.unique(
        row_ids << _WORD_BITS | (words >> 64 - _WORD_BITS).view(np.int64),
        return_counts=True,
    )
    statistics = _structural_features(TextBlock.of(texts, b""), words, row_ids, n_words)
    ramps = np.clip(
        (statistics[:, :, None] - _RATIO_KNOTS[:-1]) / np.diff(_RATIO_KNOTS), 0.0, 1.0
    )
    dense = np.column_stack([np.ones(n_rows), ramps.reshape(n_rows, -1)])
    dense_rows, dense_cols = np.nonzero(dense)
    return SparseRows.of(
        n_rows,
        [
            (
                keys >> _WORD_BITS,
                keys % _METADATA_OFFSET,
                counts / n_words[keys >> _WORD_BITS],
            ),
            *(
                (
                    all_rows,
                    _METADATA_OFFSET + col.to_numpy() % _METADATA_BUCKETS,
                    np.ones(n_rows),
                )
                for col in metadata
            ),
            (
                dense_rows,
                _STATISTICS_OFFSET + dense_cols,
                dense[dense_rows, dense_cols],
            ),
        ],
    )


def _feature_lists(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
    rows = extract_features(texts, *metadata)
    return to_list_array(
        pa.StructArray.from_arrays([rows.features, rows.values], ["feature", "value"]),
        rows.offsets,
    )


def _predict_scores(
    machine: FactorisationMachine, texts: pa.Array, *metadata: pa.Array
) -> np.ndarray:
    return machine.probabilities(extract_features(texts, *metadata))


def _input_columns(metadata: Sequence[str]) -> list[Column]:
    return [
        F.col("text"),
        *(F.xxhash64(F.lit(field), F.expr(field).cast("string")) for field in metadata),
    ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the SQL expressions for its categorical metadata features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...] = ()

    def score(self) -> Column:
        """Return the probability of high quality. Null text counts as empty, and null metadata as its own category."""
        return make_text_udf(partial(_predict_scores, self.machine), "double")(
            *_input_columns(self.metadata)
        )


def _training_sample(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    max_rows: int,
    max_values: int,
    seed: int,
) -> pa.Table:
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = checkpoint_and_clean_shuffle(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_id(matched_labels, max_rows, seed, "quality")
    inputs = [
        column.alias(f"input{i}") for i, column in enumerate(_input_columns(metadata))
    ]
    input_names = [f"input{i}" for i in range(len(inputs))]
    features = make_text_udf(
        _feature_lists, "array<struct<feature: int, value: float>>"
    )(*input_names)
    sample = checkpoint_and_clean_shuffle(
        docs.select("doc_id", *inputs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "draw",
            F.xxhash64(*input_names).alias("tie"),
            "label",
            features.alias("features"),
        )
    )
    sizes = (
        sample.groupBy("draw")
        .agg(F.sum(F.size("features")).alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    in_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_values
    ]
    table = sample.filter(
        F.col("draw") <= float(in_budget[-1]) if len(in_budget) else F.lit(False)
    ).toArrow()
    release(matched_labels, sample)
    return table.sort_by([("draw", "ascending"), ("tie", "ascending")])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = RANK,
    max_rows: int = MAX_TRAINING_ROWS,
    max_values: int = MAX_TRAINING_VALUES,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit on documents marked 0 or 1 in `labels` (doc_id, quality), sampling to stay within both size limits.

    The result is independent of row order and partitioning. Other labels and null ids are ignored, and multiple
    labels for the same document are averaged. If there are no labelled documents, every score is 0.5.
    """
    sample = _training_sample(docs, labels, metadata, max_rows, max_values, seed)
    feature_lists = sample["features"].combine_chunks()
    features, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    rows = SparseRows(
        sizes_to_offsets(feature_lists.value_lengths().to_numpy()), features, values
    )
    machine = FactorisationMachine.fit(
        rows, sample["label"].to_numpy(), N_FEATURES, rank, EPOCHS, seed
    )
    return QualityModel(machine, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's doc_id, `score` and `predicted` (1 if score >= threshold), without a shuffle."""
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at or above the threshold, preserving all columns."""
    return docs.filter(model.score() >= threshold)
