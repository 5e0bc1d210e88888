"""Feature extraction for the secret tagger: token shape, neighbouring tokens and file type.

A *token* is a run of letters and digits, or any other single visible character. A *value* is a run of the characters
used in keys, so it may span several tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txnrisk.llm.texts import (
    IS_WORD_BYTE,
    TextBlock,
    read_uint64_windows,
    lookup_sorted,
    sizes_to_offsets,
)

# The tagger's vocabulary, matched on the first eight characters: credential names, well-known key prefixes, and
# names of values that only resemble credentials.
CUE_WORDS = """
    password passwd pwd pass passphrase secret token key apikey auth authorization bearer basic credential private is
    akia ghp gho glpat sk xoxb xoxp hf npm live
    id uuid commit sha md5 checksum version name user host port path http https mailto www com org
""".split()

_LOWER, _UPPER, _DIGIT, _FOREIGN = 1, 2, 4, 8
_BYTES = [chr(byte) for byte in range(128)]
_CHAR_CLASSES = np.array(
    [
        _LOWER * char.islower() + _UPPER * char.isupper() + _DIGIT * char.isdigit()
        for char in _BYTES
    ]
    + [_FOREIGN] * 128,
    np.uint8,
)
_IS_VALUE_BYTE = IS_WORD_BYTE | np.isin(np.arange(256), list(b"+/_.-"))
_IS_ASSIGNMENT = np.isin(np.arange(256), list(b"=:"))
_IS_SYNTAX = np.isin(np.arange(256), list(b'=:_{}"'))
_LENGTH_CLASS = np.searchsorted(
    [2, 4, 6, 9, 13, 18, 24, 32, 48], np.arange(49), "right"
)
_N_SHAPES = 16 * 10 * 4
_ENCODED_CUE_WORDS = np.unique(
    [int.from_bytes(word.encode()[:8].rjust(8, b"\0"), "little") for word in CUE_WORDS]
).astype(np.uint64)
_N_TOKEN_IDS = 128 + len(_ENCODED_CUE_WORDS)
_NEIGHBOUR_OFFSETS = (-4, -3, -2, -1, 1)
_N_FILE_TYPES = 4
# Enough padding tokens to keep adjacent texts out of each other's context window.
_TEXT_SEPARATOR = b"\n\x7f\x7f\x7f x \x7f\n"

_TEMPLATE_SIZES = [
    *[_N_SHAPES] * 3,
    _N_SHAPES * 2,
    _N_TOKEN_IDS * 4,
    _N_TOKEN_IDS * 2,
    _N_TOKEN_IDS * 2,
    *[_N_TOKEN_IDS] * len(_NEIGHBOUR_OFFSETS),
    _N_FILE_TYPES * 16,
]
N_FEATURES = sum(_TEMPLATE_SIZES)


def _shape_features(
    char_classes: np.ndarray, lengths: np.ndarray, n_transitions: np.ndarray
) -> np.ndarray:
    """Encode the character classes, length and class transition rate (high in random strings) as one shape id."""
    transition_bucket = np.minimum((6 * n_transitions / lengths).astype(np.intp), 3)
    return (
        char_classes * 10 + _LENGTH_CLASS.take(lengths, mode="clip")
    ) * 4 + transition_bucket


def _token_ids(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, is_word: np.ndarray
) -> np.ndarray:
    """Return an id for each punctuation mark and cue word (case-insensitive), and 0 for all other words."""
    unused_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
    matched, cue_ids = lookup_sorted(
        _ENCODED_CUE_WORDS, read_uint64_windows(data | 0x20)[starts] << unused_bits
    )
    token_ids = np.where(is_word, 0, data[starts]).astype(np.intp)
    token_ids[matched] = 128 + cue_ids
    return token_ids


@dataclass(frozen=True)
class Tokens:
    """A tokenized block: token byte ranges, features indexed by [template, token], and a separator token mask."""

    block: TextBlock
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    between_texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        block = TextBlock.of(texts, _TEXT_SEPARATOR)
        data = block.data
        byte_classes = _CHAR_CLASSES.take(data)
        continues_token = (byte_classes[1:] > 0) & (byte_classes[:-1] > 0)
        starts = np.flatnonzero((data > 32) & ~np.append(False, continues_token))
        ends = np.flatnonzero((data > 32) & ~np.append(continues_token, False)) + 1
        lengths, first_bytes = ends - starts, data[starts]
        char_classes = np.bitwise_or.reduceat(byte_classes, starts).astype(np.intp)
        transitions = np.flatnonzero(
            continues_token & (byte_classes[1:] != byte_classes[:-1])
        )
        n_transitions = np.bincount(
            np.searchsorted(ends, transitions, "right"), minlength=len(starts)
        )
        shapes = _shape_features(char_classes, lengths, n_transitions)
        token_ids = _token_ids(data, starts, lengths, char_classes > 0)

        adjoins_prev = starts == np.roll(ends, 1)
        in_value = _IS_VALUE_BYTE.take(first_bytes)
        is_value_start = ~(adjoins_prev & in_value & np.roll(in_value, 1))
        value_starts = np.flatnonzero(is_value_start)
        value_idx = np.cumsum(is_value_start) - 1
        value_classes = np.bitwise_or.reduceat(char_classes, value_starts)
        value_lengths = np.add.reduceat(lengths, value_starts)
        value_shapes = _shape_features(
            value_classes, value_lengths, np.add.reduceat(n_transitions, value_starts)
        )
        prev_word_idx = np.maximum.accumulate(
            np.where(char_classes > 0, np.arange(len(starts)), 0)
        )[value_starts - 1]
        assignment_counts = np.cumsum(_IS_ASSIGNMENT.take(first_bytes))
        left_contexts = token_ids[prev_word_idx] * 2 + (
            assignment_counts[value_starts - 1] > assignment_counts[prev_word_idx]
        )

        n_tokens = np.diff(np.searchsorted(starts, block.ends), prepend=0)
        syntax_ratio = block.counts(starts[_IS_SYNTAX.take(first_bytes)]) / n_tokens
        file_types = np.repeat(
            np.searchsorted([0.1, 0.2, 0.35], syntax_ratio), n_tokens
        )

        templates = [
            shapes,
            np.roll(shapes, 1),
            np.roll(shapes, -1),
            value_shapes[value_idx] * 2 + is_value_start,
            token_ids * 4 + adjoins_prev * 2 + np.roll(adjoins_prev, -1),
            (token_ids[value_starts] * 2 + (value_lengths >= 16))[value_idx],
            left_contexts[value_idx],
            *(np.roll(token_ids, -offset) for offset in _NEIGHBOUR_OFFSETS),
            file_types * 16 + value_classes[value_idx],
        ]
        features = np.stack(templates) + sizes_to_offsets(_TEMPLATE_SIZES)[:-1, None]
        return cls(
            block, starts, ends, features, starts < np.repeat(block.starts, n_tokens)
        )
