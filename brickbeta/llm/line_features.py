"""Extract per-line text features that need no dictionary and are therefore language-independent."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brickbeta.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sorted_unique,
    split_words,
    is_run_start,
)

N_FEATURES = 12

_SPACE, _UPPER, _LETTER, _DIGIT, _STOP, _PAUSE, _SYMBOL = _CLASSES = range(7)
_STOPS = ".!?…。！？"
_PAUSES = ",;:'\"()-–—‘’“”«»¿¡、，"


class LineFeatures(NamedTuple):
    """Per-line feature vectors and non-whitespace character counts, with the offset of each text's first line."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute features for each line. An empty text counts as one line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(lines_by_text.flatten())
    offsets = lengths_to_offsets(lines_by_text.value_lengths().to_numpy())
    char_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy())
    classes = _classes_of(
        np.frombuffer(
            (get_bytes_and_offsets(lines)[0].decode() + " ").encode("utf-32-le"), "<u4"
        )
    )
    line_class_keys = (
        np.repeat(np.arange(len(lines)) * len(_CLASSES), np.diff(char_offsets))
        + classes[:-1]
    )
    class_counts = np.bincount(
        line_class_keys, minlength=len(lines) * len(_CLASSES)
    ).reshape(len(lines), -1)
    lengths = np.diff(char_offsets) - class_counts[:, _SPACE]

    words = split_words(lines, lower=True)
    word_keys = (
        offsets_to_segment_ids(words.offsets) << 32
        | words.values.dictionary_encode().indices.to_numpy()
    )
    n_distinct = np.bincount(sorted_unique(word_keys) >> 32, minlength=len(lines))
    n_consecutive_repeats = np.bincount(
        word_keys[~is_run_start(word_keys)] >> 32, minlength=len(lines)
    )
    line_keys = (
        offsets_to_segment_ids(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    _, inverse_indices, n_occurrences = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )

    # Smooth the denominators so that very short lines do not produce extreme ratios.
    class_ratios = class_counts / (lengths[:, None] + 8)
    n_words = words.counts + 2
    is_nonblank = lengths > 0
    features = [
        np.log1p(lengths) / 5,
        *class_ratios[:, [_UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL]].T * 2,
        np.minimum(class_counts[:, _SYMBOL] / n_words, 1),
        n_consecutive_repeats / n_words,
        (words.counts - n_distinct) / n_words,
        is_nonblank & (n_occurrences[inverse_indices] > 1),
        is_nonblank & (classes[char_offsets[:-1]] == _UPPER),
        is_nonblank & (classes[char_offsets[1:] - 1] == _STOP),
    ]
    return LineFeatures(np.column_stack(features).astype(np.float32), lengths, offsets)


def _classes_of(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint8)
    lookup[counts > 0] = [
        _classify_char(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return lookup[code_points]


def _classify_char(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isupper():
        return _UPPER
    if character in _STOPS:
        return _STOP
    if character in _PAUSES:
        return _PAUSE
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )
