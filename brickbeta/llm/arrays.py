"""Flat array helpers that let Python tasks vectorize operations over all words in a batch of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sort-based deduplication works better than a hash table."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def _get_arrow_offsets(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int64)
    dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    return np.frombuffer(values.buffers()[1], dtype, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the value offsets into them."""
    offsets = _get_arrow_offsets(values)
    return (
        bytes(memoryview(values.buffers()[2] or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a byte buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield slices of at most ``max_size`` string bytes or list elements. An oversized value gets its own slice."""
    start, offsets = 0, _get_arrow_offsets(values)
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


class Words(NamedTuple):
    """Flattened words of a text batch, with each text's word offset and each word's byte offset in the batch."""

    values: pa.BinaryArray
    offsets: np.ndarray
    first_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        digests = [
            xxhash.xxh3_64_intdigest(word, seed)
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return np.array(digests, np.uint64)[encoded.indices.to_numpy()]


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> Words:
    """Split texts into words on runs of ASCII separators. ``lower`` lowercases ASCII letters only."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = data.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    values = to_binary_array(word_bytes, lengths_to_offsets(ends - starts + 1))
    return Words(values, np.searchsorted(starts, offsets), starts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by combining smaller windows, up to doubling the size each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        # The multipliers come from the SplitMix64 generator.
        mixed = hashes[:-step] * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        mixed *= np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> 32
        hashes = mixed
        current_width = current_width + step
    return hashes
