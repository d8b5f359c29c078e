r"""Pre-tokenize texts for byte-level BPE and encode each distinct piece (pre-token) only once.

BPE merges never cross the pieces matched by this pattern, so a text's token ids are its pieces' ids concatenated::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import json
import os
import re
import sys
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from brickbeta.errors import JobError
from brickbeta.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    sorted_unique,
)

N_BYTES = 256
# Each task caches token ids for about this many pieces and evicts the newer half when the limit is exceeded.
REMEMBERED_PIECES = 1 << 19

_CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")
_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)


def read_tokenizer(path: str | None = None) -> dict:
    """The definition in a byte-level BPE ``tokenizer.json``; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Only the process that builds the job reads the file. Options that would change how texts are split are refused.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise JobError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    config = json.loads(path.read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise JobError(f"{path} is not a plain byte-level BPE tokenizer")
    return config | {"truncation": None, "padding": None}


def byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping: visible bytes map to themselves, the rest to code points from U+0100."""
    substitutes = map(chr, range(N_BYTES, 2 * N_BYTES))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(N_BYTES))
    ]


class PieceEncoder:
    """Encodes full texts using a function that maps the bytes of one piece to its token ids.

    Each added token, such as an end-of-text marker, is treated as a separate piece.
    """

    def __init__(self, config: dict, encode_piece: Callable[[bytes], list[int]]):
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._added_ids = {
            token["content"].encode(): [token["id"]] for token in config["added_tokens"]
        }
        self._encode_piece = encode_piece
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        pieces, offsets = self._split(texts)
        dict_encoded = pieces.dictionary_encode()
        token_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[offsets]

    def _ids_of(self, distinct_pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each distinct piece, encoding and caching any cache misses."""
        positions = pc.index_in(self._pieces, distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        pieces = pa.concat_arrays([self._pieces, distinct_pieces.take(cache_misses)])
        token_ids = pa.concat_arrays(
            [self._ids, self._encode_pieces(pieces[len(self._pieces) :])]
        )
        cache_size = (
            len(token_ids)
            if len(token_ids) <= REMEMBERED_PIECES
            else REMEMBERED_PIECES // 2
        )
        self._pieces, self._ids = pieces[:cache_size], token_ids[:cache_size]
        return token_ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        id_lists = [
            self._added_ids.get(piece) or self._encode_piece(piece)
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(id_lists), np.int32),
            lengths_to_offsets(list(map(len, id_lists))),
        )

    def _split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize texts, returning the flattened pieces and each text's offset into them."""
        data, byte_offsets = get_bytes_and_offsets(texts)
        joined = data.decode()
        char_starts = np.append(
            np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data)
        )
        offsets = np.searchsorted(char_starts, byte_offsets)
        added_spans = [
            match.span()
            for bounds in pairwise(offsets.tolist())
            for match in self._added.finditer(joined, *bounds)
        ]
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(added_spans, np.intp)] = True

        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        classes = self._classes_of(code_points)
        # Split where the character class changes, except that a space attaches to the following piece.
        is_piece_start = is_boundary.copy()
        is_piece_start[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        # Split off the last character of a whitespace run when non-whitespace follows it.
        is_piece_start[:-2] |= (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        for start, end in (match.span() for match in _CONTRACTION.finditer(joined)):
            if is_piece_start[start] and not is_boundary[start + 1 : end].any():
                is_piece_start[start + 1], is_piece_start[end] = False, True
        for start, end in added_spans:
            is_piece_start[start + 1 : end] = False
        starts = np.flatnonzero(is_piece_start)
        return to_binary_array(data, char_starts[starts]), np.searchsorted(
            starts, offsets
        )

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes[code_points]
        if classes.all():
            return classes
        for code_point in sorted_unique(code_points[classes == _UNSEEN]):
            self._classes[code_point] = _classify_char(chr(code_point))
        return self._classes[code_points]


def _classify_char(character: str) -> int:
    """Classify a character by probing the ``tokenizers`` library, since the classes depend on its Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
    return next(
        (
            char_class
            for probe, char_class in probes.items()
            if len(pre_tokenize(probe + character)) == 1
        ),
        _SPACE,
    )
