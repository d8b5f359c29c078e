"""Byte-pair encoding (BPE) with a backtracking encoder and an offset table decoder.

A text's encoding is the unique token sequence that concatenates to the text and in which every adjacent pair is
compatible: encoding the pair's concatenated bytes yields the same two tokens (Berglund and van der Merwe, 2023).
The encoder therefore never applies merges. It finds the longest token at the current position with an Aho-Corasick
automaton, tries shorter prefixes until one is compatible with the previous token, and backtracks if none is.
Dead-end positions are never retried, so the running time is linear in the length of the text.
"""

import math
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from brickbeta.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from brickbeta.llm.columns import sanitize_text, with_computed_columns
from brickbeta.llm.pieces import N_BYTES, PieceEncoder, byte_alphabet, read_tokenizer

_NO_TOKEN = -1


def encode_texts(
    docs_df: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column by encoding the full text with a byte-level BPE tokenizer file.

    No special tokens are added, but any that appear in the text map to their ids. Null or empty text yields an empty
    array. Each row is encoded independently, regardless of its length, id or other columns.
    """
    config = read_tokenizer(tokenizer_path)
    encoder = PieceEncoder(config, BacktrackingEncoder(config).encode_piece)
    inputs = [sanitize_text(text_col)]
    return with_computed_columns(
        docs_df,
        lambda texts: [to_list_array(*encoder.encode(texts))],
        inputs,
        "token_ids array<int>",
    )


def decode_ids(
    docs_df: DataFrame, tokenizer_path: str | None = None, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column by decoding token ids to text, including special tokens.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 bytes become replacement
    characters.
    """
    decoder = OffsetTable(read_tokenizer(tokenizer_path))
    inputs = [coalesce(col(ids_col), array())]
    return with_computed_columns(
        docs_df, lambda id_lists: [decoder.decode(id_lists)], inputs, "decoded string"
    )


def encode_and_decode(
    docs_df: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add the same columns as ``encode_texts`` then ``decode_ids``, using one Python worker per task instead of two."""
    config = read_tokenizer(tokenizer_path)
    encoder = PieceEncoder(config, BacktrackingEncoder(config).encode_piece)
    decoder = OffsetTable(config)

    def round_trip(texts: pa.Array) -> list:
        id_lists = to_list_array(*encoder.encode(texts))
        return [id_lists, decoder.decode(id_lists)]

    return with_computed_columns(
        docs_df,
        round_trip,
        [sanitize_text(text_col)],
        "token_ids array<int>, decoded string",
    )


class BacktrackingEncoder:
    """BPE encoder that indexes tokens internally by rank: single bytes first, then merged tokens in merge order."""

    def __init__(self, config: dict):
        symbols = byte_alphabet()
        ranks = {symbol: rank for rank, symbol in enumerate(symbols)}
        byte_strings = list(map(chr, range(N_BYTES)))
        self._halves: list[tuple[int, int] | None] = [None] * N_BYTES
        self._merges: dict[tuple[int, int], int] = {}
        for merge in config["model"]["merges"]:
            left, right = pair = tuple(
                map(ranks.get, merge.split(" ") if isinstance(merge, str) else merge)
            )
            # Skip unreachable merges, whose left and right tokens are never adjacent.
            if None not in pair and self._are_compatible(left, right):
                self._merges[pair] = ranks[symbols[left] + symbols[right]] = len(
                    symbols
                )
                self._halves.append(pair)
                symbols.append(symbols[left] + symbols[right])
                byte_strings.append(byte_strings[left] + byte_strings[right])

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, byte_string in enumerate(byte_strings):
            self._automaton.add_word(byte_string, rank)
        self._automaton.make_automaton()
        self._lengths = [len(byte_string) for byte_string in byte_strings]
        self._shorter = [
            self._longest_prefix(byte_string) for byte_string in byte_strings
        ]
        self._ids = [config["model"]["vocab"][symbol] for symbol in symbols]

    def _longest_prefix(self, byte_string: str) -> int:
        prefixes = (
            self._automaton.get(byte_string[:end], _NO_TOKEN)
            for end in range(len(byte_string) - 1, 0, -1)
        )
        return next((token for token in prefixes if token != _NO_TOKEN), _NO_TOKEN)

    def _are_compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        merges = self._merges
        merge_pairs = self._halves
        rank_limit = math.inf
        while merges.get((left, right), rank_limit) >= rank_limit:
            if left > right:
                if left < N_BYTES:
                    return True
                rank_limit, left = left, merge_pairs[left][1]
            else:
                if right < N_BYTES:
                    return True
                # Equal-rank merges apply left to right, so the cross-boundary merge also takes priority on a tie.
                rank_limit = right + 1
                right = merge_pairs[right][0]
        return False

    def encode_piece(self, piece: bytes) -> list[int]:
        lengths = self._lengths
        prefix_tokens = self._shorter
        size = len(piece)
        longest_matches = [_NO_TOKEN] * (size + 1)
        # Matches are ordered by end position, so the last match for each start position is the longest.
        for end_index, token in self._automaton.iter(piece.decode("latin-1")):
            longest_matches[end_index + 1 - lengths[token]] = token
        tokens, is_dead_end, position, token = (
            [],
            bytearray(size + 1),
            0,
            longest_matches[0],
        )
        while position < size:
            if token == _NO_TOKEN:
                is_dead_end[position] = True
                position -= lengths[tokens[-1]]
                token = prefix_tokens[tokens.pop()]
            elif is_dead_end[position + lengths[token]] or (
                tokens and not self._are_compatible(tokens[-1], token)
            ):
                token = prefix_tokens[token]
            else:
                tokens.append(token)
                position += lengths[token]
                token = longest_matches[position]
        return [self._ids[token] for token in tokens]


class OffsetTable:
    """Decoding table that stores all token bytes in one buffer, with offsets indexed by token id."""

    def __init__(self, config: dict):
        char_to_byte = {
            ord(symbol): byte for byte, symbol in enumerate(byte_alphabet())
        }
        vocab = config["model"]["vocab"]
        bytes_by_id = {
            id_: symbol.translate(char_to_byte).encode("latin-1", "replace")
            for symbol, id_ in vocab.items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._unknown = max(bytes_by_id) + 1
        token_bytes = [bytes_by_id.get(id_, b"") for id_ in range(self._unknown + 1)]
        self._data = b"".join(token_bytes)
        self._offsets = lengths_to_offsets(list(map(len, token_bytes)))

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, offsets = get_bytes_and_offsets(
            to_binary_array(self._data, self._offsets).take(lookup_ids)
        )
        text_offsets = offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        return [
            data[start:end].decode(errors="replace")
            for start, end in pairwise(text_offsets)
        ]
