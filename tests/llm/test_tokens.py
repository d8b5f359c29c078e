"""Tests for token encoding, decoding and storage, using round trips and the tokenizers library as a reference."""

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brickbeta.errors import UnrecognizedOutputError, JobError, MissingInputError
from brickbeta.llm import pieces, queries
from brickbeta.llm.arrays import to_list_array
from brickbeta.llm.bpe import BacktrackingEncoder, decode_ids, encode_texts
from brickbeta.llm.pieces import PieceEncoder, read_tokenizer
from brickbeta.llm.rans import (
    CorruptFrameError,
    FrequencyTable,
    decode_frame,
    encode_frame,
)
from brickbeta.llm.token_store import (
    LibraryEncoder,
    read_token_store,
    write_token_store,
)
from tests.llm.support import documents, generate_text, sha256, stored
from tests.support import assert_rows_equal, frame

FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "'t",
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    "\xa0",
    "\x1c",
    "a",
    "é",
    "7",
    "²",
    "!",
    "😀",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "\x00",
    "\u3000",
    "\u0301",
    "\u088f",
    "the",
    "=",
    "0",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  a\n\n test<|endoftext|> 漢字😀",
    "a" * 30_001,
    "=-" * 500,
    generate_text("long", 30_000),
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[BacktrackingEncoder, LibraryEncoder])
def encode(request):
    encoder = PieceEncoder(
        read_tokenizer(), request.param(read_tokenizer()).encode_piece
    )
    return lambda texts: to_list_array(
        *encoder.encode(pa.array(texts, pa.string()))
    ).to_pylist()


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(library, encode, texts):
    assert encode(texts) == [library(text) for text in texts]


def test_piece_cache_eviction_preserves_token_ids(library, encode, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_PIECES", 50)
    for seed in range(5):
        assert encode([generate_text(seed, 200)]) == [library(generate_text(seed, 200))]


def test_edge_case_texts_round_trip(spark, library):
    result_df = decode_ids(encode_texts(documents(spark, EDGE_CASE_TEXTS))).select(
        "doc_id", "token_ids", "decoded"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, library(text), text or "")
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )


def test_decoding_skips_invalid_token_ids(spark, library):
    rows = [(None,), ([None, -1, 10**6, *library("ok")],), (library("😀")[:1],)]
    decoded_df = decode_ids(frame(spark, rows, "token_ids array<int>"))
    assert_rows_equal(decoded_df.select("decoded"), [("",), ("ok",), ("\ufffd",)])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(JobError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("n_ids", [1, 2, 641, 2049, 300_000])
@pytest.mark.parametrize("n_kinds", [1, 3, 70_000])
def test_frames_round_trip_with_size_near_entropy_bound(n_ids, n_kinds):
    ids = np.random.default_rng(0).zipf(1.2, n_ids) % n_kinds
    counts = np.bincount(ids)
    frame_bytes = encode_frame(ids, FrequencyTable(counts))
    assert (decode_frame(frame_bytes, FrequencyTable(counts)) == ids).all()
    assert (
        len(frame_bytes) <= -np.log2(counts[ids] / n_ids).sum() / 8 + 0.03 * n_ids + 200
    )


def test_detects_corrupt_frames_and_mismatched_frequency_table():
    table = FrequencyTable(np.array([5, 1, 2]))
    encoded = encode_frame(np.arange(300) % 3, table)
    bit_flipped_frames = [
        encoded[:i] + bytes([encoded[i] ^ 4]) + encoded[i + 1 :]
        for i in range(len(encoded))
    ]
    for corrupt_frame in [*bit_flipped_frames, encoded[:-1], b""]:
        with pytest.raises(CorruptFrameError, match="checksum"):
            decode_frame(corrupt_frame, table)
    with pytest.raises(CorruptFrameError, match="another frequency table"):
        decode_frame(encoded, FrequencyTable(np.array([1, 1, 2])))


def test_token_store_preserves_rows_and_order_across_shards_and_blocks(
    spark, library, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        *[(9, "repeated")] * 30,
        *((n, generate_text(n, 40)) for n in range(10, 99)),
    ]
    rows.append((None, "last"))
    write_token_store(
        documents(spark, rows[::-1]),
        str(tmp_path),
        70_000,
        block_tokens=1000,
        shard_tokens=30_000,
    )
    token_lists = [[*library(text), 70_000] for _, text in rows]
    offsets = itertools.accumulate(map(len, token_lists), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, token_lists)
    ]
    assert_rows_equal(read_token_store(spark, str(tmp_path)), expected)

    shards = [
        pq.read_table(file)["doc_ids"].to_pylist()
        for file in sorted((tmp_path / "blocks").glob("part-*"))
    ]
    assert len(shards) > 2 and max(map(len, shards)) > 2
    assert [doc_id for shard in shards for block in shard for doc_id in block] == [
        doc_id for doc_id, _ in rows
    ]
    with pytest.raises(UnrecognizedOutputError):
        write_token_store(documents(spark, rows), str(tmp_path), 0)
    with pytest.raises(MissingInputError):
        read_token_store(spark, str(tmp_path / "blocks"))


def test_token_queries_match_reference_tokenizer(spark, library, sample_tables):
    expected_encoded = []
    expected_stored = []
    offset = 0
    for doc_id, text in sorted(stored(sample_tables, "documents", "doc_id", "text")):
        ids = library(text)
        expected_encoded.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
        expected_stored.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        offset += len(ids) + 1
    assert_rows_equal(queries.token_round_trip(spark, sample_tables), expected_encoded)
    assert_rows_equal(queries.stored_tokens(spark, sample_tables), expected_stored)
