"""Store a corpus as a single entropy-coded stream of token ids, ordered by document id.

A store is a directory of three Parquet tables, so Spark's commit protocol handles task failures on any file system:

``counts``
    The corpus-wide count of each ``token_id``. All frames share the frequency table built from these counts.
``blocks``
    Whole documents in independently decodable binary frames (see ``rans``), with the ``doc_ids`` and ``lengths``
    of each frame. There is one file per ``shard``, and ``offset`` is a block's token offset within its shard.
``shards``
    Each shard's ``shard_start`` offset in the stream. It is written last, so its presence marks the store complete.
"""

import codecs
import json
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from brickbeta.errors import UnrecognizedOutputError, MissingInputError
from brickbeta.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
)
from brickbeta.llm.columns import sanitize_text, with_computed_columns
from brickbeta.llm.pieces import PieceEncoder, byte_alphabet, read_tokenizer
from brickbeta.llm.rans import FrequencyTable, decode_frame, encode_frame
from brickbeta.operators.lookups import broadcast_if_small
from brickbeta.storage.paths import HadoopPath
from brickbeta.storage.scratch import Checkpoint, scratch_scope

_COUNTS_SCHEMA = "token_id int, n bigint"
_BLOCKS_SCHEMA = "offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, frame binary"
_SHARDS_SCHEMA = "shard int, shard_start bigint"
# Frames are large and already compressed, so let the writer flush a page or row group after any frame.
_FRAME_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_BATCH_BYTES = 4 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_tokens: int = 1 << 21,
    shard_tokens: int = 1 << 25,
) -> None:
    """Tokenize each full text with the tokenizers library, append ``end_id``, and write the ids to a new directory.

    Null or empty text is stored as just ``end_id``, and a document larger than a block gets its own block. All rows
    are stored: rows with the same id are adjacent in a deterministic order, and null ids sort last. Other columns
    are ignored. Raises ``UnrecognizedOutputError`` if the directory is not empty.
    """
    spark = docs.sparkSession
    if HadoopPath(spark, path).count_children():
        raise UnrecognizedOutputError(f"{path} is not empty")
    tokenizer_config = read_tokenizer(tokenizer_path)
    library_encoder = LibraryEncoder(tokenizer_config)
    n_ids = max(end_id + 1, library_encoder.n_ids)
    id_type = np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")
    encoder = PieceEncoder(tokenizer_config, library_encoder.encode_piece)
    tokenize = partial(
        _encode_packed_ids, encoder=encoder, end_id=end_id, id_type=id_type
    )
    # The row number is a tiebreaker that lets range partitioning split even identical rows.
    rows = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        monotonically_increasing_id().alias("row_no"),
    )

    with scratch_scope():
        tokenized = with_computed_columns(
            rows, tokenize, [sanitize_text()], "ids binary"
        ).drop("text")
        staged = Checkpoint.of(
            tokenized.withColumn("ids_key", xxhash64("ids")), compression="zstd"
        ).rows
        counts = staged.select("ids").mapInArrow(
            partial(_count_ids, id_type=id_type, n_ids=n_ids), _COUNTS_SCHEMA
        )
        counts.groupBy("token_id").agg(F.sum("n").alias("n")).write.parquet(
            f"{path}/counts"
        )

        totals = _read_token_counts(spark, path)
        sort_keys = [asc_nulls_last("doc_id"), "ids_key", "row_no"]
        sharded = staged.repartitionByRange(
            math.ceil(totals.sum() / shard_tokens) or 1, *sort_keys
        )
        encode = partial(
            _encode_blocks, totals=totals, id_type=id_type, block_tokens=block_tokens
        )
        blocks = (
            sharded.sortWithinPartitions(*sort_keys)
            .select("doc_id", "ids")
            .mapInArrow(encode, _BLOCKS_SCHEMA)
        )
        blocks.withColumn("shard", spark_partition_id()).write.options(
            **_FRAME_OPTIONS
        ).parquet(f"{path}/blocks")

    shard_sizes = (
        _blocks(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    )
    shard_start = F.sum("n").over(Window.orderBy("shard")) - col("n")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_store(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return one row per document: ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``token_ids``.

    The ids include the end id. They are returned as an array or, if ``packed``, as one binary value of little-endian
    uint32s. An incomplete store raises ``MissingInputError``, and a corrupt frame fails the read.
    """
    if not HadoopPath(spark, f"{path}/shards").count_children("part-*"):
        raise MissingInputError(f"{path} is not a finished token store")
    shards = broadcast_if_small(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    )
    start = (col("shard_start") + col("offset")).alias("start")
    blocks = (
        _blocks(spark, path)
        .join(shards, "shard")
        .select(start, "doc_ids", "lengths", "frame")
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return blocks.mapInArrow(
        partial(_decode_blocks, totals=_read_token_counts(spark, path), packed=packed),
        schema,
    )


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCKS_SCHEMA}, shard int").parquet(f"{path}/blocks")


def _read_token_counts(spark: SparkSession, path: str) -> np.ndarray:
    """Collect the stored count of each token id to the driver. The result is bounded by the vocabulary size."""
    ids, counts = (
        column.to_numpy()
        for column in spark.read.schema(_COUNTS_SCHEMA)
        .parquet(f"{path}/counts")
        .toArrow()
    )
    totals = np.zeros(ids.max(initial=0) + 1, np.int64)
    totals[ids] = counts
    return totals


class LibraryEncoder:
    """Encodes pieces by calling the tokenizers library's model directly, avoiding a second pre-tokenization."""

    def __init__(self, tokenizer_config: dict):
        tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self._model = tokenizer.model
        self._alphabet = "".join(byte_alphabet())

    def encode_piece(self, piece: bytes) -> list[int]:
        return [
            token.id
            for token in self._model.tokenize(
                codecs.charmap_decode(piece, "strict", self._alphabet)[0]
            )
        ]


def _encode_packed_ids(
    texts: pa.Array, encoder: PieceEncoder, end_id: int, id_type: np.dtype
) -> list:
    ids, offsets = encoder.encode(texts)
    terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
    return [
        to_binary_array(
            terminated_ids, (offsets + np.arange(len(offsets))) * id_type.itemsize
        )
    ]


def _count_ids(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, n_ids: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for batch in batches:
        for chunk in iter_slices(batch["ids"], _BATCH_BYTES):
            counts += np.bincount(
                np.frombuffer(get_bytes_and_offsets(batch["ids"][chunk])[0], id_type),
                minlength=n_ids,
            )
    yield pa.record_batch(
        {"token_id": np.flatnonzero(counts).astype(np.int32), "n": counts[counts > 0]}
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch],
    totals: np.ndarray,
    id_type: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    table, offset = FrequencyTable(totals), 0
    for batch in batches:
        for chunk in iter_slices(batch["ids"], block_tokens * id_type.itemsize):
            data, byte_offsets = get_bytes_and_offsets(batch["ids"][chunk])
            ids = np.frombuffer(data, id_type)
            list_offsets = np.array([0, len(byte_offsets) - 1])
            columns = {
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": to_list_array(batch["doc_id"][chunk], list_offsets),
                "lengths": to_list_array(
                    np.diff(byte_offsets) // id_type.itemsize, list_offsets
                ),
                "frame": [encode_frame(ids, table)],
            }
            yield pa.record_batch(columns)
            offset += len(ids)


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], totals: np.ndarray, packed: bool
) -> Iterator[pa.RecordBatch]:
    table = FrequencyTable(totals)
    for batch in batches:
        for start, doc_ids, lengths, frame in zip(*batch.columns):
            ids = decode_frame(frame.as_py(), table)
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            columns = {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": lengths.values,
                "token_ids": (
                    to_binary_array(ids, offsets * 4)
                    if packed
                    else to_list_array(ids.astype(np.int32), offsets)
                ),
            }
            yield pa.record_batch(columns)
