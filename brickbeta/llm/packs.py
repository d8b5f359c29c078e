"""Shuffle large numbers of small records in compressed packs, using a few bytes per record instead of a Spark row.

Records are the columns of an integer matrix, and the low bits of the first row determine each record's bucket. A task
writing directly to a million buckets would produce single-record packs, so large bucket counts use a multi-hop
shuffle in which each hop partitions on additional bits.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from brickbeta.llm.arrays import is_run_start

BUCKET_RECORDS = 1 << 20
BITS_PER_HOP = 12

PACKS = "channel int, hop int, bucket bigint, pack binary"
ADDRESS = ("channel", "hop", "bucket")


@dataclass(frozen=True)
class Route:
    """A multi-hop shuffle plan, defined by the cumulative number of bucket id bits resolved after each hop."""

    bits: tuple[int, ...]

    @classmethod
    def for_records(cls, n_records: int) -> "Route":
        """Return the route with the fewest hops whose buckets average at most ``BUCKET_RECORDS`` records."""
        n_bits = (n_records // BUCKET_RECORDS).bit_length()
        n_hops = max(1, math.ceil(n_bits / BITS_PER_HOP))
        return cls(tuple(n_bits * hop // n_hops for hop in range(1, n_hops + 1)))

    @property
    def last_hop(self) -> int:
        return len(self.bits) - 1

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits[-1]

    def send(self, records: np.ndarray, channel: int, hop: int) -> pa.RecordBatch:
        """Partition and compress records into packs for one hop. ``channel`` separates different record types."""
        n_bits = self.bits[hop]
        partition_ids = (records[0] & ((1 << n_bits) - 1)).astype(
            np.min_scalar_type((1 << n_bits) - 1)
        )
        order = np.argsort(partition_ids, kind="stable")
        partitions = np.split(
            records.take(order, axis=1),
            np.flatnonzero(is_run_start(partition_ids[order])),
            axis=1,
        )[1:]
        # Derive the unresolved high bits from the whole pack to distribute packs evenly across buckets.
        buckets = [
            (int((part[0] >> n_bits).sum()) << n_bits | int(part[0, 0]) % (1 << n_bits))
            for part in partitions
        ]
        columns = {
            "channel": np.full(len(partitions), channel, np.int32),
            "hop": np.full(len(partitions), hop, np.int32),
            "bucket": pa.array(
                [bucket % self.n_buckets for bucket in buckets], pa.int64()
            ),
            "pack": pa.array(_compress(partitions), pa.binary()),
        }
        return pa.record_batch(columns)


def _compress(partitions: list[np.ndarray]) -> list[bytes]:
    """Compress each partition, grouping bytes by significance so that constant high bytes take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(
            part[:, :, None].view(np.uint8).transpose(0, 2, 1).tobytes()
        )
        for part in partitions
    ]


def unpack_records(packs: pa.Table, n_fields: int) -> np.ndarray:
    """Decompress packs into a record matrix. The record order is independent of the order in which packs arrive."""
    decompress = zstandard.ZstdDecompressor().decompress
    sorted_packs = sorted(packs["pack"].to_pylist())
    byte_planes = np.concatenate(
        [
            np.frombuffer(decompress(pack), np.uint8).reshape(n_fields, 8, -1)
            for pack in sorted_packs
        ],
        2,
    )
    return np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]
