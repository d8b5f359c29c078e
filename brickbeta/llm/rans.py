"""Static, interleaved rANS (range asymmetric numeral system) codec for token id frames (Duda, 2013; Giesen, 2014).

Ids are assigned to lanes round-robin. Each lane has a 64-bit state, and all lanes share one stream of 32-bit
words. Decoding a frame requires only the frequency table, and its checkpoints split it into segments that decode
in parallel. All numbers are little-endian::

    header       "RANS", then 32 bits each: table checksum, id count, lane count, segment count, steps per segment
    checkpoints  per segment: its first word offset (32 bits), the CRC-32 of its ids (32), each lane's state (64)
    words        32 bits each
    trailer      the CRC-32 of all the above
"""

import math
import struct
import zlib

import numpy as np

from brickbeta.errors import JobError

MAX_LANES = 1024
IDS_PER_LANE = 2048
SEGMENT_STEPS = 640

_MAGIC = b"RANS"
_HEADER, _HEADER_BYTES = "<4s5I", 24
_TRAILER, _TRAILER_BYTES = "<I", 4
_WORD_BITS = 32
_MIN_STATE = 1 << _WORD_BITS


class CorruptFrameError(JobError):
    """A frame is damaged, or was written with another frequency table."""


class FrequencyTable:
    """Token counts normalized to the coder's range. Every observed id gets a nonzero frequency."""

    def __init__(self, counts: np.ndarray):
        is_observed = counts > 0
        self.bits = max(20, int(is_observed.sum()).bit_length() + 4)
        free_slots = (1 << self.bits) - int(is_observed.sum())
        widths = (counts / max(counts.sum(), 1) * free_slots).astype(
            np.int64
        ) + is_observed
        widths[counts.argmax()] += (1 << self.bits) - widths.sum()
        self.widths = widths.astype("<u8")
        self.starts = (np.cumsum(widths) - widths).astype("<u8")
        self.id_of_slot = np.repeat(np.arange(len(counts), dtype=np.uint32), widths)
        self.checksum = zlib.crc32(self.widths)


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


def encode_frame(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode one or more ids as a frame. Every id must have a nonzero frequency in the table."""
    n_lanes = min(MAX_LANES, math.ceil(len(ids) / IDS_PER_LANE))
    n_segments = math.ceil(len(ids) / (n_lanes * SEGMENT_STEPS))
    n_steps = math.ceil(len(ids) / (n_lanes * n_segments))
    grid = np.pad(
        ids.astype("<u4"), (0, n_segments * n_steps * n_lanes - len(ids)), "edge"
    )
    grid = grid.reshape(n_segments, n_steps, n_lanes)
    if not table.widths[grid].all():
        raise ValueError("The frequency table lacks some of the ids")

    checkpoints = np.zeros(n_segments, _checkpoint_dtype(n_lanes))
    states = np.full(n_lanes, _MIN_STATE, np.uint64)
    words = np.empty(grid.shape, "<u4")
    is_emitted = np.empty(grid.shape, bool)
    # rANS is last in, first out, so encode in reverse to let the decoder run forward.
    for segment in reversed(range(n_segments)):
        for step in reversed(range(n_steps)):
            symbols = grid[segment, step].astype(np.intp)
            widths = table.widths[symbols]
            needs_renorm = states >> (64 - table.bits) >= widths
            words[segment, step], is_emitted[segment, step] = states, needs_renorm
            quotients, remainders = np.divmod(
                np.where(needs_renorm, states >> _WORD_BITS, states), widths
            )
            states = (quotients << table.bits) + remainders + table.starts[symbols]
        checkpoints["states"][segment], checkpoints["checksum"][segment] = (
            states,
            zlib.crc32(grid[segment]),
        )
    checkpoints["first_word"][1:] = np.cumsum(is_emitted.sum(axis=(1, 2)))[:-1]

    header = struct.pack(
        _HEADER, _MAGIC, table.checksum, len(ids), n_lanes, n_segments, n_steps
    )
    body = header + checkpoints.tobytes() + words[is_emitted].tobytes()
    return body + struct.pack(_TRAILER, zlib.crc32(body))


def decode_frame(frame: bytes, table: FrequencyTable) -> np.ndarray:
    """Decode a frame to uint32 ids. All segments are decoded in lockstep, each from its own checkpoint."""
    body = frame[:-_TRAILER_BYTES]
    if not body.startswith(_MAGIC) or frame[-_TRAILER_BYTES:] != struct.pack(
        _TRAILER, zlib.crc32(body)
    ):
        raise CorruptFrameError("A frame does not match its checksum")
    _, table_checksum, n_ids, n_lanes, n_segments, n_steps = struct.unpack_from(
        _HEADER, body
    )
    if table_checksum != table.checksum:
        raise CorruptFrameError("A frame was written with another frequency table")
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(n_lanes), n_segments, _HEADER_BYTES
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)

    grid = np.empty((n_segments, n_steps, n_lanes), "<u4")
    states = checkpoints["states"].copy()
    read_offsets = checkpoints["first_word"].astype(np.int64)[:, None]
    for step in range(n_steps):
        slots = states & ((1 << table.bits) - 1)
        grid[:, step] = symbols = table.id_of_slot[slots.view(np.int64)].astype(np.intp)
        states = (
            table.widths[symbols] * (states >> table.bits)
            + slots
            - table.starts[symbols]
        )
        needs_renorm = states < _MIN_STATE
        end_offsets = read_offsets + np.cumsum(needs_renorm, axis=1)
        states[needs_renorm] = (
            states[needs_renorm] << _WORD_BITS | words[end_offsets[needs_renorm] - 1]
        )
        read_offsets = end_offsets[:, -1:]
    if [zlib.crc32(segment) for segment in grid] != checkpoints["checksum"].tolist():
        raise CorruptFrameError("Decoded ids do not match their checksum")
    return grid.ravel()[:n_ids]
