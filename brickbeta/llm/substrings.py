"""Substring deduplication: remove passages that occur in an earlier document, found by doubling the window width.

A window of words can only repeat if all shorter windows within it do. The first level fingerprints every short
window in the corpus. Each later level checks only windows of twice the width made up entirely of repeated windows,
until no candidates remain or the passage length is reached; longer repeats are unions of windows of that length.

A hash collision at an intermediate level only retains a candidate for one more level, so those fingerprints are
short. The last level compares 128 bits. Each task deduplicates its windows locally and forwards one of each, so a
passage shared by a third of all documents does not become a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    octet_length,
    size,
    transform,
    xxhash64,
)

from brickbeta.llm.arrays import (
    to_list_array,
    concat_ranges,
    iter_slices,
    split_words,
    is_run_start,
    window_hashes,
)
from brickbeta.llm.columns import sanitize_text, with_computed_columns
from brickbeta.llm.packs import ADDRESS, PACKS, Route, unpack_records
from brickbeta.operators.lookups import join_lookup
from brickbeta.storage.scratch import checkpoint

CHUNK_BYTES = 4 << 20

_ROW = ["doc_id", "text_key"]
_SPANS = "array<struct<start: bigint, end: bigint>>"
# Field indices of a window record, and the two shuffle channels: partitioned by fingerprint, and by document.
_KEY, _CHECK, _DOC, _TEXT_KEY, _START = _FIELDS = range(5)
_UNDECIDED, _REPEATED = range(2)
# Estimate used only to size the first level's buckets, before word counts are known.
_BYTES_PER_WORD = 7
# Extra bits in intermediate fingerprints, beyond those needed to index all windows.
_SPARE_BITS = 5


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 16
) -> DataFrame:
    """Remove every word in a window of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, before
    any removal. ``seed_words`` is the window width of the first level; it affects performance but never the result.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its whitespace preserved, ``n_words``,
    ``n_removed`` and the ``removed`` word spans (zero-based, end exclusive). Other columns are ignored. Null or
    empty text has no words. Rows with the same id are not deduplicated against each other, so duplicate rows get the
    same result. Rows with a null id are excluded from matching: they keep all their words and affect no other rows.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("Windows need at least one word")
    has_duplicate_ids = (
        not docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    # A constant takes no space in the packs, so hash the texts only when ids are not unique.
    text_key = xxhash64("text") if has_duplicate_ids else lit(0).cast("bigint")
    texts = docs.select(
        col("doc_id").cast("bigint"),
        text_key.alias("text_key"),
        sanitize_text().alias("text"),
    )
    candidates = texts.dropna(subset="doc_id")
    repeated_runs = _find_repeated_runs(
        candidates.distinct() if has_duplicate_ids else candidates,
        min(seed_words, min_words),
        min_words,
    )
    texts_with_runs = join_lookup(texts, repeated_runs, _ROW, "left")
    output_schema = f"text string, n_words bigint, n_removed bigint, removed {_SPANS}"
    deduplicated = with_computed_columns(
        texts_with_runs,
        partial(_remove_runs_from_texts, width=min_words),
        [col("text"), col("runs")],
        output_schema,
    )
    return deduplicated.select("doc_id", "text", "n_words", "n_removed", "removed")


def _find_repeated_runs(texts: DataFrame, width: int, full_width: int) -> DataFrame:
    """Return each document's ``runs`` of start positions of full-width windows that occur in an earlier document."""
    candidates = texts
    n_windows = _sum_column(texts, octet_length("text")) // _BYTES_PER_WORD
    while width < full_width:
        step = min(width, full_width - width)
        candidate_runs = checkpoint(
            _extend_repeated_windows(
                _Level.of(width, n_windows, is_last=False).repeats(candidates), step
            )
        )
        n_windows = _sum_column(
            candidate_runs.select(inline("runs")), col("end") - col("start")
        )
        if not n_windows:
            return candidate_runs
        candidates = checkpoint(
            join_lookup(candidates.drop("runs"), candidate_runs, _ROW)
        )
        width += step
    return _Level.of(width, n_windows, is_last=True).repeats(candidates)


def _sum_column(df: DataFrame, value: Column) -> int:
    return df.agg(F.sum(value)).first()[0] or 0


def _extend_repeated_windows(repeats: DataFrame, step: int) -> DataFrame:
    """Return the start positions of windows that are ``step`` words longer and contain only repeated windows."""
    extendable_runs = F.filter("runs", lambda run: run["end"] - run["start"] > step)
    runs = transform(
        extendable_runs, lambda run: run.withField("end", run["end"] - step)
    )
    return repeats.withColumn("runs", runs).filter(size("runs") > 0)


@dataclass(frozen=True)
class _Level:
    """A search pass for repeated windows of one width. The last level reports only matches with earlier documents."""

    width: int
    is_last: bool
    key_bits: int
    route: Route

    @classmethod
    def of(cls, width: int, n_windows: int, is_last: bool) -> "_Level":
        key_bits = 64 if is_last else n_windows.bit_length() + _SPARE_BITS
        return cls(width, is_last, key_bits, Route.for_records(n_windows))

    def repeats(self, candidates: DataFrame) -> DataFrame:
        """Return each document's ``runs`` of repeated windows, limited to the input ``runs`` if that column exists."""
        # Sort for determinism, so a retried task produces the same packs as the failed attempt.
        packs = candidates.sortWithinPartitions(*_ROW).mapInArrow(
            self._send_windows, PACKS
        )
        for _ in range(2 * self.route.last_hop + 1):
            packs = packs.groupBy(*ADDRESS).applyInArrow(
                lambda bucket: self._relay(bucket), PACKS
            )
        return packs.groupBy(*ADDRESS).applyInArrow(
            _merge_runs_by_document, f"doc_id bigint, text_key bigint, runs {_SPANS}"
        )

    def _send_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], CHUNK_BYTES):
                yield from self._decide(self._windows(batch[chunk]), 0)

    def _relay(self, packs: pa.Table) -> pa.Table:
        records = unpack_records(packs, len(_FIELDS))
        next_hop = packs["hop"][0].as_py() + 1
        if packs["channel"][0].as_py() == _UNDECIDED:
            return pa.Table.from_batches(self._decide(records, next_hop))
        return pa.table(
            self.route.send(records, _REPEATED, min(next_hop, self.route.last_hop))
        )

    def _windows(self, rows: pa.RecordBatch) -> np.ndarray:
        """Build one record per candidate window."""
        words = split_words(rows["text"])
        if "runs" in rows.schema.names:
            run_row_indices = np.repeat(
                np.arange(len(rows)), rows["runs"].value_lengths()
            )
            starts, ends = (
                bound.to_numpy() for bound in rows["runs"].flatten().flatten()
            )
        else:
            run_row_indices = np.arange(len(rows))
            starts = np.zeros(len(rows), np.int64)
            ends = np.maximum(words.counts - self.width + 1, 0)
        row_indices = np.repeat(run_row_indices, ends - starts)
        records = np.zeros((len(_FIELDS), len(row_indices)), np.int64)
        records[_DOC], records[_TEXT_KEY] = (
            rows[name].to_numpy()[row_indices] for name in _ROW
        )
        records[_START] = concat_ranges(starts, ends - starts)
        positions = words.offsets[row_indices] + records[_START]
        records[_KEY] = window_hashes(words.hashes(), self.width)[positions] >> (
            64 - self.key_bits
        )
        if self.is_last:
            records[_CHECK] = window_hashes(words.hashes(seed=1), self.width)[positions]
        return records

    def _decide(self, records: np.ndarray, next_hop: int) -> Iterator[pa.RecordBatch]:
        """Route local duplicates to their document's bucket, and forward representative windows to the next hop."""
        is_duplicate, should_forward = (
            _flag_later_and_earliest(records)
            if self.is_last
            else _flag_repeated_and_distinct(records)
        )
        duplicates = records.compress(is_duplicate, axis=1)
        duplicates[_KEY], duplicates[_CHECK] = (
            _hash_doc_ids(duplicates) % self.route.n_buckets,
            0,
        )
        yield self.route.send(duplicates, _REPEATED, 0)
        if next_hop <= self.route.last_hop:
            yield self.route.send(
                records.compress(should_forward, axis=1), _UNDECIDED, next_hop
            )


def _hash_doc_ids(records: np.ndarray) -> np.ndarray:
    """Compute a multiplicative hash of each record's document id and text key."""
    return (
        (records[_DOC] ^ records[_TEXT_KEY]).view(np.uint64)
        * np.uint64(0x9E3779B97F4A7C15)
    ) >> 32


def _restore_order(order: np.ndarray, *masks: np.ndarray) -> np.ndarray:
    """Map masks over sorted records back to the original record order."""
    restored = np.empty((len(masks), len(order)), bool)
    for target, mask in zip(restored, masks):
        target[order] = mask
    return restored


def _flag_repeated_and_distinct(records: np.ndarray) -> np.ndarray:
    """Return two masks: windows with a duplicated fingerprint, and one window per fingerprint."""
    order = np.argsort(records[_KEY])
    is_first = is_run_start(records[_KEY][order])
    return _restore_order(order, ~(is_first & np.roll(is_first, -1)), is_first)


def _flag_later_and_earliest(records: np.ndarray) -> np.ndarray:
    """Return two masks: windows found in an earlier document, and one of the rest per fingerprint and text key."""
    order = np.lexsort(records[[_TEXT_KEY, _DOC, _CHECK, _KEY]])
    key, check, doc_id, text_key = records[:_START].take(order, axis=1)
    is_first = is_run_start(key, check)
    is_later = doc_id > doc_id[is_first][np.cumsum(is_first) - 1]
    return _restore_order(
        order, is_later, ~is_later & (is_first | is_run_start(text_key))
    )


def _merge_runs_by_document(packs: pa.Table) -> pa.Table:
    """Merge each document's repeated windows into runs of consecutive start positions."""
    records = unpack_records(packs, len(_FIELDS))[_DOC:]
    doc_id, text_key, start = records.take(np.lexsort(records[::-1]), axis=1)
    is_new_doc = is_run_start(doc_id, text_key)
    is_new_run = is_new_doc | (start > np.roll(start, 1) + 1)
    runs = pa.StructArray.from_arrays(
        [start[is_new_run], start[np.roll(is_new_run, -1)] + 1], ["start", "end"]
    )
    offsets = np.append(np.flatnonzero(is_new_doc[is_new_run]), len(runs))
    return pa.table(
        {
            "doc_id": doc_id[is_new_doc],
            "text_key": text_key[is_new_doc],
            "runs": to_list_array(runs, offsets),
        }
    )


def _remove_runs_from_texts(texts: pa.Array, runs: pa.Array, width: int) -> list:
    """Remove from each text the windows that start within its runs."""
    words = split_words(texts)
    remaining = texts.to_pylist()
    removed = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(runs.is_valid()):
        remaining[row], removed[row] = _remove_runs_from_text(
            texts[row : row + 1], runs[row].values, width
        )
    return [
        remaining,
        words.counts,
        [sum(end - start for start, end in spans) for spans in removed],
        removed,
    ]


def _remove_runs_from_text(
    text: pa.Array, runs: pa.StructArray, width: int
) -> tuple[str, list[tuple[int, int]]]:
    words = split_words(text)
    data = text[0].as_buffer().to_pybytes()
    starts, ends = (bound.to_numpy() for bound in runs.flatten())
    # Identical windows within a text were forwarded only once, so recover all occurrences by fingerprint.
    fingerprints = window_hashes(words.hashes(), width)
    duplicate_starts = np.flatnonzero(
        np.isin(fingerprints, fingerprints[concat_ranges(starts, ends - starts)])
    )
    is_new_span = np.diff(duplicate_starts, prepend=-width - 1) > width
    spans = np.column_stack(
        [
            duplicate_starts[is_new_span],
            duplicate_starts[np.roll(is_new_span, -1)] + width,
        ]
    )
    byte_offsets = [
        0,
        *np.append(words.first_bytes, len(data))[spans.ravel()],
        len(data),
    ]
    retained_bytes = b"".join(
        data[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    return retained_bytes.decode(), list(map(tuple, spans.tolist()))
