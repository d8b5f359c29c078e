"""Tests for repeated passage removal, checked against a brute-force index of all sliding windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from brickbeta.llm import packs, queries, queries_sql, substrings
from brickbeta.llm.substrings import remove_repeated_passages
from tests.llm.support import documents, generate_text, split
from tests.support import assert_rows_equal, run_sql


def expected_retained_words(rows, width):
    """Return each row's ID, word count and the words outside any window shared with a lower-ID document."""

    def sliding_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    min_doc_ids, result = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(
            (window, doc_id) for _, window in sliding_windows(split(text))
        )
    for doc_id, text in rows:
        words = split(text)
        duplicate_starts = [
            start
            for start, window in sliding_windows(words)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        result.append(
            (
                doc_id,
                len(words),
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            )
        )
    return result


def check(spark, rows, width, **options):
    result = remove_repeated_passages(
        documents(spark, rows).repartition(3), width, **options
    ).collect()
    assert all(
        row.n_removed == sum(span.end - span.start for span in row.removed)
        for row in result
    )
    expected = [
        (doc_id, n, n - len(retained), retained)
        for doc_id, n, retained in expected_retained_words(rows, width)
    ]
    assert_rows_equal(
        [(row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in result],
        expected,
    )
    return {row.doc_id: row for row in result}


def test_handles_passage_boundaries_and_edge_case_rows(spark):
    passage = generate_text("passage", 50)
    other_passage = generate_text("other", 70)
    rows = [
        (-5, f"start {passage} end"),
        (1, f"Kept,\n  {passage.replace(' ', chr(9))} and\r\nthis."),
        (2, passage.rpartition(" ")[0]),
        (3, passage.upper()),
        (4, f"{other_passage} {other_passage}"),
        (4, f"{other_passage} {other_passage}"),
        (4, f"same id {other_passage}"),
        (5, f"{other_passage} between {other_passage}"),
        (6, passage.replace(" ", "\N{NO-BREAK SPACE}")),
        (7, "la " * 60),
        (8, "la " * 60_000),
        (None, passage),
        (9, None),
        (10, ""),
        (2**62, passage),
    ]
    result = check(spark, rows, 50)
    assert (result[1].text, [tuple(span) for span in result[1].removed]) == (
        "Kept,\n  and\r\nthis.",
        [(1, 51)],
    )
    assert [result[doc_id].n_removed for doc_id in (-5, 2, 3, 4, 5, 8, None)] == [
        0,
        0,
        0,
        0,
        140,
        60_000,
        0,
    ]


def test_matches_reference_with_multiple_hops_and_chunks(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(packs, "BUCKET_RECORDS", 100)
    monkeypatch.setattr(packs, "BITS_PER_HOP", 3)
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 500)
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(50)
    ]
    check(spark, rows, 13, seed_words=4)


def test_search_terminates_when_no_candidate_windows_remain(spark):
    check(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 60)} {generate_text('shared', 20)}")
            for doc_id in range(3)
        ],
        50,
    )


@pytest.mark.parametrize("hop", [0, 1])
def test_packing_is_lossless_and_buckets_records_by_low_bits(hop):
    records = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (3, 500))
    route, unpacked = packs.Route((2, 5)), []
    for pack in route.send(records, 0, hop).to_pylist():
        unpacked.append(packs.unpack_records(pa.Table.from_pylist([pack]), 3))
        assert not ((unpacked[-1][0] - pack["bucket"]) % (1 << route.bits[hop])).any()
    assert sorted(np.hstack(unpacked).T.tolist()) == sorted(records.T.tolist())


def test_repeated_passages_query_matches_sql(spark, sample_tables):
    expected = run_sql(sample_tables, queries_sql.REPEATED_PASSAGES)
    assert_rows_equal(queries.repeated_passages(spark, sample_tables), expected)
