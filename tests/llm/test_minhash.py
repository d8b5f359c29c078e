"""Tests for MinHash near-duplicate detection, checked against all-pairs Jaccard similarity."""

import random

import numpy as np
import pyarrow as pa

from brickbeta.llm import minhash, queries, queries_sql
from brickbeta.llm.minhash import MinHash, group_near_duplicates
from tests.llm.support import (
    documents,
    replace_random_words,
    expected_near_duplicate_rows,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, run_sql


def test_handles_threshold_boundaries_transitive_matches_and_edge_case_rows(spark):
    base_words = words("long", 104)
    sliding_words = words("sliding", 400)
    rows = [
        *[
            (1, " ".join(base_words)),
            (2, " ".join(base_words[:89])),
            (3, " ".join(base_words[16:])),
        ],
        *(
            (100 - step, " ".join(sliding_words[5 * step : 5 * step + 100]))
            for step in range(40)
        ),
        *[
            (10, "Two words"),
            (11, " two\tWORDS\n"),
            (12, "two words more"),
            (13, "É"),
            (14, "é"),
        ],
        *[(20, None), (21, None), (22, ""), (23, " "), (None, "two words")],
        *[(30, "repeated row")] * 2,
        *[(31, "one text"), (32, "one text"), (32, "another"), (33, "another")],
        *[
            (40, generate_text("very long", 60_000)),
            (41, replace_random_words(generate_text("very long", 60_000), 1, 100)),
        ],
    ]
    result = group_near_duplicates(
        documents(spark, rows), MinHash(threshold=0.85)
    ).collect()
    assert_rows_equal(result, expected_near_duplicate_rows(rows, 85))
    components = {row.doc_id: row.component_id for row in result}
    assert [components[doc_id] for doc_id in (2, 3, 100, 11, 14, 21, 33, 41)] == [
        1,
        3,
        61,
        10,
        14,
        21,
        31,
        40,
    ]


def test_small_blocks_preserve_components_near_similarity_threshold(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 12)
    rng = random.Random(1)
    texts = [
        generate_text("first", 150),
        replace_random_words(generate_text("first", 150), "far", 8),
    ]
    for i in range(300):
        texts.append(
            replace_random_words(rng.choice(texts[: 2 + i // 3]), i, rng.randint(1, 4))
        )
    rng.shuffle(texts)
    expected = expected_near_duplicate_rows(list(enumerate(texts)), 80)
    assert 5 < sum(is_canonical for *_, is_canonical in expected) < 150
    assert_rows_equal(group_near_duplicates(documents(spark, texts)), expected)


def test_signatures_estimate_jaccard_similarity():
    estimates = []
    for seed in range(200):
        tokens = words(seed, 124)
        a, b = MinHash().sketch(
            pa.array([" ".join(tokens[:104]), " ".join(tokens[20:])])
        )[2]
        estimates.append(
            np.mean(np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16))
        )
    binomial_std_error = np.sqrt(2 / 9 / MinHash().n_hashes)
    assert (
        abs(np.mean(estimates) - 2 / 3) < 0.01
        and np.std(estimates) < 1.2 * binomial_std_error
    )


def test_near_duplicate_texts_query_matches_sql(spark, sample_tables):
    expected = run_sql(sample_tables, queries_sql.NEAR_DUPLICATE_TEXTS)
    assert_rows_equal(queries.near_duplicate_texts(spark, sample_tables), expected)
