"""Tests for benchmark leak detection, checked against brute-force scoring of every window and item pair."""

import random
import re
from collections import Counter

from pyspark.sql.functions import arrays_overlap, col, inline

from brickbeta.llm import decontamination, queries, tables
from brickbeta.llm.decontamination import LeakSearchConfig, find_leaks
from brickbeta.llm.simhash import HammingIndex
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    stored,
    words,
)
from tests.support import assert_rows_equal, frame


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(*(tokens[offset:] for offset in range(5))))


def expected_leaks(texts, items, threshold):
    """Return the highest window similarity for each document and benchmark item pair that meets the threshold."""
    item_frequency = Counter(
        shingle for item in items for shingle in set(shingles(item))
    )

    def total_weight(counts):
        return sum(
            n * (len(items) // max(item_frequency[shingle], 1)).bit_length()
            for shingle, n in counts.items()
        )

    leaks = []
    for item_id, item_shingles in enumerate(map(shingles, items)):
        for doc_id, doc_shingles in enumerate(map(shingles, texts)):
            padded, item_counts = [None] * len(item_shingles) + doc_shingles + [
                None
            ] * len(item_shingles), Counter(item_shingles)
            starts = (
                range(len(doc_shingles) + len(item_shingles))
                if item_counts.keys() & doc_shingles
                else []
            )
            windows = (
                Counter(padded[start : start + len(item_shingles)]) for start in starts
            )
            max_similarity = max(
                (
                    total_weight(window & item_counts)
                    / total_weight(window | item_counts)
                    for window in windows
                ),
                default=0,
            )
            leaks += [(doc_id, item_id, max_similarity)] * (max_similarity >= threshold)
    return leaks


def run_leak_search(spark, texts, items, config):
    leaks = find_leaks(
        documents(spark, texts),
        frame(spark, list(enumerate(items)), tables.BENCHMARK_SCHEMA),
        config,
    )
    return leaks.select("doc_id", inline("leaks")).select(
        "doc_id", "item_id", "similarity"
    )


def make_mutated_corpus():
    """Generate texts containing edited, truncated or concatenated benchmark items, and return (texts, items).

    Some items share a prefix, and one consists of a repeated phrase.
    """
    rng = random.Random(0)
    items = [
        f"{generate_text('opening', 12 * (n % 2))} {generate_text(n, 14 + 9 * n)}"
        for n in range(8)
    ]
    items.append(f"{generate_text('loop', 7)} " * 6)
    texts = [" ".join(items)]
    for i in range(120):
        leak = replace_random_words(rng.choice(items), i, rng.randrange(3)).split()[
            rng.randrange(6) :
        ]
        texts.append(
            " ".join([*words(-i - 1, i % 4 * 9), *leak, *words(1000 + i, i % 3 * 9)])
        )
    return texts, items


def test_max_hamming_radius_matches_brute_force(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(decontamination, "STRETCH_STARTS", 1)
    monkeypatch.setattr(decontamination, "FILTER_WORDS", 50)
    texts, items = make_mutated_corpus()
    config = LeakSearchConfig(
        min_similarity=0.7, index=HammingIndex(radius=64, n_blocks=32)
    )
    assert_rows_equal(
        run_leak_search(spark, texts[:40], items, config),
        expected_leaks(texts[:40], items, 0.7),
    )


def test_default_radius_has_high_recall_and_no_false_positives(spark):
    texts, items = make_mutated_corpus()
    expected = {leak[:2] for leak in expected_leaks(texts, items, 0.8)}
    actual = {
        leak[:2]
        for leak in run_leak_search(spark, texts, items, LeakSearchConfig()).collect()
    }
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 40


def test_hamming_index_finds_all_fingerprints_within_radius(spark):
    rng = random.Random(1)
    index = HammingIndex()
    pairs = []
    for _ in range(2000):
        fingerprint = rng.getrandbits(64)
        neighbor = fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(64), index.radius)
        )
        pairs.append((fingerprint - 2**63, neighbor - 2**63))
    a, b = col("a"), col("b")
    is_match = arrays_overlap(
        index.filing_keys(a), index.lookup_keys(b)
    ) & index.is_within_radius(a, b)
    assert frame(spark, pairs, "a bigint, b bigint").filter(is_match).count() == len(
        pairs
    )


def test_handles_edge_case_rows_and_reformatted_leaks(spark):
    item = generate_text("item", 20)
    benchmark = frame(
        spark,
        [(7, item), (8, item.upper()), (9, None), (10, "too short")],
        tables.BENCHMARK_SCHEMA,
    )
    contaminated_rows = [
        (1, item.title().replace(" ", ",\n")),
        (None, item),
        (2, item),
        (2, item),
    ]
    contaminated_rows.append((3, f"{generate_text(3, 50_000)} {item}"))
    clean_rows = [
        (2, "same id"),
        (None, None),
        (4, ""),
        (5, "too short"),
        (6, " ".join(item.split()[:10])),
    ]
    result = find_leaks(
        documents(spark, contaminated_rows + clean_rows), benchmark
    ).collect()
    assert_rows_equal(
        [
            (row.doc_id, row.contaminated, [tuple(leak) for leak in row.leaks])
            for row in result
        ],
        [
            (doc_id, True, [(7, 50_000 * (doc_id == 3), 20, 1.0)])
            for doc_id, _ in contaminated_rows
        ]
        + [(doc_id, False, []) for doc_id, _ in clean_rows],
    )


def test_searches_duplicates_once_using_only_candidate_item_window_sizes(
    spark, monkeypatch
):
    searched_sizes = []
    original_windows = decontamination._windows

    def windows_spy(segments, config):
        searched_sizes.extend(row.sizes for row in segments.collect())
        return original_windows(segments, config)

    monkeypatch.setattr(decontamination, "_windows", windows_spy)
    items = [generate_text(i, 10 + i) for i in range(30)]
    result = run_leak_search(
        spark,
        [f"{generate_text('text', 40)} {items[20]}"] * 50,
        items,
        LeakSearchConfig(),
    )
    assert_rows_equal(result, [(doc_id, 20, 1.0) for doc_id in range(50)])
    assert searched_sizes == [[len(shingles(items[20]))]]


def test_benchmark_leaks_query_flags_contaminated_documents(spark, sample_tables):
    items = stored(sample_tables, "benchmark", "item_id", "text")
    rows = stored(sample_tables, "documents", "doc_id", "text")
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_tables)
        .filter("contaminated")
        .collect()
    }
    benchmark_shingles = {shingle for _, item in items for shingle in shingles(item)}
    exact_match_ids = {
        doc_id for doc_id, text in rows if any(item in text for _, item in items)
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids <= {
        doc_id
        for doc_id, text in rows
        if len(benchmark_shingles & set(shingles(text))) > 5
    }
