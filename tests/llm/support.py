"""Synthetic text generators and reference implementations of the operators for the corpus tests."""

import hashlib
import itertools
import random
import re

import pyarrow.parquet as pq

from brickbeta.llm import tables
from tests.support import frame, collect_rows

_SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fö",
    "gu",
    "ha",
    "jé",
    "ki",
    "lo",
    "mu",
    "na",
    "pe",
    "ri",
    "so",
    "tu",
    "vy",
]


def words(seed, n):
    """Generate n synthetic words. Different seeds are very unlikely to share a 5-gram."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def generate_text(seed, n):
    return " ".join(words(seed, n))


def replace_random_words(text, seed, n_edits):
    """Return the text with n_edits randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def documents(spark, rows):
    """Create a documents DataFrame from (id, text) tuples, or from plain texts with IDs assigned from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return frame(spark, rows, tables.DOCUMENTS_SCHEMA)


def stored(data_dir, table, *columns):
    return collect_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def find_connected_components(nodes, edges):
    """Map each node to its component ID by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while unresolved_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unresolved_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def shingle_set(text):
    tokens = split(ascii_lower(text))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def expected_near_duplicate_rows(rows, threshold_pct):
    """Return each row's ID, shingle count, component ID and keep flag using all-pairs Jaccard similarity."""
    shingle_sets = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    pairs = itertools.combinations(
        [(doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None],
        2,
    )
    candidate_pairs = (
        (i, a, j, b)
        for (i, a), (j, b) in pairs
        if 2 * min(len(a), len(b)) > max(len(a), len(b))
    )
    edges = [
        (i, j)
        for i, a, j, b in candidate_pairs
        if a & b and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    labels = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]
