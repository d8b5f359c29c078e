"""Detect licence statements using a positional inverted index of rare words.

Each template is indexed by its words with the highest inverse document frequency (IDF) in the corpus, along with
their positions. Each rare word in a text votes for the implied start position of every template indexed under it.
Start positions with enough votes are then verified against the template's key phrases and remaining words.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from brickbeta.llm.arrays import Words, iter_slices, sorted_unique, split_words
from brickbeta.llm.columns import SLICE_BYTES, sanitize_text, with_computed_columns
from brickbeta.llm.license_templates import TEMPLATES, Template

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCH_SCHEMA = "struct<first_word: bigint, template: int, label: string, n_words: int, score: double>"
_OOV_WORD_ID = -1


class _CompiledTemplate(NamedTuple):
    """A template encoded as word ids. A match needs ``min_votes`` rare words aligned within ``slack`` positions."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    key_phrases: list[tuple[int, int]]
    slack: int
    min_votes: int

    def agreed_starts(self, votes: list[tuple[int, int]]) -> Iterator[int]:
        """Yield the start positions with enough votes, given sorted (start, word offset in the template) pairs."""
        for start in dict.fromkeys(start for start, _ in votes):
            nearby = votes[
                bisect_left(votes, (start - self.slack,)) : bisect_left(
                    votes, (start + self.slack + 1,)
                )
            ]
            if len({offset for _, offset in nearby}) >= self.min_votes:
                yield start

    def score_at(self, word_ids: np.ndarray, start: int) -> float:
        """Return the weighted fraction of template words matched near ``start``, or 0 if a key phrase is missing."""
        positions = np.arange(start - self.slack, start + len(self.words) + self.slack)
        window = np.where(
            (positions >= 0) & (positions < len(word_ids)),
            word_ids.take(positions, mode="clip"),
            _OOV_WORD_ID,
        )
        is_match = sliding_window_view(window, len(self.words)) == self.words
        if not all(
            is_match[:, begin:end].all(axis=1).any() for begin, end in self.key_phrases
        ):
            return 0.0
        return 1 - float(self.weights[~is_match.any(axis=0)].sum() / self.weights.sum())


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in the full text.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased. Each match contains
    ``first_word`` (zero-based), the ``template`` index, ``label``, ``n_words`` and ``score``, the IDF-weighted
    fraction of template words matched. For a template that consists of a single key phrase, every occurrence is
    matched with score 1.

    Null or empty texts have no words and no matches. Every row is scanned and counts towards the IDF, regardless of id.
    """
    vocabulary = _tokenize(
        pa.array([template.text for template in templates], pa.string())
    ).values.unique()
    index = _RareWordIndex(
        templates,
        vocabulary,
        _compute_idf(docs.select(sanitize_text(text_col).alias("text")), vocabulary),
    )
    scan = partial(index.scan, min_score=min_score)
    return with_computed_columns(
        docs,
        scan,
        [sanitize_text(text_col)],
        f"n_words bigint, licenses array<{_MATCH_SCHEMA}>",
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, _SEPARATORS, lower=True)


def _to_word_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words.values, vocabulary).fill_null(_OOV_WORD_ID).to_numpy()


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word over all texts."""
    partial_counts = texts.mapInArrow(
        partial(_count_document_frequencies, vocabulary=vocabulary),
        "word bigint, n bigint",
    )
    counts = np.zeros(len(vocabulary) + 1)
    for word_id, count in partial_counts.groupBy("word").sum("n").collect():
        counts[word_id] = count
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Count the texts containing each vocabulary word. The extra id ``len(vocabulary)`` holds the total text count."""
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for row_slice in iter_slices(batch["text"], SLICE_BYTES):
            words = _tokenize(batch["text"][row_slice])
            word_ids = _to_word_ids(words, vocabulary)
            positions = np.flatnonzero(word_ids != _OOV_WORD_ID)
            doc_word_keys = sorted_unique(
                np.searchsorted(words.offsets, positions, "right") * len(counts)
                + word_ids[positions]
            )
            counts += np.bincount(doc_word_keys % len(counts), minlength=len(counts))
    yield pa.record_batch({"word": np.flatnonzero(counts), "n": counts[counts > 0]})


class _RareWordIndex:
    def __init__(
        self, templates: Sequence[Template], vocabulary: pa.Array, idf: np.ndarray
    ):
        self._vocabulary = vocabulary
        self._patterns: list[_CompiledTemplate] = []
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template in templates:
            self._add(template, idf)
        self._is_rare = np.isin(np.arange(len(vocabulary) + 1), list(self._postings))

    def _add(self, template: Template, idf: np.ndarray) -> None:
        """Index a template by the rarest quarter of its words (at least two)."""
        segments = _tokenize(pa.array(re.split(r"[\[\]]", template.text)))
        word_ids = _to_word_ids(segments, self._vocabulary)
        bounds = segments.offsets.tolist()
        key_phrases = list(zip(bounds[1::2], bounds[2::2]))
        is_literal = sum(end - begin for begin, end in key_phrases) == len(word_ids)
        rare_offsets = np.argsort(-idf[word_ids], kind="stable")[
            : max(2, len(word_ids) // 4)
        ].tolist()
        for offset in rare_offsets:
            self._postings[int(word_ids[offset])].append((len(self._patterns), offset))
        slack, min_votes = (
            (0, len(rare_offsets))
            if is_literal
            else (max(2, len(word_ids) // 8), (len(rare_offsets) + 2) // 3)
        )
        self._patterns.append(
            _CompiledTemplate(
                template.label, word_ids, idf[word_ids], key_phrases, slack, min_votes
            )
        )

    def scan(self, texts: pa.Array, min_score: float) -> list:
        words = _tokenize(texts)
        word_ids = _to_word_ids(words, self._vocabulary)
        matches = [[] for _ in range(len(texts))]
        for row in sorted_unique(
            np.searchsorted(
                words.offsets, np.flatnonzero(self._is_rare[word_ids]), "right"
            )
            - 1
        ):
            matches[row] = sorted(
                self._matches(
                    word_ids[words.offsets[row] : words.offsets[row + 1]], min_score
                )
            )
        return [words.counts, matches]

    def _matches(self, word_ids: np.ndarray, min_score: float) -> Iterator[tuple]:
        votes = defaultdict(list)
        positions = np.flatnonzero(self._is_rare[word_ids])
        for position, word_id in zip(positions.tolist(), word_ids[positions].tolist()):
            for template_id, offset in self._postings[word_id]:
                votes[template_id].append((position - offset, offset))
        for template_id in votes:
            pattern = self._patterns[template_id]
            candidates = (
                (start, pattern.score_at(word_ids, start))
                for start in pattern.agreed_starts(sorted(votes[template_id]))
            )
            matches = [
                (start, score)
                for start, score in candidates
                if score and score >= min_score
            ]
            for start, score in _suppress_nearby_matches(matches, 2 * pattern.slack):
                yield max(start, 0), template_id, pattern.label, len(
                    pattern.words
                ), score


def _suppress_nearby_matches(
    matches: list[tuple[int, float]], max_distance: int
) -> list[tuple[int, float]]:
    """Deduplicate matches that start within ``max_distance`` words of each other, keeping the highest score."""
    best_matches = []
    for start, score in matches:
        if not best_matches or start - best_matches[-1][0] > max_distance:
            best_matches.append((start, score))
        elif score > best_matches[-1][1]:
            best_matches[-1] = (start, score)
    return best_matches
