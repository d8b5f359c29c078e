"""Credential detection and masking.

Three fixed patterns produce the base findings. In addition, assignments are lexed into names and literals,
constants are propagated through references and concatenations, and each literal is scored by the most sensitive
name it reaches. This detects passwords that contain punctuation or are first assigned to a non-sensitive name.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, struct

from brickbeta.llm.assignments import (
    Assignment,
    Term,
    find_assignments,
    split_interpolation,
)
from brickbeta.llm.columns import sanitize_text, with_computed_columns

# Finding kind -> (regex, minimum length of its ``value`` group).
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 18),
    "hex": (r"(?P<value>[0-9a-f]{16,})", 16),
}
KINDS = (*BASE_PATTERNS, "literal")

# Confidence that a name ending in each pattern holds a credential.
SENSITIVE_NAMES = {
    r"pass(word|wd|phrase)|secret|(secret|private|signing|encryption|master)_?key": 1.0,
    r"(api|access|account|app|auth|license)_?key|(api|access|auth|bearer|refresh|session)_?token|(^|_)(pwd|pass)": 0.9,
    r"token|credentials?|authorization|(^|_)auth": 0.7,
}

_BASE_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_len)
    for kind, (pattern, min_len) in BASE_PATTERNS.items()
}
_NAME_SUFFIX = r"(_(value|hex|b64|base64|prod|dev|live))?_?\d*$"
_SENSITIVE_NAMES = [
    (re.compile(f"({pattern}){_NAME_SUFFIX}"), weight)
    for pattern, weight in SENSITIVE_NAMES.items()
]
_WORD_BOUNDARY = re.compile(r"[.-]|(?<=[a-z])(?=[A-Z])")
_PLACEHOLDER = re.compile(
    r"(?i)^<.*>$|^\{\{.*\}\}$|^%\(?\w*\)?[s%]$|change.?me|placeholder|redacted|^your[ _-]"
)
_PLAIN_WORDS = re.compile(r"(?:[^\W\d]|[.-])++[!?:]?")
_FINDING_SCHEMA = "struct<kind: string, start: int, end: int, value_start: int, value_end: int, name: string, score: double>"
# Estimated entropy, in bits, at which a value gets the maximum strength score.
_FULL_STRENGTH_BITS = 60


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    value_end: int
    name: str | None = None
    score: float = 1.0


def scan_secrets(
    docs: DataFrame, min_score: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the findings in the full text, sorted by start offset and then by kind.

    Each finding has a ``kind``, the ``start`` and ``end`` of both the match and its value (zero-based code point
    offsets, end exclusive), and a ``score``. A ``literal`` finding also has the sensitive ``name`` it reaches; it is
    reported if it scores at least ``min_score`` and is not already the value of a base finding. Null or empty text
    has no findings. Each row is scanned independently, regardless of its length, id or other columns.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [[find_secrets(text, min_score) for text in texts.to_pylist()]]

    return with_computed_columns(
        docs,
        scan_batch,
        [sanitize_text(text_column)],
        f"secrets array<{_FINDING_SCHEMA}>",
    )


def mask_secrets(
    docs: DataFrame, mask: str = "<SECRET>", min_score: float = 0.5
) -> DataFrame:
    """Replace the value of each finding in ``text`` with ``mask``. Overlapping values share a single mask.

    ``n_chars`` is updated for modified texts if the column exists. All rows and columns are preserved, and rows
    without findings, including those with null text, are unchanged.
    """

    def mask_batch(texts: pa.Array) -> list:
        return [
            [
                _mask_findings(text, find_secrets(text, min_score), mask)
                for text in texts.to_pylist()
            ]
        ]

    rows = with_computed_columns(
        docs.select(struct("*").alias("row")),
        mask_batch,
        [sanitize_text("row.text")],
        "masked string",
    )
    row = col("row").withField("text", coalesce("masked", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            coalesce(
                length("masked").cast(dict(docs.dtypes)["n_chars"]), "row.n_chars"
            ),
        )
    return rows.select(row.alias("row")).select("row.*")


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str | None:
    parts, position = [], 0
    for start, end in sorted(
        (finding.value_start, finding.value_end) for finding in findings
    ):
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join([*parts, text[position:]]) if findings else None


def find_secrets(text: str, min_score: float) -> list[Finding]:
    """Return the findings in a single text, sorted by start offset and then by kind."""
    findings = [
        Finding(kind, *match.span(), *match.span("value"))
        for kind, (pattern, min_len) in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_len
    ]
    base_spans = {(finding.value_start, finding.value_end) for finding in findings}
    findings += [
        f
        for f in _find_sensitive_literals(text)
        if f.score >= min_score and (f.start, f.end) not in base_spans
    ]
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


@dataclass
class _Constant:
    """An assigned value: its literals, the earlier constants it references, and their combined character set."""

    name: str
    literals: list[Term] = field(default_factory=list)
    sources: list["_Constant"] = field(default_factory=list)
    characters: set[str] = field(default_factory=set)
    score: float = 0.0


def _find_sensitive_literals(text: str) -> Iterator[Finding]:
    """Yield literals that reach a sensitive name, propagating values forward and scores backward."""
    constants, bindings = [], {}
    for assignment in find_assignments(text):
        constants.append(_evaluate(text, assignment, bindings))
        bindings |= dict.fromkeys(assignment.targets, constants[-1])
    for constant in reversed(constants):
        for source in constant.sources:
            if constant.score > source.score:
                source.name, source.score = constant.name, constant.score
        if constant.score:
            for _, start, end in constant.literals:
                yield Finding(
                    "literal", start, end, start, end, constant.name, constant.score
                )


def _evaluate(
    text: str, assignment: Assignment, bindings: dict[str, _Constant]
) -> _Constant:
    constant = _Constant(max(assignment.targets, key=_score_name_sensitivity))
    for term in assignment.terms:
        content = text[term.start : term.end]
        if term.kind == "reference" or (
            term.kind == "bare"
            and (content in bindings or _PLAIN_WORDS.fullmatch(content))
        ):
            literal_text, references = "", [content]
        else:
            literal_text, references = split_interpolation(content)
        constant.sources += [bindings[name] for name in references if name in bindings]
        if literal_text and not _PLACEHOLDER.search(content):
            constant.literals.append(term)
            constant.characters.update(content)
    constant.characters.update(*(source.characters for source in constant.sources))
    constant.score = _score_name_sensitivity(constant.name) * _score_value_strength(
        constant.characters
    )
    return constant


def _score_name_sensitivity(name: str) -> float:
    normalized_name = _WORD_BOUNDARY.sub("_", name).lower()
    return max(
        (
            weight
            for pattern, weight in _SENSITIVE_NAMES
            if pattern.search(normalized_name)
        ),
        default=0.0,
    )


def _score_value_strength(characters: set[str]) -> float:
    """Score a value from 0 to 1 by estimated entropy: distinct character count times log2 of the alphabet size."""
    class_sizes = {
        str.islower: 26,
        str.isupper: 26,
        str.isdigit: 10,
        lambda character: not character.isalnum(): 32,
    }
    alphabet_size = sum(
        size
        for predicate, size in class_sizes.items()
        if any(map(predicate, characters))
    )
    return min(
        1.0, len(characters) * math.log2(max(alphabet_size, 1)) / _FULL_STRENGTH_BITS
    )
