"""Tests for license detection, checked against a brute-force phrase search."""

import random
import re

from brickbeta.llm import queries
from brickbeta.llm.license_templates import TEMPLATES
from brickbeta.llm.licenses import scan_licenses
from tests.llm.support import ascii_lower, documents, generate_text, stored
from tests.support import assert_rows_equal

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
GNU_NOTICE = """
 * Foobar is free software; you may redistribute it and/or modify it
 * under the terms of the GNU General Public License as published by
 * the Free Software Foundation, Inc.; either version 2 of the License, or any later version.
"""


def expected_base_row(doc_id, text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (position, label)
        for label, phrase in PHRASES.items()
        for position in range(len(tokens))
        if phrase.startswith(tokens[position])
        and tokens[position : position + phrase.count(" ") + 1] == phrase.split()
    ]
    positions = [position for position, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(tokens),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_finds_all_occurrences_of_base_phrases(spark, sample_tables, tmp_path):
    rng = random.Random(0)
    fragments = ["Under the", "MIT license", "mit", "cc", "CC-by", "by_nc", "NC"]
    fragments += ["apache License,", "version 2.0", "É", "2"]
    texts = [
        rng.choice(" \n\xa0`").join(rng.choices(fragments, k=30)) for _ in range(200)
    ]
    texts += [None, "", "cc by", "nc", generate_text(0, 50_000) + " cc by nc"]
    rows = [
        *enumerate(texts, -1000),
        *stored(sample_tables, "documents", "doc_id", "text"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.license_mentions(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:6] for row in result], [expected_base_row(*row) for row in rows]
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in result
    )
    assert all(row.score == bool(row.labels) for row in result) and any(
        "gpl-3" in row.labels for row in result
    )


def test_each_template_matches_its_own_text(spark):
    result = scan_licenses(
        documents(
            spark, [f"Two words {template.text} and more" for template in TEMPLATES]
        )
    )
    for row in result.collect():
        assert [
            (match.first_word, match.score)
            for match in row.licenses
            if match.template == row.doc_id
        ] == [(2, 1.0)]
        assert {match.label for match in row.licenses} == {TEMPLATES[row.doc_id].label}


def test_fuzzy_match_requires_key_phrases_and_word_order(spark):
    shuffled_notice = " ".join(
        random.Random(0).sample(GNU_NOTICE.split(), len(GNU_NOTICE.split()))
    )
    texts = [
        GNU_NOTICE,
        GNU_NOTICE.replace("version 2", "version 3"),
        GNU_NOTICE.replace("GNU", "Acme"),
        shuffled_notice,
    ]
    matches_by_doc = [
        row.licenses
        for row in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    ]
    assert [[match.label for match in matches] for matches in matches_by_doc] == [
        ["gpl-2"],
        ["gpl-3"],
        [],
        [],
    ]
    assert 0.7 < matches_by_doc[0][0].score < 1
