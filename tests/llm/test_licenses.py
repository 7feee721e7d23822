"""Tests for license detection. The notices and their surrounding text are synthetic."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from blotter.llm.frames import read_corpus
from blotter.llm.license_templates import Template, standard_templates
from blotter.llm.licenses import NoticeMatcher, scan_licenses
from blotter.llm.queries import license_notices
from tests.llm.corpus import LONG_TEXT, documents, generate_text
from tests.support import to_multiset, sample_dir

MATCHER = NoticeMatcher(standard_templates(), 0.85)


def detect_licenses(text):
    return [notice[0] for notice in MATCHER.notices(pa.array([text]))[0]]


def test_each_template_matches_only_its_own_license():
    for template in standard_templates():
        assert detect_licenses(
            f"Some words before. {template.text} And some after."
        ) == [template.license]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("# RELEASED under\n# the “MIT” licence", ["MIT"]),
        (
            "This work is licensed under the GNU General Public License, v. 3.",
            ["GPL-3.0"],
        ),
        ("Offered under the Apache License, Version 2.0", ["Apache-2.0"]),
        (
            "© Somebody, all rights reserved. Photo licensed under CC BY-SA 4.0.",
            ["All-Rights-Reserved", "CC-BY-SA-4.0"],
        ),
        ("Released under the supervision of MIT staff; all rights were explained.", []),
        (
            "Taxis are licensed under the city's rules, and released under the bridge.",
            [],
        ),
    ],
)
def test_notice_wording_variants(text, expected):
    assert detect_licenses(text) == expected


def test_size_bounds_cause_no_false_negatives():
    rng = Random(6)
    template_words = generate_text(rng, 25).split()
    template_bigrams = set(pairwise(template_words))
    matcher = NoticeMatcher(
        [Template("T", "permissive", " ".join(template_words))], 0.7
    )
    match_counts = set()
    for _ in range(150):
        words = template_words.copy()
        for _ in range(rng.randrange(9)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = generate_text(
                rng, rng.randrange(4)
            ).split()
        words = generate_text(rng, 8).split() + words + generate_text(rng, 8).split()
        span_bigrams = (
            set(pairwise(words[start:stop]))
            for stop in range(len(words) + 1)
            for start in range(stop)
        )
        best_dice = max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in span_bigrams
        )
        (matches,) = matcher.notices(pa.array([" ".join(words)]))
        assert len(matches) == (best_dice >= 0.7)
        for *_, dice, offset, n_words in matches:
            bigrams = set(pairwise(words[offset : offset + n_words]))
            assert dice == pytest.approx(
                2
                * len(bigrams & template_bigrams)
                / (len(bigrams) + len(template_bigrams))
            )
        match_counts.add(len(matches))
    assert match_counts == {0, 1}


def test_sample_corpus_detections_match_license_regex(spark):
    expected_df = read_corpus(spark, sample_dir("sf0.01")).filter(
        "text rlike '(?i)(licensed|released) under|all rights reserved'"
    )
    assert to_multiset(
        license_notices(spark, sample_dir("sf0.01")).dropna().select("doc_id")
    ) == to_multiset(expected_df.select("doc_id"))


def test_reports_most_restrictive_license_at_end_of_long_text(spark):
    row = scan_licenses(
        documents(
            spark,
            [f"Released under the MIT License {LONG_TEXT} Licensed under CC BY-NC 4.0"],
        )
    ).first()
    assert (row.license, row.license_kind, row.dice) == (
        "CC-BY-NC-4.0",
        "non-commercial",
        1,
    )
    assert [(notice.first_word, notice.n_words) for notice in row.notices] == [
        (0, 5),
        (150_005, 7),
    ]


def test_edge_cases(odd_docs, no_docs):
    unmatched_df = scan_licenses(odd_docs).filter(
        "size(notices) = 0 AND license IS NULL"
    )
    assert to_multiset(
        unmatched_df.drop("notices", "license", "license_kind", "dice")
    ) == to_multiset(odd_docs.drop("notices"))
    assert scan_licenses(no_docs).isEmpty()
