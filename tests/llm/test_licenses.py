import random
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm import queries
from flowsieve.llm.license_signatures import SIGNATURES, Signature
from flowsieve.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    plain_words,
    read_sample_rows,
)
from tests.support import get_physical_plan

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa"],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "GNU Lesser General Public License v2.1": ["gpl", "lgpl-2.1"],
    "Copyright (c) 2019. Tous droits réservés.": ["copyright", "reserved"],
    "Er kam mit dem Zug, by the general store.": [],
}


def find_base_phrase_matches(text):
    words = plain_words(text)
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def folded(character):
    if character in "©\N{SOFT HYPHEN}":
        return " © " * (character == "©")
    is_separator = (
        unicodedata.category(character).startswith(("Z", "P", "Cf"))
        or character in "®™"
    )
    return " " if is_separator else character


def reference_detect_licenses(text, signatures):
    """Match every signature without the keyword prefilter and resolve overlaps pairwise."""
    normalized = " " + " ".join(plain_words("".join(map(folded, text or "")))) + " "
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rank,
            rule.label,
        )
        for rank, rule in enumerate(sorted(signatures, key=lambda rule: -rule.priority))
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def subsumes(a, b):
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    def overlaps_and_outranks(a, b):
        return a[0] < b[1] and b[0] < a[1] and a[2] < b[2]

    outermost = [
        span
        for span in detections
        if not any(subsumes(other, span) for other in detections)
    ]
    resolved = [
        span
        for span in outermost
        if not any(overlaps_and_outranks(other, span) for other in outermost)
    ]
    return [(start, end, label) for start, end, _, label in sorted(resolved)]


def assert_matches_reference(spark, rows, signatures):
    actual = [
        (
            *row[:2],
            [(p.start, p.label) for p in row.base],
            [d[:3] for d in row.detections],
        )
        for row in scan_licenses(documents(spark, rows), signatures).collect()
    ]
    expected = [
        (
            doc_id,
            len(plain_words(text)),
            find_base_phrase_matches(text),
            reference_detect_licenses(text, signatures),
        )
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_common_notices_get_their_most_specific_label(spark):
    rows = sorted(scan_licenses(documents(spark, enumerate(NOTICES))).collect())
    assert [row.labels for row in rows] == list(NOTICES.values())
    assert [row.score for row in rows] == [0.9, 0.9, 0.75, 0.9, 0.95, 0.9, 0.6, 0.0]


def test_normalizes_unicode_punctuation_without_changing_base_matches(spark):
    notices = {
        "Released under the “MIT License”.": ["mit"],
        "Apache License, Version 2.0".replace(" ", "\N{NO-BREAK SPACE}"): [
            "apache-2.0"
        ],
        "CC BY-NC-SA 4.0".replace("-", "\N{NON-BREAKING HYPHEN}"): ["cc-by-nc-sa"],
        "© 2020 Foo": ["copyright"],
        "©2020—all rights re\N{SOFT HYPHEN}served": ["copyright", "reserved"],
    }
    rows = sorted(scan_licenses(documents(spark, enumerate(notices))).collect())
    assert [row.labels for row in rows] == list(notices.values())
    assert_matches_reference(spark, list(enumerate(notices)), SIGNATURES)


def test_keyword_prefilter_has_no_false_negatives(spark):
    texts = []
    for signature in SIGNATURES:

        @settings(max_examples=6, derandomize=True, database=None, deadline=None)
        @given(st.from_regex(signature.pattern, fullmatch=True))
        def check_and_collect_example(text):
            assert set(signature.keywords) <= set(text.split()), signature
            texts.append(text)

        check_and_collect_example()
    assert len(SIGNATURES) >= 200
    assert_matches_reference(spark, list(enumerate(texts)), SIGNATURES)


def test_resolves_nested_identical_and_overlapping_spans(spark):
    patterns = [("a b", 50), ("b c", 60), ("a b(?: c){1,3}", 40)]
    patterns += [("c a", 60), ("c a", 70), ("b", 90)]
    signatures = [
        Signature.of(f"l{n}", priority, pattern)
        for n, (pattern, priority) in enumerate(patterns)
    ]
    rng = random.Random(0)
    tokens = ["a", "B", "c,", "c", "cc", "by", "é"]
    rows = [
        (n, " ".join(rng.choices(tokens, k=rng.choice([5, 30, 2000]))))
        for n in range(40)
    ]
    assert_matches_reference(spark, rows, signatures)


def test_rejects_pattern_without_required_keyword():
    with pytest.raises(ValueError, match="no word"):
        Signature.of("either", 50, "this one|that one")


def test_handles_edge_case_rows_many_notices_and_empty_table(spark):
    assert_matches_reference(spark, make_edge_case_rows(), SIGNATURES)
    assert_matches_reference(spark, [], SIGNATURES)
    result = scan_licenses(
        documents(spark, [(1, "É. All rights reserved! " * 20_000)])
    ).first()
    assert [match.start for match in result.base] == list(range(1, 80_000, 4))
    assert len(result.detections) == 20_000


def test_sample_documents_match_reference(spark, sample_dir):
    actual_df = queries.license_labels(spark, sample_dir)
    assert not re.search("Python|Arrow", get_physical_plan(actual_df))
    rows_by_id = {row.doc_id: row for row in actual_df.collect()}
    for doc_id, text in read_sample_rows(sample_dir):
        starts = [start for start, _ in find_base_phrase_matches(text)]
        base_labels = {label for _, label in find_base_phrase_matches(text)}
        labels = base_labels | {
            label for _, _, label in reference_detect_licenses(text, SIGNATURES)
        }
        match_stats = len(starts), min(starts, default=None), max(starts, default=None)
        label_strings = ",".join(sorted(base_labels)), ",".join(sorted(labels))
        assert rows_by_id[doc_id][1:7] == (
            len(plain_words(text)),
            *match_stats,
            *label_strings,
        )
