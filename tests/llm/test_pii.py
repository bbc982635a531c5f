"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from flowsieve.llm import queries
from flowsieve.llm.pii import find_pii, fit_span_model, redact_personal_data
from flowsieve.llm.weak_supervision import estimate_reliabilities, train_classifier
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
)
from tests.support import get_physical_plan

# Each example is (preceding context, PII value, expected kind).
PII_EXAMPLES = [
    ("password=", "c0rrecthorse", "secret"),
    ('token = "', "9f86d081884c7d659a2feaa0c55ad015", "secret"),
    ("with ", "AKIA" + "MADEUP0FOR1TESTS", "token"),
    ("amex card ", "378282246310005", "payment"),
    ("call ", "(202) 555-0143", "telephone"),
    ("SSN ", "078-05-1120", "ssn"),
    ("to ", "DE89 3704 0044 0532 0130 00", "iban"),
    ("from ", "2001:db8::8a2e:370:7334", "device"),
    ("write to ", "someone (at) gmail (dot) com", "mailbox"),
    ("born on ", "1984-02-29", "birthdate"),
    ("lives at ", "12 Imaginary Elm Street", "address"),
    ("Dear ", "Maria Beispiel", "name"),
]
NON_PII_EXAMPLES = [
    "password=xxxxxxxx",
    "order 4111111111111112",
    "see: everything",
    "released 2021-03-04",
    "at 12:30:45",
    "in New Town",
    "part 000-12-3456",
    "counterrevolutionaries",
]


def find_base_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card(value):
        luhn_terms = [
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(reversed(extract_digits(value)))
        ]
        return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def embed_in_text(seed, snippet):
    return f"{make_text(seed, 20)} {snippet} {make_text(-seed, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    snippets = [prefix + value for prefix, value, _ in PII_EXAMPLES] + NON_PII_EXAMPLES
    rows = [
        (n, embed_in_text(n, snippet)) for n, snippet in enumerate(snippets * 5, 1000)
    ]
    return fit_span_model(documents(spark, rows))


def test_base_spans_match_brute_force(spark, model):
    rng = random.Random(0)
    fragments = [
        *" .-+@()\n😀é1a",
        *[
            "a@b.c",
            "x_y@",
            "10.0.0.255",
            "1.2.3.256",
            "007.",
            "+49 30 123456",
            "4111111111111111",
        ],
        "4111-1111 1111-1111",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(600)
    ]
    rows += [
        (700, "7 " * 50_000),
        (701, "a@b" + ".c" * 50_000),
        (702, "é a@b.c, " * 20_000),
    ]
    rows += make_edge_case_rows()
    pii_rows = find_pii(documents(spark, rows), model).collect()
    base_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.base]) for row in pii_rows
    ]
    assert sort_rows(base_spans) == sort_rows(
        (doc_id, find_base_spans(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("fitted", [True, False], ids=["fitted", "fitted on nothing"])
def test_detects_learned_kinds_in_unseen_documents_without_false_positives(
    spark, model, fitted
):
    model = model if fitted else fit_span_model(documents(spark, []))
    snippets = [prefix + value for prefix, value, _ in PII_EXAMPLES] + NON_PII_EXAMPLES
    texts = [embed_in_text(n, snippet) for n, snippet in enumerate(snippets)]
    spans = dict(find_pii(documents(spark, enumerate(texts)), model).collect())
    actual = [
        [(text[s.start : s.end], s.kind) for s in spans[n]]
        for n, text in enumerate(texts)
    ]
    assert actual == [[(value, kind)] for _, value, kind in PII_EXAMPLES] + [[]] * len(
        NON_PII_EXAMPLES
    )


def test_fitting_on_order_numbers_downweights_luhn_checksum(spark):
    luhn_valid_number = "9123456789016"

    def fit_and_detect_kinds(training_texts):
        model = fit_span_model(documents(spark, enumerate(training_texts)))
        pii_df = find_pii(
            documents(spark, [(1, f"just {luhn_valid_number} here")]), model
        )
        return [span.kind for span in pii_df.first().spans]

    assert fit_and_detect_kinds([]) == ["payment"]
    assert (
        fit_and_detect_kinds([f"your order {luhn_valid_number} has left"] * 300) == []
    )


def test_cue_applies_only_within_context_window(spark):
    docs = documents(spark, [(1, "password" + " " * 60 + "= c0rrecthorse")])
    assert [span.kind for span in find_pii(docs).first().spans] == ["secret"]
    assert (
        find_pii(docs, fit_span_model(docs, context_characters=40)).first().spans == []
    )


def test_redaction_replaces_only_pii_spans(spark, model):
    cases = {
        "😀 a@b.co\nand 10.0.0.1.": "😀 [EMAIL]\nand [IP].",
        "me@1.2.3.4.org!": "[EMAIL]!",
        "+1 202 555 0143@b.co é": "[PHONE] é",
        "10.0.0.254 4111111111111111": "[IP] [PAYMENT]",
        "é a@b.c, " * 20_000: "é [EMAIL], " * 20_000,
    }
    docs = documents(spark, [*enumerate(cases), *make_edge_case_rows()])
    redacted_df = redact_personal_data(docs, model)
    assert redacted_df.columns == docs.columns
    expected = [*enumerate(cases.values()), *make_edge_case_rows()]
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_reliabilities_are_recovered_from_votes_alone():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(20_000) < 0.3, 1, -1)
    accuracies = np.array([0.95, 0.8, 0.65, 0.65])
    vote_is_correct, has_vote = rng.random((2, len(true_labels), 4)) < [
        [accuracies],
        [[0.6] * 4],
    ]
    votes = true_labels[:, None] * np.where(vote_is_correct, 1, -1) * has_vote
    features = (rng.random(len(true_labels)) < np.where(true_labels > 0, 0.9, 0.1))[
        :, None
    ].astype(int)
    kinds = np.zeros(10_000, int)
    counts = np.ones(10_000)
    train = slice(10_000)

    label_model = estimate_reliabilities(
        kinds, votes[train], counts, 1, np.full(4, 0.9)
    )
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert label_model.shares == pytest.approx([0.3], abs=0.03)

    weights = train_classifier(
        label_model, kinds, votes[train], features[train], counts
    )[0]
    scores = np.column_stack([np.ones(len(true_labels)), votes, features]) @ weights
    correct = (np.stack([scores, votes.sum(axis=1)]) > 0) == (true_labels > 0)
    classifier_accuracy, majority_vote_accuracy = correct[:, 10_000:].mean(axis=1)
    assert weights[-1] > 0 and classifier_accuracy > majority_vote_accuracy + 0.03


def test_empty_table(spark):
    assert find_pii(documents(spark, [])).collect() == []


def test_sample_documents(spark, sample_dir):
    result_df = queries.personal_data_spans(spark, sample_dir)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in read_sample_rows(sample_dir):
        row, base_spans = rows_by_id[doc_id], find_base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in base_spans)
        counts = [
            sum(s[0] == kind for s in base_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialized_spans)
        for secret in re.finditer(
            r'AKIA\w{16}|(?<=password=)\w+|(?<=token = ")\w+', text
        ):
            assert f":{secret.start()}:" in row.spans
        assert not row.spans or re.search("[0-9@]|AKIA", text)
