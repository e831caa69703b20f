"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postmill.llm.pii.detection import (
    find_personal_data,
    redact_personal_data,
    train_detector,
)
from postmill.llm.pii.models import fit_label_model
from tests.llm.corpus import make_documents_df, check_passthrough_and_collect

PII_CASES = [
    ("email", "write to {} today", "ann.lee [at] example [dot] org"),
    ("phone", "please call {} now", "(202) 555-0143"),
    ("phone", "reach us on {}", "202-555-0178"),
    ("ip", "login from {} failed", "2001:db8::8a2e:370:7334"),
    ("card", "my visa is {}.", "4111 1111 1111 1112"),
    ("iban", "pay into {} soon", "GB82 WEST 1234 5698 7654 32"),
    ("national_id", "with ssn {} on file", "123-45-6789"),
    ("secret", 'token = "{}"', "9f8e7d6c5b4a39281706f5e4d3c2b1a0"),
    ("address", "it lives at {}, upstairs", "12 Old Mill Road"),
    ("name", "a letter signed {} arrived", "Maria Schmidt"),
]
NON_PII_TEXTS = [
    "released on 2024-01-15 at 10:30:00 for 1 200 000 people",
    "under the General Public License, near Central Park",
    "see the-ten-best-beaches-of-2024 and 550e8400-e29b-41d4-a716-446655440000",
    "the 3 Little Pigs met Big Bad Wolf",
]


def is_luhn_valid(digits):
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def plain_base_spans(text):
    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    texts = (
        [line.format(value) for _, line, value in PII_CASES]
        + NON_PII_TEXTS
        + [None, ""]
    )
    return train_detector(make_documents_df(spark, enumerate(texts * 3)))


def test_base_spans_match_reference_regexes(detector):
    rng = random.Random(1)
    fragments = [
        *"a@@..-+ (\n😀٣",
        "1",
        "0",
        "25",
        "256",
        "1.2.",
        "+1 ",
        "b.c",
        "4242",
        "0000",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(20_000)]
    texts += ["".join(rng.choices("0123456789 -", k=18)) for _ in range(500)]
    actual = [
        [span[:3] for span in doc_spans if span[3]]
        for doc_spans in detector.spans(pa.array(texts))
    ]
    assert actual == list(map(plain_base_spans, texts))
    assert len({span[0] for doc_spans in actual for span in doc_spans}) == 4


@pytest.mark.parametrize(("kind", "line", "value"), PII_CASES)
def test_classifier_detects_pii_missed_by_base_patterns(detector, kind, line, value):
    start = line.index("{")
    texts = pa.array([line.format(value)])
    assert detector.spans(texts) == [[(kind, start, start + len(value), False)]]


def test_no_false_positives_on_pii_like_text(detector):
    unseen_texts = [
        "on 1999-12-31 in New York City",
        "Red Green Blue",
        "commit 12:45:10",
    ]
    assert not any(detector.spans(pa.array(NON_PII_TEXTS + unseen_texts)))


def test_detects_secrets_without_digits_and_ignores_long_words(spark):
    # These are dummy credentials.
    secret_cases = [
        ("we left {} there", "AKIA" + "QWERTYUIOPASDFGH"),
        ("{}", "sk-" + "qwertyuiopasdfghjklzxcvb"),
        ("push with {} now", "ghp_" + "qWeRtYuIoPaSdFgHjKlZxCvBnMqWeRtYuIoP"),
        ('password = "{}"', "zXcVBnmAsDFghJkLqWErty"),
    ]
    non_secret_texts = [
        "die Donaudampfschifffahrtsgesellschaft",
        "an AbstractSingletonProxyFactoryBean calls getElementsByTagNameNS",
        "set MAXIMUM_NUMBER_OF_RETRIES in sk-learn-for-absolute-beginners",
    ]
    base_texts = [line.format(value) for _, line, value in PII_CASES] + NON_PII_TEXTS
    texts = [line.format(key) for line, key in secret_cases] + non_secret_texts
    trained_detector = train_detector(
        make_documents_df(spark, enumerate(texts + base_texts * 3))
    )

    expected_spans = [
        [("secret", line.index("{"), line.index("{") + len(key), False)]
        for line, key in secret_cases
    ]
    assert trained_detector.spans(pa.array(texts)) == expected_spans + [[]] * len(
        non_secret_texts
    )
    redacted = check_passthrough_and_collect(
        redact_personal_data(
            make_documents_df(spark, enumerate(texts)), trained_detector
        )
    )
    expected_texts = [line.format("<SECRET>") for line, _ in secret_cases]
    assert [row.text for row in sorted(redacted)] == expected_texts + non_secret_texts


def test_expectation_maximisation_recovers_labeler_reliabilities():
    rng = np.random.default_rng(2)
    reliability = np.array([0.95, 0.9, 0.6, 0.6, 0.65])
    true_labels = rng.random(50_000) < 0.2
    is_correct = rng.random((len(true_labels), 5)) < reliability
    votes = np.where(is_correct == true_labels[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(np.zeros(len(patterns), int), patterns, counts)
    assert model.reliability == pytest.approx(reliability, abs=0.02)
    predictions = model.probabilities(np.zeros(len(votes), int), votes) > 0.5
    assert (
        np.mean(predictions == true_labels)
        > np.mean((votes.sum(axis=1) > 0) == true_labels) + 0.03
    )


def test_class_imbalance_does_not_override_labeler_votes():
    kinds = np.array([0, 0, 1, 1])
    votes = np.array([[1, 0, 0], [0, -1, 0], [0, 0, 1], [0, 0, -1]])
    model = fit_label_model(kinds, votes, np.array([10**6, 50, 50, 10**6]))
    assert (model.probabilities(kinds, votes) > 0.5).tolist() == [
        True,
        False,
        True,
        False,
    ]


def test_detection_preserves_edge_case_rows(spark, detector):
    long_text = "a" * 300_000 + " " + "7" * 300_000 + ".1.1.1 😀\n😀 x@example.com"
    rows = [(1, None), (2, ""), (None, "10.0.0.1"), (3, long_text), (3, long_text)]
    result = check_passthrough_and_collect(
        find_personal_data(make_documents_df(spark, rows), detector)
    )
    email_spans = (("email", len(long_text) - 13, len(long_text), True),)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in result
    ) == Counter(
        [
            (1, ()),
            (2, ()),
            (None, (("ip", 0, 8, True),)),
            (3, email_spans),
            (3, email_spans),
        ]
    )


def test_redaction_replaces_overlapping_spans_once(spark, detector):
    rows = [(1, "é 10.0.0.1@example.com, +1 202 555 0143!"), (2, "Clean."), (3, None)]
    result = check_passthrough_and_collect(
        redact_personal_data(make_documents_df(spark, rows), detector)
    )
    assert [row.text for row in sorted(result)] == [
        "é <EMAIL>, <PHONE>!",
        "Clean.",
        None,
    ]


def test_detector_trained_on_empty_corpus_returns_only_base_spans(spark):
    untrained_detector = train_detector(make_documents_df(spark, []))
    assert untrained_detector.spans(pa.array(["a@b.c, John Smith"])) == [
        [("email", 0, 5, True)]
    ]
    assert find_personal_data(
        make_documents_df(spark, []), untrained_detector
    ).isEmpty()
