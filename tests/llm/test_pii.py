"""All names, addresses, numbers and credentials here are synthetic test data."""

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rillwork.llm import queries
from rillwork.llm.pii import estimate_labeler_accuracies, fit_classifier, redact
from rillwork.llm.pii_candidates import find_candidates
from tests.llm.corpora import documents, write_tables
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"a@._+- (é09",
    "1.",
    "255.",
    "256",
    "b.c",
    "4111111111111111",
    "+1 555",
    "0000",
]

REDACTION_CASES = {
    "Write to jo.81@mail7.example.com, né 😀 9.8.7.6.": "Write to <EMAIL>, né 😀 <IP>.",
    "jo [at] example [dot] org": "<EMAIL>",
    "Dear Xavi Quux, call 020 555 0199.": "Dear <NAME>, call <PHONE>.",
    "We met Maria Quux at (212) 555-0142": "We met <NAME> at <PHONE>",
    "SSN: 219-09-9999": "SSN: <ID_NUMBER>",
    "password=0a1b2c3d4e5f6a7b": "password=<SECRET>",
    "+1 (212) 555-0142 4539148803436467 9.8.7.6": "<PHONE> <CARD> <IP>",
    "+411111111117 overlaps": "<PHONE> overlaps",
}
TEXTS_WITHOUT_PII = [
    "The GNU General Public License, version 3.",
    "Order no 212-555-0142 goes to James Street.",
    "commit 0a1b2c3d4e5f6a7b, 4111111111111112 and 1.2.3.456",
    "Anna Anna Anna",
    "",
    None,
]


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda x: 12 <= len(extract_digits(x)) <= 19
            and is_luhn_valid(extract_digits(x)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda x: 9 <= len(extract_digits(x)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    ((candidates,),) = find_candidates(pa.array([text]))
    assert [
        candidate[:3] for candidate in candidates if candidate[3]
    ] == find_reference_spans(text)


def test_long_repetitive_input_is_scanned_in_linear_time():
    suffix = " a@b.c 1.2.3.4 +1 555 0100 100 Ab Cd (at) a1 555-0100"
    texts = [
        fragment * (200_000 // len(fragment)) + suffix
        for fragment in ("a", "1", "1 ", "a@", "1.", "+1", "Ab")
    ]
    start_time = time.process_time()
    (candidates,) = find_candidates(pa.array(texts))
    assert all(candidates) and time.process_time() - start_time < 20


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < true_accuracies, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimate = estimate_labeler_accuracies(patterns, counts, np.full(4, 0.8))
    assert estimate == pytest.approx(true_accuracies, abs=0.02)


@pytest.mark.parametrize("learns", [True, False])
def test_redacts_pii_without_false_positives(spark, learns):
    df = documents(spark, [*REDACTION_CASES, *TEXTS_WITHOUT_PII])
    df = df.withColumns({"spans": lit(1), "rest.`x": lit(2)})
    redacted_df = redact(df, fit_classifier(df if learns else df.limit(0)))
    assert redacted_df.columns == df.columns
    expected = enumerate([*REDACTION_CASES.values(), *TEXTS_WITHOUT_PII])
    assert collect_sorted_rows(redacted_df) == [(n, text, 1, 2) for n, text in expected]


def test_query_counts_and_hashes_only_base_spans(spark, tmp_path):
    rows = [{"doc_id": 1, "text": "é 1.2.3.4@b.cc Mr Xavi Quux"}, {"doc_id": 2}]
    base_spans = "email:2:14,ip:2:9"
    assert collect_sorted_rows(
        queries.personal_data_spans(spark, write_tables(tmp_path, rows))
    ) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},name:18:27",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
