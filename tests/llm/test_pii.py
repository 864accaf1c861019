"""Personal data is found and redacted. All names, numbers and keys are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paytide.llm.label_model import estimate_reliabilities
from paytide.llm.pii import find_personal_data, redact_personal_data, train_span_model
from paytide.llm.pii_spans import BASE_KINDS, find_base_spans, candidates
from paytide.llm.queries import personal_data_spans
from tests.compare import collect_by_key, collect_values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_sample_dir,
    read_sample_rows,
)

REDACTION_CASES = {
    "😀 write to a.b@mail.example.org.": "😀 write to [EMAIL].",
    "\ufeff192.0.2.17@example.org\ufeff!": "\ufeff[EMAIL]\ufeff!",
    "from 192.0.2.17 or +1 (202) 555-0143": "from [IP] or [PHONE]",
    "paid by 4111 1111 1111 1111 today": "paid by [CARD] today",
    "two 4111111111111111 5555555555554444 cards": "two [CARD] [CARD] cards",
    "mail jürgen@example.org": "mail [EMAIL]",
    "reach jo [at] example [dot] org soon": "reach [EMAIL] soon",
    "call me on (202) 555-0143": "call me on [PHONE]",
    "Dear Fatou Example, ask Dr. Nobody": "Dear [NAME], ask [NAME]",
    "ssn 123-45-6780, born on 01/02/1990": "ssn [NATIONAL_ID], born on [BIRTH_DATE]",
    "to GB82 WEST 1234 5698 7654 32 please": "to [IBAN] please",
    "who lives at 12 Imaginary Street, alone": "who lives at [ADDRESS], alone",
    'token = "0123abcd0123abcd0123abcd"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    "order 4111111111111112 was released 2020-01-02",
    "the Apache License, Version 2.0, in New York",
    "commit 0123abcd0123abcd0123abcd and 999.1.1.1",
]
FRAGMENTS = [*"a_@.+- (é07", "@b.c", ".255", ".256", ".0001", "00000000"]
TEXTS = list(enumerate([*REDACTION_CASES, *NON_PII_TEXTS], 100))


def find_expected_base_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def is_luhn_valid(value: str) -> bool:
        scaled = (
            int(digit) * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(n - 9 if n > 9 else n for n in scaled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_base_spans_match_reference_regexes(fragments):
    assert sorted(find_base_spans("".join(fragments))) == sorted(
        find_expected_base_spans("".join(fragments))
    )


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a.", "@a", "+1", "Aa "])
def test_search_does_not_hang_on_long_repetitive_input(unit):
    text = unit * 50_000 + "@"
    assert find_base_spans(text) == list(candidates(text, [], True, True, True)) == []


def test_estimates_reliabilities_from_labeler_agreement_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.6, 0.7])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)


@pytest.mark.parametrize("training", [TEXTS + EDGE_CASE_DOCUMENTS, []])
def test_redacts_pii_and_preserves_other_data(spark, training):
    model = train_span_model(documents(spark, training, clashing=True))
    docs_df = documents(spark, TEXTS + EDGE_CASE_DOCUMENTS, clashing=True)
    redacted_df = redact_personal_data(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    assert Counter(collect_values(redacted_df, "doc_id", "text", "spans")) == Counter(
        (doc_id, REDACTION_CASES.get(text, text), "mine")
        for doc_id, text in TEXTS + EDGE_CASE_DOCUMENTS
    )
    assert redact_personal_data(documents(spark, []), model).collect() == []


def test_classifier_generalizes_beyond_labeling_functions(spark):
    numbers = range(700_000_000, 700_090_000, 300)
    texts = [f"phone ruf {n} bitte; order posten {n} kisten" for n in numbers]
    model = train_span_model(documents(spark, list(enumerate(texts))))
    holdout_df = documents(
        spark, [(1, "ruf 612345987 bitte"), (2, "posten 612345987 kisten")]
    )
    spans_by_doc_id = dict(
        collect_values(find_personal_data(holdout_df, model), "doc_id", "spans")
    )
    assert [[span["kind"] for span in spans_by_doc_id[i]] for i in (1, 2)] == [
        ["phone"],
        [],
    ]


def test_query_returns_all_base_spans_and_ignores_plain_prose(spark):
    results_by_doc_id = collect_by_key(
        personal_data_spans(spark, get_sample_dir()), "doc_id"
    )
    for row in read_sample_rows("documents"):
        result, expected_spans = results_by_doc_id.pop(
            row["doc_id"]
        ), find_expected_base_spans(row["text"])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert (
            result["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert Counter({kind: result[f"n_{kind}"] for kind in BASE_KINDS}) == Counter(
            span[0] for span in expected_spans
        )
        assert [
            span for span in result["spans"].split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search(r"\d\d|@", row["text"]) or result["spans"] == ""
    assert not results_by_doc_id
