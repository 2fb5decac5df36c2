"""Test rule-based PII detection against reference regexes, and model-based detection from format and context.

All addresses, numbers and credentials here are synthetic.
"""

import random
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcensus.llm.kernels.boosting import (
    find_best_threshold,
    fit_calibration,
    fit_trees,
)
from shelfcensus.llm.kernels.pu_learning import sigmoid
from shelfcensus.llm.kernels.spans import find_base_spans
from shelfcensus.llm.personal_data import redact_personal_data, train_span_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_rows

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

FRAGMENTS = [*"a_@.. -+()07٣\n", "0.", "255.", "256.", "@b.c", "0000000", "4111", "+1"]
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                (2 * digit - 9 * (digit > 4)) if pos % 2 else digit
                for pos, digit in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def annotated_text(seed):
    """Generate a text and its PII spans. The same value format may or may not be PII, depending on its prefix."""
    rng = random.Random(seed)
    hex_value = f"{rng.getrandbits(80):020x}"
    number = str(rng.randrange(10**9, 10**10))
    date = f"19{rng.randrange(10, 99)}-0{rng.randrange(1, 9)}-1{rng.randrange(9)}"
    pii_examples = [
        ("secret", "token=", hex_value),
        ("phone", "call ", number),
        ("birth_date", "born ", date),
    ]
    non_pii_examples = [
        (None, "commit=", hex_value),
        (None, "order ", number),
        (None, "", date),
    ]
    kind, prefix, value = rng.choice(
        [*pii_examples, *non_pii_examples, ("email", "", "ann [at] example [dot] org")]
    )
    left_context = f"{generate_text(seed, 8)} 😀 {prefix}"
    return f"{left_context}{value} {generate_text(-seed, 5)}", (
        [(kind, len(left_context), len(left_context) + len(value))] if kind else []
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(annotated_text, range(900)),
        (None, None),
        ("", [None]),
        ("order 1234567890", None),
    ]
    return train_span_model(
        add_colliding_columns(table(spark, ANNOTATED_SCHEMA, rows), "draw"),
        max_candidates=1200,
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_base_spans_match_reference_patterns(parts):
    assert find_base_spans("".join(parts)) == list(reference_spans("".join(parts)))


def test_model_distinguishes_pii_from_non_pii_in_held_out_texts(spark, model):
    expected_spans = dict(map(annotated_text, range(5000, 5400)))
    result_rows = redact_personal_data(
        documents(spark, enumerate(expected_spans)), model
    ).collect()
    assert (
        sum(
            [span[:3] for span in row.spans] != expected_spans[row.text]
            for row in result_rows
        )
        <= 4
    )


@pytest.mark.parametrize("trained", [True, False])
def test_preserves_base_spans_and_merges_overlapping_redactions(spark, model, trained):
    text = "é😀 a.b@example.org\n10.0.0.1@example.org, 4111 1111 1111 1111; +1 (202) 555-0100 or 1.2.3"
    row = redact_personal_data(
        documents(spark, [(1, text)]), model if trained else None
    ).first()
    assert [span[:3] for span in row.spans] == sorted(
        reference_spans(text), key=lambda span: span[1]
    )
    assert row.redacted == "é😀 <EMAIL>\n<EMAIL>, <CARD>; <PHONE> or 1.2.3"


def test_skips_candidate_that_only_bridges_two_base_spans(spark, model):
    zero_threshold_model = replace(
        model, thresholds=dict.fromkeys(model.thresholds, 0.0)
    )
    row = redact_personal_data(
        documents(spark, [(1, "192.0.2.10 203.0.113.4")]), zero_threshold_model
    ).first()
    assert [span.kind for span in row.spans] == ["ip", "ip"]


def test_preserves_edge_case_and_duplicate_rows(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    result_df = redact_personal_data(
        add_colliding_columns(documents(spark, rows), "spans", "redacted"), model
    )
    assert_colliding_columns_preserved(result_df)
    assert_rows(result_df.select("spans", "redacted"), [([], text) for _, text in rows])


def test_detects_pii_after_long_repetitive_text_without_hanging(spark, model):
    rows = [
        (1, f"{fragment * 100_000}; ann@example.org")
        for fragment in ("a", "7", "a.", "=", "+(", "a at ")
    ]
    for row in redact_personal_data(documents(spark, rows), model).collect():
        assert row.redacted.endswith("; <EMAIL>")


def test_empty_tables(spark, model):
    assert train_span_model(table(spark, ANNOTATED_SCHEMA, [])) is None
    assert_rows(redact_personal_data(documents(spark, []), model), [])


def test_calibrated_trees_learn_feature_interaction_and_label_noise():
    rng = np.random.default_rng(0)
    features = rng.integers(4, size=(9000, 3)).astype(np.float32)
    true_probabilities = np.where((features[:, 0] > 0) ^ (features[:, 1] > 1), 0.9, 0.2)
    labels = rng.random(9000) < true_probabilities
    margins = 3 * fit_trees(features[:6000], labels[:6000], count=20, depth=2).margins(
        features[6000:]
    )
    calibrated_probabilities = sigmoid(
        np.polyval(fit_calibration(margins, labels[6000:]), margins)
    )
    assert abs(calibrated_probabilities - true_probabilities[6000:]).mean() < 0.04


def test_higher_false_negative_cost_lowers_threshold():
    probabilities = np.linspace(0, 1, 20_000)
    labels = np.random.default_rng(0).random(20_000) < probabilities
    assert [
        find_best_threshold(probabilities, labels, cost) for cost in (1, 4)
    ] == pytest.approx([0.5, 0.2], abs=0.06)
