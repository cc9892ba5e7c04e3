"""Tests for PII detection: rule-based spans against reference regexes, and the model on held-out sentences.

All names, numbers and addresses in this file are fictitious.
"""

import re
from random import Random

import pytest

from castmart.llm.pii import (
    calibrate_threshold,
    detect_pii,
    personal_data,
    train_detector,
)
from castmart.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    docs_frame,
    sample_rows,
    sha256,
    with_colliding_columns,
    with_edge_case_rows,
    write_texts,
)
from tests.support import assert_same_rows, get_physical_plan


def is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"+-. ()@_a😀٣",
    "a@b.c",
    "1.",
    "0255.",
    "256",
    "00000000000",
    "1.2.3.4",
    "+1",
    "4111",
    "1111",
    "59",
    "18",
]

# PII spans are annotated as {type:value}.
HELD_OUT_SENTENCES = [
    "You can ring {local_phone:(202) 555-0143} after six.",
    "Her cell is {local_phone:2025550188}, if it matters.",
    "The form lists {national_id:219-09-9999} and nothing else.",
    "He was born in Leeds on {birth_date:4 July 1971} to two teachers.",
    "Send the rent to {iban:GB82 WEST 1234 5698 7654 32} by Friday.",
    "Questions go to {spelled_email:jo.doe [at] example [dot] org} please.",
    "It read {card_number:4111 1111 1111 1111} 12/29 on the front.",
    "The request came from {ipv6:2001:db8:85a3::8a2e:370:7334} twice.",
    "We met {person:Dr. Jo Doe} at {address:221 Maple Avenue} last week.",
    "Hello, my name is {person:Sam Roe} and I moved here.",
    "Mail {email:jo@example.org} or dial {phone:+1 (202) 555-0143} today.",
    "Your order 202-555-0143 has shipped.",
    "The treaty was signed on 4 July 1971 in Vienna.",
    "The counter reached 1234567890123456 at 12:30:45 that day.",
    "The town has 219099999 trees and 2025550 bushes.",
    "It is available at example.com for 1500000 EUR.",
    "See ISBN 978-3-16-148410-0 or version 2021-03-04.",
]


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark))


def reference_spans(text: str | None) -> list[list[tuple]]:
    return [
        [
            (m.start(), rule_index, f"{pii_type}:{m.start()}:{m.end()}")
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
    ]


def test_rule_based_spans_match_reference_regexes(spark, sample_data, tmp_path):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    rows = [
        *with_edge_case_rows(sample_rows(sample_data)),
        *enumerate(texts, -len(texts)),
    ]
    result = personal_data(spark, write_texts(tmp_path, rows))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    expected, rule_spans, result = [], {}, result.collect()
    for doc_id, text in rows:
        sorted_spans = [span for *_, span in sorted(sum(reference_spans(text), []))]
        expected.append(
            (doc_id, *map(len, reference_spans(text)), sha256(",".join(sorted_spans)))
        )
        rule_spans[expected[-1]] = set(sorted_spans)
    assert_same_rows([row[:6] for row in result], expected)
    assert all(rule_spans[row[:6]] <= set(row.spans.split(",")) for row in result)
    # In the sample documents, the reference regexes only miss card numbers adjacent to other digits.
    sample_texts = dict(sample_rows(sample_data))
    for row in (row for row in result if row.doc_id in sample_texts):
        for pii_type, start, end in (
            span.split(":")
            for span in set(row.spans.split(",")) - rule_spans[row[:6]] - {""}
        ):
            assert pii_type == "card_number" and is_card(
                sample_texts[row.doc_id][int(start) : int(end)]
            )


def test_redacts_held_out_sentences_as_annotated(spark, detector):
    annotation_pattern = re.compile(r"\{(\w+):([^}]*)\}")
    docs = docs_frame(
        spark,
        enumerate(
            annotation_pattern.sub(r"\2", sentence) for sentence in HELD_OUT_SENTENCES
        ),
    )
    result = detect_pii(
        with_colliding_columns(docs, "redacted", "candidate", "_candidates"), detector
    )
    expected = [
        annotation_pattern.sub(lambda m: f"[{m[1].upper()}]", sentence)
        for sentence in HELD_OUT_SENTENCES
    ]
    assert [row.redacted for row in sorted(result.collect())] == expected
    assert_colliding_columns_preserved(result)


def test_redaction_handles_long_inputs_and_overlapping_spans(spark, detector):
    expected_by_text = {
        None: "",
        "\ufeff a@b.c\ufeff": "\ufeff [EMAIL]\ufeff",
        "a" * 500_000 + "@": "a" * 500_000 + "@",
        "7" * 500_000: "7" * 500_000,
        "a@b" + ".c" * 200_000: "[EMAIL]",
        "é a@b.c" * 20_000: "é [EMAIL]" * 20_000,
        "😀 1.2.3.4@a.b, x@1.2.3.4 4111111111111111": "😀 [EMAIL], [EMAIL] [CARD_NUMBER]",
    }
    result = detect_pii(docs_frame(spark, enumerate(expected_by_text)), detector)
    assert [row.redacted for row in sorted(result.collect())] == list(
        expected_by_text.values()
    )


def test_calibrated_threshold_minimizes_error_cost(spark):
    outcomes = [(5, 0, 50), (30, 4, 6), (90, 40, 0)]
    assert [
        calibrate_threshold(outcomes, false_negative_cost)
        for false_negative_cost in (1, 2)
    ] == [0.5, 0.3]
    with pytest.raises(ValueError, match="no candidates"):
        train_detector(generate_synthetic_examples(spark).limit(0))
