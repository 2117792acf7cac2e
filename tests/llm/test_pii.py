"""Tests for PII redaction. All addresses, card numbers, phone numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    index_by_id,
    documents,
    create_df,
    get_physical_plan,
    prose,
    read_sample_table,
)
from tillbook.llm.pii import fit_default_detector, detect_pii, fit_detector, redact
from tillbook.llm.pii_examples import LABELLED_TEXTS_SCHEMA, generate_synthetic_examples
from tillbook.llm.queries import personal_data


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    rev_digits = digits(value)[::-1]
    luhn_sum = sum(rev_digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in rev_digits[1::2]
    )
    return 13 <= len(rev_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def get_spans(row, only_rules=False):
    return sorted(
        (s.kind, s.start, s.end) for s in row.spans if s.by_rule >= only_rules
    )


@pytest.fixture(scope="module")
def detector(spark):
    return fit_default_detector(spark)


def test_rule_based_spans_match_reference_regexes(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"@..--  _+()a😀é\n",
        "1",
        "25",
        "0255",
        "256",
        "b@c.d",
        "1.2.3.4",
        "+1 234 5678",
    ]
    fragments += ["4111 1111 1111 1111", "79927398713"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)
    ]
    texts = dict(
        enumerate(
            [
                *fuzz_texts,
                *EDGE_CASE_TEXTS,
                "a@b.c_d@e.f",
                "1.2.3.4.5.6.7.8",
                "999.1.2.3.4",
            ]
        )
    )
    actual = index_by_id(detect_pii(documents(spark, texts), detector))
    assert {
        doc_id: get_spans(row, only_rules=True) for doc_id, row in actual.items()
    } == {doc_id: sorted(reference_spans(text)) for doc_id, text in texts.items()}


def test_model_detects_pii_missed_by_rules_without_false_positives(spark, detector):
    redactions = {
        "Call me on (415) 555-0134 today.": "Call me on [PHONE] today.",
        "phone: 4155550134": "phone: [PHONE]",
        "write to jane [at] example [dot] com soon": "write to [EMAIL] soon",
        "\ufeff😀 josé@example.org 😀": "\ufeff😀 [EMAIL] 😀",
        "seen from 2001:db8::8a2e:73 twice": "seen from [IP] twice",
        "my card 4111 1111 1111 1112 expired": "my card [CARD] expired",
        "IBAN DE00 1234 5678 9012 3456 78.": "IBAN [IBAN].",
        "ssn 900-12-3456": "ssn [SSN]",
        "+4111 1111 1111 9 or a@192.0.2.1": "[PHONE] or [EMAIL]",
    }
    non_pii_texts = [
        "It was 2024-03-15 12:30:05, or 15.03.2024.",
        "tracking number 1234567812345678 is late",
        "about 1 234 567 people saw 4155550134 stars",
        "install package@latest or version 10.0.1904.928 now",
        "digest 9233a8ecf7c5b09fe5949719b6b82bc439e9329b matches",
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    actual = index_by_id(
        detect_pii(documents(spark, dict(enumerate(expected))), detector)
    )
    assert [actual[doc_id].redacted for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_recall_and_false_positive_rate_on_held_out_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 1000, seed=1).collect()
    texts = {doc_id: row.text for doc_id, row in enumerate(examples)}
    actual = index_by_id(detect_pii(documents(spark, texts), detector))
    detected = [
        any(
            span.start <= label.start and label.end <= span.end
            for span in actual[doc_id].spans
        )
        for doc_id, row in enumerate(examples)
        for label in row.spans
    ]
    false_positives = [
        any(not span.by_rule for span in actual[doc_id].spans)
        for doc_id, row in enumerate(examples)
        if not row.spans
    ]
    assert sum(detected) >= 0.96 * len(detected) and sum(false_positives) <= 0.04 * len(
        false_positives
    )


def test_handles_long_and_adversarial_texts(spark, detector):
    texts = {
        1: f"{prose(1, 50_000)} a@b.org",
        2: "1" * 30_000 + " " + "a" * 100_000 + " @",
        3: "x@y" + ".z" * 30_000,
        4: "u@v.w " * 4000,
    }
    actual = index_by_id(detect_pii(documents(spark, texts), detector))
    assert [len(get_spans(actual[doc_id], only_rules=True)) for doc_id in texts] == [
        1,
        0,
        1,
        4000,
    ]
    assert actual[1].redacted == f"{prose(1, 50_000)} [EMAIL]"
    assert actual[4].redacted == "[EMAIL] " * 4000


def test_redaction_preserves_rows_and_columns_without_udf_or_shuffle(
    spark, detector, folder
):
    create_edge_case_documents(
        spark, dict(enumerate(["to a@b.org", *EDGE_CASE_TEXTS]))
    ).write.parquet(folder)
    corpus = spark.read.parquet(folder)
    redacted = redact(corpus, detector)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(redacted))
    expected = corpus.replace("to a@b.org", "to [EMAIL]")
    assert sorted(map(repr, redacted.collect())) == sorted(
        map(repr, expected.collect())
    )


def test_empty_tables(spark, detector):
    assert detect_pii(documents(spark, {}), detector).count() == 0
    with pytest.raises(ValueError, match="no candidate"):
        fit_detector(create_df(spark, [(None, None)], LABELLED_TEXTS_SCHEMA))


def test_personal_data_query_includes_all_rule_based_spans(spark, small_source):
    actual = index_by_id(personal_data(spark, small_source))
    for document in read_sample_table(small_source, "documents"):
        row, rule_spans = actual.pop(document["doc_id"]), reference_spans(
            document["text"]
        )
        serialized = [":".join(map(str, span)) for span in rule_spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            [span[0] for span in rule_spans].count(kind) for kind in REFERENCE_RULES
        ]
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        assert re.search("[0-9]{4}|@", document["text"]) or row.spans == ",".join(
            serialized
        )
    assert not actual
