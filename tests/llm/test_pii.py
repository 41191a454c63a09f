"""Personal data against the plain patterns. All addresses, numbers and keys here are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm.__main__ import main
from forgelake.llm.pii import (
    find_personal_data,
    passes_luhn,
    passes_mod_97,
    redact_personal_data,
    find_spans,
)
from forgelake.llm.queries import personal_data
from tests.comparing import collect_rows
from tests.llm.corpus import make_documents_df, stored

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def count_digits(value: str) -> int:
    return sum(map(str.isdigit, value))


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= count_digits(value) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= count_digits(value) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
    )
    spans = (
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def find_pii_values(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in find_spans(text)]


def test_checksums_detect_single_digit_errors():
    assert passes_luhn(CARD) and passes_luhn("79927398713") and passes_mod_97(IBAN)
    assert not any(passes_luhn(CARD[:-1] + digit) for digit in "023456789")
    assert not any(passes_mod_97(IBAN[:-1] + digit) for digit in "013456789")


@settings(max_examples=1_000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (1é",
                "b.c",
                "@d.e",
                "255",
                ".256",
                ".0007",
                "+1555",
                CARD,
                "order ",
                "😀",
            ]
        )
    )
)
def test_email_ip_card_and_phone_spans_match_reference_in_any_context(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_PII_RULES
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("cue", "kind", "value", "invalid"),
    [
        ("SSN:", "ssn", "123-45-6789", "666-45-6789"),
        ("Social insurance", "sin", "046 454 286", "046 454 287"),
        ("Routing no.", "routing", "123456780", "123456781"),
        ("Call", "local_phone", "(555) 010-4477", "(555) 010-447"),
        ("api_key =", "secret", "0a1b2c3d4e5f6a7b8c9d0e1f", "aaaaaaaaaaaaaaaaaaaa11"),
    ],
)
def test_low_confidence_kinds_require_validation_and_nearby_keyword(
    cue, kind, value, invalid
):
    assert find_pii_values(f"{cue} {value}.") == [(kind, value)]
    assert (
        find_pii_values(f"It is {value}.")
        == find_pii_values(f"{cue} {invalid}.")
        == find_pii_values(f"{cue}{' and' * 20} {value}.")
        == []
    )


def test_checksum_determines_iban_end_and_context_adjusts_score():
    assert find_pii_values(f"{IBAN} EUR 20") == [("iban", IBAN)]
    assert find_pii_values(IBAN.replace("82", "83")) == []
    assert [
        find_spans(f"{word} {CARD}")[0].score for word in ("invoice", "see", "card")
    ] == [0.55, 0.75, 1.0]


def test_handles_edge_cases_and_very_long_texts(spark):
    long_text = "7" * 300_000 + " " + "a" * 300_000 + " " + "@" * 100_000 + " é a@b.c"
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (4, "1.2.3.4@x.y!"),
            (4, "1.2.3.4@x.y!"),
            (None, CARD),
        ],
    )
    spans = [
        (row.doc_id, [span[:3] for span in row.spans])
        for row in sorted(find_personal_data(docs_df).collect())
    ]
    expected_overlap = (4, [("email", 0, 11), ("ip", 0, 7)])
    assert spans == [
        (1, []),
        (2, []),
        (3, [("email", len(long_text) - 5, len(long_text))]),
        expected_overlap,
        expected_overlap,
    ]
    assert collect_rows(redact_personal_data(docs_df.filter("doc_id != 3"))) == [
        (1, ""),
        (2, ""),
        *[(4, "<email>!")] * 2,
    ]
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_sample_export_matches_reference_via_api_and_cli(
    spark, sample_export, tmp_path
):
    expected = []
    for doc_id, text in sorted(stored(sample_export, "documents", "doc_id", "text")):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert collect_rows(personal_data(spark, sample_export).drop("spans")) == expected
    main(["personal_data", sample_export, str(tmp_path / "result")], spark)
    assert (
        collect_rows(spark.read.parquet(str(tmp_path / "result")).drop("spans"))
        == expected
    )
