"""Detect and redact PII using pattern matching, validation and context-based scoring."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from forgelake.llm.inputs import select_texts
from forgelake.llm.tasks import map_rows

MIN_SCORE = 0.5

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CUE_BONUS, _DECOY_PENALTY = 0.35, 0.2
# Context words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit invoice isbn order release serial sku tracking version".split()
)
_MAILBOX_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)

_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_DIGIT = re.compile(r"[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")
_SPANS_SCHEMA = "array<struct<kind string, start int, end int, score double>>"


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one PII type.

    Attributes:
        kind: The PII type assigned to detected spans.
        propose: Finds candidate spans in a text.
        confirm: Validates the text of a candidate span.
        score: The base score of a validated span, before context adjustments.
        cues: Space-separated, lower-case context words that raise the score.
    """

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    cues: str


def passes_luhn(value: str) -> bool:
    """Return whether the digits pass the Luhn (mod 10) checksum used by payment cards."""
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value: str) -> bool:
    """Validate an IBAN checksum: move the first four characters to the end, map A-Z to 10-35 and expect 1 mod 97."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _extract_digits(value: str) -> list[int]:
    return list(map(int, _DIGIT.findall(value)))


def _make_regex_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan back for the local part. A left-to-right search is quadratic on a long word."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield start, cursor


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Find IBAN candidates. The regex can overmatch, so drop trailing groups until the checksum passes."""
    for match in _IBAN.finditer(text):
        value = match[0]
        while " " in value and not passes_mod_97(value):
            value = value.rpartition(" ")[0]
        yield match.start(), match.start() + len(value)


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    return 14 <= len(_extract_digits(value)) <= 19 and passes_luhn(value)


def _is_phone_number(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    return len(value.replace(" ", "")) >= 15 and passes_mod_97(value)


def _is_routing_number(value: str) -> bool:
    return (
        sum(
            digit * weight
            for digit, weight in zip(_extract_digits(value), (3, 7, 1) * 3, strict=True)
        )
        % 10
        == 0
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(value: str) -> bool:
    return len(set(value)) >= 10 and 2 <= len(_extract_digits(value)) < len(value)


# The first five match on format alone: negative context cannot take them below MIN_SCORE. The rest need a context word.
RECOGNISERS = (
    Recogniser("email", _find_emails, bool, 0.9, "contact email mail write"),
    Recogniser(
        "ip",
        _make_regex_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip_address,
        0.75,
        "address client host ip",
    ),
    Recogniser(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
        0.75,
        "card credit debit payment visa",
    ),
    Recogniser(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone_number,
        0.75,
        "call fax mobile phone tel",
    ),
    Recogniser("iban", _find_ibans, _is_iban, 0.85, "account bank iban transfer"),
    Recogniser(
        "local_phone",
        _make_regex_finder(
            r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        ),
        _is_phone_number,
        0.3,
        "call fax mobile phone tel",
    ),
    Recogniser(
        "ssn",
        _make_regex_finder(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
        _is_social_security_number,
        0.4,
        "security ssn",
    ),
    Recogniser(
        "sin",
        _make_regex_finder(r"\b[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{3}\b"),
        passes_luhn,
        0.3,
        "insurance sin",
    ),
    Recogniser(
        "routing",
        _make_regex_finder(r"\b[0-9]{9}\b"),
        _is_routing_number,
        0.3,
        "aba bank routing",
    ),
    Recogniser(
        "secret",
        _make_regex_finder(r"[A-Za-z0-9_-]{20,}"),
        _looks_random,
        0.3,
        "bearer key password secret token",
    ),
)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a text, sorted by start offset and then by ``RECOGNISERS`` order.

    Spans of different types may overlap, but a type that requires a context word never overlaps an earlier type's span.
    """
    if "@" not in text and not _DIGIT.search(text):
        return []
    spans, matched_mask = [], bytearray(len(text))
    for recogniser in RECOGNISERS:
        for start, end in recogniser.propose(text):
            if recogniser.score < MIN_SCORE and any(matched_mask[start:end]):
                continue
            if (
                recogniser.confirm(text[start:end])
                and (score := _score_span(recogniser, text, start, end)) >= min_score
            ):
                spans.append(Span(recogniser.kind, start, end, score))
                matched_mask[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def _score_span(recogniser: Recogniser, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - _CONTEXT_BEFORE) : start]} {text[end : end + _CONTEXT_AFTER]}"
    words = set(_LETTERS.findall(context.lower()))
    bonus = 0 if words.isdisjoint(recogniser.cues.split()) else _CUE_BONUS
    penalty = 0 if words.isdisjoint(_NEGATIVE_CONTEXT_WORDS) else _DECOY_PENALTY
    return round(min(1.0, recogniser.score + bonus - penalty), 2)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``score``) for each row, without a shuffle.

    Null and empty texts have no spans, and duplicate rows are preserved. Runtime is linear in the text length.
    Rows with a null ID are dropped, and other columns are ignored.
    """
    return map_rows(
        select_texts(docs),
        lambda doc_id, text: (doc_id, find_spans(text, min_score)),
        f"doc_id long, spans {_SPANS_SCHEMA}",
    )


def redact_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and ``text`` with PII replaced by tags such as ``<email>``. Overlapping spans share one tag."""

    def redact(doc_id: int, text: str) -> tuple[int, str]:
        segments, cursor = [], 0
        for span in find_spans(text, min_score):
            if span.start >= cursor:
                segments += [text[cursor : span.start], f"<{span.kind}>"]
            cursor = max(cursor, span.end)
        return doc_id, "".join(segments) + text[cursor:]

    return map_rows(select_texts(docs), redact, "doc_id long, text string")
