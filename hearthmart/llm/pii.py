"""Detect and redact PII using only Spark expressions, without a shuffle.

For each kind of PII, a regular expression finds candidate spans, a validator confirms them, and context
words raise or lower their score. Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.columns import let, prefix_scan

# Scores are computed as integer percentages and scaled to 0-1 on output.
MIN_SCORE = 50
POSITIVE_CONTEXT_BONUS = 30
NEGATIVE_CONTEXT_PENALTY = 20
CHARACTERS_BEFORE, CHARACTERS_AFTER = 48, 24

# Words that suggest a number identifies a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
)

_SPANS_SCHEMA = (
    "array<struct<start: int, end: int, kind: string, score: double, rank: int>>"
)
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _passes_mod10_checksum(
    match: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Check that ``term_fn(digit, pos)`` sums to a multiple of 10, with positions counted from the right."""
    terms = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""),
        lambda digit, pos: term_fn(digit.cast("int"), pos),
    )
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_luhn(match: Column) -> Column:
    def luhn_term(digit: Column, pos: Column) -> Column:
        return (
            F.when(pos % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _passes_mod10_checksum(match, luhn_term)


def passes_routing_check(match: Column) -> Column:
    return _passes_mod10_checksum(
        match, lambda digit, pos: digit * F.lit([1, 7, 3])[pos % 3]
    )


def passes_mod_97(match: Column) -> Column:
    """Validate an IBAN (ISO 13616): move the first four characters last, map letters to 10-35, check mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.translate(match, " ", ""), "^(.{4})(.*)", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|^....00|0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``pattern`` only runs on texts that match the cheap ``hint`` prefilter.

    If ``yields`` is set, spans of this kind are dropped when nested inside another span.
    """

    kind: str
    pattern: str
    score: int
    supporting_words: tuple[str, ...]
    is_valid: Callable[[Column], Column] = lambda match: F.lit(True)
    hint: str = "[0-9]"
    yields: bool = False


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_HOST_WORDS = ("ip", "host", "server", "client", "address")

# Possessive quantifiers and lookbehinds don't change what these patterns match. They keep matching linear-time
# and avoid deep recursion on long runs of letters or digits.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        90,
        ("mail", "email", "contact", "courriel", "correo"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        70,
        _HOST_WORDS,
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        80,
        _CARD_WORDS,
        lambda match: _digit_count_validator(16, 19)(match) & passes_luhn(match),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        70,
        _PHONE_WORDS,
        _digit_count_validator(8, 15),
    ),
)

# Recognizers with a base score below MIN_SCORE need a nearby supporting word to reach the threshold.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?![A-Z]+\b)[A-Z0-9]{1,3})?)\b",
        80,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        passes_mod_97,
        yields=True,
    ),
    Recognizer(
        "other_card",
        r"\b(?:[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5})\b",
        55,
        _CARD_WORDS,
        passes_luhn,
        yields=True,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}\b",
        45,
        ("ssn", "social security"),
        _is_valid_ssn,
        yields=True,
    ),
    Recognizer(
        "bank_routing",
        r"\b[0-9]{9}\b",
        30,
        ("routing", "aba"),
        passes_routing_check,
        yields=True,
    ),
    Recognizer(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        40,
        _PHONE_WORDS,
        yields=True,
    ),
    Recognizer(
        "ipv6",
        r"\b(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\b",
        60,
        _HOST_WORDS,
        yields=True,
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast("int")


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find one recognizer's spans. Offsets come from match and gap lengths, and the gaps also provide the context."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(CHARACTERS_BEFORE))
            after = F.left(gaps[i + 1], F.lit(CHARACTERS_AFTER))
            bonus = POSITIVE_CONTEXT_BONUS * _contains_any_word(
                F.concat_ws(" ", before, after), recognizer.supporting_words
            )
            score = F.least(
                recognizer.score
                + bonus
                - NEGATIVE_CONTEXT_PENALTY
                * _contains_any_word(before, NEGATIVE_CONTEXT_WORDS),
                F.lit(100),
            )
            fields = (
                ends[i] - F.length(match),
                ends[i],
                F.lit(recognizer.kind),
                score / 100,
                F.lit(rank),
            )
            return F.when(recognizer.is_valid(match), F.struct(*fields))

        return F.array_compact(F.transform(matches, build_span)).cast(_SPANS_SCHEMA)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            prefix_scan(segment_lengths, operator.add),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def locate_if_matched(matches: Column) -> Column:
        return _spans_or_empty(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_if_matched
    )


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS_SCHEMA))


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(
        F.array_prepend(F.transform(spans, lambda span: span["end"]), 0), F.greatest
    )


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return an array of spans with ``start``, ``end``, ``kind`` and ``score`` (0 to 1), by start, then longest first.

    Matches of one kind are leftmost and non-overlapping, and a match that fails validation is not retried.
    Spans of different kinds may overlap. Null text has no spans.
    """

    def drop_nested_spans(spans: Column, max_ends: Column) -> Column:
        drop_if_nested = F.lit([recognizer.yields for recognizer in recognizers])
        filtered = F.filter(
            spans,
            lambda span, i: (span["end"] > max_ends[i]) | ~drop_if_nested[span["rank"]],
        )
        return F.transform(filtered, lambda span: span.dropFields("rank"))

    def compare_spans(left: Column, right: Column) -> Column:
        by_start = left["start"] - right["start"]
        by_end = right["end"] - left["end"]
        return (
            F.when(by_start != 0, by_start)
            .when(by_end != 0, by_end)
            .otherwise(left["rank"] - right["rank"])
        )

    by_hint = {}
    for rank, recognizer in enumerate(recognizers):
        by_hint.setdefault(recognizer.hint, []).append(
            _find_recognizer_spans(text, recognizer, rank)
        )
    candidates = F.concat(
        *(
            _spans_or_empty(text.rlike(hint), F.concat(*spans))
            for hint, spans in by_hint.items()
        )
    )
    accepted = F.array_sort(
        F.filter(candidates, lambda span: span["score"] >= min_score / 100),
        compare_spans,
    )
    return let(
        accepted,
        lambda spans: let(
            _running_max_ends(spans),
            lambda max_ends: drop_nested_spans(spans, max_ends),
        ),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span from ``find_spans`` in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first. Null text stays null.
    """

    def rebuild_text(spans: Column, max_ends: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def redact_if_matched(spans: Column) -> Column:
        # UTF-32 is fixed-width, so a segment can be sliced without scanning the preceding text.
        utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
        redacted = let(
            _running_max_ends(spans),
            lambda max_ends: let(
                utf32, lambda encoded: rebuild_text(spans, max_ends, encoded)
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_matched)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row, including duplicates. Reads only ``doc_id`` and ``text``."""
    # A generator keeps the optimizer from repeating the search wherever the spans are used.
    return docs.select(
        "doc_id",
        F.explode(F.array(find_spans(F.col("text"), recognizers, min_score))).alias(
            "spans"
        ),
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Apply ``redact_spans`` to ``text``, preserving all rows and columns. Text without PII is unchanged."""
    return docs.withColumn(
        "text",
        redact_spans(F.col("text"), find_spans(F.col("text"), recognizers, min_score)),
    )
