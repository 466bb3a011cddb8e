"""All addresses and numbers here are synthetic or are published test numbers."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from hearthmart.llm import queries
from hearthmart.llm.pii import find_personal_data, redact_personal_data
from tests.compare import assert_same_rows, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return 16 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def detect_pii_spans(spark, texts: list[str]) -> list[list[tuple]]:
    spans = dict(
        find_personal_data(create_documents_df(spark, enumerate(texts))).collect()
    )
    return [
        [(s.kind, text[s.start : s.end], s.score) for s in spans[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@.-+ _a7😀\n(",
        "a@b.c",
        "1.2.3.4",
        "256",
        "000255.",
        "4111111111111111",
        "+1 (317) 555",
        "0" * 12,
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=30)) for _ in range(600)),
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = queries.personal_data(spark, str(tmp_path)).collect()
    assert len(results) == len(texts)
    for row in results:
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, texts[row.doc_id] or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        ]
        serialized = ",".join(sum(spans, []))
        assert row[1:6] == (
            *map(len, spans),
            hashlib.sha256(serialized.encode()).hexdigest(),
        ), texts[row.doc_id]
        assert row.spans.startswith(serialized)
    assert all(sum(row[f"n_{kind}"] for row in results) > 50 for kind in BASE_DETECTORS)


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN: DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN: DE89370400440532013001": [],
        "4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 0.8)],
        "order 4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 0.6)],
        "card 4111 1111 1111 1112": [],
        "4111 1111 1111 1111 12/29 (Visa)": [
            ("other_card", "4111 1111 1111 1111", 0.85)
        ],
        "3782 822463 10005": [("other_card", "3782 822463 10005", 0.55)],
        "tracking 378282246310005": [],
        "SSN 078-05-1120": [("ssn", "078-05-1120", 0.75)],
        "SSN 666-05-1120 or part 078-05-1120": [],
        "routing 011000015, routing 011000016": [("bank_routing", "011000015", 0.6)],
        "TÉLÉPHONE (317) 555-0100": [("local_phone", "(317) 555-0100", 0.7)],
        "hotel (317) 555-0100": [],
        "call +1 (317) 555-0100": [("phone", "+1 (317) 555-0100", 1.0)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "2001:db8:0:0:0:ff00:42:8329": [("ipv6", "2001:db8:0:0:0:ff00:42:8329", 0.6)],
    }
    assert dict(zip(cases, detect_pii_spans(spark, [*cases]))) == cases


def test_handles_long_inputs_and_many_matches(spark):
    texts = [
        "7 " * 200_000,
        "a" * 300_000 + "@",
        "x@" + "a." * 100_000,
        "😀 a@b.cd " * 20_000,
    ]
    assert [*map(len, detect_pii_spans(spark, texts))] == [0, 0, 1, 20_000]
    assert rows(
        redact_personal_data(create_documents_df(spark, [(1, texts[-1])])), "text"
    ) == [("😀 [EMAIL] " * 20_000,)]


def test_redaction_only_changes_pii_spans(spark):
    redactions = {
        "\ufeff😀 a@b.cd\ufeff é 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff é [IP]",
        "a@1.2.3.4 and +1 222.33.44.55@x.yz!": "[EMAIL] and [PHONE]!",
    }
    texts = [
        *redactions,
        *redactions,
        *EDGE_CASE_TEXTS,
        "Licensed in 2024, version 2.0.",
    ]
    docs_df = create_documents_df(spark, [(None, text) for text in texts])
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        rows(redacted_df, "text", "spans"),
        [(redactions.get(text, text), "unrelated") for text in texts],
    )


@pytest.mark.parametrize("operator", [find_personal_data, redact_personal_data])
def test_plan_has_no_python_udf_or_shuffle(spark, small_dir, operator):
    assert operator(create_documents_df(spark, [])).isEmpty()
    plan = (
        operator(queries.read_table(spark, small_dir, "documents"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)
