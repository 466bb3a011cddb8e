from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from hearthmart.functions import arithmetic, parsing
from hearthmart.functions.dates import Period
from hearthmart.functions.sql import text_literal


def parse_texts(spark, expression: str, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", expression).collect())


# Synthetic cases that mix valid inputs with deliberately malformed ones.
PARSING_CASES = {
    parsing.read_date: {
        "2024-02-29": date(2024, 2, 29),
        "3/4/2025": date(2025, 3, 4),
        "\xa0 03/04/2025\t\n": date(2025, 3, 4),
        "1678-01-01": date(1678, 1, 1),
        "12/31/2261": date(2261, 12, 31),
        **dict.fromkeys(
            [
                "2025-02-29",
                "2024-2-9",
                "2024-02",
                "2024-02-09T00",
                "13/1/2024",
                "0/0/0000",
                "3/4/25",
            ]
        ),
        **dict.fromkeys(
            ["1677-12-31", "1/1/2262", "２０２４-01-01", "2024/01/02", "", " ", None]
        ),
    },
    parsing.read_number: {
        "7.25": 7.25,
        " -8 ": -8.0,
        "+000000001.5": 1.5,
        **dict.fromkeys(
            [
                "1234567890",
                "1e3",
                ".5",
                "5.",
                "7,5",
                "8d",
                "NaN",
                "Infinity",
                "- 1",
                "",
                None,
            ]
        ),
    },
    parsing.read_whole: {
        "7": 7,
        "7.000": 7,
        "　-999999999": -999_999_999,
        **dict.fromkeys(["7.5", "7.00000000000000000001", "7.", "٧", None]),
    },
    parsing.read_level: {
        "il": "IL",
        " Assisted Living\xa0": "AL",
        "MEMORY": "MC",
        "MC": "MC",
        **dict.fromkeys(["Assisted  Living", "A.L.", "İL", "memory careful", "", None]),
    },
    parsing.file_month: {
        "shifts_fix_2024_03.csv": date(2024, 3, 1),
        "x12025_12.csv": date(2025, 12, 1),
        **dict.fromkeys(
            [
                "a_2024_13.csv",
                "a_2024_03.CSV",
                "a_2024_03.csv.tmp",
                "a_2024_03.csv\n",
                "a_0000_01.csv",
            ]
        ),
    },
    parsing.trim_space: {" a b\xa0\n": "a b", " \t": "", "​a": "​a", None: None},
}


@pytest.mark.parametrize("reader", PARSING_CASES, ids=lambda reader: reader.__name__)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_accept_only_supported_formats(spark, configured, reader, ansi):
    with configured({"spark.sql.ansi.enabled": ansi}):
        assert (
            parse_texts(spark, reader("text"), PARSING_CASES[reader])
            == PARSING_CASES[reader]
        )


def test_rate_uses_last_exact_role_match_in_valid_map(spark):
    expected = {
        ("RN", "{'LPN': 30, 'RN': 41.5}"): 41.5,
        ("RN", " { \"RN\":40 , 'RN' : +42, } "): 42.0,
        ("RN", "{'RN': 41, 'LPN': 30}"): 41.0,
        ("Nurse's aide", '{"Nurse\'s aide": 18, "a, b: 1": 2}'): 18.0,
        ("R.", "{'RN': 41}"): None,
        ("rn", "{'RN': 41}"): None,
        ("RN ", "{'RN': 41}"): None,
        ("LPN': 30, 'RN", "{'LPN': 30, 'RN': 41}"): None,
        (None, "{'RN': 41}"): None,
        **{
            ("RN", malformed): None
            for malformed in (
                "41",
                "{}",
                "{'RN': 41",
                "{'RN': 41} x",
                "{'RN': 41 'A': 1}",
                None,
            )
        },
        **{
            ("RN", f"{{'RN': {number}}}"): None
            for number in ("1e3", "1234567890", "'41'", "41.")
        },
    }
    shifts_df = spark.createDataFrame(list(expected), "role string, text string")
    actual = shifts_df.selectExpr("role", "text", parsing.read_rate("text")).collect()
    assert {(role, text): rate for role, text, rate in actual} == expected


def test_parses_large_rate_map_without_truncation(spark):
    text = "{" + ", ".join(f"'role {i}': {i}" for i in range(50_000)) + "}"
    assert parse_texts(spark, parsing.read_rate("text", "'role 49999'"), [text]) == {
        text: 49_999.0
    }


def test_ratios_round_exact_halves_away_from_zero(spark):
    pairs = [
        (Decimal(n), d)
        for n in ("1.005", "-1.005", "2.675", "201", "-1", "0.0049999999", "0")
        for d in (1, 200)
    ]
    df = spark.createDataFrame(pairs, f"n {arithmetic.EXACT_DECIMAL_TYPE}, d bigint")
    expected = [
        float((n / d).quantize(Decimal("0.01"), ROUND_HALF_UP)) for n, d in pairs
    ]
    assert [
        row[0] for row in df.selectExpr(arithmetic.rounded_ratio("n", "d", 2)).collect()
    ] == expected


def test_totals_have_no_floating_point_error(spark):
    df = spark.range(1000).selectExpr("0.1D * 3 AS value", "double(NULL) AS nothing")
    assert tuple(
        df.selectExpr(arithmetic.total("value"), arithmetic.total("nothing")).first()
    ) == (300.0, 0.0)


def test_period_spans_months_parsed_from_file_names(spark):
    def infer_period(*file_names: str) -> Period:
        return Period.of_files(
            spark.createDataFrame([(name,) for name in file_names], "file_name string")
        )

    assert infer_period("b_2024_02.csv", "a_2023_11.csv", "c_2030_01.txt") == Period(
        date(2023, 11, 1), date(2024, 2, 29)
    )
    assert infer_period("notes.csv") == Period(None, None)


def test_text_literal_escapes_quotes_and_backslashes(spark):
    text = "it's \\ \\' \"x\" \\n"
    assert spark.sql(f"SELECT {text_literal(text)}").first()[0] == text
