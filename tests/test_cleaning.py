import datetime
import itertools
import re
import sys
from decimal import Context, Decimal

import pytest

from tests.support import settings
from tillhouse.functions.cleaning import (
    WHITE_SPACE,
    ColumnKind,
    is_email,
    parse_columns,
)
from tillhouse.operators.frames import literal_rows
from tillhouse.plans.staging import stage_sales

MARCH_4 = datetime.date(2025, 3, 4)

# The malformed values below are synthetic test data.
CASES = {
    ColumnKind.TEXT: {
        None: None,
        "": None,
        " \t\r\n": None,
        "\u00a0\u2003\u3000\x1c\x1f\x85": None,
        " a  B ": "a  B",
        "\u00a0é ": "é",
        "a\nb": "a\nb",
        "\u200bx": "\u200bx",
        "\x01": "\x01",
        "~": "~",
    },
    ColumnKind.ID: {" mbr01\t": "MBR01", "é1": "É1", "unknown": "UNKNOWN", " ": None},
    ColumnKind.DATE: {
        "2025-03-04": MARCH_4,
        "2025/3/4": MARCH_4,
        "04/03/2025": MARCH_4,
        "4/3/2025": MARCH_4,
        "03-04-2025": MARCH_4,
        "4-mar-2025": MARCH_4,
        "04-MARCH-2025": MARCH_4,
        "\u00a02025-3-4\n": MARCH_4,
        "29/02/2024": datetime.date(2024, 2, 29),
        "0001-01-01": datetime.date.min,
        "31/12/9999": datetime.date.max,
        "1582-10-10": datetime.date(1582, 10, 10),
        **dict.fromkeys(
            [
                "03/14/2025",
                "02-29-2025",
                "31/04/2025",
                "2025-13-40",
                "1-Sept-2025",
                "0000-01-01",
                "1/1/0000",
                "2025-03/04",
                "25-03-04",
                "2025-03-04 10:00",
                "2025-03-04T",
                "20250304",
                "2025-03",
                "+2025-03-04",
                "12025-03-04",
                "2025-003-04",
                "0/3/2025",
                "4/Mar/2025",
                "4-auguſt-2025",
                "٢٠٢٥-03-04",
                "",
            ]
        ),
    },
    ColumnKind.NUM: {
        "+5": 5,
        "007": 7,
        ".5": Decimal("0.5"),
        "5.": 5,
        "125e-2": Decimal("1.25"),
        "1E3": 1000,
        "-0": 0,
        "\u20034.35 ": Decimal("4.35"),
        "99999999999999.99": Decimal("99999999999999.99"),
        "-0.0000000001": Decimal("-1e-10"),
        "0" * 60 + "1": 1,
        "0e100": 0,
        "1e-999999999": 0,
        **dict.fromkeys(
            [
                "1e14",
                "-100000000000000",
                "$4.20",
                "1,250.00",
                "NaN",
                "inf",
                "1.5d",
                "1f",
                "0x1F",
                "1_000",
                "1 000",
                "-",
                ".",
                "e5",
                "1e",
                "١٢",
                "1٢",
                "\x015",
                "5\x01",
                "1e2147483647",
                "9" * 2000,
            ]
        ),
    },
    ColumnKind.INT: {
        "12.7": 12,
        "-0.5": 0,
        "-12.7": -12,
        "1e3": 1000,
        "0.99999999999999": 0,
        "3000000000": 3_000_000_000,
        "1e14": None,
        "x": None,
    },
    ColumnKind.FLAG: {
        "Y": 1,
        " yes": 1,
        "TRUE": 1,
        "1": 1,
        "n": 0,
        "No": 0,
        "false": 0,
        "0": 0,
        "1.0": None,
        "t": None,
    },
}


def read(spark, kind, texts):
    df = literal_rows(
        spark, [(text, text) for text in texts], "raw string, value string"
    ).repartition(2)
    return dict(parse_columns(df, {"value": kind}).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", ColumnKind)
def test_parses_values_by_column_kind(spark, kind, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert read(spark, kind, CASES[kind]) == CASES[kind]


def test_trims_all_unicode_whitespace_from_text_and_numbers(spark):
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    padded = [text for char in WHITE_SPACE for text in (f"{char}7", f"7{char}")]
    assert set(read(spark, ColumnKind.TEXT, padded).values()) == {"7"}
    assert set(read(spark, ColumnKind.NUM, padded).values()) == {7}


def test_numeric_parsing_matches_grammar_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("01.+-e ", repeat=length)
    ]

    def get_expected_value(text):
        if (
            not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text.strip())
            or abs(Decimal(text)) >= 10**14
        ):
            return None
        return Decimal(text).quantize(Decimal("1e-24"), context=Context(38))

    parsed_values = read(spark, ColumnKind.NUM, texts)
    assert {
        text: value
        for text, value in parsed_values.items()
        if value != get_expected_value(text)
    } == {}


def test_is_email_matches_reference_regex(spark):
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product("a@.", repeat=length)
    ] + ["\n@é.\n"]
    df = literal_rows(spark, [(text,) for text in texts], "text string")
    valid_emails = {row.text for row in df.filter(is_email("text")).collect()}
    assert valid_emails == {
        text for text in texts if re.fullmatch(r".+@.+\..+", text, re.DOTALL)
    }
