"""Clean and parse raw source strings as text, IDs, dates, numbers and flags.

Missing or unparseable values become null instead of raising, regardless of ANSI mode. All functions
take column names. The single-column ``parse_`` functions expect the output of ``clean_text``, though
the numeric parsers also accept untrimmed input; ``parse_columns`` applies both steps.
"""

from __future__ import annotations

import enum
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import MONTH_NAMES

# Unicode whitespace and the separators U+001C to U+001F. U+3000 is the highest whitespace code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Source numbers are exact decimals below 10^14. Parsing and validation use Spark's remaining 24 digits as the scale.
NUMBER_TYPE = "decimal(38,24)"

# Accepted flag values, in lowercase.
TRUE_VALUES = ("y", "yes", "true", "1")
FALSE_VALUES = ("n", "no", "false", "0")

_WHITESPACE_PATTERN = r"[\s\p{Z}\x1c-\x1f\x85]*+"
_MANTISSA_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,5}})?"
# Matches zero with any exponent, or a negative exponent large enough to underflow to zero. The cast handles neither.
_ZERO_PATTERN = rf"(?:(?![^eE]*[1-9]){_MANTISSA_PATTERN}[eE][+-]?\d++|{_MANTISSA_PATTERN}[eE]-0*+\d{{6,}}+)"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_SHORT_MONTHS = tuple(name[:3].lower() for name in MONTH_NAMES)
_MONTH_NAME_PATTERN = "|".join(_SHORT_MONTHS + MONTH_NAMES)


class ColumnKind(enum.Enum):
    """Logical type of a raw string column."""

    TEXT = enum.auto()
    ID = enum.auto()
    DATE = enum.auto()
    NUM = enum.auto()
    INT = enum.auto()
    FLAG = enum.auto()


def _is_trimmed_ascii(raw: str) -> str:
    """Build a SQL predicate for already trimmed ASCII. Nearly all values match and can skip the slow trim."""
    return f"{raw} >= '!' AND substr({raw}, -1) >= '!' AND length({raw}) = octet_length({raw})"


def clean_text(raw: str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return F.expr(
        f"if({_is_trimmed_ascii(raw)}, {raw}, nullif(btrim({raw}, '{WHITE_SPACE}'), ''))"
    )


def parse_id(text: str) -> Column:
    """Normalize a case-insensitive business key to uppercase."""
    return F.upper(text)


def parse_date(text: str) -> Column:
    """Parse a date formatted as 2025-03-14, 2025/03/14, 14/03/2025, 03-14-2025, 14-Mar-2025 or 14-March-2025.

    The format alone determines the field order. Invalid dates become null; day and month are never swapped.
    """

    def split_date(separator: str) -> tuple[str, str, str]:
        middle = f"substring_index(substring_index({text}, '{separator}', 2), '{separator}', -1)"
        return (
            f"substring_index({text}, '{separator}', 1)",
            middle,
            f"substr({text}, -4)",
        )

    slash_day, slash_month, year = split_date("/")
    dash_first, dash_second, _ = split_date("-")
    month_number = (
        f"string(array_position(array{_SHORT_MONTHS}, lower(left({dash_second}, 3))))"
    )
    return F.expr(rf"""
        try_cast(CASE
            WHEN {text} RLIKE r'^{_YEAR_PATTERN}([-/])\d\d?\1\d\d?\z'
                THEN replace({text}, '/', '-')
            WHEN {text} RLIKE r'^\d\d?/\d\d?/{_YEAR_PATTERN}\z'
                THEN concat_ws('-', {year}, {slash_month}, {slash_day})
            WHEN {text} RLIKE r'^\d\d?-\d\d?-{_YEAR_PATTERN}\z'
                THEN concat_ws('-', {year}, {dash_first}, {dash_second})
            WHEN {text} RLIKE r'^\d\d?-(?i:{_MONTH_NAME_PATTERN})-{_YEAR_PATTERN}\z'
                THEN concat_ws('-', {year}, {month_number}, {dash_first})
        END AS date)""")


def _decimal_cast_sql(raw: str) -> str:
    # Fast path: for trimmed ASCII with no exponent, the cast accepts the same values as the regex and is much cheaper.
    use_fast_path = f"{_is_trimmed_ascii(raw)} AND {raw} < ':' AND NOT contains({raw}, 'e') AND NOT contains({raw}, 'E')"
    return rf"""
        try_cast(CASE
            WHEN {use_fast_path} THEN {raw}
            WHEN {raw} RLIKE r'^{_WHITESPACE_PATTERN}{_ZERO_PATTERN}{_WHITESPACE_PATTERN}\z' THEN '0'
            WHEN {raw} RLIKE r'^{_WHITESPACE_PATTERN}{_NUMBER_PATTERN}{_WHITESPACE_PATTERN}\z' THEN btrim({raw}, '{WHITE_SPACE}')
        END AS {NUMBER_TYPE})"""


def parse_number(raw: str) -> Column:
    """Parse an exact decimal from ASCII digits with an optional sign, decimal point and exponent."""
    return F.expr(_decimal_cast_sql(raw))


def parse_integer(raw: str) -> Column:
    """Parse a number and truncate it toward zero."""
    return F.expr(f"bigint({_decimal_cast_sql(raw)})")


def parse_flag(text: str) -> Column:
    """Parse a boolean flag as 1 (true) or 0 (false)."""
    return F.expr(
        f"CASE WHEN lower({text}) IN {TRUE_VALUES} THEN 1 WHEN lower({text}) IN {FALSE_VALUES} THEN 0 END"
    )


def is_email(text: str) -> Column:
    """Check whether the text has the form local@domain.tld. Runs in time linear in the text length."""
    at_pos = f"locate('@', {text}, 2)"
    dot_pos = f"locate('.', {text}, {at_pos} + 2)"
    return F.expr(f"{at_pos} > 0 AND {dot_pos} BETWEEN 1 AND length({text}) - 1")


PARSERS = {
    ColumnKind.TEXT: F.col,
    ColumnKind.ID: parse_id,
    ColumnKind.DATE: parse_date,
    ColumnKind.NUM: parse_number,
    ColumnKind.INT: parse_integer,
    ColumnKind.FLAG: parse_flag,
}
_NUMERIC_KINDS = (ColumnKind.NUM, ColumnKind.INT)


def parse_columns(df: DataFrame, kinds: Mapping[str, ColumnKind]) -> DataFrame:
    """Replace each string column in ``kinds`` with its cleaned value, parsed according to its ``ColumnKind``."""
    cleaned_df = df.withColumns(
        {
            name: clean_text(name)
            for name, kind in kinds.items()
            if kind not in _NUMERIC_KINDS
        }
    )
    return cleaned_df.withColumns(
        {
            name: PARSERS[kind](name)
            for name, kind in kinds.items()
            if kind is not ColumnKind.TEXT
        }
    )
