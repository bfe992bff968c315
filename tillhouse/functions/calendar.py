"""Calendar and fiscal date attributes."""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# SQL templates for each attribute, where {day} is the date column. The fiscal year starts in July and is named
# after the year it ends in. The fiscal quarter is the calendar quarter of the same day of the month six months
# earlier. June and September have no 31st, so 31 December and 31 March roll over into the next fiscal quarter.
_ATTRIBUTE_EXPRS = {
    "date_key": "year({day}) * 10000 + month({day}) * 100 + day({day})",
    "full_date": "{day}",
    "year": "year({day})",
    "quarter": "quarter({day})",
    "quarter_name": "concat('Q', quarter({day}))",
    "month": "month({day})",
    "month_name": f"element_at(array{MONTH_NAMES}, month({{day}}))",
    "year_month": "left(string({day}), 7)",
    "week_number": "int((dayofyear({day}) + 6 - weekday({day})) div 7)",
    "day": "day({day})",
    "day_of_week": f"element_at(array{WEEKDAY_NAMES}, dayofweek({{day}}))",
    "day_of_week_number": "dayofweek({day}) - 1",
    "is_weekend": "int(weekday({day}) >= 5)",
    "month_start_date": "trunc({day}, 'MM')",
    "month_end_date": "last_day({day})",
    "fiscal_year": "year({day}) + int(month({day}) >= 7)",
    "fiscal_quarter": "quarter(date_add(add_months(trunc({day}, 'MM'), -6), day({day}) - 1))",
}

CALENDAR_ATTRIBUTES = tuple(_ATTRIBUTE_EXPRS)


def build_calendar_columns(
    date_col: str, attributes: Iterable[str] = CALENDAR_ATTRIBUTES
) -> dict[str, Column]:
    """Build expressions for the given calendar attributes of ``date_col``, for use with ``withColumns``."""
    return {
        name: F.expr(_ATTRIBUTE_EXPRS[name].format(day=date_col)) for name in attributes
    }


def date_key(date_col: str) -> Column:
    """Convert a date column to an integer key in yyyymmdd format."""
    return build_calendar_columns(date_col, ["date_key"])["date_key"]


def date_to_key(date: datetime.date) -> int:
    """Convert a Python date to the same integer key as ``date_key``."""
    return date.year * 10000 + date.month * 100 + date.day
