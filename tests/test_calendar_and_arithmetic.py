import datetime
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillhouse.functions.calendar import build_calendar_columns, date_to_key
from tillhouse.functions.exact import percent, rounded_ratio
from tillhouse.operators.frames import literal_rows


def test_calendar_columns_over_28_year_cycle(spark):
    dates_df = spark.range(28 * 366).selectExpr(
        "date_add(date '2000-01-01', int(id)) AS d"
    )
    for row in dates_df.withColumns(build_calendar_columns("d")).collect():
        day = row.d
        assert row.date_key == date_to_key(day) == int(f"{day:%Y%m%d}")
        assert (row.month_name, row.day_of_week, row.year_month) == (
            f"{day:%B}",
            f"{day:%A}",
            f"{day:%Y-%m}",
        )
        assert (row.week_number, row.day_of_week_number) == (
            int(f"{day:%W}"),
            int(f"{day:%w}"),
        )
        assert row.is_weekend == (row.day_of_week in ("Saturday", "Sunday"))
        assert row.quarter_name == f"Q{(day.month + 2) // 3}"
        assert row.month_start_date == day.replace(day=1)
        assert (
            row.month_end_date.month,
            (row.month_end_date + datetime.timedelta(1)).day,
        ) == (day.month, 1)
        assert row.fiscal_year == day.year + (day.month >= 7)
        booked_next_quarter = (day.month, day.day) in ((12, 31), (3, 31))
        assert row.fiscal_quarter == (day.month - 7) % 12 // 3 + 1 + booked_next_quarter


@pytest.mark.parametrize("places", [2, 4])
def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(
    spark, places
):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-(10**6), 10**6)) / 100, Decimal(rng.randint(1, 400)) / 8)
        for _ in range(500)
    ]
    pairs += [
        (Decimal(n), Decimal(d))
        for n, d in [
            ("1234496", "1e7"),
            ("12345", "1e5"),
            ("-12345", "1e5"),
            ("1.005", "1"),
            ("1.0049999999", "1"),
            ("99999999999999.9999999999", "1e-10"),
            ("1e-10", "2e-6"),
            ("4999999999.9999999999", "1e14"),
        ]
    ]
    df = literal_rows(spark, pairs, "n decimal(25,10), d decimal(25,10)").repartition(2)
    for n, d, result in df.withColumn(
        "result", rounded_ratio(F.col("n"), F.col("d"), places)
    ).collect():
        unscaled_value = math.floor(
            abs(Fraction(n) / Fraction(d)) * 10**places + Fraction(1, 2)
        )
        assert Fraction(result) == Fraction(
            unscaled_value if n >= 0 else -unscaled_value, 10**places
        )


def test_percent_returns_null_for_zero_denominator(spark):
    assert spark.range(1).select(
        percent(F.lit(1), F.col("id")), percent(F.lit(2), F.lit(3))
    ).first() == (None, Decimal("66.67"))
