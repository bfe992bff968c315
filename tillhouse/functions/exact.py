"""Exact decimal arithmetic, so that results do not depend on the order in which Spark aggregates rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_QUOTIENT_SCALE = 6


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round half away from zero to ``scale`` decimal places (at most six); null for a zero denominator.

    Spark rounds the quotient of two high-precision decimals to six places, and double rounding would turn
    0.1234496 into 0.1235. To avoid this, the denominator is scaled so the target digit is in the sixth place.
    """
    scale_factor = 10 ** (_QUOTIENT_SCALE - scale)
    quotient = F.try_divide(
        numerator.cast("decimal(38,10)"),
        denominator.cast("decimal(32,10)") * scale_factor,
    )
    return F.round(quotient * scale_factor, scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(part, total, 4) * 100


def rounded_sum(column: str) -> Column:
    """Sum a column and round to two decimal places."""
    return F.round(F.sum(column), 2)


def rounded_mean(column: str) -> Column:
    """Average the non-null values of a column and round to two decimal places."""
    return rounded_ratio(F.sum(column), F.count(column), 2)


def mean_percent(column: str) -> Column:
    """Average a flag or fraction column as a percentage, rounded to two decimal places."""
    return percent(F.sum(column), F.count(column))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Call this as the last step of a report, after all arithmetic."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.expr(f"double(`{name}`)") for name in decimal_cols})
