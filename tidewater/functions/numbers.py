"""Numeric text checks and score helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A finite decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# and an optional exponent. NaN and infinities do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def int32_or_null(text: Column) -> Column:
    """The text as a 32-bit integer when it is a decimal integer within range, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def finite_double_or_null(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else null; a number too large for a
    double is not finite."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)


def clamp_unit(score: Column) -> Column:
    """Clip a score into [0, 1] without rescaling; null stays null (``least`` alone would turn it into 1)."""
    return F.when(score.isNotNull(), F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)))


def binary_label(centred: Column) -> Column:
    """1.0 when the centred rating is above zero, else 0.0."""
    return F.when(centred > 0, F.lit(1.0)).otherwise(F.lit(0.0))
