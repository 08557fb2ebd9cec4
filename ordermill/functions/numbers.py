"""Number and money rules.

Text numbers are parsed after stripping white space; plain decimal and
exponent notation are accepted, anything else (NaN, infinities, currency
signs, thousands separators, suffixes such as ``1d``) is null. Spark runs in
ANSI mode, so every conversion here is a ``try_`` form that yields null
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.text import strip

# Decimal or exponent notation with an optional sign, ASCII digits only.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole-number text with an optional sign (no point, no exponent).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

_MAX_DOUBLE = 1.7976931348623157e308
_BIGINT_MAX = 9223372036854775807


def number_text(stripped: Column) -> Column:
    """Stripped text when it is decimal or exponent notation, else null."""
    return F.when(stripped.rlike(NUMBER_PATTERN), stripped)


def finite_double(d: Column) -> Column:
    """A double when finite, else null (NaN sorts above every number, so the range test drops it)."""
    return F.when(d.between(-_MAX_DOUBLE, _MAX_DOUBLE), d)


def truncate_decimal(exact: Column) -> Column:
    """A decimal truncated toward zero."""
    return F.when(exact >= 0, F.floor(exact)).otherwise(F.ceil(exact))


def _number_text(c: Column) -> Column:
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s)


def finite_number(c: Column) -> Column:
    """Text to a finite double, or null.

    Values that overflow to infinity (``1e400``) are null as well; NaN sorts
    above every number in Spark, so the range test excludes it too.
    """
    d = _number_text(c).try_cast("double")
    return F.when(d.between(-_MAX_DOUBLE, _MAX_DOUBLE), d)


def whole_number(c: Column) -> Column:
    """Text to its numeric value truncated toward zero, as decimal(38,0).

    Exact for up to 20 integer digits (so ids above 2**53 keep every digit);
    larger magnitudes come from the double parse, where every double is
    already a whole number. Null when the text is not a finite number.
    """
    text = _number_text(c)
    exact = text.try_cast("decimal(38,18)")
    truncated = F.when(exact >= 0, F.floor(exact)).otherwise(F.ceil(exact))
    wide = finite_number(c).try_cast("decimal(38,0)")
    return F.coalesce(truncated.cast("decimal(38,0)"), wide)


def to_bigint(c: Column) -> Column:
    """A whole decimal to bigint, null when it does not fit."""
    return F.when(c.between(-_BIGINT_MAX - 1, _BIGINT_MAX), c.cast("bigint"))


def round_cents(c: Column, places: int = 2) -> Column:
    """Round a double the way a numpy/pandas column rounds.

    ``rint(x * 10**places) / 10**places``: the product is rounded half to even
    in binary, so 1.015 gives 1.01 and 2.675 gives 2.68.
    """
    scale = float(10**places)
    return F.rint(c * scale) / scale


def round_exact(c: Column, places: int = 2) -> Column:
    """Round a double by its exact binary value, ties to even.

    This is Python's ``round(x, places)``: 2.675 gives 2.67 and 2.665 gives
    2.67. ``format_number`` formats with HALF_EVEN on the exact value; the
    thousands separators it adds are removed before parsing back.
    """
    text = F.regexp_replace(F.format_number(c, places), ",", "")
    return F.when(~F.isnan(c), text.try_cast("double"))


def cents_decimal(c: Column, precision: int = 18) -> Column:
    """A double already rounded to cents, as decimal(precision, 2); null if it does not fit."""
    return c.try_cast(f"decimal({precision},2)")


def is_whole_number(c: Column) -> Column:
    """True when the text parses to a finite number with no fractional part; false otherwise."""
    exact = _number_text(c).try_cast("decimal(38,18)")
    wide = finite_number(c)
    return F.coalesce(
        F.when(exact.isNotNull(), exact == F.floor(exact)),
        F.when(wide.isNotNull(), F.lit(True)),
        F.lit(False),
    )
