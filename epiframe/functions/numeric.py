"""Rates, percentages and size formatting as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """100 * a / b rounded to ``places`` decimals, halves away from zero.

    The division is done on the value already scaled by 10**places, so a
    ratio that is exactly half way (201 of 20,000 is 1.005%) rounds up, as
    decimal arithmetic would. A zero or null divisor gives null, not an error.
    """
    scale = 10.0**places
    scaled = F.try_divide(_col(numerator).cast("double") * (100.0 * scale), _col(denominator))
    return F.round(scaled) / scale


def ratio_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded 100 * a / b; null for a zero or null divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator)) * 100.0


def _two_decimals_half_even(value: Column, unit: int) -> Column:
    """``value / unit`` as text with two decimals, from exact integer arithmetic.

    The quotient is rounded half to even on its exact value, which is what
    printf-style formatting does with a binary fraction.
    """
    hundredths = value.cast("decimal(38,0)") * 100
    quotient = F.floor(hundredths / unit).cast("decimal(38,0)")
    remainder = hundredths - quotient * unit
    bump = (F.when(remainder * 2 > unit, 1)
            .when((remainder * 2 == unit) & (quotient % 2 == 1), 1)
            .otherwise(0))
    rounded = (quotient + bump).cast("long")
    return F.concat(
        F.floor(rounded / 100).cast("long").cast("string"),
        F.lit("."),
        F.lpad((rounded % 100).cast("string"), 2, "0"),
    )


def human_size(n_bytes: Column | str) -> Column:
    """Bytes as ``N bytes``, or KB, MB, GB in base 1024 with two decimals.

    There is no unit above GB, so 5,000 GB prints as ``5000.00 GB``.
    """
    b = _col(n_bytes)
    kib, mib, gib = 1024, 1024**2, 1024**3
    return (F.when(b.isNull(), F.lit(None).cast("string"))
            .when(b < kib, F.concat(b.cast("string"), F.lit(" bytes")))
            .when(b < mib, F.concat(_two_decimals_half_even(b, kib), F.lit(" KB")))
            .when(b < gib, F.concat(_two_decimals_half_even(b, mib), F.lit(" MB")))
            .otherwise(F.concat(_two_decimals_half_even(b, gib), F.lit(" GB"))))


def thousands(value: Column | str, places: int = 0) -> Column:
    """A number as text with thousands separators and fixed decimals, for printed summaries."""
    return F.format_number(_col(value), places)
