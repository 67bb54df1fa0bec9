"""Exact rounding and date arithmetic.

Reported means and percentages are rounded half away from zero from their
exact rational value k / n. Dividing doubles first can land a value such as
28.75 on 28.749999... and round it the wrong way, and decimal division
rounds once to its own scale before the final rounding. Integer arithmetic
avoids both:

    round(k / n, d) = sign(k) * floor((2 * |k| * 10^d + n) / (2 * n)) / 10^d
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0 and b > 0, exactly: (a - a mod b) / b is a whole number."""
    whole = a - F.pmod(a, b)
    return (whole.cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")


def round_ratio(num: Column, den: Column, digits: int, precision: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, typed
    ``decimal(precision, digits)``; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` are integer-valued columns (sums and counts).
    """
    scale = 10 ** digits
    k = num.cast("long")
    n = den.cast("long")
    n_safe = F.when(n > 0, n)
    q = _floor_div(F.abs(k) * (2 * scale) + n_safe, n_safe * 2)
    signed = F.signum(k).cast("long") * q
    value = signed.cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")
    return value.cast(f"decimal({precision},{digits})")


def round_quotient(num: Column, den: Column, digits: int, precision: int) -> Column:
    """Like ``round_ratio`` for decimals of any scale, whose whole multiples may exceed a long.

    Only the rounded quotient times 10^digits has to fit one.
    """
    def whole(value: Column, factor: int) -> Column:
        return F.round(value * F.lit(factor), 0).cast("decimal(38,0)")
    # Both sides in millionths, as the finest scale that the warehouse's sums have.
    k, n = whole(F.abs(num), 10 ** 6), whole(den, 10 ** 6)
    q = F.call_function("div", k * F.lit(2 * 10 ** digits) + n, F.when(n > 0, n * F.lit(2)))
    value = F.signum(num.cast("double")).cast("long") * q
    return (value.cast("decimal(38,0)") / F.lit(10 ** digits).cast("decimal(38,0)")).cast(f"decimal({precision},{digits})")


def round_percent(part: Column, whole: Column, digits: int = 1, precision: int = 4) -> Column:
    """100 * part / whole, exact, rounded half away from zero."""
    return round_ratio(part.cast("long") * 100, whole, digits, precision)


def round_half_even(value: Column, digits: int = 1) -> Column:
    """Round a double to ``digits`` places with ties to even, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def completed_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``.

    A birthday counts once its month and day are reached, so someone born on
    29 February completes a year on 1 March in non-leap years.
    """
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")
