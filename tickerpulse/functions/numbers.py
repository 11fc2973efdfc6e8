"""Number parsing for text columns of untrusted input.

ANSI mode is on, so every parse here is a guarded ``try_cast`` that yields null instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpulse.functions.text import WS_CLASS, strip_ws

# A decimal or exponent number, the whole text: '61.5', '-3', '.5', '1e2', '2.5E-3'.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer, the whole text.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# The longest decimal number at the start of a text, after white space ('12.5x' -> 12.5).
LEADING_DECIMAL = r"^" + WS_CLASS + r"*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"


def parse_double(col: Column) -> Column:
    """Trimmed text as a double; anything else ('', 'nan', 'N/A', 'inf') is null."""
    s = strip_ws(col)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def parse_long(col: Column) -> Column:
    """Trimmed integer text as a bigint; anything else is null."""
    s = strip_ws(col)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def leading_double(col: Column) -> Column:
    """The longest leading decimal number of a text, like a browser's ``parseFloat``."""
    num = F.regexp_extract(col, LEADING_DECIMAL, 1)
    return F.when(num != F.lit(""), num.try_cast("double"))


def sign(col: Column) -> Column:
    """-1, 0 or 1 as a double."""
    return F.signum(col)


def to_whole(col: Column) -> Column:
    """A double rounded half up (away from zero) to a bigint. Both casts cut towards zero and the
    difference is exact, so this equals ``round``, which takes each value through decimal text."""
    whole = col.cast("long")
    return whole + ((col - whole) * F.lit(2)).cast("long")


# Values enter rounded means as integer multiples of 1 / MEAN_SCALE.
MEAN_SCALE = 1_000_000


def scaled_sum(col: Column) -> Column:
    """Aggregate: the sum of ``col`` in integer units of 1 / MEAN_SCALE (nulls skipped)."""
    return F.sum(to_whole(col * F.lit(MEAN_SCALE)))


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """The mean ``total / count`` (``total`` from ``scaled_sum``) rounded half up to ``places``.

    The rounding works on the exact fraction of two integers, so the result does not
    depend on the order in which a float sum would have been taken; null when the count
    is 0.
    """
    unit = MEAN_SCALE // 10**places
    return F.when(
        count > 0, F.floor((total * 2 + count * F.lit(unit)) / (count * F.lit(2 * unit))) / F.lit(float(10**places))
    )


def mean_rounded(col: Column, places: int) -> Column:
    """Aggregate: the mean of ``col`` rounded to ``places`` with ``rounded_mean``."""
    return rounded_mean(scaled_sum(col), F.count(col), places)
