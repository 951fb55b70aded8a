"""Lenient reading of count text, the way a forgiving SQL integer cast reads it.

Count cells arrive as raw text: ``''``, ``' 12 '``, ``'12.9'``, ``'1,204'``,
``'n/a'``, ``'-1'`` and values longer than 64 bits all occur.  The rule never
fails: skip leading white space, read an optional sign and the longest run of
ASCII digits, clamp to the 64-bit range; no digits gives 0; NULL stays NULL.
Spark's ``try_cast`` gives NULL for most of these, so the rule is spelt out:
one ``regexp_extract`` for the signed digit run, then decimal arithmetic, all
JVM-side.  Plans extract the digits in their own projection so the regex runs
once per value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX = 9223372036854775807
LONG_MIN = -9223372036854775808

# White space skipped before the number: space, tab, LF, VT, FF, CR; then an
# optional sign and the longest run of ASCII digits.
_SIGNED_DIGITS = r"^[\t\n\x0B\f\r ]*([+-]?[0-9]+)"



def _min_dec() -> Column:
    return F.lit(LONG_MIN).cast("decimal(38,0)")


def _max_dec() -> Column:
    return F.lit(LONG_MAX).cast("decimal(38,0)")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_decimal(value: Column) -> Column:
    """Clamp a decimal to the 64-bit range and cast it to bigint; NULL stays NULL
    (``least``/``greatest`` skip NULL arguments, so it is guarded explicitly)."""
    bounded = F.least(F.greatest(value, _min_dec()), _max_dec())
    return F.when(value.isNotNull(), bounded.cast("bigint"))


def signed_digits(text: Column | str) -> Column:
    """The optional sign and leading digit run of ``text`` ('' when there is none)."""
    return F.regexp_extract(_as_col(text), _SIGNED_DIGITS, 1)


def lenient_from_digits(text: Column | str, digits: Column | str) -> Column:
    """Lenient value from ``text`` and its precomputed ``signed_digits``.

    Splitting the two lets a plan extract the digits once in its own projection
    and keep the arithmetic small.  A digit run too long even for a 38-digit
    decimal clamps by its sign.
    """
    t, d = _as_col(text), _as_col(digits)
    dec = d.try_cast("decimal(38,0)")
    overflow = F.when(d.startswith("-"), F.lit(LONG_MIN)).otherwise(F.lit(LONG_MAX))
    return (
        F.when(t.isNull(), F.lit(None).cast("bigint"))
        .when(d == "", F.lit(0).cast("bigint"))
        .when(dec.isNull(), overflow)
        .otherwise(F.least(F.greatest(dec, _min_dec()), _max_dec()).cast("bigint"))
    )


def lenient_long(text: Column | str) -> Column:
    """Read ``text`` as a 64-bit integer leniently; see the module docstring."""
    return lenient_from_digits(text, signed_digits(text))


def sum_clamped(*values: Column | str) -> Column:
    """Sum 64-bit integers; NULL if any part is NULL, clamped to the 64-bit range."""
    total = None
    for v in values:
        d = _as_col(v).cast("decimal(20,0)")
        total = d if total is None else total + d
    return clamp_decimal(total)


def sum_clamped_agg(value: Column | str) -> Column:
    """Aggregate sum of 64-bit counts that cannot overflow: accumulate as a
    38-digit decimal, then clamp to the 64-bit range.  NULLs are skipped; an
    all-NULL group gives NULL."""
    return clamp_decimal(F.sum(_as_col(value).cast("decimal(38,0)")))


def difference_clamped(a: Column | str, b: Column | str) -> Column:
    """``a - b`` for 64-bit counts, clamped instead of overflowing; NULL if either is."""
    return clamp_decimal(_as_col(a).cast("decimal(20,0)") - _as_col(b).cast("decimal(20,0)"))
