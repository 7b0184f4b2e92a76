"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Money is DECIMAL(18,2) and ratios are rounded exactly, half
away from zero, on integers, so a result never depends on floating point or on
the order in which partitions were summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_div(num, den, digits: int, factor: int = 1) -> Column:
    """``round(num / den * factor, digits)`` as a double, exact and NULL-safe.

    ``num`` and ``den`` may be integers or decimals with at most two decimals.
    Both are scaled to whole hundredths, the quotient is rounded half away from
    zero with integer division, and only the final rounded value becomes a
    double. A zero or NULL denominator gives NULL.
    """
    n = (_col(num).cast("decimal(38,2)") * 100).cast("decimal(38,0)")
    d = (_col(den).cast("decimal(38,2)") * 100).cast("decimal(38,0)")
    scaled = F.abs(n) * F.lit(factor * 10 ** digits).cast("decimal(38,0)")
    q = (scaled * 2 + F.abs(d)).cast("decimal(38,0)")
    m = (F.abs(d) * 2).cast("decimal(38,0)")
    quotient = ((q - F.pmod(q, m)) / m).cast("decimal(38,0)")
    sign = (F.signum(n) * F.signum(d)).cast("decimal(1,0)")
    unit = F.lit(10 ** -digits).cast(f"decimal({digits + 1},{digits})")
    value = (quotient * sign * unit).cast("double")
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(value)


def is_blank(c) -> Column:
    """True when the text is NULL, empty, or only spaces and tabs."""
    c = _col(c)
    return c.isNull() | (F.regexp_replace(c, r"[ \t]", "") == "")


def blank_to_null(c) -> Column:
    """The text itself, or NULL when it is blank."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def week_start(d) -> Column:
    """Monday of the ISO week holding date ``d``."""
    return F.date_trunc("week", _col(d)).cast("date")


def month_start(d) -> Column:
    """First day of the calendar month of date ``d``."""
    return F.trunc(_col(d), "month")


def quarter_start(d) -> Column:
    """First day of the calendar quarter of date ``d``."""
    return F.trunc(_col(d), "quarter")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR
    return F.timestamp_micros(micros.cast("long"))


def hour_of_day(hour_ts) -> Column:
    """UTC hour of day, 0-23, of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(_col(hour_ts)) / MICROS_PER_HOUR), 24).cast("int")


def line_amount(quantity="quantity", unit_price="unit_price") -> Column:
    """Line value ``quantity * unit_price`` as DECIMAL(28,2)."""
    return (_col(quantity).cast("decimal(10,0)") * _col(unit_price)).cast("decimal(28,2)")


def surrogate_key(*cols) -> Column:
    """Stable 60-bit key from natural-key columns.

    The first 15 hex digits of the SHA-256 of the key's text, so the same natural
    key gets the same key in every run and every incremental load with no global
    sort. The value is never negative, hence never the -1 of unknown members.
    NULL parts are encoded apart from any text.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("\u0000")) for c in cols]
    text = F.concat_ws("\u0001", *parts)
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def numbered_key(c, prefix: str, digits: int) -> Column:
    """Key of an id made of ``prefix`` and ``digits`` decimal digits: its number.

    Ids of that form can't share a key. Any other id gets a hashed key above 2**60,
    out of reach of the numbers (for up to 18 digits).
    """
    number = F.substring(_col(c), len(prefix) + 1, digits).try_cast("long")
    return F.when(_col(c).rlike(f"^{prefix}[0-9]{{{digits}}}\\z"), number).otherwise(surrogate_key(c) + F.lit(1 << 60))


def cents(c) -> Column:
    """A money value with two decimals as a whole number of cents (LONG), exactly.

    Sums, windows and shuffles of LONG cents stay in Spark's fixed-width fast
    path, where wide decimals would go through arbitrary-precision arithmetic.
    With ANSI mode an overflow fails the job instead of wrapping.
    """
    return (_col(c) * 100).cast("long")


def line_cents(quantity="quantity", unit_price="unit_price") -> Column:
    """Line value ``quantity * unit_price`` in cents (LONG)."""
    return _col(quantity).cast("long") * cents(unit_price)


def from_cents(c, precision: int = 38) -> Column:
    """A LONG number of cents back as DECIMAL(precision, 2)."""
    return (_col(c).cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast(f"decimal({precision},2)")


def money_sum(c, precision: int = 38) -> Column:
    """Exact sum of a two-decimal money column, as DECIMAL(precision, 2)."""
    return from_cents(F.sum(cents(c)), precision)


def round_div_int(num, den, digits: int, factor: int = 1, num_scale: int = 0) -> Column:
    """``round(num / 10**num_scale / den * factor, digits)`` for LONG inputs, as a double.

    The same exact half-away-from-zero rounding as ``round_div``, done in LONG
    arithmetic: the rounded quotient of two integers is exact as long as the
    scaled numerator stays below 2**51, and larger values take the decimal path.
    ``num_scale`` says how many decimals ``num`` carries (2 for cents).
    """
    if digits < num_scale:
        return round_div(_col(num) / 10 ** num_scale, den, digits, factor)
    n = _col(num).cast("long") * F.lit(factor * 10 ** (digits - num_scale))
    d = _col(den).cast("long")
    q = F.abs(n) * 2 + F.abs(d)
    m = F.abs(d) * 2
    quotient = (q - F.pmod(q, m)) / m
    fast = (quotient * F.signum(n) * F.signum(d)) / F.lit(float(10 ** digits))
    exact = round_div(from_cents(num, 38) if num_scale == 2 else _col(num), den, digits, factor)
    small = F.abs(_col(num)) < F.lit(2 ** 51 // max(1, factor * 10 ** (digits - num_scale)))
    return (F.when(d.isNull() | (d == 0) | _col(num).isNull(), F.lit(None).cast("double"))
            .when(small, fast).otherwise(exact))
