"""Column expressions shared by every operator.

All rounding in caseflow is half-to-even on the decimal grid: ``r2(x)`` is
``rint(x * 100) / 100``.  Means of values that are already on the 1/100 grid
are taken over exact integer hundredths, so the result does not depend on the
order in which partial sums are combined across tasks.

Time arithmetic is done on epoch microseconds, which keeps it independent of
the session time zone and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARROW = " → "  # separator of activities in a variant or an edge label

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: str | Column, digits: int = 2) -> Column:
    """Round half to even to ``digits`` decimals (rint on the scaled value)."""
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def r2(c: str | Column) -> Column:
    return rnd(c, 2)


def hundredths(c: str | Column) -> Column:
    """A 2-decimal value as an exact long count of hundredths."""
    return F.rint(col(c) * F.lit(100.0)).cast("long")


def mean_of_hundredths(k: str | Column, divisor: float = 1.0) -> Column:
    """r2(mean(x) / divisor) for x on the 1/100 grid, from exact long sums.

    ``k`` are the values as hundredths (see :func:`hundredths`).  Null when
    there are no values.
    """
    k = col(k)
    return F.rint(F.sum(k) / F.count(k) / F.lit(float(divisor))) / F.lit(100.0)


def round_hundredths_percentile(v: str | Column, divisor: float = 1.0) -> Column:
    """A percentile of hundredths, divided and rounded to 2 decimals.

    Rounding to 1/1000 first absorbs the last-bit differences of the
    interpolation, so equal inputs always round the same way.
    """
    v = col(v) / F.lit(float(divisor))
    return F.rint(F.rint(v * F.lit(1000.0)) / F.lit(1000.0)) / F.lit(100.0)


def pct(part: str | Column, total: str | Column, digits: int = 2) -> Column:
    """100 * part / total rounded half-even; 0 when total is 0 or null."""
    scale = float(10**digits)
    v = F.rint(F.lit(100.0 * scale) * col(part).cast("double") / col(total).cast("double")) / F.lit(scale)
    return F.when(F.coalesce(col(total), F.lit(0)) == 0, F.lit(0.0)).otherwise(v)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp (zoned or not; naive means UTC)."""
    return F.unix_micros(col(ts).cast("timestamp"))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Exact minutes from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(float(MICROS_PER_MINUTE))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    return F.pmod(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(ts: str | Column) -> Column:
    """Day of week in UTC, Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    days = F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY))
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def utc_month(ts: str | Column) -> Column:
    return F.month(utc_date(ts))


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs (plain ``trim`` removes spaces only)."""
    return F.trim(col(c), F.lit(" \t"))


def arrow_join(arr: str | Column) -> Column:
    return F.array_join(col(arr), ARROW)


def edge_label(a: str | Column, b: str | Column) -> Column:
    return F.concat(col(a), F.lit(ARROW), col(b))
