"""UTC time arithmetic that never depends on the session time zone.

Spark's ``to_date``, ``date_trunc`` and ``hour`` read the session zone, and a
job must give the same answer wherever it runs.  These helpers work on epoch
microseconds (``unix_micros``) or pass an explicit ``'UTC'`` zone instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lograft.functions.text import as_col

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# English month abbreviations, January first, as syslog and access logs write them.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Largest UTC offset accepted in a time text: 18 hours, in minutes.
MAX_OFFSET_MINUTES = 18 * 60


def utc_trunc(ts: str | Column, unit_micros: int) -> Column:
    """Truncate a timestamp to a whole UTC unit (minute, hour, day...)."""
    m = F.unix_micros(as_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    m = F.unix_micros(as_col(ts))
    days = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(as_col(later)) - F.unix_micros(as_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def month_number(abbrev: str | Column) -> Column:
    """1-12 for an English month abbreviation, NULL otherwise."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), as_col(abbrev))
    return F.when(pos > 0, pos.cast("int"))


def offset_minutes(sign: Column, hours: Column, minutes: Column) -> Column:
    """Signed offset in minutes from text parts; NULL beyond 18 hours.

    ``sign`` is ``'+'``, ``'-'`` or ``'Z'`` (which means zero).
    """
    total = hours.cast("int") * 60 + F.coalesce(minutes.cast("int"), F.lit(0))
    signed = F.when(sign == "Z", F.lit(0)).when(sign == "-", -total).otherwise(total)
    return F.when(F.abs(signed) <= MAX_OFFSET_MINUTES, signed)


def instant(
    year: Column,
    month: Column,
    day: Column,
    hour: Column,
    minute: Column,
    second: Column,
    fraction: Column | None = None,
    offset_min: Column | None = None,
) -> Column:
    """The UTC instant of a local wall-clock time at a given UTC offset.

    Parts are integers or digit strings.  An impossible date or clock reading
    gives NULL, as does a NULL offset.  Second 60 is the first instant of the
    next minute; second 60 with a fraction is NULL.  The fraction is a digit
    string and is cut to microseconds.
    """
    base = F.try_make_timestamp(
        year.cast("int"), month.cast("int"), day.cast("int"),
        hour.cast("int"), minute.cast("int"), F.lit(0), F.lit("UTC"),
    )
    sec = second.cast("int")
    if fraction is None:
        frac_micros = F.lit(0).cast("bigint")
        has_fraction = F.lit(False)
    else:
        frac_micros = F.coalesce(F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("bigint"), F.lit(0).cast("bigint"))
        has_fraction = fraction.isNotNull() & (F.length(fraction) > 0)
    off = F.lit(0) if offset_min is None else offset_min
    micros = (
        F.unix_micros(base)
        + sec.cast("bigint") * MICROS_PER_SECOND
        + frac_micros
        - off.cast("bigint") * MICROS_PER_MINUTE
    )
    ok = sec.between(0, 60) & ~((sec == 60) & has_fraction)
    return F.when(ok, F.timestamp_micros(micros))


def year_near(month: Column, anchor: Column) -> Column:
    """Year of a month-and-day time that lacks one, chosen near ``anchor``.

    The anchor's UTC year, minus one when the month lies more than six months
    after the anchor's month (a December line read in January), plus one when
    it lies more than six months before.
    """
    d = utc_date(anchor)
    ay, am = F.year(d), F.month(d)
    return (
        F.when(month - am > 6, ay - 1)
        .when(am - month > 6, ay + 1)
        .otherwise(ay)
    )


def month_near(day: Column, anchor: Column) -> tuple[Column, Column]:
    """(year, month) of a day-of-month time that lacks both, near ``anchor``.

    The anchor's UTC month, one month earlier when the day lies more than 15
    days after the anchor's day, one later when it lies more than 15 before.
    """
    d = utc_date(anchor)
    first = F.make_date(F.year(d), F.month(d), F.lit(1))
    shift = F.when(day - F.dayofmonth(d) > 15, -1).when(F.dayofmonth(d) - day > 15, 1).otherwise(0)
    target = F.add_months(first, shift)
    return F.year(target), F.month(target)
