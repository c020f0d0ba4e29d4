"""Time conversion and text formats, independent of the session time zone.

All dates and hours are UTC. They are computed from epoch microseconds with integer arithmetic, so
the results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(seconds: Column | str) -> Column:
    """Epoch seconds (double) to whole microseconds, halves away from zero."""
    return F.round(_col(seconds) * F.lit(1_000_000.0)).cast("long")


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds (double) to a timestamp rounded to the microsecond."""
    return F.timestamp_micros(epoch_micros(seconds))


def utc_date_of_micros(micros: Column) -> Column:
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_of_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, after rounding to the microsecond."""
    return utc_date_of_micros(epoch_micros(seconds))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_of_micros(F.unix_micros(_col(ts)))


def utc_hour_start(ts: Column | str, hours: int = 1) -> Column:
    """Start of the UTC ``hours``-hour bucket holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    width = F.lit(hours * MICROS_PER_HOUR)
    return F.timestamp_micros(F.floor(micros / width).cast("long") * width)


def utc_hour_of_day(ts: Column | str) -> Column:
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("long")


def week_start_monday(day: Column | str) -> Column:
    """Monday of the week holding a date (1970-01-01 was a Thursday)."""
    d = F.unix_date(_col(day))
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def timestamp_text(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.fff|.ffffff]+00`` in UTC; the fraction only when non-zero.

    Three fractional digits when the value is a whole number of milliseconds, six otherwise.
    """
    micros = F.unix_micros(_col(ts))
    day = utc_date_of_micros(micros)
    second_of_day = F.pmod(F.floor(micros / F.lit(MICROS_PER_SECOND)), F.lit(86_400))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (second_of_day / 3600).cast("int"),
        (F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    )
    frac = F.pmod(micros, F.lit(MICROS_PER_SECOND))
    fraction = (
        F.when(frac == 0, F.lit(""))
        .when(F.pmod(frac, F.lit(1000)) == 0, F.format_string(".%03d", (frac / 1000).cast("int")))
        .otherwise(F.format_string(".%06d", frac.cast("int")))
    )
    return F.concat(day.cast("string"), F.lit(" "), clock, fraction, F.lit("+00"))


def number_text(x: Column | str, digits: int) -> Column:
    """Shortest decimal text of a value already rounded to ``digits`` places: 106 not 106.0."""
    if digits < 1:
        raise ValueError("digits must be at least 1")
    fixed = F.format_string(f"%.{digits}f", _col(x))
    return F.regexp_replace(fixed, r"\.?0+$", "")


def literal_number_text(x: float | int) -> str:
    """Shortest text of a Python number as a SQL engine casts it: 4 -> '4', 1.5 -> '1.5'."""
    if isinstance(x, bool):
        raise TypeError("not a number")
    if isinstance(x, int) or float(x).is_integer():
        return str(int(x))
    return repr(float(x))


def as_date(value: str | _dt.date | _dt.datetime) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def epoch_seconds_of(day: _dt.date) -> float:
    return float((day - _dt.date(1970, 1, 1)).days * 86_400)


def epoch_date_range(seconds: Column | str, first: _dt.date, last: _dt.date) -> Column:
    """UTC date of epoch seconds within [first, last], written so Parquet can prune on the column.

    The plain range on the stored column (widened by one second for rounding) is pushed down to
    the scan; the exact date test keeps the result right at day boundaries.
    """
    col = _col(seconds)
    lo = epoch_seconds_of(first) - 1.0
    hi = epoch_seconds_of(last + _dt.timedelta(days=1)) + 1.0
    day = utc_date_of_epoch(col)
    return (col >= F.lit(lo)) & (col < F.lit(hi)) & (day >= F.lit(first)) & (day <= F.lit(last))


def timestamp_date_range(ts: Column | str, first: _dt.date, last: _dt.date) -> Column:
    """UTC date of a timestamp within [first, last], as a pushable half-open instant range."""
    col = _col(ts)
    lo = _dt.datetime.combine(first, _dt.time(), tzinfo=_dt.timezone.utc)
    hi = _dt.datetime.combine(last + _dt.timedelta(days=1), _dt.time(), tzinfo=_dt.timezone.utc)
    return (col >= F.lit(lo)) & (col < F.lit(hi))
