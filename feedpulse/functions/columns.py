"""Column expressions used throughout the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation. All times are treated in UTC; sessions created by
:func:`feedpulse.session.get_session` pin ``spark.sql.session.timeZone`` to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of one alerting bucket, in seconds (a quarter hour).
QUARTER_HOUR_SECONDS = 900


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """Parse a date argument given as ``YYYY-MM-DD`` text, a date or a datetime."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    """Parse a clock argument given as ISO text or a datetime (taken as UTC)."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)


def ts_literal(value: dt.datetime | dt.date) -> Column:
    """A UTC timestamp literal that Parquet filter pushdown understands."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S")))


def utc_date(c: Column | str = "time") -> Column:
    """Calendar date of a timestamp in the session time zone (UTC)."""
    return F.to_date(_col(c))


def day_bounds(first_day, last_day) -> tuple[dt.datetime, dt.datetime]:
    """Half-open timestamp range ``[first_day 00:00, last_day + 1 00:00)``."""
    lo = as_date(first_day)
    hi = as_date(last_day) + dt.timedelta(days=1)
    return dt.datetime.combine(lo, dt.time()), dt.datetime.combine(hi, dt.time())


def in_days(first_day, last_day, c: Column | str = "time") -> Column:
    """Rows whose UTC date lies in ``[first_day, last_day]``, both ends included.

    Written as a range on the raw timestamp so that Parquet row groups are skipped
    and the predicate shows up in ``PushedFilters``.
    """
    lo, hi = day_bounds(first_day, last_day)
    t = _col(c)
    return (t >= ts_literal(lo)) & (t < ts_literal(hi))


def in_time_range(start: dt.datetime, end: dt.datetime, c: Column | str = "time") -> Column:
    """Rows with ``start <= c < end``."""
    t = _col(c)
    return (t >= ts_literal(start)) & (t < ts_literal(end))


def quarter_hour(c: Column | str = "time") -> Column:
    """Start of the UTC quarter hour holding a timestamp."""
    secs = F.unix_seconds(_col(c))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(QUARTER_HOUR_SECONDS)))


def floor_quarter_hour(value: dt.datetime) -> dt.datetime:
    """Python-side twin of :func:`quarter_hour` for clock arguments."""
    minute = value.minute - value.minute % 15
    return value.replace(minute=minute, second=0, microsecond=0)


def count_action(action: str, c: Column | str = "action") -> Column:
    """Number of rows whose action text equals ``action`` exactly (case and spaces matter)."""
    return F.count_if(_col(c) == F.lit(action))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double by scaling, rounding half to even and unscaling.

    This is the binary floating point behaviour of NumPy's ``round``: 1.015 becomes
    1.01 because 1.015 * 100 is just below 101.5. ``F.round``/``F.bround`` work on
    the decimal text instead and would give 1.02. Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**places)
    x = _col(c).cast("double")
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def pct_change(current: Column | str, base: Column | str, places: int = 2) -> Column:
    """Report-style percent change ``current * 100 / base - 100``, rounded.

    NULL when either value is NULL or the base is zero: a rise is positive.
    """
    ratio = F.try_divide(_col(current).cast("double") * F.lit(100.0), _col(base).cast("double"))
    return round_half_even(ratio - F.lit(100.0), places)


def alert_deviation(current: Column | str, previous: Column | str, places: int = 2) -> Column:
    """Alert-style deviation ``100 - current * 100 / previous``, rounded.

    NULL when either value is NULL or the previous value is zero: a rise is negative.
    """
    ratio = F.try_divide(_col(current).cast("double") * F.lit(100.0), _col(previous).cast("double"))
    return round_half_even(F.lit(100.0) - ratio, places)
