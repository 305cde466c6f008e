"""Exchange-calendar expressions (the session zone must be UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickspark.session import EXCHANGE_TZ

# Market phases in exchange-local minutes of the day (Mon-Fri only).
PRE_OPEN_START = 9 * 60          # 09:00
OPEN_START = 9 * 60 + 30         # 09:30
OPEN_END = 15 * 60               # 15:00 (the whole minute 15:00:xx counts as open)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(time, tz: str = EXCHANGE_TZ) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant."""
    return F.from_utc_timestamp(_col(time), tz)


def local_date(time, tz: str = EXCHANGE_TZ) -> Column:
    """Calendar date in the exchange's zone of a UTC instant."""
    return F.to_date(local_time(time, tz))


def market_status(time, tz: str = EXCHANGE_TZ) -> Column:
    """``pre-open`` 09:00-09:29, ``open`` 09:30-15:00:59 on weekdays, else ``closed``.

    Holidays are not considered.
    """
    local = local_time(time, tz)
    minute = F.hour(local) * 60 + F.minute(local)
    weekday = F.weekday(local) < 5  # 0 = Monday
    return (F.when(weekday & (minute >= PRE_OPEN_START) & (minute < OPEN_START), F.lit("pre-open"))
            .when(weekday & (minute >= OPEN_START) & (minute <= OPEN_END), F.lit("open"))
            .otherwise(F.lit("closed")))


def next_weekday(date) -> Column:
    """The next date after ``date`` that is not a Saturday or Sunday."""
    d = _col(date)
    wd = F.weekday(d)  # 0 = Monday ... 4 = Friday, 5 = Saturday
    return F.date_add(d, F.when(wd == 4, 3).when(wd == 5, 2).otherwise(1))
