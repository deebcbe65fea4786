"""Clock and calendar expressions.

Three clocks meet in the data: loggers keep fixed UTC-5 all year, gauges and
deployment records use US Eastern civil time, and radar archives write civil
time with an EST/EDT label per row.  These helpers turn each into instants
(``TimestampType``) and back into civil dates, naming the zone every time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CIVIL_ZONE = "America/New_York"
LOGGER_OFFSET = "-05:00"
# Stored marks start here when a sensor has no data yet (civil midnight).
FLOOR_DATE = "2001-02-20"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(text, patterns: list[str], offset: str = LOGGER_OFFSET) -> Column:
    """Parse clock text in the first of ``patterns`` that fits, on a fixed UTC offset.

    Returns an instant, or NULL when no pattern parses the whole text.
    """
    t = F.concat(F.trim(_c(text)), F.lit(" " + offset))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(p + " XXX")) for p in patterns])


YEAR_FIRST = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm"]
MONTH_FIRST = ["MM/dd/yyyy HH:mm:ss", "MM/dd/yy hh:mm:ss a"]


def standard_to_instant(wall, offset: str = LOGGER_OFFSET) -> Column:
    """Read a wall-clock ``timestamp_ntz`` on a fixed offset as an instant."""
    return F.try_to_timestamp(F.concat(F.date_format(_c(wall), "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                                       F.lit(" " + offset)), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS XXX"))


def civil_to_instant(wall, zone: str = CIVIL_ZONE) -> Column:
    """Read a civil ``timestamp_ntz`` in ``zone`` as an instant."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _c(wall).cast("timestamp_ntz")).cast("timestamp")


def labelled_to_instant(text, label, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Civil text plus its 'EDT' (UTC-4) or 'EST' (UTC-5) label as an instant.

    The label resolves the repeated autumn hour; other labels give NULL.
    """
    off = (F.when(F.upper(_c(label)) == "EDT", F.lit("-04:00"))
           .when(F.upper(_c(label)) == "EST", F.lit("-05:00")))
    return F.try_to_timestamp(F.concat(F.trim(_c(text)), F.lit(" "), off), F.lit(pattern + " XXX"))


def civil_wall(ts, zone: str = CIVIL_ZONE) -> Column:
    """The civil wall time (``timestamp_ntz``) of an instant in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(ts).cast("timestamp_ntz"))


def civil_date(ts, zone: str = CIVIL_ZONE) -> Column:
    """The civil calendar date of an instant in ``zone``.

    ``from_utc_timestamp`` looks a constant zone up once; ``convert_timezone`` does so for every row.
    """
    return F.to_date(F.from_utc_timestamp(_c(ts), zone))


def civil_to_standard(wall, zone: str = CIVIL_ZONE, offset: str = LOGGER_OFFSET) -> Column:
    """Civil wall time to standard (fixed-offset) wall time.

    Summer times move back one hour; times in the spring gap, which no clock
    shows, give NULL.  The result is a ``timestamp_ntz``.
    """
    inst = civil_to_instant(wall, zone)
    round_trip = civil_wall(inst, zone)
    std = F.convert_timezone(F.lit("UTC"), F.lit(offset), inst.cast("timestamp_ntz"))
    return F.when(round_trip == _c(wall).cast("timestamp_ntz"), std)


def is_daylight_time(ts, zone: str = CIVIL_ZONE, offset: str = LOGGER_OFFSET) -> Column:
    """True when the civil clock of ``zone`` is ahead of standard time at the instant."""
    return civil_wall(ts, zone) != F.convert_timezone(F.lit("UTC"), F.lit(offset), _c(ts).cast("timestamp_ntz"))


def round_to_minute(ts) -> Column:
    """Round an instant to the nearest minute, halves up."""
    return F.date_trunc("minute", _c(ts) + F.expr("INTERVAL 30 SECONDS"))


def fix_second_59(ts) -> Column:
    """Add one second to stamps whose seconds read 59; keep the others."""
    return F.when(F.second(_c(ts)) == 59, _c(ts) + F.expr("INTERVAL 1 SECOND")).otherwise(_c(ts))


def snap_timestamp(ts, mode: str = "round") -> Column:
    """``mode='round'``: nearest minute; ``mode='fix59'``: only ``:59`` stamps move up; ``'none'`` keeps it."""
    if mode == "none":
        return _c(ts)
    return round_to_minute(ts) if mode == "round" else fix_second_59(ts)


def fiscal_quarter(day, start_month: int = 7) -> Column:
    """Fiscal-quarter label such as 'FY24Q3'.

    The fiscal year starts on the first of ``start_month`` and is named for the
    calendar year it ends in.
    """
    d = _c(day).cast("date")
    shifted = F.add_months(d, 13 - start_month) if start_month != 1 else d
    fy = F.year(shifted)
    q = F.floor((F.month(shifted) - 1) / 3) + 1
    return F.concat(F.lit("FY"), F.lpad((fy % 100).cast("string"), 2, "0"), F.lit("Q"), q.cast("string"))


def in_fiscal_quarter(ts, as_of, start_month: int = 7) -> Column:
    """True when a date lies in the same fiscal quarter as ``as_of``."""
    return fiscal_quarter(ts, start_month) == fiscal_quarter(F.lit(as_of).cast("date"), start_month)


def floor_instant(zone: str = CIVIL_ZONE) -> Column:
    """The floor mark, civil midnight of ``FLOOR_DATE`` in ``zone``, as an instant."""
    return civil_to_instant(F.lit(_dt.datetime.fromisoformat(FLOOR_DATE)).cast("timestamp_ntz"), zone)


def hours_between(start, end) -> Column:
    """Exact hours from ``start`` to ``end`` as a decimal."""
    secs = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return secs.cast("decimal(20,0)") / F.lit(3_600_000_000).cast("decimal(20,0)")


def add_days(ts, days) -> Column:
    """Add a (possibly NULL) whole number of days to a timestamp."""
    return _c(ts) + F.make_dt_interval(_c(days) if not isinstance(days, int) else F.lit(days))


def turnaround_days(start, end) -> Column:
    """Whole days between two dates or timestamps."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))
