"""Time parsing and calendar expressions, all native Spark columns.

Exported times are ISO-8601 text, ending in ``Z`` or carrying an offset. They are
parsed to an instant and then shown as the wall clock of a chosen zone as a
zone-less ``TIMESTAMP_NTZ``, so calendar parts never depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names and the day parts used by the activity reports.
LISTENING_DAY_PARTS = [
    (0, 4, "Mid-Night"),
    (4, 10, "Morning"),
    (10, 15, "Afternoon"),
    (15, 19, "Evening"),
    (19, 23, "Study-Hour"),
    (23, 24, "Night"),
]
VIEWING_DAY_PARTS = [
    (5, 12, "Morning"),
    (12, 17, "Afternoon"),
    (17, 21, "Evening"),
]
VIEWING_DEFAULT_PART = "Night"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """ISO-8601 text with ``Z`` or an offset to an instant; null when unparseable."""
    return F.try_to_timestamp(_col(text))


def wall_clock(instant, zone: str = "UTC") -> Column:
    """An instant shown as the zone-less wall clock of ``zone`` (a region or offset).

    Counted in microseconds from a zone-less start, so the repeated hour at the end of
    summer time in the session's zone does not matter.
    """
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = start + F.make_dt_interval(secs=F.unix_micros(_col(instant)).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)"))
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def utc_wall_clock(text) -> Column:
    """ISO text to its UTC wall clock as ``TIMESTAMP_NTZ``."""
    return wall_clock(parse_instant(text), "UTC")


def iso_weekday(ts) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_col(ts)) + 1


def monday_week_of_year(ts) -> Column:
    """Week of the calendar year starting on Mondays, from 0 for days before the
    first Monday (the ``%W`` convention)."""
    c = _col(ts)
    return F.floor((F.dayofyear(c) + 6 - F.weekday(c)) / 7).cast("int")


def monday_week_label(ts) -> Column:
    """``(WW) YYYY`` with the Monday-based week number."""
    c = _col(ts)
    return F.format_string("(%02d) %d", monday_week_of_year(c), F.year(c))


def iso_week_year(ts) -> Column:
    """ISO-8601 week-year: the year of the Thursday of the date's week."""
    c = _col(ts)
    return F.year(F.date_add(F.to_date(c), 3 - F.weekday(c))).cast("int")


def month_name(ts) -> Column:
    return F.date_format(_col(ts), "MMMM")


def day_part(hour, parts, default=None) -> Column:
    """Label an hour by left-closed ``[start, end)`` ranges, first match wins."""
    h = _col(hour)
    expr = None
    for start, end, label in parts:
        cond = (h >= start) & (h < end)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def in_hour_window(hour, start: int, end: int) -> Column:
    """Hour in ``[start, end)``; wraps midnight when ``start >= end``, so equal
    bounds keep every hour."""
    h = _col(hour)
    if start < end:
        return (h >= start) & (h < end)
    return (h >= start) | (h < end)
