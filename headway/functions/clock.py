"""Time expressions: service clocks, local wall time per agency zone, delays.

Epoch seconds are turned into wall-clock time with ``convert_timezone`` on a
``timestamp_ntz``, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.functions.text import _col, trimmed

SECONDS_PER_DAY = 86400

# Service clock text: one or more hour digits, two-digit minutes and seconds
# below 60.  Hours may be 24 or more (trips running past midnight).
CLOCK_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def clock_seconds(text: Column | str) -> Column:
    """Seconds past the service day's midnight of a GTFS clock, as written: ``25:10:00`` gives 90600.

    Null when the text is null, empty or does not read ``H:MM:SS``.
    """
    t = trimmed(text)
    hours = F.regexp_extract(t, CLOCK_PATTERN, 1).try_cast("long")
    m = F.regexp_extract(t, CLOCK_PATTERN, 2).cast("long")
    s = F.regexp_extract(t, CLOCK_PATTERN, 3).cast("long")
    return F.when(t.rlike(CLOCK_PATTERN), F.try_add(F.try_multiply(hours, F.lit(3600)), m * 60 + s))


def service_seconds(text: Column | str) -> Column:
    """Seconds past midnight of a GTFS clock, wrapped into one day: ``25:10:00`` and ``1:10:00`` both give 4200."""
    return F.pmod(clock_seconds(text), F.lit(SECONDS_PER_DAY)).cast("int")


def clock_text(seconds: Column | str) -> Column:
    """Zero-padded ``HH:MM:SS`` of seconds within a day; null with its input."""
    s = _col(seconds)
    return F.when(
        s.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(s / 3600).cast("int"),
            F.floor(F.pmod(s, F.lit(3600)) / 60).cast("int"),
            F.pmod(s, F.lit(60)).cast("int"),
        ),
    )


def local_time(epoch: Column | str, tz: Column | str) -> Column:
    """Wall-clock time (``timestamp_ntz``) at an epoch second in an IANA zone."""
    e = _col(epoch).cast("long")
    utc_wall = _epoch_ntz() + F.make_dt_interval(
        F.floor(e / SECONDS_PER_DAY).cast("int"),
        F.lit(0),
        F.lit(0),
        F.pmod(e, F.lit(SECONDS_PER_DAY)).cast("decimal(18,6)"),
    )
    return F.convert_timezone(F.lit("UTC"), _col(tz), utc_wall)


def local_date(epoch: Column | str, tz: Column | str) -> Column:
    """Local calendar date at an epoch second in an IANA zone."""
    return F.to_date(local_time(epoch, tz))


def instant_on(day: Column, seconds: Column, tz: Column) -> Column:
    """Epoch second of a wall-clock time on a local date in a zone.

    A wall time inside a skipped hour moves forward by the gap.
    """
    ts = F.make_timestamp(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.floor(seconds / 3600).cast("int"),
        F.floor(F.pmod(seconds, F.lit(3600)) / 60).cast("int"),
        F.pmod(seconds, F.lit(60)).cast("decimal(16,6)"),
        tz,
    )
    return F.unix_seconds(ts)


def nearest_delay(
    epoch: Column | str, day: Column | str, seconds: Column | str, tz: Column | str
) -> Column:
    """Observed minus scheduled, with the clock placed on day-1, day or day+1.

    The candidate of least magnitude wins; a tie goes to the earlier date.
    Positive means late.  Null when the scheduled seconds are null.
    """
    e, d, s, z = _col(epoch).cast("long"), _col(day), _col(seconds), _col(tz)
    candidates = []
    for offset in (-1, 0, 1):
        delta = e - instant_on(F.date_add(d, offset), s, z)
        candidates.append(
            F.struct(F.abs(delta).alias("size"), F.lit(offset).alias("offset"), delta.alias("delta"))
        )
    best = F.array_min(F.array(*candidates))
    return F.when(s.isNotNull(), best.getField("delta").cast("double"))


def clock_label(epoch: Column | str, tz: Column | str) -> Column:
    """Local clock as ``3:07 PM``: hour without leading zero, AM or PM."""
    t = local_time(epoch, tz)
    h = F.hour(t)
    return F.when(
        t.isNotNull(),
        F.format_string(
            "%d:%02d %s",
            F.pmod(h + 11, F.lit(12)) + 1,
            F.minute(t),
            F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM")),
        ),
    )


def date_label(d: Column | str) -> Column:
    """Two-digit day and English month abbreviation: ``05 Mar``."""
    return F.date_format(_col(d), "dd MMM")


def processing_date(as_of: Column | str, tz: Column | str, lag_days: int = 1) -> Column:
    """The local date at ``as_of`` in the zone, minus ``lag_days``."""
    return F.date_sub(local_date(as_of, tz), lag_days)


def latest_report_date(as_of: Column | str, tz: Column | str) -> Column:
    """Newest reportable date: yesterday from 03:00 local time, else the day before."""
    t = local_time(as_of, tz)
    return F.date_sub(F.to_date(t), F.when(F.hour(t) >= 3, F.lit(1)).otherwise(F.lit(2)))
