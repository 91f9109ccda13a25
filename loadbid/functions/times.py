"""Reading-time parsing.

Reading times arrive as `HH:MM:SS`, sometimes as an exported duration such as
`0 days 07:15:00`, and sometimes as garbage. The day part of a duration is
ignored: only the text after the last blank counts. A time is valid when that
text is three colon-separated integers with hours 0-24, minutes 0-59 and
seconds 0-59. `24:00:00` (an interval labelled by its end) is midnight at the
start of the same reading date, as the bid rules have always treated it.

Validity is one regular expression that also checks the ranges, and each
part is cut out with `substring_index`, so a row is scanned a few times at
most; these expressions run on every reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:M:S with hours 0-24, minutes and seconds 0-59; leading zeros allowed.
_VALID_HMS = r"^0*([0-9]|1[0-9]|2[0-4]):0*([0-9]|[1-5][0-9]):0*([0-9]|[1-5][0-9])\z"


def _clock_text(read_time: Column) -> Column:
    return F.substring_index(read_time, " ", -1)


def time_parts(read_time: Column) -> tuple[Column, Column, Column]:
    """(hours, minutes, seconds) as ints; meaningful for valid times only."""
    text = _clock_text(read_time)
    h = F.substring_index(text, ":", 1).try_cast("int")
    m = F.substring_index(F.substring_index(text, ":", 2), ":", -1).try_cast("int")
    s = F.substring_index(text, ":", -1).try_cast("int")
    return h, m, s


def valid_time(read_time: Column) -> Column:
    """True when the reading time parses; false (never null) otherwise."""
    return F.coalesce(_clock_text(read_time).rlike(_VALID_HMS), F.lit(False))


def normalized_time(read_time: Column) -> Column:
    """Zero-padded HH:MM:SS of a valid time (hour 24 kept as 24)."""
    text = _clock_text(read_time)
    padded = (F.length(text) == 8) & (F.substring(text, 3, 1) == ":") & (F.substring(text, 6, 1) == ":")
    h, m, s = time_parts(read_time)
    two = [F.lpad(part.cast("string"), 2, "0") for part in (h, m, s)]
    # Most times are padded already, and building their text anew is slow.
    return F.when(padded, text).otherwise(F.concat_ws(":", *two))


def reading_hour(read_time: Column) -> Column:
    """Clock hour 0-23 of a valid time; 24 wraps to 0 of the same date."""
    h, _, _ = time_parts(read_time)
    return F.pmod(h, F.lit(24)).cast("int")


def reading_timestamp(read_date: Column, read_time: Column) -> Column:
    """Reading date at the time of day, hours taken modulo 24 (zone-free)."""
    h, m, s = time_parts(read_time)
    return F.try_make_timestamp_ntz(
        F.year(read_date), F.month(read_date), F.dayofmonth(read_date),
        F.pmod(h, F.lit(24)), m, s.cast("decimal(8,6)"),
    )


_DAY_MICROS = 86_400_000_000


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, from its fields.

    Built from the date and the clock fields, which never involve a time zone,
    so DST gaps of the session zone cannot shift it.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(ts.cast("date")).cast("long") * F.lit(_DAY_MICROS)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from start to end (timestamps without zone)."""
    return (wall_clock_micros(end) - wall_clock_micros(start)) / F.lit(3.6e9)


def event_time(wall_clock_ts: Column) -> Column:
    """A zone-free timestamp as the instant with the same UTC reading.

    Streaming watermarks need zoned timestamps; mapping by the epoch offset
    (not by a cast) keeps hours intact whatever the session time zone.
    """
    return F.timestamp_micros(wall_clock_micros(wall_clock_ts))


def wall_clock(instant: Column) -> Column:
    """The inverse of event_time."""
    micros = F.unix_micros(instant)
    days = F.floor(micros / F.lit(_DAY_MICROS))
    rest = micros - days * F.lit(_DAY_MICROS)
    day = F.date_from_unix_date(days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(rest / F.lit(3_600_000_000)).cast("int"),
        F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        ((rest % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)"),
    )


def epoch_millis(wall_clock_ts: Column) -> Column:
    return F.floor(wall_clock_micros(wall_clock_ts) / F.lit(1000)).cast("long")


def midnight(day: Column) -> Column:
    """Start of a date as a zone-free timestamp."""
    return day.cast("timestamp_ntz")
