"""Parsing the events' zone-less ``eventTime`` text into an instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of eventTime in both event topics: no zone, read as UTC.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def parse_event_time(text: Column | str, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Parse event-time text as UTC, giving null for anything that does not fit.

    The fraction accepts one to three digits; no fraction, six digits, a
    'T' separator, other field orders, padding and impossible dates give
    null, and so does a year of more than four digits. A 'Z' is appended and parsed as the offset, so the result does
    not depend on the session time zone, and ``try_to_timestamp`` keeps a
    bad value from failing the query under ANSI mode.
    """
    col = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit(pattern + "X"))
    return F.when(col.rlike(r"^\d{4}\D"), parsed) if pattern.startswith("yyyy") else parsed


# Length of the calendar units used for batches and chunks, in microseconds.
UNIT_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def utc_floor(ts: Column | str, unit: str = "hour") -> Column:
    """Start of the epoch-aligned UTC period holding ``ts``, whatever the session time zone.

    ``unit`` is 'minute', 'hour', 'day' or a duration such as '10 minutes'.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros(unit))))


def utc_date(ts: Column | str) -> Column:
    """The UTC date of ``ts``, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(UNIT_MICROS["day"])).cast("int"))


def period_micros(unit: str) -> int:
    """Length of a named unit or of a duration text ('10 minutes') in microseconds."""
    if unit in UNIT_MICROS:
        return UNIT_MICROS[unit]
    amount, name = unit.split()
    return int(float(amount) * UNIT_MICROS[name.lower().rstrip("s")])


def micros_lit(micros: int | None) -> Column:
    """A timestamp literal from epoch microseconds (null for None)."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
