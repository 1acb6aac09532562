"""Column expressions over stored security events.

Stored events keep every field as text.  The reports fill missing values with
fixed defaults, read timestamps as ISO-8601 only when a time window needs it,
and normalise severities for display.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.schema import SEVERITY_LEVELS

# Defaults the reports apply to missing (null) fields; "" is kept as it is.
EVENT_DEFAULTS = {
    "hostname": "unknown",
    "event_type": "unknown",
    "severity": "info",
    "user": "",
    "process": "",
    "timestamp": "",
}

# ISO-8601 as stored: date, optional time (T or one space, HH:MM, optional
# :SS and fraction), optional zone (Z or +HH:MM / -HH:MM).
ISO_TIMESTAMP = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)


# Partition column of written event tables: the date at the start of the
# timestamp text.
DATE_COLUMN = "event_date"


def event_date(text: Column | str) -> Column:
    """The ``YYYY-MM-DD`` written at the start of a timestamp text; null if it starts otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    return F.nullif(F.regexp_extract(text, r"^\d{4}-\d{2}-\d{2}", 0), F.lit(""))


def prune_to_window(events: DataFrame, as_of: str | datetime, hours: int) -> DataFrame:
    """Skip date partitions that cannot hold an event after ``as_of - hours``.

    Only tables with the ``event_date`` partition column are filtered.  The
    bound is one day below the cutoff's UTC date, because a timestamp
    written with a zone offset may carry the neighbouring date; every event
    whose time can be read keeps its partition, so results never change.
    """
    if DATE_COLUMN not in events.columns:
        return events
    lower = (parse_as_of(as_of) - timedelta(hours=hours) - timedelta(days=1)).strftime("%Y-%m-%d")
    return events.filter(F.col(DATE_COLUMN).cast("string") >= F.lit(lower))


def with_defaults(events: DataFrame) -> DataFrame:
    """Fill null fields with the report defaults, keeping every other value."""
    cols = []
    for name in events.columns:
        if name in EVENT_DEFAULTS:
            cols.append(F.coalesce(F.col(name), F.lit(EVENT_DEFAULTS[name])).alias(name))
        else:
            cols.append(F.col(name))
    return events.select(*cols)


def parse_as_of(as_of: str | datetime) -> datetime:
    """A reference time given as ISO text or datetime, as an aware UTC datetime."""
    if isinstance(as_of, datetime):
        value = as_of
    else:
        value = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def as_of_column(as_of: str | datetime) -> Column:
    """The reference time as a timestamp literal."""
    micros = int(round(parse_as_of(as_of).timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def event_time(text: Column | str) -> Column:
    """Read an ISO-8601 timestamp text as a UTC instant; null when unreadable.

    A missing zone means UTC and a date alone means its midnight.  Fractions
    beyond microseconds are cut off.  Bare epoch numbers, ``N/A`` and any
    other text give null.

    Text that passes the strict ISO pattern is completed to
    ``date T HH:MM:SS[.fraction]`` with an explicit zone (``Z`` when none
    was written) and read by Spark's own timestamp cast, so one pattern
    match per row is the only regular expression, and the result never
    depends on the session time zone.
    """
    text = F.col(text) if isinstance(text, str) else text
    n = F.length(text)
    has_z = text.endswith("Z")
    has_offset = F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, -3, 1) == ":")
    zone_length = F.when(has_z, F.lit(1)).when(has_offset, F.lit(6)).otherwise(F.lit(0))
    body = F.substring(text, F.lit(1), n - zone_length)
    zone = F.when(has_z | ~has_offset, F.lit("Z")).otherwise(F.substring(text, -6, 6))
    # A date alone is its midnight; HH:MM gains :00 seconds.
    complete = (
        F.when(F.length(body) == 10, F.concat(body, F.lit("T00:00:00")))
        .when(F.length(body) == 16, F.concat(body, F.lit(":00")))
        .otherwise(body)
    )
    return F.when(text.rlike(ISO_TIMESTAMP), F.concat(complete, zone).try_cast("timestamp"))


def severity_level(severity: Column | str) -> Column:
    """critical, high, medium or low when the lower-cased value is one of them, else info."""
    severity = F.col(severity) if isinstance(severity, str) else severity
    lowered = F.lower(severity)
    return F.when(lowered.isin(*SEVERITY_LEVELS), lowered).otherwise(F.lit("info"))


def severity_label(severity: Column | str) -> Column:
    """The stored severity with its first character upper-cased; Info when empty."""
    severity = F.col(severity) if isinstance(severity, str) else severity
    label = F.concat(F.upper(F.substring(severity, 1, 1)), F.substring(severity, 2, 1 << 30))
    return F.when(severity.isNull() | (severity == ""), F.lit("Info")).otherwise(label)


def time_ago(text: Column | str, as_of: str | datetime) -> Column:
    """Age of a timestamp text relative to ``as_of``, as shown on the agents page.

    ``Unknown`` for "", ``Invalid Date`` when unreadable, ``Just now`` under a
    minute (future times included), then ``<m>m ago``, ``<h>h ago`` below a
    day, and the UTC date ``yyyy-MM-dd`` from 24 hours on.
    """
    text = F.col(text) if isinstance(text, str) else text
    t = event_time(text)
    minutes = F.floor((F.unix_micros(as_of_column(as_of)) - F.unix_micros(t)) / F.lit(60_000_000))
    age = (
        F.when(minutes < 1, F.lit("Just now"))
        .when(minutes < 60, F.concat(minutes.cast("string"), F.lit("m ago")))
        .when(minutes < 24 * 60, F.concat(F.floor(minutes / 60).cast("string"), F.lit("h ago")))
        .otherwise(F.date_format(t, "yyyy-MM-dd"))
    )
    return (
        F.when(text.isNull() | (text == ""), F.lit("Unknown"))
        .when(t.isNull(), F.lit("Invalid Date"))
        .otherwise(age)
    )
