"""Combined-format access-log lines as columns.

The pattern is anchored at the start of the line and ignores whatever follows the agent. In order,
separated by single spaces, it captures: an address of digits and dots, ident, user, a bracketed time
with a four-digit zone offset, the quoted request (matched lazily), a three-digit status, bytes as
digits or dashes, a non-empty quoted referer and a non-empty quoted agent. Host names and IPv6
addresses do not match. Java regular expressions are used, so \\d, \\w and \\s are ASCII classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The combined log format with optional trailing fields.
ACCESS_LOG_PATTERN = (
    r'^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)".*'
)

# Capture group of each field.
FIELD_GROUPS = {
    "ip": 1,
    "ident": 2,
    "user": 3,
    "time": 4,
    "request": 5,
    "status": 6,
    "bytes": 7,
    "referer": 8,
    "agent": 9,
}

# The user field of an anonymous request, quotes included.
ANONYMOUS_USER = '"-"'

# Request time layout, e.g. 28/Oct/2026:13:43:58 -0500 (English month abbreviations).
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def matches(line: Column) -> Column:
    return line.rlike(ACCESS_LOG_PATTERN)


# Joins the captured groups in one pass; a NUL cannot be part of a field unless the line holds one.
_SEPARATOR = "\u0000"
_ALL_GROUPS = _SEPARATOR.join(f"${i}" for i in range(1, len(FIELD_GROUPS) + 1)) + _SEPARATOR


def all_fields(line: Column) -> Column:
    """Every captured group of a matching line as an array, from a single regular-expression pass
    (one ``regexp_replace`` and a split) instead of one extraction per field. Null for a line that
    contains a NUL character, which falls back to per-field extraction."""
    joined = F.regexp_replace(line, ACCESS_LOG_PATTERN, _ALL_GROUPS)
    return F.when(~line.contains(_SEPARATOR), F.split(joined, _SEPARATOR, -1))


def field(line: Column, name: str, matched: Column | None = None, fields: Column | None = None) -> Column:
    """The text of one field; null when the line does not match. With ``fields`` (from
    ``all_fields``) the field is read from that array."""
    m = matches(line) if matched is None else matched
    group = FIELD_GROUPS[name]
    slow = F.regexp_extract(line, ACCESS_LOG_PATTERN, group)
    text = slow if fields is None else F.coalesce(F.get(fields, group - 1), slow)
    return F.when(m, text)


def byte_count(bytes_text: Column) -> Column:
    """The bytes field as bigint; null unless it is all digits (``-`` means nothing was sent)."""
    return F.when(bytes_text.rlike(r"^[0-9]+$"), bytes_text.try_cast("bigint"))


def request_time(time_text: Column) -> Column:
    """The request time as an instant, null when it does not parse. Any white space between the
    clock and the zone offset is read as the single space of the layout."""
    return F.try_to_timestamp(F.regexp_replace(time_text, r"\s", " "), F.lit(TIME_FORMAT))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
