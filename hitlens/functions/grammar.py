"""Common Log Format grammar as Spark column expressions.

A request line reads, from its start::

    host SP ident SP user SP [time SP zone] SP "method SP path SP protocol" SP status SP size

with single spaces. host, ident, user, method, path, protocol and size are runs of non-white-space
(white space being ASCII space, tab, CR, LF, VT and FF), time is a run of letters, digits, '_', ':'
or '/', zone is a sign and four digits and status is three digits. Anything after size is ignored,
so Combined Log Format lines (referer and agent appended) parse too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are not ASCII white space (space, tab, CR, LF, VT, FF).
TOKEN = r"[^ \t\r\n\x0B\f]+"

# The request line grammar; groups: 1 host, 2 ident, 3 user, 4 time and zone, 5 method, 6 path,
# 7 protocol, 8 status, 9 size.
LINE_PATTERN = (
    rf"^({TOKEN}) ({TOKEN}) ({TOKEN}) \[([\w:/]+ [+\-]\d{{4}})\] "
    rf"\"({TOKEN}) ({TOKEN}) ({TOKEN})\" (\d{{3}}) ({TOKEN})"
)

FIELD_NAMES = ["ip", "client_id", "user_id", "ts_raw", "method", "endpoint", "protocol", "status_raw", "size_raw"]

# A size is '-' or an optionally signed run of decimal digits.
SIZE_PATTERN = r"^(-|[+\-]?[0-9]+)$"

# Shape of a date the timestamp parser accepts: one- or two-digit day, a month word, four-digit
# year, two-digit clock fields and a numeric zone.
DATE_SHAPE = r"^[0-9]{1,2}/[A-Za-z]+/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+\-][0-9]{4}$"

# Formats of the log time: English month abbreviation or full month name (matched in any case).
SHORT_MONTH_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"
FULL_MONTH_FORMAT = "d/MMMM/yyyy:HH:mm:ss Z"

_SEP = "\t"  # Tab cannot occur inside any captured field, so it safely joins them.


def line_matches(value: Column) -> Column:
    """True when the line has the request grammar's shape."""
    return value.rlike(LINE_PATTERN)


def line_fields(value: Column) -> Column:
    """The nine captured fields of a matching line as an array of strings, from one regex pass."""
    template = _SEP.join(f"${i}" for i in range(1, 10))
    return F.split(F.regexp_replace(value, "(?s)" + LINE_PATTERN + ".*", template), _SEP)


def size_value(size_raw: Column) -> Column:
    """Response size as a long: '-' is 0, a signed decimal within 64 bits is itself, else null."""
    return (
        F.when(size_raw == "-", F.lit(0).cast("bigint"))
        .when(size_raw.rlike(SIZE_PATTERN), size_raw.try_cast("bigint"))
    )


def request_timestamp(ts_raw: Column) -> Column:
    """The instant of a log time such as '10/Mar/2024:09:15:01 +0200'; null when it is not a real date.

    The day may have one or two digits and the month is an English abbreviation or full name in any
    case. Impossible dates such as day 32 or 31 February give null rather than rolling over.
    """
    parsed = F.coalesce(
        F.try_to_timestamp(ts_raw, F.lit(SHORT_MONTH_FORMAT)),
        F.try_to_timestamp(ts_raw, F.lit(FULL_MONTH_FORMAT)),
    )
    return F.when(ts_raw.rlike(DATE_SHAPE), parsed)


def clock_key(ts: Column) -> Column:
    """Minute of a twelve-hour UTC clock, 0 to 719; null when ts is null.

    Minutes since the epoch modulo 720 equal (hour mod 12) * 60 + minute in UTC, so the
    session time zone plays no part.
    """
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(60)), F.lit(720)).cast("int")
