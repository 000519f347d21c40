"""Parsing of web-server access-log lines.

A line looks like
``IP - - [dd/Mon/yyyy:HH:mm:ss -0600] "GET /listen?artist=A&playcount=C HTTP/1.1" ... "USER=U"``.
All parsing is done with ``regexp_extract`` and ``try_*`` casts, so cut-off or junk lines yield
nulls (or the empty string for the request) rather than errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker of a listen request.
LISTEN_MARKER = "/listen?"
# Artist, play count and user of a listen line; greedy groups take the last delimiter.
LISTEN_PATTERN = r'^.*artist=(.*)&playcount=(.*) HTTP.*USER=(.*)".*'
# The last quoted GET request of a line, up to the next double quote.
REQUEST_PATTERN = r'^.*"(GET.*?)".*$'
# The bracketed request time and its pattern.
LOG_TIME_PATTERN = r"\[([^\]]*)\]"
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
LOG_DAY_FORMAT = "dd/MMM/yyyy"
# A whole well-formed line. No part holds a double quote, so its parts lie between the quotes.
LINE_PATTERN = (
    r'\A[^ "]+ - - \[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] '
    r'"[^ "]+ [^ "]+ [^ "]+" [0-9]+ [0-9]+ "[^"]*" "[^"]*" "USER=[0-9]+"\z')

_INT_TEXT = r"^-?[0-9]+$"
_BINARY_DIGITS = r"^[01]+$"


def strict_int(text: Column) -> Column:
    """Integer of text made of an optional minus and digits within 32 bits, else null."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def repair_binary_count(count: Column) -> Column:
    """A negative count carries its true value as binary digits: -101 is 5.

    Only digits 0 and 1 are accepted; any other digit, or a value beyond 32 bits, gives null.
    Non-negative counts pass through.
    """
    digits = F.abs(count.cast("bigint")).cast("string")
    repaired = F.when(digits.rlike(_BINARY_DIGITS), F.conv(digits, 2, 10).try_cast("int"))
    return F.when(count < 0, repaired).otherwise(count)


def is_listen(line: Column) -> Column:
    return line.contains(LISTEN_MARKER)


def listen_texts(line: Column) -> dict[str, Column]:
    """The raw artist, play-count and user texts of a listen line ('' when the shape differs)."""
    return {
        "artist_text": F.regexp_extract(line, LISTEN_PATTERN, 1),
        "playcount_text": F.regexp_extract(line, LISTEN_PATTERN, 2),
        "user_text": F.regexp_extract(line, LISTEN_PATTERN, 3),
    }


def listen_values(artist_text: Column, playcount_text: Column, user_text: Column) -> dict[str, Column]:
    """Typed user, artist and repaired play count from the texts of :func:`listen_texts`."""
    return {
        "user": strict_int(user_text),
        "artist": strict_int(artist_text),
        "playcount": repair_binary_count(strict_int(playcount_text)),
    }


def listen_fields(line: Column) -> dict[str, Column]:
    """User, artist and repaired play count of a listen line in one expression each.

    Convenient on small inputs; on large ones select :func:`listen_texts` first and then
    :func:`listen_values`, so that each regular expression runs once per line.
    """
    t = listen_texts(line)
    return listen_values(t["artist_text"], t["playcount_text"], t["user_text"])


def log_request(line: Column) -> Column:
    """The quoted ``GET ...`` request of a line, or ``''`` when there is none."""
    return F.regexp_extract(line, REQUEST_PATTERN, 1)


def _log_time_text(line: Column) -> Column:
    return F.regexp_extract(line, LOG_TIME_PATTERN, 1)


def log_instant(line: Column) -> Column:
    """The bracketed time as an instant, honouring its UTC offset; null when it does not parse."""
    return F.try_to_timestamp(_log_time_text(line), F.lit(LOG_TIME_FORMAT))


def log_day(line: Column) -> Column:
    """The calendar date written in the bracketed time (local; the offset is not applied)."""
    text = _log_time_text(line)
    parsed = F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))
    day = F.try_to_timestamp(F.substring(text, 1, 11), F.lit(LOG_DAY_FORMAT))
    return F.when(parsed.isNotNull(), F.to_date(day))


def hour_start_utc(instant: Column) -> Column:
    """Start of the UTC hour holding an instant, independent of the session time zone."""
    secs = F.unix_seconds(instant)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def line_fields(line: Column) -> dict[str, Column]:
    """Typed fields of a line that has the form of :data:`LINE_PATTERN`; all are null for other lines.

    A number too large for its type or a time that does not exist gives null in its own field only.
    """
    parts = F.when(line.rlike(LINE_PATTERN), F.split(line, '"'))
    client, request, numbers = (F.split(parts[i], " ") for i in (0, 1, 2))
    target = request[1]
    return {
        "client_ip": client[0],
        "logged_at": log_instant(parts[0]),
        "method": request[0],
        "path": F.substring_index(target, "?", 1),
        "query_string": F.when(target.contains("?"), F.substr(target, F.instr(target, "?") + 1)),
        "status": numbers[1].try_cast("int"),
        "bytes": numbers[2].try_cast("bigint"),
        "referer": F.nullif(parts[3], F.lit("-")),
        "agent": F.nullif(parts[5], F.lit("-")),
        "user_id": F.substr(parts[7], F.lit(6)).try_cast("bigint"),
    }
