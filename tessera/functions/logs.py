"""Parsing of telemetry log fields: folder hours, event times and event bodies.

A body looks like ``{ 'Name': 'SoftwareVersion', 'UserId': 7, 'Version': 1.10.00 }``.
A value is either single-quoted text (which never holds a single quote) or a bare
token running to the next ``,`` or ``}``. Bare dotted versions stay text, so
``1.10.00`` is never read as the number 1.1. Everything here is a regular
expression or a built-in cast, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One value of the body syntax: quoted text (plus trailing blanks) or a bare token.
_VALUE = r"(?:'[^']*'\s*|[^,}']*)"

# A complete body: braces, Name first, then any further 'Key': value pairs.
BODY_PATTERN = r"^\{\s*'Name'\s*:\s*" + _VALUE + r"(?:,\s*'[^']*'\s*:\s*" + _VALUE + r")*\}$"

# Event time as written by the clients: UTC offset +0000, milliseconds optional.
TIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?\+0000\z"

# Folder layout of a log file: .../YYYY/MM/DD/HH/<name>.tsv, read from the end of the path.

# Marker category for an hour whose folder held no lines.
EMPTY_HOUR = "EMPTY_HOUR"


def _folder_parts(path: Column) -> list[Column]:
    """Year, month, day and hour of the folder, read from the end of the path."""
    parts = F.split(path, "/")
    return [F.try_element_at(parts, F.lit(i)).try_cast("int") for i in (-5, -4, -3, -2)]


def folder_instant(path: Column) -> Column:
    """Start of the folder's hour as a UTC timestamp; null when the path has no hour folder."""
    y, m, d, h = _folder_parts(path)
    return F.try_make_timestamp(y, m, d, h, F.lit(0), F.lit(0), F.lit("UTC"))


def folder_date(path: Column) -> Column:
    """Calendar date (UTC) of the hour folder a file was delivered to."""
    return F.to_date(folder_instant(path))


def folder_hour(path: Column) -> Column:
    """Hour (0-23) of the folder a file was delivered to."""
    return F.hour(folder_instant(path))


def event_time(time_stamp: Column) -> Column:
    """Event time as a timestamp, or null when the text is not a valid client time."""
    return F.when(time_stamp.rlike(TIME_PATTERN), time_stamp.try_cast("timestamp"))


def is_complete_body(body: Column) -> Column:
    """True when the trimmed body is a whole object of the body syntax with a Name."""
    return F.coalesce(F.trim(body).rlike(BODY_PATTERN), F.lit(False))


# One key-value pair of a body: the key's text and the raw value (quoted text or bare token).
PAIR_PATTERN = r"[{,]\s*'([^']*)'\s*:\s*('[^']*'|[^,}']*)"


def _plain(raw: Column) -> Column:
    """A raw value without its quotes, a bare token without blanks around it."""
    return F.when(raw.startswith("'"), F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(F.trim(raw))


def body_pairs(body: Column) -> tuple[Column, Column]:
    """All keys and values of a body, each found by one scan of the text: quotes removed, bare tokens trimmed."""
    return (F.regexp_extract_all(body, F.lit(PAIR_PATTERN), 1),
            F.transform(F.regexp_extract_all(body, F.lit(PAIR_PATTERN), 2), _plain))


def pair_value(keys: Column, values: Column, key: str) -> Column:
    """Value of the first ``key`` among parsed pairs; null when absent."""
    return F.get(values, F.array_position(keys, F.lit(key)).cast("int") - 1)


def body_field(body: Column, key: str) -> Column:
    """Value of ``key`` in a body: quotes removed, bare tokens trimmed; null when absent."""
    keys, values = body_pairs(body)
    return pair_value(keys, values, key)


def event_name(body: Column) -> Column:
    """The body's Name when the body is complete, else null. Name is the first pair, so the rest is not scanned."""
    first = F.transform(F.array(F.regexp_extract(body, PAIR_PATTERN, 2)), _plain)
    return F.when(is_complete_body(body), F.get(first, F.lit(0)))


def transaction_number(transaction_id: Column) -> Column:
    """Position of an event in its session, or null when not all digits."""
    return F.when(transaction_id.rlike(r"^[0-9]+$"), transaction_id.try_cast("bigint"))
