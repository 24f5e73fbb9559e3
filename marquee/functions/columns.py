"""Column expressions for document defaults and sync cursors.

These stay inside Catalyst (no Python per row), so they fuse into whole-stage
code generation wherever they are used.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The cursor of a sync that has never run: the smallest timestamp, in UTC.
MIN_CURSOR_TEXT = "0001-01-01T00:00:00+00:00"

# ISO-8601 as the state store writes it: date, 'T' or one space, time, optional
# fraction, optional zone offset (Z, +hh, +hhmm or +hh:mm).  Nothing is trimmed.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$"


OFFSET_SUFFIX = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def min_cursor() -> Column:
    return F.lit(MIN_CURSOR_TEXT).cast(T.TimestampType())


def cursor_literal(cursor: datetime | str | None) -> Column:
    """A timestamp literal from a datetime or ISO text; without a zone, both mean UTC."""
    if cursor is None:
        return min_cursor()
    if isinstance(cursor, datetime):
        if cursor.tzinfo is None:
            text = cursor.isoformat() + "+00:00"
        else:
            text = cursor.isoformat()
        return F.lit(text).cast(T.TimestampType())
    text = str(cursor)
    zoned = text if re.search(r"[T ].*" + OFFSET_SUFFIX, text) or len(text) <= 10 else text + "+00:00"
    return F.lit(zoned).cast(T.TimestampType())


def parse_cursor(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; null when missing or unparsable.

    An offset is converted to UTC; a value without offset is taken as UTC (the
    session time zone is UTC)."""
    ok = text.rlike(ISO_TIMESTAMP_PATTERN)
    zoned = F.when(text.rlike(OFFSET_SUFFIX), text).otherwise(F.concat(text, F.lit("+00:00")))
    return F.when(ok, zoned.try_cast(T.TimestampType()))


def cursor_or_min(text: Column) -> Column:
    return F.coalesce(parse_cursor(text), min_cursor())


def format_cursor(ts: Column) -> Column:
    """Timestamp to ISO-8601 text with microseconds and a UTC offset."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def default_number(c: Column) -> Column:
    """Rating to the document's float: null and zero both become 0.0."""
    return F.when(c.isNull() | (c == F.lit(0.0)), F.lit(0.0)).otherwise(c.cast("double"))


def default_title(c: Column) -> Column:
    """Null or empty title becomes 'Untitled'; nothing is trimmed."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit("Untitled")).otherwise(c)


def default_text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def empty_array(element: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element))


def default_array(c: Column, element: T.DataType) -> Column:
    return F.coalesce(c, empty_array(element))


_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def pack_id(text: Column) -> Column:
    """A text id as bytes for joins and grouping: lower-case UUIDs take half their space, which
    no compression saves.  Any other text stays as it is behind a mark."""
    return F.when(text.rlike(_UUID), F.concat(F.lit(b"\x01"), F.unhex(F.replace(text, F.lit("-"), F.lit(""))))).otherwise(
        F.concat(F.lit(b"\x00"), text.cast("binary")))


def unpack_id(packed: Column) -> Column:
    """The text that ``pack_id`` was given."""
    digits = F.lower(F.hex(packed))
    uuid = F.concat_ws("-", *[F.substring(digits, at, n) for at, n in ((3, 8), (11, 4), (15, 4), (19, 4), (23, 12))])
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x01"), uuid).otherwise(F.substring(packed, 2, 2**31 - 1).cast("string"))
