"""Strict parsers for the raw text fields, as column expressions that give NULL on bad input.

The pattern check comes first and the value is built with ``try_make_timestamp_ntz``, so
impossible dates (31 February) give NULL as well, and the session time zone plays no part.
Under the pattern check every field is digits, so the integer casts cannot fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first time, one or two digits per field except the four-digit year: '1/2/2026 3:04:05'.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# ISO time: '2026-02-01 03:04:05'.
ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

# A decimal number with a decimal point or one decimal comma: '-18,5', '-18.5', '0'.
COORDINATE_PATTERN = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)\z"


def _checked_time(text: Column, pattern: str, year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    ok = text.rlike(pattern) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def _field(text: Column, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) field of ``text`` split at ``sep``, as an int (no regex involved)."""
    return F.substring_index(F.substring_index(text, sep, index + 1), sep, -1).try_cast("int")


def parse_day_first_time(text: Column) -> Column:
    """Day-first ``d/M/yyyy H:m:s`` text to TIMESTAMP_NTZ; NULL for any other form or a date that does not exist.

    One regular-expression match checks the form; the fields are then cut out with plain
    substring searches, which cost far less per row than one regex extraction per field.
    """
    date = F.substring_index(text, " ", 1)
    clock = F.substring_index(text, " ", -1)
    return _checked_time(
        text, DAY_FIRST_PATTERN,
        _field(date, "/", 2), _field(date, "/", 1), _field(date, "/", 0),
        _field(clock, ":", 0), _field(clock, ":", 1), _field(clock, ":", 2),
    )


def parse_iso_time(text: Column) -> Column:
    """ISO ``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; NULL otherwise."""
    date = F.substring_index(text, " ", 1)
    clock = F.substring_index(text, " ", -1)
    return _checked_time(
        text, ISO_PATTERN,
        _field(date, "-", 0), _field(date, "-", 1), _field(date, "-", 2),
        _field(clock, ":", 0), _field(clock, ":", 1), _field(clock, ":", 2),
    )


def parse_coordinate(text: Column) -> Column:
    """Degrees written with a decimal point or a decimal comma, to a double; NULL when not a number.

    The comma is read as a point and the text cast to double, which gives the double nearest
    the decimal written.
    """
    return F.when(text.rlike(COORDINATE_PATTERN), F.translate(text, ",", ".").try_cast("double"))
