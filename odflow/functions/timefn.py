"""Time expressions on wall-clock timestamps without zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_index(ts: Column) -> Column:
    """Whole minutes from 1970-01-01 00:00 to ``ts``, seconds dropped, as a long.

    The difference of two minute indexes counts the minute boundaries crossed between two
    times: 10:00:59 to 10:46:00 is 46, 10:00:00 to 10:45:59 is 45. Elapsed-time functions
    such as ``timestampdiff`` count whole elapsed minutes instead and would give 45 for the
    first pair. Built from the date and the clock fields, so no time zone is involved.
    """
    return F.unix_date(F.to_date(ts)).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def minute_start(index: Column) -> Column:
    """The time without zone at which the minute of a :func:`minute_index` begins."""
    return F.timestamp_add("MINUTE", index, ntz_literal("1970-01-01"))


def clock_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00 to ``ts`` on the wall clock, fractions kept, as a double."""
    return minute_index(ts) * 60 + F.extract(F.lit("SECOND"), ts).cast("double")


def ntz_literal(value: str) -> Column:
    """A TIMESTAMP_NTZ literal for ``'yyyy-MM-dd HH:mm:ss'`` text, independent of the session zone."""
    parsed = datetime.fromisoformat(value)
    return F.expr(f"TIMESTAMP_NTZ '{parsed.isoformat(sep=' ')}'")


def hour_start(ts: Column) -> Column:
    """``ts`` cut to the whole hour, still without zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def week_start(ts: Column, first_day: str) -> Column:
    """First date of the seven-day period of ``ts``, counted from ``first_day`` in both directions."""
    first = F.lit(first_day[:10]).cast("date")
    return F.date_add(first, (F.floor(F.date_diff(F.to_date(ts), first) / 7) * 7).cast("int"))
