"""Helpers that several text operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"

_BREAK = re.compile(r"(?<=\S)[ \n]")

BROADCAST_MAX_BYTES = 32 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it.

    Inside a higher-order function an expression is evaluated for every element; binding it to
    a lambda variable first keeps the work linear in the length of the text.
    """
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def shared_side(table: DataFrame, row_bytes: int, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``table`` marked for broadcast if its counted rows fit ``max_bytes``, else left to a shuffle.

    Callers pass a table that is already written, so that the count is cheap.
    """
    return F.broadcast(table) if table.count() * row_bytes <= max_bytes else table


def text_pieces(text: str | None, size: int = 1 << 20) -> Iterator[str]:
    """The text in pieces of about ``size`` characters.

    A cut lies between a character that is not white space and a blank or line feed, so no word and
    no run of white space is divided.
    """
    text = text or ""
    start = 0
    while m := _BREAK.search(text, start + size):
        yield text[start : m.start()]
        start = m.start()
    yield text[start:]
