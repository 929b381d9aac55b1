"""Tokenisation and plain-text record formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .time import iso_instant


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def space_tokens(line: str | Column) -> Column:
    """Split a line on the single space character, as a word-count job does.

    Every space separates, so two spaces give an empty token between them and a
    leading space an empty first token; trailing empty tokens are dropped; a
    line of only spaces gives no token and the empty line one empty token.
    Tabs, punctuation, case and Unicode stay inside the tokens.
    """
    c = _c(line)
    trimmed = F.rtrim(c)
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def null_text(col: str | Column) -> Column:
    """Text of a value as printed by the record formats; null prints ``null``."""
    return F.coalesce(_c(col).cast("string"), F.lit("null"))


def instant_text(col: str | Column) -> Column:
    """ISO-8601 UTC text of a timestamp, ``null`` for null."""
    return F.coalesce(iso_instant(col), F.lit("null"))


def csv_line(*fields: Column) -> Column:
    """Join already-formatted fields with commas and no spaces."""
    return F.concat_ws(",", *fields)
