"""Parse manually entered booleans and dates in master data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted boolean strings, matched case-insensitively (ASCII only).
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def _matches_any(text: Column, words: tuple[str, ...]) -> Column:
    return F.trim(text).rlike(rf"(?i)\A({'|'.join(words)})\z")


def parse_boolean(text: Column) -> Column:
    """Parse a boolean string, ignoring leading and trailing spaces. Unrecognised values become null."""
    return F.when(_matches_any(text, TRUE_VALUES), True).when(
        _matches_any(text, FALSE_VALUES), False
    )


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, or YYYY-MM as the first of the month. Invalid dates and other formats become null."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(r"\A(?!0000)\d{4}-\d{2}(-\d{2})?\z"), trimmed.try_cast("date")
    )
