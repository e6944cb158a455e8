"""Extraction of a class's weekday, time and type from free-text line items."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Accepted weekday abbreviations. "Weds" and plurals are not matched.
WEEKDAY_ABBREVIATIONS = (
    "Mon",
    "Tue",
    "Tues",
    "Wed",
    "Thu",
    "Thur",
    "Thurs",
    "Fri",
    "Sat",
    "Sun",
)

# A time or time range followed by am or pm: "7pm", "4:30 - 5:30PM".
TIME_OF_DAY = r"\b\d{1,2}(:\d{2})?\s*(-\s*\d{1,2}(:\d{2})?\s*)?(am|pm)\b"

# Case-insensitive matching with Unicode character classes. Word boundary checks are slow,
# so each pattern first looks for a character that can start a match.
_FLAGS = "(?iU)"


def weekday(text: Column | str) -> Column:
    """Return the full name of the first weekday matched as a whole word, or null if none."""
    day_pattern = "|".join(WEEKDAYS + WEEKDAY_ABBREVIATIONS)
    prefix = F.regexp_extract(
        text, rf"{_FLAGS}(?=[mtwfs])\b(?=(?:{day_pattern})\b)(...)", 1
    )
    day_by_prefix = F.str_to_map(
        F.lit(",".join(f"{day[:3].lower()}:{day}" for day in WEEKDAYS))
    )
    return F.try_element_at(day_by_prefix, F.lower(prefix))


def weekday_number(day: Column | str) -> Column:
    """Return 1 (Monday) to 7 (Sunday), or null for a missing or unrecognised day."""
    return F.nullif(F.find_in_set(day, F.lit(",".join(WEEKDAYS))), F.lit(0))


def time_of_day(text: Column | str) -> Column:
    """Return the first am/pm time in the text, formatted like ``4:30-5:30 pm``, or null if none.

    The result is a grouping label and is not validated as a time.
    """
    matched_time = F.lower(F.regexp_extract(text, rf"{_FLAGS}(?=\d){TIME_OF_DAY}", 0))
    return F.nullif(
        F.regexp_replace(matched_time, r"(?U)\s+|(?<=\d)(?=[ap]m)", " "), F.lit("")
    )


def class_type(
    text: Column | str, keyword: str = "ASC", otherwise: str = "ACD"
) -> Column:
    """Return ``keyword`` if it occurs as a whole word, else ``otherwise``. Nulls are preserved."""
    escaped = re.escape(keyword)
    has_keyword = F.rlike(text, F.lit(rf"{_FLAGS}{escaped}\b(?<=\b{escaped})"))
    return F.when(has_keyword, keyword).when(F.isnotnull(text), otherwise)
