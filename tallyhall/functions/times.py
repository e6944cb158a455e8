"""Parsing and arithmetic for UTC timestamps.

All timestamps are ``timestamp_ntz``, and no function depends on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.functions.text import strip

SECONDS_PER_DAY = 86_400
DAYS_PER_MONTH = 30
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm"
UNKNOWN_MONTH = "unknown"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_EXPORT_TIME = rf"\A{_DATE} \d\d:\d\d:\d\d\z"
_OFFSET = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO_TIME = (
    rf"\A({_DATE}(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?)?|\z))"
    rf"(?:Z|({_OFFSET}))?\z"
)
_ALL_NUMERIC_FORMAT = re.compile(r"(?:yyyy|MM(?!M)|dd|HH|mm|ss|[-/.: ])+")


def parse_export_time(text: Column) -> Column:
    """Strictly parse ``YYYY-MM-DD HH:MM:SS``. Other formats and invalid timestamps become null."""
    return F.when(F.rlike(text, F.lit(_EXPORT_TIME)), text.try_cast("timestamp_ntz"))


def parse_mixed_time(text: Column, fallback_format: str = DAY_FIRST_FORMAT) -> Column:
    """Parse an ISO 8601 date or timestamp to UTC, falling back to a Spark datetime pattern."""
    text = strip(text)
    parsed = F.coalesce(_parse_iso(text), _parse_with_format(text, fallback_format))
    return F.when(F.year(parsed).between(1, 9999), parsed)


def _parse_iso(text: Column) -> Column:
    local_time = F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    offset = F.nullif(F.regexp_extract(text, _ISO_TIME, 2), F.lit(""))
    return local_time - F.coalesce(
        offset.cast("interval hour to minute"), F.make_dt_interval()
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    # Spark's only parser that tolerates malformed input returns an instant, so specify UTC.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    parsed = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))
    if not _ALL_NUMERIC_FORMAT.fullmatch(pattern):
        return parsed
    # Validate field widths explicitly, because parser strictness depends on the session config.
    format_regex = re.sub("[a-zA-Z]", "[0-9]", re.escape(pattern))
    return F.when(F.rlike(text, F.lit(rf"\A{format_regex}\z")), parsed)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.try_subtract(end, start).cast("bigint")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods between timestamps. ``datediff`` would count date boundaries."""
    return F.extract(F.lit("DAY"), F.try_subtract(end, start))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the tumbling window of length ``seconds`` containing the timestamp."""
    return F.floor(seconds_between(F.expr(_YEAR_ONE), timestamp) / seconds)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_number(timestamp: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def month_label(timestamp: Column | str) -> Column:
    """Format the timestamp as ``YYYY-MM``, or return ``unknown`` if it is null."""
    label = F.substring(F.to_date(timestamp).cast("string"), 1, len("YYYY-MM"))
    return F.coalesce(label, F.lit(UNKNOWN_MONTH))
