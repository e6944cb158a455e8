"""Parsing of numbers and booleans from strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex for the accepted string format of each type, narrowest type first.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]{1,18}",
    "double": r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
}


def matches_type(text: Column | str, data_type: str) -> Column:
    """Check whether the text is a valid value of the given type, ignoring surrounding spaces."""
    return F.rlike(text, F.lit(rf"\A *+{TYPE_PATTERNS[data_type]} *+\z"))


def parse_as(text: Column | str, data_type: str) -> Column:
    """Cast text to the given type. Invalid values, such as ``£12.50``, become null."""
    return F.when(matches_type(text, data_type), F.trim(text).try_cast(data_type))
