"""Cleaning of user-entered text: whitespace, null placeholders, emails and names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder strings that spreadsheets and scripts write for missing values.
MISSING_IDENTITY = ("nan",)
MISSING_TEXT = ("nan", "None")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.regexp_extract(text, r"(?Us)\A\s*+(.*\S)", 1)


def blank_to_null(
    text: Column | str, placeholders: tuple[str, ...] = MISSING_TEXT
) -> Column:
    """Trim the text and convert empty strings and placeholders (case-sensitive) to null."""
    # Wrapping the text in an array evaluates it once; a conditional would evaluate it twice.
    stripped = F.array(F.btrim(text, F.lit(WHITE_SPACE)))
    return F.get(reduce(F.array_remove, ("", *placeholders), stripped), 0)


def clean_email(email: Column | str) -> Column:
    """Lowercase and trim an email address so that formatting variants map to the same client."""
    return blank_to_null(F.lower(email), MISSING_IDENTITY)


def clean_name(name: Column | str) -> Column:
    """Trim a name, preserving case and internal whitespace."""
    return blank_to_null(name, MISSING_IDENTITY)
