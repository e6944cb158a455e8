"""Regex-based parsing of the exports' CSV dialect from string columns.

Spark's CSV reader requires one schema for all files and does not expose a row's record number
within its file. Export schemas vary by file, and record order determines which row is "first".

A field may start with a quoted section containing commas, newlines and doubled quotes.
Quotes elsewhere, unclosed quotes and backslashes are treated as literal characters.
All repetition quantifiers are possessive, so long fields cannot cause a stack overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and DataFrame libraries commonly use for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED = r'(?:"[^"]*+")*+'
_RECORD_PREFIX = r"\G(?:\A\x{FEFF})?+(?: *+\r?\n)*+(?! *+\r?\z)"
_RECORD_FRAGMENT = r'[^"\r\n]++|(?<![^,\n\x{FEFF}])(?:"[^"]*+")++|"|\r(?!\n|\z)'
_NEXT_RECORD = rf"{_RECORD_PREFIX}((?:{_RECORD_FRAGMENT})*+)\r?(?:\n|\z)"
_FIELD_IN_RECORD = rf"({_QUOTED}[^,]*+),"
_ENDS_IN_QUOTES = rf'\A(?:{_QUOTED}(?!")[^,]*+,)*+{_QUOTED}"'


def split_records(file_text: Column | str) -> Column:
    """Split a file into records, header first, dropping the BOM, line endings and blank lines."""
    return F.regexp_extract_all(file_text, F.lit(_NEXT_RECORD), 1)


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, keeping quotes. Decode with ``unquote`` or ``cell_value``."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_IN_RECORD), 1
    )
    return F.when(F.contains(record, F.lit('"')), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: str) -> str:
    """Return SQL that strips a field's enclosing quotes and unescapes doubled quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if({field} LIKE '"%"', replace({inner}, '""', '"'), {field})"""


def is_null_token(field: str) -> str:
    """Return a SQL predicate that checks whether a field is a quoted or unquoted null token."""
    literals = (
        f"'{quote}{token}{quote}'" for token in NULL_TOKENS for quote in ("", '"')
    )
    return f"{field} IN ({', '.join(literals)})"


def cell_value(field: str) -> str:
    """Return SQL that unquotes a field and converts null tokens to null."""
    return f"if({is_null_token(field)}, NULL, {unquote(field)})"


def ends_in_quotes(line: Column | str, *, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.rlike(text, F.lit(_ENDS_IN_QUOTES))


def is_blank(line: Column | str) -> Column:
    return F.rlike(line, F.lit(r"\A *+\r?\z"))


def strip_line_ending(record: Column | str) -> Column:
    """Remove the trailing carriage return left after splitting on line feeds."""
    return F.regexp_replace(record, r"\r\z", "")
