"""Extraction of UK postcode districts from user-entered card addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.settings import SERVICE_AREA

# The two parts of a postcode: district ("SE23", "SW1A") and inward code ("1AK").
DISTRICT = r"[A-Z]{1,2}\d{1,2}[A-Z]?"
INWARD_CODE = r"[0-9][A-Z]{2}"


def outward_postcode(
    address: Column | str, allowed: Sequence[str] = SERVICE_AREA
) -> Column:
    """Return the longest prefix matching the district pattern, or null if not in ``allowed``.

    Spaces are removed first, so a one-digit district merges with its inward code: ``SE4 1EK``
    is parsed as ``SE41E`` and becomes null. ``repaired_postcode`` handles this case correctly.
    """
    normalized = F.replace(F.upper(address), F.lit(" "))
    return _null_unless_allowed(
        F.regexp_extract(normalized, rf"(?U)\A{DISTRICT}", 0), allowed
    )


def repaired_postcode(
    address: Column | str, allowed: Sequence[str] = SERVICE_AREA
) -> Column:
    """Strip the inward code and return the district, or null if not in ``allowed``.

    Punctuation is ignored, and Croydon's ``CR0`` is recognised when typed with the letter O,
    in the address or in the allow-list.
    """
    normalized = F.regexp_replace(F.upper(address), "[^A-Z0-9]+", "")
    district = F.regexp_replace(normalized, rf"(?<=..){INWARD_CODE}\z", "")
    return _null_unless_allowed(
        F.regexp_replace(district, r"\ACRO\z", "CR0"),
        ["CR0" if name == "CRO" else name for name in allowed],
    )


def _null_unless_allowed(district: Column, allowed: Sequence[str]) -> Column:
    # A constant map lookup evaluates the district once; "when(x.isin(...), x)" evaluates it twice.
    districts = F.split(F.lit(",".join(sorted(set(allowed)))), ",")
    districts = F.array_remove(districts, "")
    return F.try_element_at(F.map_from_arrays(districts, districts), district)
