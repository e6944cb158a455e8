"""Row-level cleaning and enrichment of the exports. All transforms are narrow and streaming-safe."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions import schedule
from tallyhall.functions.postcodes import outward_postcode
from tallyhall.functions.text import clean_email, clean_name
from tallyhall.functions.times import parse_mixed_time
from tallyhall.operators import columns
from tallyhall.settings import Settings

TIME_COLUMNS = ("created", "refunded_at")
CLASS_COLUMNS = ("class_day", "class_time", "class_type")

CLEAN_PAYMENT_COLUMNS = (
    "row_ord",
    "payment_id",
    "created",
    "refunded_at",
    "amount",
    "amount_refunded",
    "email",
    "customer_name",
    "client_id",
    "link_id",
)


def tidy(table: DataFrame) -> DataFrame:
    """Trim column names and replace NaN with null."""
    return columns.nans_to_null(columns.trim_headers(table))


def accept_times(table: DataFrame, time_format: str | None) -> DataFrame:
    """Parse timestamps as ISO 8601 or ``time_format`` before cleaning. No-op without a format."""
    if time_format is None:
        return table
    parser = partial(parse_mixed_time, fallback_format=time_format)
    return columns.parse_timestamps(columns.trim_headers(table), TIME_COLUMNS, parser)


def standardize_customer(table: DataFrame) -> DataFrame:
    """Normalize ``email`` and ``customer_name``; either column may be absent."""
    return columns.apply_column_rules(
        table, {"email": clean_email, "customer_name": clean_name}
    )


def with_client_id(table: DataFrame) -> DataFrame:
    """Add ``client_id`` from the email, falling back to the customer name and then to null."""
    id_columns = columns.get_existing_columns(table, ["email", "customer_name"])
    return table.withColumn(
        "client_id", F.coalesce(*id_columns, F.expr("string(NULL)"))
    )


def clean(table: DataFrame) -> DataFrame:
    """Parse timestamps, normalize contact details and add ``client_id`` to payments or sessions."""
    return with_client_id(
        standardize_customer(columns.parse_timestamps(tidy(table), TIME_COLUMNS))
    )


def filter_derived_not_null(
    table: DataFrame, derived_columns: Sequence[str]
) -> DataFrame:
    """Drop rows with a null in any of the given columns derived by cleaning or enrichment."""
    return columns.drop_null_keys(
        columns.add_optimizer_barrier(table, derived_columns), derived_columns
    )


def enrich_class(
    table: DataFrame, source: str, type_column: str = "class_type"
) -> DataFrame:
    """Add the class weekday, time and type, parsed from the text column ``source``."""
    text = columns.quoted(source)
    return table.withColumns(
        {
            "class_day": schedule.weekday(text),
            "class_time": schedule.time_of_day(text),
            type_column: schedule.class_type(text),
        }
    )


class EnrichmentRules(NamedTuple):
    """Overridable rules for deriving a payment's postcode and class details."""

    postcode: columns.ColumnRule = outward_postcode
    classes: Callable[[DataFrame, str], DataFrame] = enrich_class

    @classmethod
    def for_area(cls, postcodes: Sequence[str]) -> EnrichmentRules:
        """Return the default rules with a custom postcode allow-list."""
        return cls(postcode=partial(outward_postcode, allowed=postcodes))

    @classmethod
    def of(cls, settings: Settings) -> EnrichmentRules:
        return cls.for_area(settings.postcodes)


DEFAULT_RULES = EnrichmentRules()


def enrich_payments(
    payments: DataFrame,
    rules: EnrichmentRules = DEFAULT_RULES,
    text_column: str = "line_item",
    postcode_column: str = "postcode",
) -> DataFrame:
    """Add the postcode district and the class details, each only if its source column exists."""
    if "zip" in payments.columns:
        payments = payments.withColumn(postcode_column, rules.postcode(payments["zip"]))
    if text_column in payments.columns:
        payments = rules.classes(payments, text_column)
    return payments
