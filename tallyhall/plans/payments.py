"""Payment deduplication and data quality checks for rows that the analysis would exclude."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.columns import drop_null_keys, quoted, trim_headers
from tallyhall.operators.groups import get_latest_per_key
from tallyhall.operators.joins import lookup
from tallyhall.operators.sizes import ensure_parallelism
from tallyhall.plans.cleaning import (
    DEFAULT_RULES,
    EnrichmentRules,
    accept_times,
    clean,
    enrich_payments,
)

# Maps each quality issue to the SQL predicate that detects it on a cleaned payment.
QUALITY_CHECKS = {
    "no_payment_id": "payment_id IS NULL",
    "no_time": "created IS NULL",
    "no_amount": "amount IS NULL",
    "no_client": "client_id IS NULL",
    "no_postcode": "postcode IS NULL",
    "superseded": "(row_ord < last_row_ord) IS TRUE",
}
ANY_QUALITY_ISSUE = " OR ".join(QUALITY_CHECKS)


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Drop duplicates caused by overlapping exports. Rows with a null ID are always kept."""
    null_id_key = F.expr("if(payment_id IS NULL, row_ord, NULL)")
    return get_latest_per_key(payments, ["payment_id", null_id_key], ["row_ord"])


def latest_payments(
    payments: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest version of each payment, cleaned and enriched with postcode and class."""
    return enrich_payments(clean(deduplicate_payments(trim_headers(payments))), rules)


def flag_quality_issues(
    payments: DataFrame,
    rules: EnrichmentRules = DEFAULT_RULES,
    time_format: str | None = None,
) -> DataFrame:
    """Add one boolean column per ``QUALITY_CHECKS`` entry, leaving the raw values unchanged."""
    payments = trim_headers(payments)
    duplicate_ids = (
        drop_null_keys(payments, ["payment_id"])
        .groupBy("payment_id")
        .agg(F.expr("max(row_ord) AS last_row_ord"), F.expr("count(*) AS versions"))
        .filter("versions > 1")
    )
    with_versions = lookup(
        ensure_parallelism(payments, "row_ord"),
        duplicate_ids,
        ["payment_id"],
        spread_by=["row_ord"],
    )
    with_raw = with_versions.selectExpr(
        "*", f"struct({', '.join(map(quoted, payments.columns))}) AS raw"
    )
    flags = (
        f"{condition} AS {check_name}"
        for check_name, condition in QUALITY_CHECKS.items()
    )
    return enrich_payments(
        clean(accept_times(with_raw, time_format)), rules
    ).selectExpr("raw.*", *flags)
