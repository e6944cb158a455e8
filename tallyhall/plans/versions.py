"""Resolve the latest version of each payment and report how updates change client outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.columns import drop_null_keys, trim_headers
from tallyhall.operators.groups import get_latest_per_key
from tallyhall.plans.cleaning import (
    DEFAULT_RULES,
    EnrichmentRules,
    clean,
    enrich_payments,
)
from tallyhall.plans.clients import CLIENT_KEYS, compute_client_totals
from tallyhall.plans.totals import with_labels
from tallyhall.plans.transactions import JoinFanout
from tallyhall.sources.layouts import PAYMENTS
from tallyhall.sources.tables import UPDATES, Exports

# Sort order for picking the latest version. Original rows have a null exported_at and sort first.
VERSION_ORDER_COLUMNS = ("exported_at", "source_ord")


def get_original_versions(payments: DataFrame) -> DataFrame:
    """Return the payments export with source metadata on each row."""
    return trim_headers(payments).selectExpr(
        f"'{PAYMENTS}' AS origin",
        "row_ord AS source_ord",
        "CAST(NULL AS timestamp_ntz) AS exported_at",
        "* EXCEPT (row_ord)",
    )


def get_updated_versions(updates: DataFrame) -> DataFrame:
    """Return the payment updates with the same schema as ``get_original_versions``."""
    return trim_headers(updates).selectExpr(
        f"'{UPDATES}' AS origin", "update_ord AS source_ord", "* EXCEPT (update_ord)"
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the cleaned latest version of each payment, dropping rows with a null payment ID."""
    versions_with_id = drop_null_keys(versions, ["payment_id"])
    return clean(
        get_latest_per_key(versions_with_id, ["payment_id"], VERSION_ORDER_COLUMNS)
    )


def outcome_changes(
    exports: Exports, updates: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return the client summary rows that the updates add, remove or relabel.

    The old and new summaries are computed together, so links and sessions are joined only once.
    """
    totals = compute_client_totals(
        _union_old_and_new(exports.payments, updates, rules),
        JoinFanout.of(exports),
        apart_by=["side"],
        keys_like=clean(exports.payments),
    )
    label_aggs = (
        F.expr(f"max({label}) FILTER (WHERE side = '{side}') AS {side}_{label}")
        for label in ("outcome", "missed_payment")
        for side in ("old", "new")
    )
    comparison = with_labels(totals).groupBy(*CLIENT_KEYS).agg(*label_aggs)
    change_type_expr = """CASE WHEN old_outcome IS NULL THEN 'added'
                     WHEN new_outcome IS NULL THEN 'removed'
                     WHEN old_outcome != new_outcome THEN 'changed'
                     WHEN old_missed_payment != new_missed_payment THEN 'changed' END"""
    return comparison.selectExpr(
        *CLIENT_KEYS,
        f"{change_type_expr} AS change_type",
        f"* EXCEPT ({', '.join(CLIENT_KEYS)})",
    ).filter("change_type IS NOT NULL")


def _union_old_and_new(
    payments: DataFrame, updates: DataFrame, rules: EnrichmentRules
) -> DataFrame:
    """Return two rows per payment, tagged by ``side``: original (``old``) and latest (``new``)."""
    details_expr = (
        "struct(client_id, postcode, link_id, created, amount, amount_refunded)"
    )
    exported = enrich_payments(
        get_latest_versions(get_original_versions(payments)), rules
    )
    updated = enrich_payments(get_latest_versions(get_updated_versions(updates)), rules)
    unpivot_expr = "stack(2, 'old', exported, 'new', coalesce(updated, exported)) AS (side, details)"
    return (
        exported.selectExpr("payment_id", f"{details_expr} AS exported")
        .join(
            updated.selectExpr("payment_id", f"{details_expr} AS updated"),
            "payment_id",
            "full",
        )
        .selectExpr("payment_id", unpivot_expr)
        .select("payment_id", "side", "details.*")
    )
