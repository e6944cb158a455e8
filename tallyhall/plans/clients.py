"""Client-level aggregations. Clients are identified by email, falling back to name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.postcodes import repaired_postcode
from tallyhall.operators.columns import get_existing_columns
from tallyhall.operators.groups import (
    drop_order_tags,
    build_agg_exprs,
    aggregate_by_key,
    tag_with_order,
)
from tallyhall.operators.medians import MEDIAN_EXPR, compress_value_counts
from tallyhall.plans.cleaning import (
    CLASS_COLUMNS,
    DEFAULT_RULES,
    EnrichmentRules,
    filter_derived_not_null,
)
from tallyhall.plans.payments import latest_payments
from tallyhall.plans.totals import (
    TOTALS_AGGS,
    to_partial_totals,
    scale_totals,
    summarize,
    with_labels,
)
from tallyhall.plans.transactions import (
    JoinFanout,
    PreparedExports,
    prepare_payments_for_join,
)
from tallyhall.settings import SERVICE_AREA
from tallyhall.sources.tables import Exports

CLIENT_KEYS = ("client_id", "postcode")


def compute_client_totals(
    payments: DataFrame,
    fanout: JoinFanout,
    apart_by: Sequence[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Compute transaction totals per client and postcode from cleaned payments.

    Payments are pre-aggregated per link, so a high-volume client adds few rows to the joins.
    """
    keys = [*CLIENT_KEYS, *apart_by]
    valid_partials = filter_derived_not_null(
        to_partial_totals(payments, [*keys, "link_id"]), CLIENT_KEYS
    )
    per_link = aggregate_by_key(valid_partials, [*keys, "link_id"], TOTALS_AGGS)
    weighted = fanout.attach(
        per_link, keys, payments if keys_like is None else keys_like
    )
    return aggregate_by_key(scale_totals(weighted, "copies"), keys, TOTALS_AGGS)


def client_summary(
    exports: Exports, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``summarize(transactions(exports))`` without building the transactions table."""
    payments = prepare_payments_for_join(exports.payments, rules)
    return with_labels(compute_client_totals(payments, JoinFanout.of(exports)))


def build_corrected_client_summary(
    payments: DataFrame, postcodes: Sequence[str] = SERVICE_AREA
) -> DataFrame:
    """Build the summary from deduplicated payments, recognising one-digit postcode districts."""
    rules = EnrichmentRules(postcode=partial(repaired_postcode, allowed=postcodes))
    return summarize(latest_payments(payments, rules), CLIENT_KEYS)


def build_client_features(
    exports: Exports, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each client's median transaction (``monthly_payment``) and first class details.

    Transactions without a postcode are included.
    """
    value_counts = _aggregate_by_amount(PreparedExports.of(exports, rules))
    class_columns = get_existing_columns(value_counts, CLASS_COLUMNS)
    first_value_aggs = build_agg_exprs(dict.fromkeys(class_columns, "min"))
    features = value_counts.groupBy("client_id").agg(
        F.expr(f"{MEDIAN_EXPR} AS monthly_payment"), *first_value_aggs
    )
    return drop_order_tags(features, class_columns)


def model_dataset(
    exports: Exports, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Build the client summary with the ``build_client_features`` columns in a single pass."""
    return dataset_of(PreparedExports.of(exports, rules))


def dataset_of(prepared: PreparedExports) -> DataFrame:
    """Build the ``model_dataset`` from already prepared exports."""
    value_counts = _aggregate_by_amount(prepared)
    class_columns = get_existing_columns(value_counts, CLASS_COLUMNS)
    # Each window partition holds a bounded number of amounts per postcode, not raw payments.
    client_window = "OVER (PARTITION BY client_id)"
    with_features = value_counts.selectExpr(
        *CLIENT_KEYS,
        *TOTALS_AGGS,
        f"{MEDIAN_EXPR} {client_window} AS monthly_payment",
        *(f"min({name}) {client_window} AS {name}" for name in class_columns),
    )
    with_postcode = drop_order_tags(
        with_features.filter("postcode IS NOT NULL"), class_columns
    )
    feature_columns = ["monthly_payment", *class_columns]
    dataset = with_labels(
        aggregate_by_key(with_postcode, [*CLIENT_KEYS, *feature_columns], TOTALS_AGGS)
    )
    return dataset.selectExpr(
        f"* EXCEPT ({', '.join(feature_columns)})", *feature_columns
    )


def _aggregate_by_amount(prepared: PreparedExports) -> DataFrame:
    """Aggregate transaction totals and first class details per client, postcode and amount."""
    payments, sessions, links = prepared
    class_columns = get_existing_columns(payments, CLASS_COLUMNS)
    passthrough_columns = [*CLIENT_KEYS, "link_id", "row_ord", "amount", *class_columns]
    valid_partials = filter_derived_not_null(
        to_partial_totals(payments, passthrough_columns), ["client_id"]
    )
    weighted = JoinFanout.count(sessions, links).attach(
        valid_partials, ["row_ord"], keys_like=payments
    )
    return compress_value_counts(
        tag_with_order(scale_totals(weighted, "copies"), class_columns, "row_ord"),
        ["client_id"],
        {**TOTALS_AGGS, **dict.fromkeys(class_columns, "min")},
        value="amount",
        weight="copies",
        apart_by=["postcode"],
    )
