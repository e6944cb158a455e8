"""Identity resolution: map clients (email or name) to accounts and group them into payers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.columns import blanks_to_null, drop_null_keys
from tallyhall.operators.components import component_roots
from tallyhall.operators.groups import aggregate_by_key
from tallyhall.operators.joins import lookup
from tallyhall.operators.sizes import reusable
from tallyhall.plans.cleaning import clean, filter_derived_not_null
from tallyhall.plans.payments import latest_payments
from tallyhall.plans.totals import TOTALS_AGGS, to_partial_totals, with_labels
from tallyhall.sources.scratch import materialize


def identity_crosswalk(payments: DataFrame) -> DataFrame:
    """Return each client-account pair, with counts of accounts per client and vice versa."""
    pairs = reusable(
        filter_derived_not_null(_count_client_account_pairs(payments), ["customer_id"])
    )
    per_client = pairs.groupBy("client_id").agg(
        F.expr("count(*) AS customers_of_client")
    )
    per_account = pairs.groupBy("customer_id").agg(
        F.expr("count(*) AS clients_of_customer")
    )
    with_account_counts = lookup(
        pairs, per_client, ["client_id"], spread_by=["customer_id"]
    )
    crosswalk = lookup(
        with_account_counts,
        per_account,
        ["customer_id"],
        spread_by=["client_id"],
        keys_like=pairs,
    )
    return crosswalk.selectExpr(
        "*", "customers_of_client = 1 AND clients_of_customer = 1 AS one_to_one"
    )


def resolve_identities(payments: DataFrame) -> DataFrame:
    """Map each client to a payer, with the payer's client and account counts.

    A payer is a connected component of clients linked by shared accounts. Its ID is the
    minimum ``client_id`` in the component.
    """
    pairs = materialize(_count_client_account_pairs(payments))
    # Attribute each account to its minimum client_id so that it is counted once.
    accounts = _summarize_accounts(pairs).selectExpr(
        "least_client AS client_id", "1L AS accounts"
    )
    partial_counts = pairs.selectExpr("client_id", "0L AS accounts").union(accounts)
    clients = aggregate_by_key(partial_counts, ["client_id"], {"accounts": "sum"})
    clients = reusable(_with_payer_id(clients, pairs))
    payers = clients.groupBy("payer_id").agg(
        F.expr("count(*) AS client_count"), F.expr("sum(accounts) AS customer_count")
    )
    return lookup(
        clients.drop("accounts"), payers, ["payer_id"], spread_by=["client_id"]
    )


def payer_summary(payments: DataFrame) -> DataFrame:
    """Compute lifetime, spend and outcome per payer after deduplicating payments."""
    partials = filter_derived_not_null(
        to_partial_totals(latest_payments(payments), ["client_id"]), ["client_id"]
    )
    clients = aggregate_by_key(partials, ["client_id"], TOTALS_AGGS).selectExpr(
        "*", "1L AS client_count"
    )
    clients = _with_payer_id(
        clients, materialize(_count_client_account_pairs(payments))
    )
    return with_labels(
        aggregate_by_key(clients, ["payer_id"], {"client_count": "sum", **TOTALS_AGGS})
    )


def _count_client_account_pairs(payments: DataFrame) -> DataFrame:
    """Count payment rows per client and account; the account may be null."""
    identified = filter_derived_not_null(
        blanks_to_null(clean(payments), ["customer_id"]), ["client_id"]
    )
    return identified.groupBy("client_id", "customer_id").agg(
        F.expr("count(*) AS payment_rows")
    )


def _summarize_accounts(pairs: DataFrame) -> DataFrame:
    return (
        drop_null_keys(pairs, ["customer_id"])
        .groupBy("customer_id")
        .agg(F.expr("min(client_id) AS least_client"), F.expr("count(*) AS clients"))
    )


def _with_payer_id(clients: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``payer_id`` to a table with one row per client.

    Each client is linked to its account's minimum ``client_id``, so n clients produce n edges.
    """
    shared_accounts = _summarize_accounts(pairs).filter("clients > 1")
    edges = lookup(
        pairs, shared_accounts, ["customer_id"], spread_by=["client_id"], how="inner"
    )
    roots = component_roots(edges, "client_id", "least_client").toDF(
        "client_id", "payer_id"
    )
    joined = clients.join(roots, "client_id", "left")
    return joined.withColumn("payer_id", F.coalesce("payer_id", "client_id"))
