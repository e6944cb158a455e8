"""Streaming jobs that maintain tables derived from raw payments.

Late payments are always accepted, so no watermark is used. Writes are versioned by batch ID,
which makes replaying a batch idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.times import month_label
from tallyhall.operators.columns import select_existing_columns
from tallyhall.operators.groups import aggregate_by_key
from tallyhall.plans import customers, transactions
from tallyhall.plans.cleaning import (
    DEFAULT_RULES,
    EnrichmentRules,
    clean,
    enrich_payments,
)
from tallyhall.plans.clients import CLIENT_KEYS, compute_client_totals
from tallyhall.plans.revenue import build_revenue_aggs
from tallyhall.plans.totals import TOTALS_AGGS, with_labels
from tallyhall.sources.scratch import materialize
from tallyhall.sources.stored import KeyedTable, StoredTable
from tallyhall.streaming.running import StreamingJob, Sink

MONITORED_COLUMNS = (
    "payment_id",
    "amount",
    "client_id",
    "postcode",
    "class_day",
    "class_time",
)


def follow_transactions(
    payments: DataFrame,
    sessions: DataFrame,
    links: DataFrame,
    sink: Sink,
    rules: EnrichmentRules = DEFAULT_RULES,
) -> StreamingJob:
    """Join each batch to the static links and sessions, and append it to ``transactions``."""
    table = StoredTable(payments.sparkSession, sink.path("transactions"))
    link_names = transactions.get_link_names(links)
    session_starts = materialize(transactions.distinct_sessions(sessions))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared = transactions.PreparedExports(
            transactions.prepare_payments_for_join(batch_df, rules),
            session_starts,
            link_names,
        )
        joined = transactions.join_links_and_sessions(*prepared.without_unmatched())
        table.append(
            select_existing_columns(joined, transactions.TRANSACTION_COLUMNS), batch_id
        )

    return StreamingJob(sink.start(payments, write_batch), table.read)


def follow_client_summary(
    payments: DataFrame,
    sessions: DataFrame,
    links: DataFrame,
    sink: Sink,
    rules: EnrichmentRules = DEFAULT_RULES,
) -> StreamingJob:
    """Merge each batch's per-client totals into the stored ``client_summary``."""
    table = KeyedTable(payments.sparkSession, sink.path("client_summary"), CLIENT_KEYS)
    fanout = transactions.JoinFanout.count(
        transactions.distinct_sessions(sessions), links
    ).stored()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            return
        prepared = transactions.prepare_payments_for_join(batch_df, rules)
        totals = compute_client_totals(prepared, fanout)
        if table.exists():
            existing_totals = table.read(among=prepared.select(*CLIENT_KEYS)).select(
                totals.columns
            )
            totals = aggregate_by_key(
                totals.union(existing_totals), CLIENT_KEYS, TOTALS_AGGS
            )
        table.upsert(with_labels(totals), batch_id)
        table.compact()

    return StreamingJob(sink.start(payments, write_batch), table.read)


def follow_customer_rollup(
    payments: DataFrame, sink: Sink, rules: EnrichmentRules = DEFAULT_RULES
) -> StreamingJob:
    """Recompute the stored ``customer_rollup`` for the accounts in each batch.

    A median cannot be updated incrementally, so totals are also stored per account and amount.
    """
    spark = payments.sparkSession
    partials_table = KeyedTable(
        spark, sink.path("totals_per_amount"), ["customer_id", "amount"]
    )
    table = KeyedTable(spark, sink.path("customer_rollup"), ["customer_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not partials_table.has_reached(batch_id):
            totals = customers.build_account_partials(batch_df, rules)
            if partials_table.exists():
                totals = totals.unionByName(
                    partials_table.read(among=totals.select("customer_id"))
                )
            merged = aggregate_by_key(
                totals, partials_table.keys, customers.ACCOUNT_AGGS
            )
            partials_table.upsert(merged, batch_id)
        table.upsert(
            customers.roll_up_accounts(partials_table.batch(batch_id)), batch_id
        )
        partials_table.compact()
        table.compact()

    return StreamingJob(sink.start(payments, write_batch), table.read)


def follow_daily_revenue(
    payments: DataFrame, sink: Sink, rules: EnrichmentRules = DEFAULT_RULES
) -> StreamingJob:
    """Maintain ``daily_revenue`` per class type, using the latest version of each payment.

    An update can move a payment to another day, so both days are recomputed. Subtracting the
    old version instead would accumulate rounding errors.
    """
    spark = payments.sparkSession
    keys = ["payment_id", "lone_row"]
    latest_payments = KeyedTable(
        spark, sink.path("latest_payments"), keys, sorted_by="payment_date"
    )
    table = KeyedTable(spark, sink.path("daily_revenue"), ["payment_date"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not latest_payments.has_reached(batch_id):
            updates = enrich_payments(clean(batch_df), rules).selectExpr(
                "payment_id",
                "if(payment_id IS NULL, row_ord, NULL) AS lone_row",
                "row_ord",
                "date(created) AS payment_date",
                "class_type",
                "amount",
                "amount_refunded",
            )
            latest_payments.merge(
                updates, batch_id, newest_by=["row_ord"], track="payment_date"
            )
        affected_dates = latest_payments.touched(batch_id, "payment_date")
        totals = (
            latest_payments.read(among=affected_dates)
            .groupBy("payment_date", "class_type")
            .agg(*build_revenue_aggs())
        )
        table.upsert(totals, batch_id, cleared=affected_dates)
        latest_payments.compact()
        table.compact()

    return StreamingJob(sink.start(payments, write_batch), table.read)


def stream_quality_metrics(
    payments: DataFrame, sink: Sink, rules: EnrichmentRules = DEFAULT_RULES
) -> StreamingJob:
    """Track null counts and rates for each of the ``MONITORED_COLUMNS`` by payment month."""
    table = KeyedTable(payments.sparkSession, sink.path("quality"), ["payment_month"])
    monthly_counts = (
        enrich_payments(clean(payments), rules)
        .groupBy(month_label("created").alias("payment_month"))
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.expr(f"count_if({name} IS NULL) AS {name}")
                for name in MONITORED_COLUMNS
            ),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        null_counts = batch_df.unpivot(
            ["payment_month", "row_count"], None, "column_name", "null_count"
        )
        report = null_counts.selectExpr(
            "payment_month",
            "column_name",
            "row_count",
            "null_count",
            "null_count / row_count AS null_pct",
        )
        table.upsert(report, batch_id)
        table.compact()

    return StreamingJob(sink.start(monthly_counts, write_batch, "update"), table.read)
