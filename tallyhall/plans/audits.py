"""Data quality checks on the relationships between the three exports and on their join output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.columns import (
    add_optimizer_barrier,
    drop_null_keys,
    sql_text,
    trim_headers,
)
from tallyhall.operators.groups import aggregate_by_key
from tallyhall.operators.joins import join_many_to_many
from tallyhall.operators.profiling import profile_columns
from tallyhall.operators.reshaping import union_all, with_rank
from tallyhall.operators.sizes import reusable
from tallyhall.operators.validation import check_unique_key
from tallyhall.plans.cleaning import (
    CLASS_COLUMNS,
    DEFAULT_RULES,
    EnrichmentRules,
    clean,
    enrich_class,
)
from tallyhall.plans.transactions import (
    ADDED_COLUMNS,
    SESSION_KEYS,
    TRANSACTION_COLUMNS,
    JoinFanout,
    PreparedExports,
    prepare_payments_for_join,
)
from tallyhall.sources.layouts import LINKS, PAYMENTS, SESSIONS
from tallyhall.sources.tables import Exports

PROFILE_COLUMNS = ("column_name", "dtype", "null_count", "null_pct", "unique_values")


def check_key_uniqueness(exports: Exports, strict: bool = False) -> DataFrame:
    """Check the keys that joins and totals assume are unique; ``strict`` raises on duplicates."""
    payments, sessions, links = map(trim_headers, exports)
    return union_all(
        [
            check_unique_key(payments, ["payment_id"], PAYMENTS, strict),
            check_unique_key(links, ["link_id"], LINKS, strict),
            check_unique_key(sessions, ["session_id"], SESSIONS, strict),
            check_unique_key(clean(sessions), SESSION_KEYS, SESSIONS, strict),
        ]
    )


def find_unmatched_links(exports: Exports) -> DataFrame:
    """Find link IDs that are referenced but missing from the links export, or never referenced."""
    count_columns = ("payment_rows", "session_rows", "link_rows")
    link_occurrences = union_all(
        trim_headers(df).selectExpr(
            "link_id", *(f"{int(c == source_column)} AS {c}" for c in count_columns)
        )
        for df, source_column in zip(exports, count_columns)
    )
    counts = aggregate_by_key(
        drop_null_keys(link_occurrences, ["link_id"]),
        ["link_id"],
        dict.fromkeys(count_columns, "sum"),
    )
    return counts.filter("link_rows = 0 OR payment_rows + session_rows = 0").selectExpr(
        "link_id",
        "if(link_rows = 0, 'not_listed', 'unused') AS problem",
        *count_columns,
    )


def find_unparsed_line_items(payments: DataFrame) -> DataFrame:
    """Find distinct line items whose weekday or time cannot be parsed. Each is parsed only once."""
    line_items = (
        drop_null_keys(payments, ["line_item"])
        .groupBy("line_item")
        .agg(
            F.expr("count(*) AS payment_rows"), F.expr("min(row_ord) AS first_row_ord")
        )
    )
    return (
        add_optimizer_barrier(enrich_class(line_items, "line_item"), CLASS_COLUMNS)
        .filter("class_day IS NULL OR class_time IS NULL")
        .select("line_item", *CLASS_COLUMNS, "payment_rows", "first_row_ord")
    )


def compute_join_fanout(exports: Exports) -> DataFrame:
    """Measure how much join fan-out inflates each link's payment count and total amount."""
    return (
        _get_fanout_per_client_and_link(
            prepare_payments_for_join(exports.payments), JoinFanout.of(exports)
        )
        .groupBy("link_id")
        .agg(
            F.expr("sum(payments) AS payment_rows"),
            F.expr("sum(payments * copies) AS transaction_rows"),
            F.expr("sum(if(copies > 1, payments, 0)) AS multiplied_payments"),
            F.expr("max(copies) AS max_copies"),
            F.expr("sum(if(client_id IS NULL, payments * copies, 0)) AS nameless_rows"),
            F.expr("sum(amount) AS payment_amount"),
            F.expr("sum(amount * copies) AS transaction_amount"),
        )
    )


def profile_transactions(
    exports: Exports, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Profile the output of ``build_full_transactions(exports)`` without building it.

    Each column is profiled in the export it comes from, with every row weighted by the number
    of transactions it would appear in.
    """
    return profile_prepared_exports(PreparedExports.of(exports, rules).shared())


def profile_prepared_exports(prepared: PreparedExports) -> DataFrame:
    """Compute the same profile as `profile_transactions` from already prepared exports."""
    payments, session_starts, link_names = prepared
    fanout = JoinFanout(*map(reusable, JoinFanout.count(session_starts, link_names)))
    weighted_payments = fanout.attach(payments, ["row_ord"]).drop(
        "link_copies", "session_copies"
    )
    client_link_fanout = reusable(_get_fanout_per_client_and_link(payments, fanout))
    link_weights = client_link_fanout.groupBy("link_id").agg(
        F.expr("sum(payments * session_copies) AS copies")
    )
    session_weights = client_link_fanout.selectExpr(
        *SESSION_KEYS, "payments * link_copies AS copies"
    )
    weighted_links = join_many_to_many(
        link_weights, link_names, ["link_id"], spread_by=["link_id"]
    )
    weighted_sessions = join_many_to_many(
        session_weights, session_starts, SESSION_KEYS, spread_by=SESSION_KEYS
    )
    weighted_sources = (
        weighted_payments,
        weighted_links.select("link_name", "copies"),
        weighted_sessions.select("session_created", "copies"),
    )

    column_order = [
        *(name for name in payments.columns if name not in ADDED_COLUMNS),
        *ADDED_COLUMNS,
    ]
    position = f"int(array_position(array({', '.join(map(sql_text, column_order))}), column_name))"
    return (
        union_all(profile_columns(df, weight="copies") for df in weighted_sources)
        .filter(f"NOT is_empty OR column_name IN {TRANSACTION_COLUMNS}")
        .selectExpr(f"{position} AS position", *PROFILE_COLUMNS)
    )


def get_top_null_columns(profile: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` columns with the highest null rate, breaking ties by column position."""
    ranked = with_rank(profile, F.desc("null_pct"), "position")
    return ranked.filter(f"rank_no <= {top_n}").select("rank_no", *PROFILE_COLUMNS)


def _get_fanout_per_client_and_link(
    payments: DataFrame, fanout: JoinFanout
) -> DataFrame:
    payment_totals = payments.groupBy(*SESSION_KEYS).agg(
        F.expr("count(*) AS payments"), F.expr("coalesce(sum(amount), 0) AS amount")
    )
    return fanout.attach(payment_totals, SESSION_KEYS, keys_like=payments)
