"""Join payments to their payment links and checkout sessions.

Both joins fan out: a payment is repeated for each matching link row and for each distinct time
its client opened that link, and null client IDs match each other. The output can therefore grow
quadratically with the input. Only ``transactions`` builds it; totals and profiles stay linear by
weighting each payment by its ``JoinFanout`` count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.operators import columns
from tallyhall.operators.joins import (
    HotKeys,
    join_many_to_many,
    lookup,
    null_safe_semi_join,
)
from tallyhall.operators.sizes import fits_broadcast, reusable, ensure_parallelism
from tallyhall.operators.validation import require_columns, require_rows
from tallyhall.plans.cleaning import (
    CLASS_COLUMNS,
    CLEAN_PAYMENT_COLUMNS,
    DEFAULT_RULES,
    TIME_COLUMNS,
    EnrichmentRules,
    clean,
    enrich_payments,
    filter_derived_not_null,
)
from tallyhall.session import run_concurrently
from tallyhall.sources.layouts import LINKS, PAYMENTS, SESSIONS
from tallyhall.sources.scratch import materialize
from tallyhall.sources.tables import Exports

SESSION_KEYS = ("link_id", "client_id")
ADDED_COLUMNS = ("link_name", "session_created", "postcode", *CLASS_COLUMNS)
TRANSACTION_COLUMNS = (*CLEAN_PAYMENT_COLUMNS, *ADDED_COLUMNS)

_DERIVED_COLUMNS = (
    *TIME_COLUMNS,
    "email",
    "customer_name",
    "client_id",
    "postcode",
    *CLASS_COLUMNS,
)


def require_non_empty_exports(exports: Exports) -> None:
    """Raise an error naming the table if any of the three exports is empty."""
    checks = (partial(require_rows, df, name) for name, df in exports._asdict().items())
    run_concurrently(exports.payments.sparkSession, *checks)


def prepare_payments_for_join(
    payments: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Validate that payments have the columns the joins require, then clean and enrich them."""
    payments = columns.trim_headers(payments)
    require_columns(payments, ["link_id", "email", "customer_name"], PAYMENTS)
    return enrich_payments(clean(ensure_parallelism(payments, "row_ord")), rules)


def get_session_starts(sessions: DataFrame) -> DataFrame:
    """Return the link ID, client ID and ``session_created`` of every exported session."""
    cleaned = columns.add_missing_columns(
        clean(sessions), {"created": "CAST(NULL AS timestamp_ntz)"}
    )
    require_columns(cleaned, ["link_id"], SESSIONS)
    return cleaned.selectExpr(*SESSION_KEYS, "created AS session_created")


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """Deduplicate sessions by link, client and start time, with row counts in ``source_rows``."""
    return (
        get_session_starts(sessions)
        .groupBy(*SESSION_KEYS, "session_created")
        .agg(F.expr("count(*) AS source_rows"))
    )


def get_link_names(links: DataFrame) -> DataFrame:
    """Return the ID and name of every link row, including duplicates."""
    links = columns.add_missing_columns(
        columns.trim_headers(links), {"link_name": "string(NULL)"}
    )
    require_columns(links, ["link_id"], LINKS)
    return links.select("link_id", "link_name")


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Deduplicate links by ID, keeping the first name in code point order."""
    return (
        get_link_names(links)
        .groupBy("link_id")
        .agg(F.expr("min(link_name) AS link_name"))
    )


class PreparedExports(NamedTuple):
    """Join inputs: cleaned and enriched payments, distinct session starts and link names."""

    payments: DataFrame
    starts: DataFrame
    names: DataFrame

    @classmethod
    def of(
        cls, exports: Exports, rules: EnrichmentRules = DEFAULT_RULES
    ) -> PreparedExports:
        payments, sessions, links = exports
        payments = prepare_payments_for_join(payments, rules)
        return cls(payments, distinct_sessions(sessions), get_link_names(links))

    def shared(self) -> PreparedExports:
        """Make payments and sessions reusable, so cleaning runs once for multiple outputs."""
        tasks = (partial(reusable, df) for df in (self.payments, self.starts))
        return PreparedExports(
            *run_concurrently(self.payments.sparkSession, *tasks), self.names
        )

    def without_unmatched(self) -> PreparedExports:
        """Filter sessions and links to a small payment batch's keys, if too large to broadcast."""

        def filter_to_payment_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            if fits_broadcast(df):
                return df
            return null_safe_semi_join(
                df, self.payments.select(*keys), spread_by=df.columns
            )

        session_starts = filter_to_payment_keys(self.starts, SESSION_KEYS)
        link_names = filter_to_payment_keys(self.names, ["link_id"])
        return PreparedExports(self.payments, session_starts, link_names)


def join_links(payments: DataFrame, link_names: DataFrame) -> DataFrame:
    """Add ``link_name`` from ``get_link_names``. Duplicate link rows duplicate their payments."""
    return join_many_to_many(payments, link_names, ["link_id"], spread_by=["row_ord"])


def join_sessions(
    payments: DataFrame, session_starts: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add ``session_created`` from ``distinct_sessions``: one row per matching session time."""
    session_times = session_starts.select(*SESSION_KEYS, "session_created")
    return join_many_to_many(
        payments,
        session_times,
        SESSION_KEYS,
        spread_by=["row_ord"],
        keys_like=keys_like,
    )


def join_links_and_sessions(
    payments: DataFrame, session_starts: DataFrame, link_names: DataFrame
) -> DataFrame:
    """Join payments to links, then to sessions.

    The session join has the largest fan-out, so it runs last to avoid shuffling its output.
    """
    payments_with_links = join_links(
        columns.add_optimizer_barrier(payments, _DERIVED_COLUMNS), link_names
    )
    return join_sessions(payments_with_links, session_starts, keys_like=payments)


def transactions(
    exports: Exports, rules: EnrichmentRules = DEFAULT_RULES, match_nulls: bool = True
) -> DataFrame:
    """Build the joined transactions table, keeping all payment columns.

    With ``match_nulls=False``, sessions with a null link or client ID are excluded from the join.
    This removes most of the fan-out and is recommended for large exports.
    """
    return join_links_and_sessions(*_prepare_join_inputs(exports, rules, match_nulls))


def build_full_transactions(
    exports: Exports, rules: EnrichmentRules = DEFAULT_RULES, match_nulls: bool = True
) -> DataFrame:
    """Build transactions with ``TRANSACTION_COLUMNS``, then the other non-empty payment columns."""
    return with_used_columns(_prepare_join_inputs(exports, rules, match_nulls))


def with_used_columns(prepared: PreparedExports) -> DataFrame:
    """Build the same output as ``build_full_transactions`` from already prepared exports."""
    joined = join_links_and_sessions(*prepared)
    extra_columns_df = columns.drop_columns_case_sensitive(
        prepared.payments, TRANSACTION_COLUMNS
    )
    excluded = {*TRANSACTION_COLUMNS, *columns.find_empty_columns(extra_columns_df)}
    return columns.select_existing_columns(
        joined,
        [
            *TRANSACTION_COLUMNS,
            *(name for name in joined.columns if name not in excluded),
        ],
    )


def _prepare_join_inputs(
    exports: Exports, rules: EnrichmentRules, match_nulls: bool
) -> PreparedExports:
    payments, session_starts, link_names = PreparedExports.of(exports, rules)
    session_starts = (
        session_starts
        if match_nulls
        else filter_derived_not_null(session_starts, SESSION_KEYS)
    )
    return PreparedExports(payments, reusable(session_starts), link_names)


def with_first_session(exports: Exports) -> DataFrame:
    """Return one row per payment with the link name and the client's first session on that link."""
    payments = clean(exports.payments)
    first_sessions = (
        distinct_sessions(exports.checkout_sessions)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.expr("min(session_created) AS session_created"),
            F.expr("count(session_created) AS session_count"),
        )
    )
    link_names = deduplicate_links(exports.payment_links)
    payments_with_links = lookup(
        payments, link_names, ["link_id"], spread_by=["row_ord"]
    )
    joined = lookup(
        payments_with_links,
        first_sessions,
        SESSION_KEYS,
        spread_by=["row_ord"],
        keys_like=payments,
    )
    return joined.fillna(0, ["session_count"])


class JoinFanout(NamedTuple):
    """Number of rows each join produces per payment. Only holds keys with multiple matches."""

    per_link: DataFrame
    per_link_and_client: DataFrame

    @classmethod
    def count(cls, session_starts: DataFrame, links: DataFrame) -> JoinFanout:
        """Count the link rows and ``distinct_sessions`` rows per join key."""
        link_counts = (
            get_link_names(links)
            .groupBy("link_id")
            .agg(F.expr("count(*) AS link_copies"))
        )
        session_counts = session_starts.groupBy(*SESSION_KEYS).agg(
            F.expr("count(*) AS session_copies")
        )
        return cls(
            link_counts.filter("link_copies > 1"),
            session_counts.filter("session_copies > 1"),
        )

    @classmethod
    def of(cls, exports: Exports) -> JoinFanout:
        return cls.count(
            distinct_sessions(exports.checkout_sessions), exports.payment_links
        )

    def stored(self) -> JoinFanout:
        """Materialize the counts for reuse across batches."""
        spark = self.per_link.sparkSession
        return JoinFanout(
            *run_concurrently(spark, *(partial(materialize, counts) for counts in self))
        )

    def attach(
        self,
        df: DataFrame,
        spread_by: Sequence[str],
        keys_like: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``link_copies``, ``session_copies`` and their product, ``copies``."""
        join_counts = partial(
            lookup,
            spread_by=spread_by,
            match_nulls=True,
            keys_like=HotKeys(
                df if keys_like is None else keys_like, SESSION_KEYS, ["link_id"]
            ),
        )
        with_counts = join_counts(df, self.per_link_and_client, SESSION_KEYS)
        with_counts = join_counts(with_counts, self.per_link, ["link_id"])
        return with_counts.fillna(1, ["link_copies", "session_copies"]).selectExpr(
            "*", "link_copies * session_copies AS copies"
        )
