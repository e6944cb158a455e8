"""Incrementally update the stored payments and the client summary derived from them.

A table's version is its high-water mark: the last ``update_ord`` applied to it. Each run resumes
where the previous one ended, regardless of how that run was batched.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators.columns import drop_null_keys
from tallyhall.plans.cleaning import (
    DEFAULT_RULES,
    EnrichmentRules,
    clean,
    enrich_payments,
)
from tallyhall.plans.clients import compute_client_totals
from tallyhall.plans.totals import with_labels
from tallyhall.plans.transactions import JoinFanout
from tallyhall.plans.versions import (
    VERSION_ORDER_COLUMNS,
    get_original_versions,
    get_updated_versions,
    get_latest_versions,
)
from tallyhall.session import run_concurrently
from tallyhall.sources.stored import KeyedTable, StoredTable

# The version of a table before any update has been applied.
INITIAL_VERSION = -(2**63)


class CurrentPayments:
    """Stores the latest version of each payment by ID. Rows without an ID are quarantined."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = KeyedTable(
            spark, f"{output_dir}/payments", ["payment_id"], "client_id"
        )
        self.quarantine = StoredTable(spark, f"{output_dir}/payments_without_id")

    def start_from(self, payments: DataFrame) -> None:
        """Run the initial load, skipping tables that already exist."""
        versions = get_original_versions(payments)

        def initialize_table(table: StoredTable, df: DataFrame) -> None:
            if not table.exists():
                table.replace(df, INITIAL_VERSION)

        run_concurrently(
            payments.sparkSession,
            partial(
                initialize_table, self.quarantine, versions.filter("payment_id IS NULL")
            ),
            partial(initialize_table, self.table, get_latest_versions(versions)),
        )

    def catch_up(
        self,
        updates: DataFrame,
        num_batches: int = 3,
        after_each: Callable[[], None] = lambda: None,
    ) -> None:
        """Merge the updates received since the last run, in batches of roughly equal size."""
        versions = get_updated_versions(updates)
        for end_version in self._batch_ends(versions, num_batches):
            run_concurrently(
                updates.sparkSession,
                partial(self._set_aside, versions, end_version),
                partial(self._merge, versions, end_version),
            )
            after_each()

    def _batch_ends(self, versions: DataFrame, num_batches: int) -> list[int]:
        high_water_mark = min(self.table.version, self.quarantine.version)
        percentiles = ", ".join(
            f"{batch / num_batches}D" for batch in range(1, num_batches + 1)
        )
        bounds_df = versions.filter(f"source_ord > {high_water_mark}").selectExpr(
            f"percentile_approx(source_ord, array({percentiles}))", "max(source_ord)"
        )
        approx_ends, max_ord = bounds_df.first()
        return (
            []
            if max_ord is None
            else sorted({*(min(end, max_ord) for end in approx_ends), max_ord})
        )

    def _merge(self, versions: DataFrame, end_version: int) -> None:
        if not self.table.has_reached(end_version):
            batch = clean(
                _get_pending_versions(versions, self.table, end_version).filter(
                    "payment_id IS NOT NULL"
                )
            )
            self.table.merge(
                batch, end_version, newest_by=VERSION_ORDER_COLUMNS, track="client_id"
            )
            self.table.compact()

    def _set_aside(self, versions: DataFrame, end_version: int) -> None:
        if not self.quarantine.has_reached(end_version):
            batch = _get_pending_versions(versions, self.quarantine, end_version)
            self.quarantine.append(batch.filter("payment_id IS NULL"), end_version)


class IncrementalSummary:
    """A stored client summary, updated incrementally from the merges into ``CurrentPayments``."""

    def __init__(
        self,
        payments: CurrentPayments,
        fanout: JoinFanout,
        output_dir: str,
        rules: EnrichmentRules = DEFAULT_RULES,
    ) -> None:
        self._payments = payments.table
        self._copies = fanout
        self._rules = rules
        self.table = KeyedTable(
            payments.table.spark, f"{output_dir}/client_summary", ["client_id"]
        )

    def catch_up(self) -> None:
        """Create the summary if it is missing; otherwise recompute the clients affected by each merge.

        This includes the previous client of a reassigned payment, whose rows may be deleted.
        """
        if not self.table.exists():
            self.table.replace(
                self._summary_of(self._payments.read()), self._payments.version
            )
        for version in self._payments.batch_versions(after=self.table.version):
            affected_clients = drop_null_keys(
                self._payments.touched(version, "client_id"), ["client_id"]
            )
            summary_df = self._summary_of(self._payments.read(among=affected_clients))
            self.table.upsert(summary_df, version, cleared=affected_clients)
            self.table.compact()

    def _summary_of(self, payments: DataFrame) -> DataFrame:
        return with_labels(
            compute_client_totals(enrich_payments(payments, self._rules), self._copies)
        )


def _get_pending_versions(
    versions: DataFrame, table: StoredTable, end_version: int
) -> DataFrame:
    return versions.filter(
        f"source_ord > {table.version} AND source_ord <= {end_version}"
    )
