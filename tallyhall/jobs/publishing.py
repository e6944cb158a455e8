"""Publish transactions partitioned by payment month, so each month can be rebuilt independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.times import UNKNOWN_MONTH, month_label
from tallyhall.operators.columns import (
    parse_timestamps,
    select_existing_columns,
    trim_headers,
)
from tallyhall.plans.cleaning import DEFAULT_RULES, EnrichmentRules
from tallyhall.plans.transactions import (
    TRANSACTION_COLUMNS,
    require_non_empty_exports,
    transactions,
)
from tallyhall.sources.stored import PartitionedTable
from tallyhall.sources.tables import Exports

MONTH = "payment_month"


class MonthlyTransactions:
    """A transactions table partitioned by month. Readers never see a partially written partition."""

    def __init__(
        self, spark: SparkSession, path: str, rules: EnrichmentRules = DEFAULT_RULES
    ) -> None:
        self.table = PartitionedTable(spark, path, MONTH)
        self._rules = rules

    def publish_all(self, exports: Exports) -> None:
        """Overwrite all monthly partitions."""
        require_non_empty_exports(exports)
        self.table.replace(self._rows(exports))

    def publish_month(self, exports: Exports, month: str) -> None:
        """Overwrite one partition (``YYYY-MM`` or ``unknown``), joining only that month's payments."""
        payments = trim_headers(exports.payments)
        if month != UNKNOWN_MONTH and ("created", "string") in payments.dtypes:
            # A filter on the raw string is pushed down to the scan; one on the parsed timestamp is not.
            payments = payments.filter(F.col("created").startswith(month))
        payments = parse_timestamps(payments, ["created"])
        month_exports = exports._replace(
            payments=payments.filter(month_label("created") == month)
        )
        self.table.replace_partition(month, self._rows(month_exports))

    def latest_month(self) -> str | None:
        """Return the latest published month other than ``unknown``, or None if there is none."""
        return max(self.table.partitions().keys() - {UNKNOWN_MONTH}, default=None)

    def describe(self) -> DataFrame:
        """Return the row count, payment count and total amount for each stored month."""
        return (
            self.table.read()
            .groupBy(MONTH)
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("count(DISTINCT row_ord) AS payment_rows"),
                F.expr("coalesce(sum(amount), 0) AS amount_total"),
            )
        )

    def _rows(self, exports: Exports) -> DataFrame:
        joined_df = select_existing_columns(
            transactions(exports, self._rules), TRANSACTION_COLUMNS
        )
        return joined_df.withColumn(MONTH, month_label("created"))
