"""End-to-end analysis job that reads the three exports and writes eight result tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhall.errors import DataValidationError
from tallyhall.jobs.csv_intake import read_export
from tallyhall.jobs.training import train_and_evaluate
from tallyhall.models.inputs import LABEL
from tallyhall.operators.columns import trim_headers
from tallyhall.operators.contingency import (
    run_chi_square_tests,
    build_contingency_table,
)
from tallyhall.operators.profiling import approx_profile_columns
from tallyhall.operators.reshaping import local_table, union_all
from tallyhall.operators.validation import require_columns
from tallyhall.plans import clients, customers
from tallyhall.plans.cleaning import CLASS_COLUMNS, EnrichmentRules, accept_times
from tallyhall.plans.transactions import (
    PreparedExports,
    require_non_empty_exports,
    with_used_columns,
)
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.csv_files import CSV_FILES, literal_path
from tallyhall.sources.layouts import LAYOUTS
from tallyhall.sources.stored import StoredTable, store
from tallyhall.sources.tables import Exports

log = logging.getLogger(__name__)

# Maps each result table to its monetary amount column, if any.
RESULTS = {
    "transactions": "amount",
    "client_summary": "total_amount_paid",
    "model_dataset": "total_amount_paid",
    "train_and_evaluate": None,
    "prepare_unified": "amount",
    "customer_rollup": "total_amount_paid",
    "correlation_matrix": None,
    "chi_square": None,
}


def run_analysis(
    spark: SparkSession,
    payments: DataFrame | str,
    checkout_sessions: DataFrame | str,
    payment_links: DataFrame | str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Build the tables in ``RESULTS``, write each to its own subdirectory and return them by name.

    Each export is a DataFrame or a path to CSV files. Existing results in ``output_dir`` are
    reused, so calling this again resumes an interrupted run. Raises ``DataValidationError`` if the
    directory holds a run with different settings or input. If a step fails, steps that do not
    depend on it still complete.
    """

    def load_export(kind: str, export: DataFrame | str) -> DataFrame:
        if not isinstance(export, DataFrame):
            export = read_export(
                spark, str(export), kind, f"{output_dir}/intake/{kind}"
            )
        export = trim_headers(export)
        require_columns(
            export, (field.name for field in LAYOUTS[kind] if field.required), kind
        )
        return export

    sources = list(zip(Exports._fields, (payments, checkout_sessions, payment_links)))
    fingerprints = run_concurrently(
        spark, *(partial(_fingerprint_export, spark, export) for _, export in sources)
    )
    provenance = {"settings": asdict(settings), "input": fingerprints}
    _validate_provenance(spark, output_dir, provenance)
    exports = Exports(
        *run_concurrently(spark, *(partial(load_export, *source) for source in sources))
    )
    require_non_empty_exports(exports)

    run = _AnalysisRun(
        exports.transform(accept_times, settings.time_format), output_dir, settings
    )
    for name, value in provenance.items():
        run.once(name, local_table, spark, [[json.dumps(value)]], "json string")
    run_concurrently(spark, run.by_client, run.by_account)
    return {name: run.results[name] for name in RESULTS}


def chi_square_by_postcode(summary: DataFrame, output_dir: str) -> DataFrame:
    """Run a chi-square test of missed payments by postcode and write its ``contingency_table``."""
    contingency_df = store(
        build_contingency_table(summary, ["postcode"], LABEL),
        output_dir,
        "contingency_table",
    )
    return run_chi_square_tests(contingency_df, ["postcode"]).drop("attribute")


def describe_results(results: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and, where applicable, the total amount of each result table."""
    return union_all(
        results[name].selectExpr(
            f"'{name}' AS result",
            "count(*) AS row_count",
            f"{f'coalesce(sum({amount_col}), 0)' if amount_col else 'double(NULL)'} AS amount_total",
        )
        for name, amount_col in RESULTS.items()
    )


def _fingerprint_export(spark: SparkSession, export: DataFrame | str) -> list[int]:
    """Fingerprint an export from its file paths, sizes and modification times.

    DataFrame fingerprints also include the row count. Content is hashed only for DataFrames that
    are not backed by files.
    """

    def compute_checksum(df: DataFrame) -> list[int]:
        return list(df.selectExpr("count(*)", "sum(hash(*))").first())

    if not isinstance(export, DataFrame):
        files_df = spark.read.load(str(export), "binaryFile", pathGlobFilter=CSV_FILES)
        return compute_checksum(files_df.drop("content"))
    if not (paths := export.inputFiles()):
        return compute_checksum(export)
    files_df = spark.read.load(list(map(literal_path, paths)), "binaryFile")
    return [*compute_checksum(files_df.drop("content")), export.count()]


def _validate_provenance(
    spark: SparkSession, output_dir: str, provenance: dict[str, object]
) -> None:
    for name, value in provenance.items():
        table = StoredTable(spark, f"{output_dir}/{name}")
        if table.exists() and table.read().first().json != json.dumps(value):
            raise DataValidationError(f"{output_dir} holds a run with other {name}")


class _AnalysisRun:
    """Runs the independent analysis branches. Each step reads the previous step's stored output."""

    def __init__(self, exports: Exports, output_dir: str, settings: Settings) -> None:
        self.spark = exports.payments.sparkSession
        self.exports = exports
        self.output_dir = output_dir
        self.settings = settings
        self.rules = EnrichmentRules.of(settings)
        self.results: dict[str, DataFrame] = {}

    def once(
        self, name: str, build: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        """Return the named table, building and writing it only if it does not already exist."""
        table = StoredTable(self.spark, f"{self.output_dir}/{name}")
        self.results[name] = (
            table.read() if table.exists() else table.replace(build(*args))
        )
        return self.results[name]

    def lacks(self, *names: str) -> bool:
        return not all(
            StoredTable(self.spark, f"{self.output_dir}/{n}").exists() for n in names
        )

    def by_client(self) -> None:
        prepared = PreparedExports.of(self.exports, self.rules)
        if self.lacks("transactions", "model_dataset"):
            prepared = prepared.shared()
        run_concurrently(
            self.spark, partial(self.join, prepared), partial(self.model, prepared)
        )

    def join(self, prepared: PreparedExports) -> None:
        transactions_df = self.once("transactions", with_used_columns, prepared)
        if log.isEnabledFor(logging.INFO):
            dtypes = dict(transactions_df.dtypes)
            top_null_columns = (
                approx_profile_columns(transactions_df)
                .orderBy("null_count", ascending=False)
                .take(10)
            )
            lines = (
                f"{name} ({dtypes[name]}): {null_count} of {row_count} null, about {distinct_count} distinct"
                for name, row_count, null_count, distinct_count in top_null_columns
            )
            log.info("Emptiest transaction columns: %s", "; ".join(lines))

    def model(self, prepared: PreparedExports) -> None:
        dataset = self.once("model_dataset", clients.dataset_of, prepared)
        run_concurrently(
            self.spark, partial(self.train, dataset), partial(self.summarize, dataset)
        )

    def train(self, dataset: DataFrame) -> None:
        models_dir = f"{self.output_dir}/models"
        self.once(
            "train_and_evaluate", train_and_evaluate, dataset, models_dir, self.settings
        )

    def summarize(self, dataset: DataFrame) -> None:
        summary = self.once(
            "client_summary", dataset.drop, "monthly_payment", *CLASS_COLUMNS
        )
        self.once("chi_square", chi_square_by_postcode, summary, self.output_dir)
        row_count = summary.count()
        log.info("Client summary: %d rows, %d columns", row_count, len(summary.columns))
        log.info("Model dataset: %d rows, %d columns", row_count, len(dataset.columns))

    def by_account(self) -> None:
        payments = self.exports.payments
        rules = self.rules
        deny_list = self.settings.deny_list
        unified_df = self.once(
            "prepare_unified", customers.prepare_unified, payments, rules, deny_list
        )
        rollup_df = self.once(
            "customer_rollup", customers.rollup_of_unified, unified_df, payments, rules
        )
        self.once("correlation_matrix", customers.correlation_matrix, rollup_df)
