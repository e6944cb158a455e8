"""CSV ingestion jobs: validate export files, quarantine invalid records and load valid ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.errors import DataValidationError
from tallyhall.operators.columns import (
    drop_columns_case_sensitive,
    parse_timestamps,
    quoted,
    sql_text,
)
from tallyhall.operators.reshaping import union_all
from tallyhall.plans import customers, exports
from tallyhall.plans.cleaning import TIME_COLUMNS, EnrichmentRules, accept_times
from tallyhall.plans.totals import summarize
from tallyhall.plans.transactions import TRANSACTION_COLUMNS, transactions
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, DenyList, Settings
from tallyhall.sources.csv_files import CsvFiles, FolderFiles
from tallyhall.sources.csv_records import IS_ACCEPTED, IS_REJECTED
from tallyhall.sources.layouts import LAYOUTS, PAYMENTS
from tallyhall.sources.scratch import materialize
from tallyhall.sources.stored import StoredTable, store
from tallyhall.sources.tables import Exports

# Validation status of each file. Rejected files have ``passed`` set to false and a ``reason``.
FILES = "files"
REJECTED_RECORDS = "rejected_records"

# ``row_ord`` packs the record number into the low bits and the file index into the high bits.
_RECORD_BITS = 40


def quarantine(records: DataFrame, output_dir: str) -> None:
    """Write the rejected records with their source file and record number."""
    store(
        exports.rejected_records(records.filter(IS_REJECTED)),
        output_dir,
        REJECTED_RECORDS,
    )


def screen(records: DataFrame, output_dir: str, strict: bool = False) -> DataFrame:
    """Write file statuses and rejected records. If ``strict``, raise when any file is rejected."""
    inspection_df = materialize(exports.inspect_records(records))
    statuses_df, _ = run_concurrently(
        records.sparkSession,
        partial(store, exports.compute_file_statuses(inspection_df), output_dir, FILES),
        partial(
            store, exports.rejected_records(inspection_df), output_dir, REJECTED_RECORDS
        ),
    )
    if strict:
        exports.require_valid_files(statuses_df)
    return statuses_df


def load_exports(files: CsvFiles, output_dir: str) -> Exports:
    """Validate files of every export kind and combine the valid ones into the three raw tables."""
    records = files.records()

    def load_export(kind: str) -> DataFrame:
        return materialize(
            exports.build_typed_table(
                exports.filter_loadable_records(records, kind), kind
            )
        )

    _, payments, sessions, links = run_concurrently(
        records.sparkSession,
        partial(screen, records, output_dir),
        *(partial(load_export, kind) for kind in Exports._fields),
    )
    return Exports(exports.add_row_order(payments), sessions, links)


def read_export(
    spark: SparkSession, path: str, kind: str, output_dir: str
) -> DataFrame:
    """Read one export from a CSV file, directory or glob, with the columns present in its files.

    Types of columns outside the layout are inferred from all their values. Any rejected file
    raises an error, and rejected records are written to ``output_dir``.
    """
    records = FolderFiles.find(spark, path, kind=kind).records()
    headers = exports.collect_distinct_headers(
        screen(records, output_dir, strict=True)
    ).get(kind)
    if not headers:
        raise DataValidationError(f"{kind} is empty: there is no CSV file at {path}")

    extra_types = dict.fromkeys(_get_extra_headers(kind, headers), "string")
    if extra_types:
        inferred_df = exports.infer_schema(records).filter(
            F.col("header").isin(list(extra_types))
        )
        extra_types.update(inferred_df.select("header", "inferred_type").collect())
    typed_df = exports.build_typed_table(
        exports.filter_loadable_records(records, kind), kind, extra_types
    )
    row_ord = f"shiftleft(file_id - 1, {_RECORD_BITS}) + record_no AS row_ord"
    missing_columns = [
        field.name for field in LAYOUTS[kind] if field.header not in headers
    ]
    return materialize(
        drop_columns_case_sensitive(
            typed_df.selectExpr(row_ord, "*"), [*exports.RECORD_KEY, *missing_columns]
        )
    )


def load_payments(files: CsvFiles, output_dir: str) -> DataFrame:
    """Validate the payments files and write their records to a single typed ``payments`` table."""
    records = _payment_records(files)
    typed_df = exports.build_typed_table(
        exports.filter_loadable_records(records, PAYMENTS), PAYMENTS
    )
    stored_df, _ = run_concurrently(
        records.sparkSession,
        partial(store, parse_timestamps(typed_df, TIME_COLUMNS), output_dir, PAYMENTS),
        partial(screen, records, output_dir),
    )
    return stored_df


def summarize_clients(
    files: CsvFiles, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and write ``transactions`` and ``client_summary`` from raw export files."""
    combined_exports = load_exports(files, output_dir).transform(
        accept_times, settings.time_format
    )
    joined_df = transactions(combined_exports, EnrichmentRules.of(settings))
    joined_df = joined_df.select(*exports.RECORD_KEY, *TRANSACTION_COLUMNS).drop(
        "row_ord"
    )
    return store(
        summarize(store(joined_df, output_dir, "transactions")),
        output_dir,
        "client_summary",
    )


def roll_up_customers(
    files: CsvFiles, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and write ``prepare_unified`` and ``customer_rollup`` from raw payments files."""
    records = _payment_records(files)
    headers = exports.collect_distinct_headers(
        screen(records, output_dir).filter("passed")
    )
    extra_types = dict.fromkeys(
        _get_extra_headers(PAYMENTS, headers.get(PAYMENTS, [])), "string"
    )
    typed_df = exports.build_typed_table(
        exports.filter_loadable_records(records, PAYMENTS), PAYMENTS, extra_types
    )
    payments = accept_times(
        exports.add_row_order(materialize(typed_df)), settings.time_format
    )

    rules = EnrichmentRules.of(settings)
    unified_df = customers.prepare_unified(payments, rules, settings.deny_list).drop(
        "row_ord"
    )
    rollup_df, _ = run_concurrently(
        records.sparkSession,
        partial(
            store,
            customers.customer_rollup(payments, rules),
            output_dir,
            "customer_rollup",
        ),
        partial(store, unified_df, output_dir, "prepare_unified"),
    )
    return rollup_df


def store_without_denied_columns(
    files: CsvFiles, output_dir: str, deny_list: DenyList = DEFAULT_SETTINGS.deny_list
) -> DataFrame:
    """Write payments without deny-listed columns and return non-null counts by file and column."""
    records = _payment_records(files)
    headers_df = exports.drop_denied_headers(records.filter("record_no = 0"), deny_list)
    non_empty_files_df = records.filter(IS_ACCEPTED).select("file_id").distinct()
    headers_df = headers_df.select("file_id", "export_kind", "headers")
    headers_df = materialize(headers_df.join(non_empty_files_df, "file_id"))
    header_mapping = exports.resolve_column_names(
        exports.collect_distinct_headers(headers_df).get(PAYMENTS, [])
    )
    stored_df = store(
        exports.fields_to_columns(records.filter(IS_ACCEPTED), header_mapping),
        output_dir,
        PAYMENTS,
    )

    count_exprs = (
        f"{sql_text(header)}, count({quoted(name)})"
        for header, name in header_mapping.items()
    )
    counts_df = stored_df.groupBy("file_id").agg(
        F.expr(f"CAST(map({', '.join(count_exprs)}) AS map<string, bigint>) AS filled")
    )
    return (
        headers_df.join(counts_df, "file_id")
        .selectExpr("file_id", "filled", "posexplode(headers) AS (place, header)")
        .selectExpr(
            "file_id",
            "place + 1 AS column_no",
            "header",
            "filled[header] AS filled_cells",
        )
    )


class ExportStore:
    """Stores one table of string values per export kind, adding columns as the schema evolves.

    Each load commits the file manifest last. A file is therefore reloaded only if its load was
    interrupted, in which case the retry overwrites the previous attempt.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.files = StoredTable(spark, f"{output_dir}/{FILES}")
        self.rejected_records = StoredTable(spark, f"{output_dir}/{REJECTED_RECORDS}")
        self.tables = {
            kind: StoredTable(spark, f"{output_dir}/{kind}") for kind in LAYOUTS
        }

    def load(self, files: CsvFiles) -> None:
        """Incrementally load files that have not been processed yet."""
        last_version = self.files.version
        records = (
            files if last_version is None else files.not_in(self.files.read())
        ).records()
        inspection_df = materialize(exports.inspect_records(records))
        if last_version is not None and inspection_df.isEmpty():
            return

        version = 0 if last_version is None else last_version + 1
        statuses_df = exports.compute_file_statuses(inspection_df)
        headers = exports.collect_distinct_headers(statuses_df.filter("passed"))
        run_concurrently(
            records.sparkSession,
            partial(
                self.rejected_records.append,
                exports.rejected_records(inspection_df),
                version,
            ),
            *(
                partial(self._append, records, k, headers.get(k, []), version)
                for k in self.tables
            ),
        )
        self.files.append(statuses_df, version)
        self.files.compact()

    def refused_files(self) -> DataFrame:
        """Return the files that failed validation, with the rejection reason."""
        return (
            self.files.read()
            .filter("NOT passed")
            .select("file_id", "file_name", "reason")
        )

    def per_file(self) -> DataFrame:
        """Return each file's status with its counts of stored records and non-null cells."""
        cell_counts_df = union_all(
            _count_non_null_cells(table.read()) for table in self.tables.values()
        )
        file_counts_df = cell_counts_df.groupBy("file_id").agg(
            F.expr("count(*) AS records_stored"), F.expr("sum(filled) AS filled_cells")
        )
        return self.files.read().join(file_counts_df, "file_id", "left").fillna(0)

    def per_kind(self) -> DataFrame:
        """Return file, record, column and non-null cell counts for each export kind."""
        column_count_cases = " ".join(
            f"WHEN '{kind}' THEN {len(_get_header_mapping(table))}"
            for kind, table in self.tables.items()
        )
        return (
            self.per_file()
            .groupBy("export_kind")
            .agg(
                F.expr("count_if(passed) AS files_loaded"),
                F.expr("count_if(NOT passed) AS files_refused"),
                F.expr("sum(records_stored) AS records_loaded"),
                F.expr("sum(if(passed, rejected_count, 0)) AS records_rejected"),
                F.expr(
                    f"CASE export_kind {column_count_cases} ELSE 0 END AS column_count"
                ),
                F.expr("sum(filled_cells) AS filled_cells"),
            )
        )

    def _append(
        self, records: DataFrame, kind: str, headers: Sequence[str], version: int
    ) -> None:
        header_mapping = _get_header_mapping(self.tables[kind])
        new_headers = (header for header in headers if header not in header_mapping)
        header_mapping |= exports.resolve_column_names(
            new_headers, taken=[*exports.RECORD_KEY, *header_mapping.values()]
        )
        self.tables[kind].append(
            exports.fields_to_columns(
                exports.filter_loadable_records(records, kind), header_mapping
            ),
            version,
        )


def _payment_records(files: CsvFiles) -> DataFrame:
    return files.records().filter(f"export_kind = '{PAYMENTS}'")


def _get_extra_headers(kind: str, headers: Sequence[str]) -> list[str]:
    known_headers = {field.header for field in LAYOUTS[kind]}
    return [header for header in headers if header not in known_headers]


def _get_header_mapping(table: StoredTable) -> dict[str, str]:
    """Return the mapping from CSV header to column name for the table's current schema."""
    fields = table.schema()[len(exports.RECORD_KEY) :] if table.exists() else []
    return {field.metadata.get("header", field.name): field.name for field in fields}


def _count_non_null_cells(df: DataFrame) -> DataFrame:
    data_columns = ", ".join(map(quoted, df.columns[len(exports.RECORD_KEY) :]))
    return df.selectExpr(
        "file_id", f"size(array_compact(array({data_columns}))) AS filled"
    )
