"""Transform CSV export records into cells, file statuses, inferred schemas and typed tables.

Every record includes its file's headers, so columns are resolved by name per row and files with
different layouts can be read in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.errors import DataValidationError
from tallyhall.functions.csv_text import cell_value, split_fields, unquote
from tallyhall.functions.numbers import TYPE_PATTERNS, parse_as, matches_type
from tallyhall.operators.columns import quoted, sql_text
from tallyhall.settings import DenyList
from tallyhall.sources.csv_records import IS_ACCEPTED, FILE_COLUMNS, IS_REJECTED
from tallyhall.sources.layouts import LAYOUTS, PAYMENTS, get_required_headers

RECORD_KEY = ("file_id", "record_no")

_REFUND_HEADER = "Amount Refunded"
_IS_KNOWN_KIND = f"export_kind IN {tuple(LAYOUTS)}"
_MISSING_HEADERS_EXPR = "array_except(CASE export_kind {} ELSE array() END, headers)".format(
    " ".join(
        f"WHEN '{kind}' THEN array({', '.join(map(sql_text, get_required_headers(kind)))})"
        for kind in LAYOUTS
    )
)


def explode_cells(records: DataFrame) -> DataFrame:
    """Return one row per accepted record and header, with the value in ``cell``."""
    return (
        records.filter(IS_ACCEPTED)
        .selectExpr(
            *RECORD_KEY, "export_kind", "posexplode(arrays_zip(headers, fields))"
        )
        .selectExpr(
            *RECORD_KEY,
            "export_kind",
            "pos + 1 AS column_no",
            "col.headers AS header",
            f"{cell_value('col.fields')} AS cell",
        )
    )


def get_header_mapping(records: DataFrame) -> DataFrame:
    """Return one row per file and column, with the raw and trimmed header."""
    raw_headers = F.posexplode(split_fields("record")).alias("place", "field")
    return (
        records.filter("record_no = 0")
        .select("file_id", "headers", raw_headers)
        .selectExpr(
            "file_id",
            "place + 1 AS column_no",
            f"{unquote('field')} AS written_header",
            "headers[place] AS header",
        )
    )


def inspect_records(records: DataFrame) -> DataFrame:
    """Return header rows, rejected records and accepted counts for validation and quarantine."""
    return records.groupBy(
        *FILE_COLUMNS,
        F.expr(f"if({IS_ACCEPTED}, NULL, record_no) AS record_no"),
        F.expr(f"if({IS_REJECTED}, record, NULL) AS record"),
        F.expr("if(record_no = 0, headers, NULL) AS headers"),
    ).agg(F.expr("count(*) AS records"))


def compute_file_statuses(inspection: DataFrame) -> DataFrame:
    """Return one row per file with record counts, a ``passed`` flag and any failure ``reason``."""
    file_counts = inspection.groupBy(*FILE_COLUMNS).agg(
        F.expr("max(headers) AS headers"),
        F.expr("sum(if(record_no IS NULL, records, 0)) AS record_count"),
        F.expr("count_if(record_no > 0) AS rejected_count"),
    )
    reason = f"""CASE WHEN NOT {_IS_KNOWN_KIND} THEN 'is not a known kind of export'
                      WHEN size(headers) = 0 THEN 'is empty'
                      WHEN missing_columns != '' THEN 'lacks required columns: ' || missing_columns
                      WHEN record_count = 0 THEN 'is empty apart from its header' END"""
    return (
        file_counts.selectExpr(
            "*", f"array_join({_MISSING_HEADERS_EXPR}, ',') AS missing_columns"
        )
        .selectExpr("*", f"{reason} AS reason")
        .selectExpr("*", "reason IS NULL AS passed")
    )


def summarize_missing_headers(statuses: DataFrame) -> DataFrame:
    """Count the affected files and records per export kind and missing required header."""
    return (
        statuses.selectExpr("*", f"explode({_MISSING_HEADERS_EXPR}) AS header")
        .groupBy("export_kind", "header")
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("sum(record_count) AS record_count"),
        )
    )


def rejected_records(inspection: DataFrame) -> DataFrame:
    """Return the raw records that have more fields than their file has headers."""
    return inspection.filter("record_no > 0").select(
        *FILE_COLUMNS, "record_no", "record"
    )


def require_valid_files(statuses: DataFrame, max_reported: int = 10) -> None:
    """Raise if any file failed validation, listing up to ``max_reported`` files and reasons."""
    invalid_files = statuses.filter("NOT passed").orderBy("file_id").take(max_reported)
    if invalid_files:
        raise DataValidationError(
            "; ".join(f"{file.file_name} {file.reason}" for file in invalid_files)
        )


def filter_loadable_records(records: DataFrame, kind: str) -> DataFrame:
    """Return the accepted records from valid files of the given export kind.

    An accepted record implies that its file is not empty, so no join to the statuses is needed.
    """
    header_checks = (
        f"array_contains(headers, {sql_text(name)})"
        for name in get_required_headers(kind)
    )
    return records.filter(
        " AND ".join([f"export_kind = '{kind}'", *header_checks, IS_ACCEPTED])
    )


def collect_distinct_headers(files: DataFrame) -> dict[str, list[str]]:
    """Collect the distinct ``headers`` per export kind, ordered by mean column position."""
    header_rows = (
        files.selectExpr("export_kind", "posexplode(headers) AS (place, header)")
        .groupBy("export_kind", "header")
        .agg(F.expr("avg(place) AS place"))
        .orderBy("place", "header")
        .collect()
    )
    headers_by_kind: dict[str, list[str]] = {}
    for kind, header, _ in header_rows:
        headers_by_kind.setdefault(kind, []).append(header)
    return headers_by_kind


def resolve_column_names(
    headers: Iterable[str], taken: Iterable[str] = RECORD_KEY
) -> dict[str, str]:
    """Map headers to column names, adding a numeric suffix on case-insensitive collisions."""
    used = {name.lower() for name in taken} | {""}
    names = {}
    for header in dict.fromkeys(headers):
        candidates = (
            f"{header}_{n}" if n > 1 else header for n in range(1, len(used) + 2)
        )
        names[header] = next(name for name in candidates if name.lower() not in used)
        used.add(names[header].lower())
    return names


def fields_to_columns(
    records: DataFrame, names: Mapping[str, str], *extra_exprs: str
) -> DataFrame:
    """Extract one string column per header, named ``names[header]``; null if a file lacks it.

    Renamed columns store the original header in their metadata.
    """
    # Use higher-order functions: an expression per header is too much code for the JVM to compile.
    headers_expr = f"CAST(array({', '.join(map(sql_text, names))}) AS array<string>)"
    fields_expr = f"transform({headers_expr}, header -> get(fields, places[header]))"
    with_cells = records.selectExpr(
        "*", f"transform({fields_expr}, f -> {cell_value('f')}) AS _cells"
    )
    value_columns = (
        F.get("_cells", index).alias(
            name, metadata=None if name == header else {"header": header}
        )
        for index, (header, name) in enumerate(names.items())
    )
    return with_cells.select(*RECORD_KEY, *value_columns, *map(F.expr, extra_exprs))


def build_typed_table(
    records: DataFrame, kind: str, extra_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply the layout's column names and types to accepted records, adding any extra headers.

    A payments file without a refund column had no refunds, so its refund amount defaults to 0.
    """
    names = {field.header: field.name for field in LAYOUTS[kind]}
    types = {field.header: field.data_type for field in LAYOUTS[kind]} | dict(
        extra_types or {}
    )
    names |= resolve_column_names(
        extra_types or (), taken=[*RECORD_KEY, "row_ord", *names.values()]
    )

    has_refund_column = f"array_contains(headers, '{_REFUND_HEADER}') AS _has_refunds"
    typed_columns = {
        names[header]: parse_as(quoted(names[header]), data_type)
        for header, data_type in types.items()
        if data_type in TYPE_PATTERNS
    }
    if kind == PAYMENTS:
        refund_column = names[_REFUND_HEADER]
        typed_columns[refund_column] = F.when(
            F.col("_has_refunds"), typed_columns[refund_column]
        ).otherwise(0)
    return (
        fields_to_columns(records, names, has_refund_column)
        .withColumns(typed_columns)
        .drop("_has_refunds")
    )


def add_row_order(payments: DataFrame) -> DataFrame:
    """Add a ``row_ord`` sort key that orders typed payments by file, then by record."""
    return payments.withColumn("row_ord", F.struct(*RECORD_KEY))


def infer_schema(records: DataFrame) -> DataFrame:
    """Infer the narrowest type per export kind and header, and flag empty or all-zero columns."""
    checks = {f"is_{name}": matches_type("cell", name) for name in TYPE_PATTERNS}
    checks["is_zero"] = parse_as("cell", "double") == 0
    per_file = (
        explode_cells(records)
        .groupBy("export_kind", "header", "file_id")
        .agg(
            F.count("cell").alias("filled"),
            *(F.min(check).alias(name) for name, check in checks.items()),
        )
    )
    type_cases = " ".join(
        f"WHEN min(is_{name}) THEN '{name}'" for name in TYPE_PATTERNS
    )
    type_expr = f"CASE WHEN sum(filled) = 0 THEN 'empty' {type_cases} ELSE 'string' END"
    return per_file.groupBy("export_kind", "header").agg(
        F.expr("count(*) AS file_count"),
        F.expr("sum(filled) AS filled_cells"),
        F.expr(f"{type_expr} AS inferred_type"),
        F.expr("sum(filled) = 0 OR (min(is_double) AND min(is_zero)) AS droppable"),
    )


def drop_denied_headers(files: DataFrame, deny_list: DenyList) -> DataFrame:
    """Remove names matching the deny list from each file's ``headers``."""
    conditions = [f"header = {sql_text(name)}" for name in deny_list.headers]
    conditions += [
        f"endswith(header, {sql_text(suffix)})" for suffix in deny_list.endings
    ]
    is_denied = " OR ".join(conditions) or "false"
    return files.withColumn(
        "headers", F.expr(f"filter(headers, header -> NOT ({is_denied}))")
    )
