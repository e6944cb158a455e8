"""Tests for CSV parsing, validation and loading, using synthetic valid and malformed files."""

import bz2
import csv
import gzip
import io
import random

import pytest

from tallyhall import DataValidationError, DenyList, Settings
from tallyhall.jobs.csv_intake import ExportStore, read_export
from tallyhall.plans import exports
from tallyhall.queries import csv_exports
from tallyhall.session import temporary_settings
from tallyhall.sources.csv_files import FolderFiles
from tallyhall.sources.stored import read_stored_table
from tests.awkward import write_csv_folder
from tests.support import assert_matches_sql, assert_same_rows, rows_of, stopped_at


def write_csv_files(folder, **texts):
    folder.mkdir(exist_ok=True)
    for name, text in texts.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


@pytest.fixture(params=["whole files", "split files"])
def read_cells(request, spark):
    """Yield a CSV reader that uses whole files or line-based splits of a few hundred bytes."""

    def read(folder):
        max_bytes = 0 if request.param == "split files" else 1 << 20
        records_df = FolderFiles.find(
            spark, folder, whole_file_bytes=max_bytes
        ).records()
        return rows_of(
            exports.explode_cells(records_df).select(
                "file_id", "record_no", "header", "cell"
            )
        )

    spark_conf = {
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.minPartitionNum": "24",
    }
    with temporary_settings(spark, spark_conf):
        yield read


@pytest.fixture
def csv_dir(tmp_path, awkward_tables):
    return write_csv_folder(tmp_path / "exports", awkward_tables["export_files"])


def test_parses_csv_dialect_edge_cases(tmp_path, read_cells):
    text = (
        '\N{BYTE ORDER MARK}" a ",\xa0b\r\n'
        '"x,""y""\r\n\n z",back\\\r\n'
        "  \r\n\n"
        "too,many,\n"
        "short\n"
        '"NA", NA\n'
        '5" nails,"last"'
    )
    assert_same_rows(
        read_cells(
            write_csv_files(
                tmp_path / "a b", **{"empty": "", "f [1]%20": text, "g": " \n"}
            )
        ),
        [
            (2, 1, "a", 'x,"y"\r\n\n z'),
            (2, 1, "b", "back\\"),
            (2, 3, "a", "short"),
            (2, 3, "b", None),
            (2, 4, "a", None),
            (2, 4, "b", " NA"),
            (2, 5, "a", '5" nails'),
            (2, 5, "b", "last"),
        ],
    )


def test_random_cell_values_round_trip(tmp_path, read_cells):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('ab é,"\n\r\\', k=rng.choice([1, 3, 8]))) for _ in "abc"]
        for _ in range(600)
    ]
    records[300][1] = 'a note, "quoted",\n' * 5000
    buffer = io.StringIO()
    csv.writer(buffer).writerows(["abc", *records])
    expected = [
        (1, record_no, header, cell)
        for record_no, record in enumerate(records, 1)
        for header, cell in zip("abc", record)
    ]
    assert_same_rows(
        read_cells(write_csv_files(tmp_path, notes=buffer.getvalue())), expected
    )


def test_unescaped_quotes_do_not_shift_record_boundaries(tmp_path, read_cells):
    rng = random.Random(2)
    # The last line closes a quoted field if one is still open, and is plain text if not.
    text = "a,b,c\n" + "".join(rng.choices('xx,""\n', k=5000)) + '\nx"\n'
    records = [record for record in csv.reader(io.StringIO(text)) if record][1:]
    valid_record_nos = {
        record_no for record_no, record in enumerate(records, 1) if len(record) <= 3
    }
    assert {
        row[1] for row in read_cells(write_csv_files(tmp_path, noise=text))
    } == valid_record_nos


def test_reads_compressed_csv_and_ignores_non_csv_files(tmp_path, read_cells):
    (tmp_path / "links.csv.gz").write_bytes(gzip.compress(b'id\n"a\nb"\n'))
    (tmp_path / "more.csv.bz2").write_bytes(bz2.compress(b"id\nd\n"))
    (tmp_path / "notes.txt").write_text("id\nc\n")
    assert_same_rows(
        read_cells(str(tmp_path)), [(1, 1, "id", "a\nb"), (2, 1, "id", "d")]
    )


@pytest.mark.parametrize(
    "broken", ['"never closed', '"closed\nat last","but not this', '"a""b']
)
def test_unterminated_quote_is_treated_as_literal(tmp_path, read_cells, broken):
    text = f'a,b\n"1\n",2\n{broken}\n' + "".join(
        f"{record_no},x\n" for record_no in range(3, 500)
    )
    cells = read_cells(write_csv_files(tmp_path, broken=text))
    assert {(1, 1, "a", "1\n"), *((1, n, "a", str(n)) for n in range(3, 500))} <= set(
        cells
    )
    assert len(cells) == 2 * 499


def test_wide_file_does_not_affect_other_files(spark, tmp_path):
    wide_header = ",".join(f"h{i}" for i in range(5001))
    folder = write_csv_files(tmp_path, payments_1=wide_header, payments_2="id\n5")
    assert rows_of(csv_exports.drop_listed_columns(spark, folder)) == [(2, 1, "id", 1)]
    headers_df = FolderFiles.find(spark, folder).records().filter("record_no = 0")
    assert len(exports.collect_distinct_headers(headers_df)["payments"]) == 5002


def test_malformed_file_does_not_affect_other_files(tmp_path, read_cells):
    folder = write_csv_files(
        tmp_path,
        payment_links_1='id,id\n1,2\n"never closed\n3,4',
        payment_links_2="id\n5",
    )
    assert [row for row in read_cells(folder) if row[0] == 2] == [(2, 1, "id", "5")]


@pytest.mark.parametrize(
    "name",
    [
        "exports_to_client_summary",
        "exports_to_customer_rollup",
        "infer_export_schema",
        "load_exports",
    ],
)
def test_csv_directory_results_match_archive_results(spark, csv_dir, awkward_dir, name):
    assert_matches_sql(getattr(csv_exports, name)(spark, csv_dir), awkward_dir, name)


def test_rejected_records_are_quarantined(spark, tmp_path):
    folder = write_csv_files(tmp_path / "in", payment_links='id\na\nb,"too\nmany"\nc\n')
    csv_exports.csv_scan(spark, folder, str(tmp_path))
    rejected_row = read_stored_table(spark, str(tmp_path), "rejected_records").first()
    assert rejected_row.file_name.endswith("/payment_links.csv")
    assert (rejected_row.record_no, rejected_row.record) == (2, 'b,"too\nmany"')


def test_strict_validation_reports_errors_per_file(spark, tmp_path):
    folder = write_csv_files(
        tmp_path, checkout_sessions="id\n1", payment_links="id\n", payments=""
    )
    error_pattern = (
        "checkout_sessions.csv lacks required columns: Payment Link ID; "
        ".*payment_links.csv is empty apart from its header; .*payments.csv is empty"
    )
    with pytest.raises(DataValidationError, match=error_pattern):
        csv_exports.validate_exports(spark, folder, strict=True)


def test_incremental_load_adds_only_new_files_and_evolves_schema(spark, tmp_path):
    store = ExportStore(spark, str(tmp_path / "out"))

    def load(**texts):
        store.load(FolderFiles.find(spark, write_csv_files(tmp_path / "in", **texts)))

    load(payment_links_b="id,Name\nl1,One\n", payment_links_c="Name\nTwo\n")
    load()
    with stopped_at(r"files/batch_1_1"):
        load(payment_links_a="NAME,id\nThree,l3\n")
    load(payment_links_d="id,Name\nl1,One\n")

    links_df = ExportStore(spark, str(tmp_path / "out")).tables["payment_links"].read()
    assert links_df.columns == ["file_id", "record_no", "id", "Name", "NAME_2"]
    assert links_df.schema["NAME_2"].metadata == {"header": "NAME"}
    assert_same_rows(
        links_df,
        [
            (1, 1, "l1", "One", None),
            (3, 1, "l3", None, "Three"),
            (4, 1, "l1", "One", None),
        ],
    )
    assert [row.reason for row in store.refused_files().collect()] == [
        "lacks required columns: id"
    ]


def test_rerun_overwrites_stored_results(spark, csv_dir, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    csv_exports.exports_to_customer_rollup(
        spark, csv_dir, output_dir, Settings(postcodes=())
    )
    csv_exports.exports_to_customer_rollup(spark, csv_dir, output_dir)
    rollup_df = read_stored_table(spark, output_dir, "customer_rollup")
    assert_matches_sql(rollup_df, awkward_dir, "exports_to_customer_rollup")
    columns = read_stored_table(spark, output_dir, "prepare_unified").columns
    assert {"Receipt No.", "fee"} <= set(columns)
    assert not {"a`b (metadata)", "link_id", "utm_source"} & set(columns)


def test_supports_custom_timestamp_format(spark, tmp_path):
    text = (
        "id,Created date (UTC),Amount,Customer Email,Card Address Zip,"
        "Customer Name,Payment Link ID\n"
        "p1,01/02/2024 10:00,5,ann@example.test,SE23\n"
        "p2,2024-03-02 10:00,5,ann@example.test,SE23\n"
    )
    folder = write_csv_files(tmp_path, payments=text)
    for time_format, expected_months in ((None, None), ("dd/MM/yyyy HH:mm", 1.0)):
        settings = Settings(time_format=time_format)
        summary_df = csv_exports.exports_to_client_summary(
            spark, folder, settings=settings
        )
        assert summary_df.first().lifetime_months == expected_months


def test_deny_list_is_configurable(spark, tmp_path):
    folder = write_csv_files(
        tmp_path / "in", payments="id,Fee,fee,Note (private)\n1,2,3,4\n"
    )
    settings = Settings(deny_list=DenyList(headers=("Fee",), endings=("(private)",)))
    retained_columns_df = csv_exports.drop_listed_columns(
        spark, folder, str(tmp_path), settings
    )
    assert_same_rows(retained_columns_df, [(1, 1, "id", 1), (1, 2, "fee", 1)])
    assert rows_of(read_stored_table(spark, str(tmp_path), "payments")) == [
        (1, 1, "1", "3")
    ]


def test_infers_types_for_columns_not_in_schema(spark, tmp_path):
    text = "id,Active,Seats,Price,Open,Note,Unused\n007,TRUE,3,1.5,false,1,\n008,,-4,2,True,x,NA\n"
    path = write_csv_files(tmp_path / "in", links=text) + "/links.csv"
    df = read_export(spark, path, "payment_links", str(tmp_path))
    assert (
        " ".join(df.columns) == "row_ord link_id is_active Seats Price Open Note Unused"
    )
    assert_same_rows(
        df,
        [
            (1, "007", True, 3, 1.5, False, "1", None),
            (2, "008", None, -4, 2.0, True, "x", None),
        ],
    )
