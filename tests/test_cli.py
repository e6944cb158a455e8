"""Tests for the CLI and settings parsing."""

import json
from datetime import datetime

import pytest

from tallyhall import DenyList, Settings
from tallyhall.cli import main
from tallyhall.queries import get_query_catalog
from tests.awkward import write_tables
from tests.support import assert_matches_sql


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(get_query_catalog())
    assert all(line.endswith(".") for line in lines)


def test_saves_query_result_as_parquet(spark, tiny_dir, tmp_path):
    assert (
        main(["query", "outcome_by_postcode", tiny_dir, "--save", f"{tmp_path}/result"])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), tiny_dir, "outcome_by_postcode"
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "client_summary",
            {"postcode": "N16", "first_payment": datetime(2024, 2, 3, 10)},
        ),
        ("outcome_by_postcode", {"postcode": "N16", "active": 1}),
        (
            "customer_rollup",
            {"postcode_outward": "N16", "last_payment": datetime(2024, 2, 3, 10)},
        ),
        (
            "refresh_client_summary",
            {"postcode": "N16", "first_payment": datetime(2024, 2, 3, 10)},
        ),
        (
            "stream_client_summary",
            {"postcode": "N16", "first_payment": datetime(2024, 2, 3, 10)},
        ),
    ],
)
def test_passes_settings_to_queries(spark, tmp_path, name, expected):
    payment = {
        "row_ord": 1,
        "payment_id": "p",
        "customer_name": "Kim",
        "zip": "N16 5AA",
    }
    data_dir = write_tables(
        tmp_path, payments=[{**payment, "created": "03.02.2024 10"}]
    )
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"postcodes": ["N16"], "time_format": "dd.MM.yyyy HH"}')
    assert (
        main(
            [
                "query",
                name,
                data_dir,
                f"--settings={settings_path}",
                f"--save={tmp_path}/out",
            ]
        )
        == 0
    )
    assert (
        expected.items()
        <= spark.read.parquet(f"{tmp_path}/out").first().asDict().items()
    )


def test_rejects_unsupported_query_option(tiny_dir):
    with pytest.raises(SystemExit, match="client_summary takes no output_dir"):
        main(["query", "client_summary", tiny_dir, "--output", "unused"])


@pytest.mark.usefixtures("spark")
def test_invalid_data_prints_error_and_exits_nonzero(tmp_path, capsys):
    export_path = tmp_path / "export.csv"
    export_path.write_text("id,Payment Link ID\n1,2\n")
    input_args = [
        f"--{name}={export_path}" for name in ("payments", "sessions", "links")
    ]
    assert main(["analyze", *input_args, f"--output={tmp_path}/out"]) == 1
    assert "export.csv lacks required columns: Amount," in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_missing_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert main(["query", "clean_payments", str(tmp_path)]) == 1
    assert "payments.parquet" in capsys.readouterr().err


def test_reports_unknown_setting_by_name(tmp_path, capsys):
    (tmp_path / "settings.json").write_text('{"sead": 7}')
    with pytest.raises(SystemExit):
        main(
            ["query", "model_inputs", "unused", f"--settings={tmp_path}/settings.json"]
        )
    assert "sead" in capsys.readouterr().err


def test_settings_are_read_from_json():
    values = json.loads(
        '{"seed": 7, "postcodes": ["N1"], "deny_list": {"headers": ["Fee"]}}'
    )
    expected = Settings(seed=7, postcodes=("N1",), deny_list=DenyList(headers=("Fee",)))
    assert Settings.from_mapping(values) == expected
    with pytest.raises(ValueError, match="test_share"):
        Settings(test_share=25)
