"""Command-line interface: ``python -m tallyhall``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException

from tallyhall.errors import DataValidationError
from tallyhall.jobs.analysis import describe_results, run_analysis
from tallyhall.queries import get_query_catalog
from tallyhall.session import build_session
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.streaming.exports import stream_csv_folder
from tallyhall.streaming.running import Sink


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On missing or invalid input, print an error and return exit status 1."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log = logging.getLogger("tallyhall")
    previous_level = log.level
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except DataValidationError as error:
        return _report_error(error)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return _report_error(error.getMessage())
    finally:
        log.setLevel(previous_level)
    return 0


def _report_error(error: object) -> int:
    print(f"tallyhall: {error}", file=sys.stderr)
    return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhall", description="Payment and churn analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    list_parser = subparsers.add_parser("list", help="name and describe the queries")
    list_parser.set_defaults(command=_list_queries)

    analyze_parser = subparsers.add_parser(
        "analyze", help="run the whole analysis on three CSV exports"
    )
    for export in ("payments", "sessions", "links"):
        analyze_parser.add_argument(
            f"--{export}", required=True, help="a CSV file, folder or glob"
        )
    analyze_parser.add_argument(
        "--output", required=True, help="the folder for the results"
    )
    analyze_parser.add_argument(
        "--settings", type=_load_settings, default=DEFAULT_SETTINGS, help="a JSON file"
    )
    analyze_parser.set_defaults(command=_run_analyze)

    query_parser = subparsers.add_parser("query", help="run one query")
    query_parser.add_argument("name", choices=get_query_catalog(), metavar="name")
    query_parser.add_argument("data_dir", help="the folder that holds the input")
    query_parser.add_argument(
        "--output", dest="output_dir", help="the folder for what the query stores"
    )
    query_parser.add_argument("--settings", type=_load_settings, help="a JSON file")
    query_parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    query_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    query_parser.set_defaults(command=_run_query)

    watch_parser = subparsers.add_parser(
        "watch", help="load CSV exports as they land in a folder"
    )
    watch_parser.add_argument("landing_dir")
    watch_parser.add_argument(
        "--output", required=True, help="the folder for the loaded tables"
    )
    watch_parser.add_argument(
        "--every", help='such as "5 minutes"; without it, load once and stop'
    )
    watch_parser.set_defaults(command=_run_watch)
    return parser


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _list_queries(_arguments: argparse.Namespace) -> None:
    for name, query in sorted(get_query_catalog().items()):
        print(f"{name:<28} {inspect.getdoc(query).splitlines()[0]}")


def _run_analyze(arguments: argparse.Namespace) -> None:
    exports = (arguments.payments, arguments.sessions, arguments.links)
    results = run_analysis(
        build_session(), *exports, arguments.output, arguments.settings
    )
    describe_results(results).show(truncate=False)


def _run_query(arguments: argparse.Namespace) -> None:
    query = get_query_catalog()[arguments.name]
    cli_options = {"output_dir": arguments.output_dir, "settings": arguments.settings}
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"tallyhall: {arguments.name} takes no {' or '.join(sorted(unsupported))}"
        )

    result = query(build_session(), arguments.data_dir, **options)
    if arguments.save:
        result.write.save(arguments.save, arguments.format, header=True, escape='"')
    else:
        result.show(truncate=False)


def _run_watch(arguments: argparse.Namespace) -> None:
    sink = Sink(arguments.output, arguments.every)
    files = stream_csv_folder(build_session(), arguments.landing_dir, sink).finish()
    files.groupBy("export_kind", "passed").count().show(truncate=False)
