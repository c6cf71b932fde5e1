"""Command-line interface to run reports and jobs, execute SQL queries and inspect published tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from rxbeat.briefs import ROWS_PER_SECTION, render_brief
from rxbeat.catalog import CATALOG, SECTIONS
from rxbeat.jobs.rebuild import rebuild
from rxbeat.jobs.warehouse import register_views
from rxbeat.session import build_session, size_shuffles
from rxbeat.settings import Settings
from rxbeat.sources.schema import PRESCRIPTIONS
from rxbeat.sources.star import Star
from rxbeat.sources.store import Release, publish


def _parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as TOML (number, boolean, timestamp) and falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _open_star(arguments: argparse.Namespace) -> Star:
    settings = Settings.from_toml(arguments.settings) if arguments.settings else None
    star = Star.open(
        build_session(arguments.master), arguments.source, settings, strict=True
    )
    # The feed may have no files yet. Jobs that require prescriptions raise their own error if they are missing.
    with suppress(AnalysisException):
        size_shuffles(star.raw(PRESCRIPTIONS))
    return star


def _output_result(
    result_df: DataFrame, name: str, arguments: argparse.Namespace
) -> None:
    if arguments.output:
        release = publish(
            result_df.sparkSession,
            arguments.output,
            {name: result_df},
            arguments.format,
        )
        print(*release.paths(name), sep="\n")
    else:
        result_df.show(arguments.rows, truncate=False)


def _list(_: argparse.Namespace) -> int:
    for title, entries in SECTIONS.items():
        print(title)
        for entry in entries:
            print(
                f"  {entry.__name__:<28}{inspect.getdoc(entry).splitlines()[0].replace('``', '')}"
            )
    return 0


def _run(arguments: argparse.Namespace) -> int:
    entry = CATALOG[arguments.name]
    parameters = dict(arguments.parameters)
    if arguments.target:
        parameters["target"] = arguments.target
    accepted = list(inspect.signature(entry).parameters)[2:]
    if unknown := sorted(parameters.keys() - accepted):
        raise SystemExit(
            f"{arguments.name} has no {', '.join(unknown)}; it takes {', '.join(accepted) or 'nothing'}"
        )
    star = _open_star(arguments)
    result_df = entry(star.spark, star, **parameters)
    _output_result(result_df, arguments.name, arguments)
    return result_df.first().exit_code if "exit_code" in result_df.columns else 0


def _rebuild(arguments: argparse.Namespace) -> int:
    star = _open_star(arguments)
    options = {
        "load": arguments.load,
        "waive_gate": arguments.waive_gate,
        "run_id": arguments.run_id,
    }
    log_df = rebuild(star.spark, star, arguments.target, **options)
    log_df.show(log_df.count(), truncate=False)
    latest_validation = (
        log_df.filter("stage = 'validate'").orderBy("attempt", ascending=False).first()
    )
    return int(latest_validation.status == "failed")


def _sql(arguments: argparse.Namespace) -> int:
    star = _open_star(arguments)
    register_views(star.spark, star)
    for target in arguments.targets:
        Release(star.spark, target).register()
    _output_result(star.spark.sql(arguments.query), "result", arguments)
    return 0


def _open_release(arguments: argparse.Namespace) -> Release:
    release = Release(build_session(arguments.master), arguments.target)
    if not release.tables:
        raise SystemExit(f"no table is published in {arguments.target}")
    return release


def _tables(arguments: argparse.Namespace) -> int:
    release = _open_release(arguments)
    current_paths = (
        f"{name}\t{path}"
        for name in sorted(release.tables)
        for path in release.paths(name)
    )
    for line in release.superseded() if arguments.superseded else current_paths:
        print(line)
    return 0


def _brief(arguments: argparse.Namespace) -> int:
    print(render_brief(_open_release(arguments), arguments.rows))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    spark_args = argparse.ArgumentParser(add_help=False)
    spark_args.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    input_args = argparse.ArgumentParser(add_help=False, parents=[spark_args])
    input_args.add_argument(
        "--source",
        required=True,
        help="folder of raw extracts, processed tables or the warehouse",
    )
    input_args.add_argument(
        "--settings", help="TOML file that overrides business settings"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="publish the whole result in this folder instead of printing its start",
    )
    output_args.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="file format for --output",
    )
    output_args.add_argument("--rows", type=int, default=50, help="rows to print")

    parser = argparse.ArgumentParser(
        prog="rxbeat", description="Commercial analytics for field sales, on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the reports and jobs").set_defaults(
        handler=_list
    )

    run_parser = subparsers.add_parser(
        "run", parents=[input_args, output_args], help="run a report or job by name"
    )
    run_parser.add_argument("name", choices=CATALOG, metavar="name")
    run_parser.add_argument(
        "--target", help="folder in which a job publishes its tables"
    )
    run_parser.add_argument(
        "--set",
        dest="parameters",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    run_parser.set_defaults(handler=_run)

    rebuild_parser = subparsers.add_parser(
        "rebuild",
        parents=[input_args],
        help="clean, validate and load; exit 1 at a failed gate",
    )
    rebuild_parser.add_argument(
        "--target",
        required=True,
        help="folder for the processed tables, checks and warehouse",
    )
    rebuild_parser.add_argument(
        "--no-load", dest="load", action="store_false", help="stop after validation"
    )
    rebuild_parser.add_argument(
        "--waive-gate", action="store_true", help="load even if checks fail"
    )
    rebuild_parser.add_argument(
        "--run-id",
        default="",
        help="a new one repeats all stages even if the source is unchanged",
    )
    rebuild_parser.set_defaults(handler=_rebuild)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[input_args, output_args],
        help="query the cleaned tables and vw_* KPI views",
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--with",
        dest="targets",
        action="append",
        default=[],
        help="also query this target's tables",
    )
    sql_parser.set_defaults(handler=_sql)

    tables_parser = subparsers.add_parser(
        "tables",
        parents=[spark_args],
        help="print the folders of a target's current tables",
    )
    tables_parser.add_argument("target")
    tables_parser.add_argument(
        "--superseded",
        action="store_true",
        help="print the folders that are no longer used instead",
    )
    tables_parser.set_defaults(handler=_tables)

    brief_parser = subparsers.add_parser(
        "brief", parents=[spark_args], help="print what a job published as Markdown"
    )
    brief_parser.add_argument("target")
    brief_parser.add_argument(
        "--rows", type=int, default=ROWS_PER_SECTION, help="rows per section"
    )
    brief_parser.set_defaults(handler=_brief)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rxbeat").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return arguments.handler(arguments)
