"""The command line: refresh, rebuild and validate a warehouse, and query it."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.analytics.views import READING_ORDER, VIEWS
from hearthmart.feeds import FEEDS
from hearthmart.plans.region_marts import publish_marts
from hearthmart.plans.warehouse import NoRunLog, Warehouse
from hearthmart.quality.suite import validate
from hearthmart.reports.figures import REPORTS
from hearthmart.reports.service import AccessDenied, Caller, answer_request
from hearthmart.session import start_session
from hearthmart.sources.landed import Landed, read_communities
from hearthmart.sources.storage import output_folder

EXIT_VALIDATION_FAILED = 1
EXIT_REFUSED = 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(Warehouse(spark or start_session(), args.warehouse), args) or 0
    except (AccessDenied, NoRunLog) as exc:
        print(exc, file=sys.stderr)
        return EXIT_REFUSED


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    communities = read_communities(warehouse.spark, args.communities)
    _print_json(warehouse.refresh(args.exports, communities, dict(args.prefix)).run_log)


def _rebuild(warehouse: Warehouse, args: argparse.Namespace) -> None:
    _print_json(
        warehouse.rebuild(Landed.from_parquet(warehouse.spark, args.tables)).run_log
    )


def _validate(warehouse: Warehouse, args: argparse.Namespace) -> int:
    report = validate(warehouse)
    verdict = report.document()["verdict"]
    _print_json(verdict | {"report": report.path})
    return 0 if verdict["safe_to_approve"] else EXIT_VALIDATION_FAILED


def _view(warehouse: Warehouse, args: argparse.Namespace) -> None:
    sort_cols = [F.expr(column).asc_nulls_last() for column in READING_ORDER[args.name]]
    _output_result(warehouse.current().view(args.name).orderBy(*sort_cols), args)


def _files(warehouse: Warehouse, args: argparse.Namespace) -> None:
    _output_result(
        warehouse.current()
        .files()
        .orderBy(F.col("status") == "unchanged", "status", "file_name"),
        args,
    )


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    with output_folder(warehouse.spark, warehouse.root, "marts") as folder:
        published = publish_marts(warehouse.current().star, folder)
    print(f"Published in {folder}")
    _output_result(published.orderBy("region", "table_name"), args)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    warehouse.current().register_views()
    _output_result(warehouse.spark.sql(args.statement), args)


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    result = answer_request(
        warehouse.current().star,
        args.name,
        Caller(args.role, args.caller_region, args.caller_community),
        community_id=args.community,
        region=args.region,
        start_date=args.start,
        end_date=args.end,
        period_date=args.period,
    )
    _output_result(result, args)


def _print_json(document: dict) -> None:
    print(json.dumps(document, indent=2))


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(args.rows, truncate=False)


def _parse_feed_prefix(text: str) -> tuple[str, str]:
    feed_name, _, prefix = text.partition("=")
    if not prefix or feed_name not in (feed.name for feed in FEEDS):
        raise argparse.ArgumentTypeError(
            f"expected FEED=PREFIX with one of: {', '.join(f.name for f in FEEDS)}"
        )
    return feed_name, prefix


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, returns_rows: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument("warehouse", help="the warehouse folder")
        if returns_rows:
            subparser.add_argument(
                "--output",
                help="write all rows to this new folder instead of showing the first",
            )
            subparser.add_argument(
                "--format", choices=("parquet", "csv", "json"), default="parquet"
            )
            subparser.add_argument(
                "--rows", type=int, default=50, help="how many rows to show"
            )
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, "land new and revised CSV exports and rebuild all tables"
    )
    refresh_parser.add_argument(
        "--exports", required=True, help="the folder that exports are dropped in"
    )
    refresh_parser.add_argument(
        "--communities",
        required=True,
        help="the master list, as Parquet or a .csv file",
    )
    refresh_parser.add_argument(
        "--prefix",
        type=_parse_feed_prefix,
        action="append",
        default=[],
        metavar="FEED=PREFIX",
        help="how a feed's file names start, if not with the feed's name",
    )

    rebuild_parser = add_command(
        "rebuild", _rebuild, "rebuild all tables from feeds that are landed as Parquet"
    )
    rebuild_parser.add_argument(
        "--tables", required=True, help="the folder with the input tables"
    )

    add_command("validate", _validate, "check the last refresh and write a report")
    add_command(
        "files",
        _files,
        "show what the last refresh made of each export file",
        returns_rows=True,
    )
    add_command(
        "publish", _publish, "write a star schema for each region", returns_rows=True
    )
    add_command("view", _view, "show a standard view", returns_rows=True).add_argument(
        "name", choices=VIEWS
    )
    add_command(
        "sql", _sql, "query the star tables and views", returns_rows=True
    ).add_argument("statement")

    report_parser = add_command(
        "report", _report, "answer one report request", returns_rows=True
    )
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument("--role", required=True, help="the caller's role")
    report_parser.add_argument(
        "--caller-region", help="the region that a regional director leads"
    )
    report_parser.add_argument(
        "--caller-community", help="the community that an executive director leads"
    )
    report_parser.add_argument("--community", help="limit the report to this community")
    report_parser.add_argument("--region", help="limit the report to this region")
    report_parser.add_argument(
        "--start", type=date.fromisoformat, help="first day to include"
    )
    report_parser.add_argument(
        "--end", type=date.fromisoformat, help="last day to include"
    )
    report_parser.add_argument(
        "--period",
        type=date.fromisoformat,
        help="last day of the twelve months of move-outs",
    )
    return parser
