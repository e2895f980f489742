"""Command-line interface. See ``python -m linernotes --help``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linernotes.errors import CatalogError
from linernotes.jobs import publishing
from linernotes.jobs.flat_catalog import (
    build_flat_catalog,
    get_catalog_status,
    reload_dump,
)
from linernotes.jobs.nested_catalog import build_nested_catalog, merge_into_catalog
from linernotes.jobs.refreshing import refresh_from_files
from linernotes.jobs.xml_conversion import convert_xml
from linernotes.plans.registry import Plan, all_plans, topic_of
from linernotes.schemas.flat import FLAT_TABLES
from linernotes.schemas.nested import DOCUMENT_SCHEMAS
from linernotes.session import build_session
from linernotes.sources.budget import MAX_BAD_DUMP_RECORDS, MAX_BAD_JSON_RECORDS
from linernotes.sources.lines import read_lines_in_order
from linernotes.sources.xml_documents import read_xml_records
from linernotes.storage.warehouse import Warehouse
from linernotes.streaming.watchers import STREAM_NAMES, build_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a plan on a directory of staged tables or on an existing warehouse."""
    return all_plans()[args.plan](spark, args.data_dir, **dict(args.options))


def _build_flat(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the flat catalogue from a directory of twenty dumps."""
    warehouse = Warehouse(spark, args.warehouse)
    return build_flat_catalog(
        warehouse, args.dump_dir, args.max_bad, args.only, args.in_parts
    )


def _reload_flat(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reload one table of an existing flat catalogue from its dump files."""
    warehouse = Warehouse(spark, args.warehouse)
    return reload_dump(warehouse, args.table, args.files, args.max_bad, args.in_parts)


def _flat_status(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarize the stored load reports and audits of each flat table."""
    return get_catalog_status(Warehouse(spark, args.warehouse))


def _build_nested(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the nested catalogue from JSON files."""
    warehouse = Warehouse(spark, args.warehouse)
    return build_nested_catalog(
        warehouse, args.artists, args.labels, args.max_bad, args.in_parts
    )


def _refresh_nested(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply JSON and XML files to the nested catalogue, and list the changes in the views."""
    return refresh_from_files(
        Warehouse(spark, args.warehouse), args.artists, args.labels
    )


def _convert_xml(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert XML files to JSON files that build-nested can load."""
    results = convert_xml(
        read_xml_records(spark, args.files, args.kind), args.kind, args.to
    )
    return results.groupBy("converted").count()


def _merge_labels(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a batch of JSON files into the labels of an existing nested catalogue."""
    lines = read_lines_in_order(spark, args.files)
    merged = merge_into_catalog(Warehouse(spark, args.warehouse), lines)
    return merged.groupBy("origin").count()


def _publish_dashboards(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the dashboard views over an existing flat catalogue."""
    return publishing.publish_dashboards(Warehouse(spark, args.warehouse))


def _publish_overlap(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the views that compare the existing flat and nested catalogues."""
    return publishing.publish_overlap(Warehouse(spark, args.warehouse))


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on new files in the inbox directory, resuming where it last stopped."""
    stream = build_stream(Warehouse(spark, args.warehouse), args.job, args.inbox)
    stream.start(args.every).awaitTermination()
    return stream.read()


def _option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linernotes")
    commands = parser.add_subparsers(dest="name", required=True, metavar="command")
    commands.add_parser("plans", help="List the plans that run can execute.")
    commands.add_parser(
        "describe", help="Explain a plan and its options."
    ).add_argument("plan")

    def add_command(
        name: str, command: Command, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=30, help="rows to print unless saving"
        )
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="root folder of the warehouse"
            )
        return subparser

    run = add_command("run", _run, needs_warehouse=False)
    run.add_argument("plan")
    run.add_argument("data_dir")
    run.add_argument("options", nargs="*", type=_option, metavar="name=value")

    flat = add_command("build-flat", _build_flat)
    flat.add_argument("dump_dir")
    flat.add_argument(
        "--only",
        nargs="+",
        choices=FLAT_TABLES,
        metavar="TABLE",
        help="reload just these tables",
    )

    nested = add_command("build-nested", _build_nested)
    nested.add_argument("--artists", nargs="+", required=True)
    nested.add_argument("--labels", nargs="+", required=True)

    reload = add_command("reload-flat", _reload_flat)
    reload.add_argument("table", choices=FLAT_TABLES, metavar="table")
    reload.add_argument("files", nargs="+")
    add_command("flat-status", _flat_status)

    refresh = add_command("refresh-nested", _refresh_nested)
    refresh.add_argument("--artists", nargs="+", default=())
    refresh.add_argument("--labels", nargs="+", default=())

    for load_parser, max_bad in (
        (flat, MAX_BAD_DUMP_RECORDS),
        (reload, MAX_BAD_DUMP_RECORDS),
        (nested, MAX_BAD_JSON_RECORDS),
    ):
        load_parser.add_argument(
            "--max-bad", type=int, default=max_bad, help="malformed lines per file"
        )
        load_parser.add_argument(
            "--in-parts", action="store_true", help="take each folder as one file"
        )

    xml = add_command("convert-xml", _convert_xml, needs_warehouse=False)
    xml.add_argument("kind", choices=DOCUMENT_SCHEMAS)
    xml.add_argument("files", nargs="+")
    xml.add_argument(
        "--to", required=True, help="folder for the JSON and the malformed records"
    )

    add_command("merge-labels", _merge_labels).add_argument("files", nargs="+")
    add_command("publish-dashboards", _publish_dashboards)
    add_command("publish-overlap", _publish_overlap)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_NAMES)
    stream.add_argument("inbox")
    stream.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    return parser


def _find_plan(parser: argparse.ArgumentParser, name: str) -> Plan:
    if name not in all_plans():
        parser.error(f"there is no plan {name!r}; 'linernotes plans' lists them")
    return all_plans()[name]


def _validate_plan_args(parser: argparse.ArgumentParser, args: Arguments) -> None:
    """Reject an unknown plan or option before starting a Spark session."""
    plan = _find_plan(parser, args.plan)
    try:
        inspect.signature(plan).bind(None, args.data_dir, **dict(args.options))
    except TypeError as error:
        parser.error(f"{args.plan}: {error}")


def _print_plans() -> None:
    for topic, plans in groupby(all_plans().values(), topic_of):
        print(f"{topic}:")
        for plan in plans:
            print(f"  {plan.__name__:32}{inspect.getdoc(plan).splitlines()[0]}")


def _describe_plan(plan: Plan) -> None:
    _, _, *options = inspect.signature(plan).parameters.values()
    defaults = [
        f"{o.name}={json.dumps(o.default)}" for o in options if o.default is not o.empty
    ]
    print(f"{inspect.getdoc(plan)}\n\nOptions: {' '.join(defaults) or 'none'}")


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.name == "plans":
        _print_plans()
        return 0
    if args.name == "describe":
        _describe_plan(_find_plan(parser, args.plan))
        return 0
    if args.name == "run":
        _validate_plan_args(parser, args)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("linernotes").setLevel(logging.INFO)
    try:
        result = args.command(build_session(args.master), args)
    except (CatalogError, AnalysisException) as error:
        print(f"linernotes: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
    return 0
