"""The command line: run the topic-graph job from a settings file, any other job by name, or SQL."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from topicloom import plans
from topicloom.plans.publishing import import_edge_list
from topicloom.plans.topic_graph import run_job
from topicloom.session import build_session
from topicloom.settings import InvalidSettings, read_settings
from topicloom.sources.inputs import Inputs, Locations
from topicloom.sources.sinks import NotAnOutput
from topicloom.sources.tables import SCHEMAS, SchemaMismatch

Action = Callable[[SparkSession], DataFrame]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``topicloom.plans`` that take ``spark`` and ``source``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (importlib.import_module(module.name) for module in module_infos)
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "source"]
    }


def run_sql(spark: SparkSession, statement: str, locations: Locations) -> DataFrame:
    """Register the source tables referenced in ``statement`` as temp views, then run it."""
    for name in SCHEMAS:
        if re.search(rf"\b{name}\b", statement, re.IGNORECASE):
            Inputs(spark, locations).table(name).createOrReplaceTempView(name)
    return spark.sql(statement)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Settings are validated before Spark starts."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    try:
        result_df = _build_action(args)(build_session(args.master))
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.show, truncate=60)
    except (InvalidSettings, NotAnOutput, SchemaMismatch, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


def _build_action(args: argparse.Namespace) -> Action:
    if args.command == "run":
        settings = read_settings(args.settings)
        return lambda spark: run_job(spark, settings)
    if args.command == "import-edges":
        return lambda spark: import_edge_list(spark, args.path, output=args.output)

    locations = (
        read_settings(args.settings).locations
        if args.settings
        else Locations(args.tables)
    )
    if args.command == "sql":
        return lambda spark: run_sql(spark, args.statement, locations)
    job = discover_jobs()[args.name]
    parameters = dict(args.parameters)
    defaults = job.__kwdefaults__ or {}
    if unknown := sorted(parameters.keys() - defaults):
        supported = ", ".join(defaults) or "no parameters"
        raise InvalidSettings(
            f"{args.name} takes {supported}, not {', '.join(unknown)}"
        )
    if "day" in defaults:
        parameters.setdefault("day", date.today())
    for name, value in parameters.items():
        if isinstance(value, dict) and dataclasses.is_dataclass(defaults[name]):
            parameters[name] = dataclasses.replace(defaults[name], **value)
    return lambda spark: job(spark, locations, **parameters)


def _parameter(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, reading the value as a Python literal and falling back to a string.

    A dict value overrides individual fields of a settings dataclass.
    """
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )
    common_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the returned rows to this new Parquet folder",
    )
    common_parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print otherwise"
    )
    source_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", metavar="FOLDER", help="folder of Parquet tables"
    )
    source_group.add_argument(
        "--settings", metavar="FILE", help="settings file that names the sources"
    )

    parser = argparse.ArgumentParser(prog="topicloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    commands.add_parser(
        "run", parents=[common_parser], help="run the topic-graph job"
    ).add_argument("settings")
    job_parser = commands.add_parser(
        "job", parents=[source_parser], help="run a job by name"
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument(
        "parameters", nargs="*", type=_parameter, metavar="parameter=value"
    )
    commands.add_parser(
        "sql", parents=[source_parser], help="run Spark SQL on the source tables"
    ).add_argument("statement")
    edges_parser = commands.add_parser(
        "import-edges",
        parents=[common_parser],
        help="read edge lists in the old unquoted format",
    )
    edges_parser.add_argument("path")
    edges_parser.add_argument("output")
    return parser
