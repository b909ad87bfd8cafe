"""Run the capture service, or one of the ready-made plans."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.config import load_config
from rowtide.plans import (
    capture,
    changes,
    delivery,
    monitoring,
    offsets,
    schemas,
    streams,
    tables,
    topic,
    transactions,
    upkeep,
)
from rowtide.service import Service
from rowtide.session import build_session

_PLAN_MODULES = (
    capture,
    offsets,
    delivery,
    topic,
    changes,
    tables,
    schemas,
    upkeep,
    monitoring,
    transactions,
    streams,
)
_RESTART_DELAY_SECONDS = 5


def plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def _list(_arguments: argparse.Namespace) -> None:
    for name, plan in plans().items():
        print(f"{name}: {inspect.getdoc(plan)}")


def _run(arguments: argparse.Namespace) -> None:
    result_df = plans()[arguments.plan](
        _get_or_create_session(arguments), arguments.data_dir
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _serve(arguments: argparse.Namespace) -> None:
    spark = _get_or_create_session(arguments)
    service = Service(spark, load_config(spark, arguments.config))
    if arguments.once:
        service.run_once().raise_failures()
        return
    while True:
        service.start()
        time.sleep(_RESTART_DELAY_SECONDS)


def _get_or_create_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(arguments.master)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``rowtide`` command-line interface."""
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="describe every plan").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser(
        "run", help="run a plan on a folder of Parquet tables"
    )
    run_parser.add_argument("plan", choices=plans(), metavar="plan")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result; without one, its first rows are shown",
    )
    run_parser.set_defaults(command=_run)

    serve_parser = subparsers.add_parser(
        "serve", help="capture tables and deliver their changes"
    )
    serve_parser.add_argument("config", help="a TOML file")
    serve_parser.add_argument(
        "--once", action="store_true", help="stop when nothing is left to do"
    )
    serve_parser.set_defaults(command=_serve)

    logging.basicConfig(level=logging.WARNING)
    arguments = parser.parse_args(argv)
    arguments.command(arguments)
