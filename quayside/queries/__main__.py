"""``python -m quayside.queries``: list the built-in jobs and reports, or run one."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside import queries
from quayside.session import build_session

ROWS_TO_SHOW = 20


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in this package with the signature ``(spark, data_dir)``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__)
    return {
        name: function
        for module in modules
        if not module.name.startswith("_")
        for name, function in vars(
            importlib.import_module(f"{queries.__name__}.{module.name}")
        ).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = discover_queries()
    parser = argparse.ArgumentParser(prog="python -m quayside.queries")
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, function in queries_by_name.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__.splitlines()[0], description=function.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of recorded inputs")
        subparser.add_argument(
            "output",
            nargs="?",
            help="a new folder for the result; without it the first rows are shown",
        )
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](
        build_session(f"quayside {args.name}"), args.data_dir
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(ROWS_TO_SHOW)


if __name__ == "__main__":
    main()
