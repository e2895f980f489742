"""Run a corpus query on a data folder and save its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from linernotes.llm import queries
from linernotes.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m linernotes.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            description = inspect.getdoc(query)
            summary = description.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(
                name, help=summary, description=description
            )
            subparser.add_argument(
                "data_dir", help="the folder that holds the corpus tables"
            )
            subparser.add_argument("save", help="a new folder for the result")
            subparser.add_argument(
                "--master", help="Spark master; by default that of spark-submit"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data_dir).write.parquet(args.save)


if __name__ == "__main__":
    main()
