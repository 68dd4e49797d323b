"""Run one corpus query on a folder of tables, and store its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import queries
from tillbook.session import build_session
from tillbook.sources.tables import write_table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(prog="python -m tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "--data", required=True, help="folder with the corpus tables"
            )
            subparser.add_argument(
                "--save", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(spark or build_session(), args.data)
    write_table(result, args.save, mode="errorifexists").show()


if __name__ == "__main__":
    main()
