"""CLI for the corpus tools: run a predefined report and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sortroom.llm import queries
from sortroom.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the report selected by the command-line arguments."""
    parser = argparse.ArgumentParser("sortroom.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if (
            not name.startswith("_")
            and "sf_dir" in inspect.signature(report).parameters
        ):
            summary = inspect.getdoc(report).partition("\n")[0]
            subparser = subparsers.add_parser(name, help=summary.replace("%", "%%"))
            subparser.add_argument(
                "--data", required=True, help="folder with documents.parquet"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
