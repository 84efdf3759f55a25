"""Run a corpus operator and write its report to a new Parquet table."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from minutegauge.llm.queries import REPORTS
from minutegauge.sources.workspace import tidy_workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and clean up its intermediate files."""
    parser = ArgumentParser(prog="python -m minutegauge.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        subparser.add_argument("corpus", help="the folder of Parquet tables")
        subparser.add_argument("output", help="a new folder for the report")
        subparser.set_defaults(report=report)
    arguments = parser.parse_args(argv)

    builder = SparkSession.builder.appName("minutegauge").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    with tidy_workspace(spark):
        arguments.report(spark, arguments.corpus).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
