"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clinicmart.llm import queries
from clinicmart.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m clinicmart.llm", description="Spark jobs on a training corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in queries.JOBS:
        command = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        command.add_argument("source", help="a folder of Parquet tables")
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder instead of showing it",
        )
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    result_df = options.job(spark or build_session(), options.source)
    if options.save is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(options.save)


if __name__ == "__main__":
    main()
