"""Run a corpus job from the command line and write its result as Parquet to a new directory."""

import argparse
from collections.abc import Sequence

from monthwise.llm.jobs import REPORTS
from monthwise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="monthwise.llm", description="Training-data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in REPORTS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "source",
            help="folder with documents.parquet, or whichever tables the job reads",
        )
        subparser.add_argument("target", help="folder to create for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"monthwise {args.job.__name__}")
    args.job(spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
