"""Run a corpus job on an input directory and save the full result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tillbook.catalog import get_module_jobs
from tillbook.llm import jobs
from tillbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m tillbook.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in get_module_jobs(jobs).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary)
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--save", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.input).write.parquet(args.save)


if __name__ == "__main__":
    main()
