"""CLI for running corpus operators on a data directory and writing their results."""

import argparse
from collections.abc import Sequence

from appgauge.cli import run_job
from appgauge.llm.queries import JOBS
from appgauge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested jobs sequentially, writing each result to `<output>/<job name>`."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        "appgauge.llm",
        description="Prepare a text corpus for training language models.",
    )
    parser.add_argument(
        "names",
        nargs="+",
        choices=jobs,
        metavar="NAME",
        help=f"any of {', '.join(jobs)}",
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds the corpus tables"
    )
    parser.add_argument("--output", required=True, help="the folder for the results")
    args = parser.parse_args(argv)
    spark = build_session()
    for name in args.names:
        run_job(spark, jobs[name], args.input, args.output, {})


if __name__ == "__main__":
    main()
