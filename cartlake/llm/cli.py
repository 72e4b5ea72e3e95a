"""Run one corpus job over a folder of Parquet tables, and write its whole result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cartlake.llm import queries
from cartlake.session import build_session
from cartlake.sources.storage import run_folder

JOBS = (
    queries.sentence_span_dedup,
    queries.exact_dedup,
    queries.minhash_dedup,
    queries.suffix_array_dedup,
    queries.language_id,
    queries.url_filter,
    queries.license_scan,
    queries.forest_neighbours,
    queries.source_mix,
    queries.bpe_round_trip,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m cartlake.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.replace("%", "%%"), description=description
        )
        subparser.add_argument("corpus", help="the folder of Parquet tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Intermediate tables are cleaned up even if it fails."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    with run_folder(spark):
        args.job(spark, args.corpus).write.parquet(args.output)
