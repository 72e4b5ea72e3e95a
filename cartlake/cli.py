"""Ingest, clean and analyze an online shop's exports. The exit status is 0 only if the command succeeded."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.errors import LakeError
from cartlake.jobs import SNAPSHOT_JOBS, STREAMS
from cartlake.plans.batch import BatchJob
from cartlake.plans.retries import StageRetryPolicies
from cartlake.quality.audits import audit_outputs
from cartlake.quality.drift import detect_schema_drift
from cartlake.quality.profiles import infer_column_types
from cartlake.session import build_session
from cartlake.sources.compaction import TARGET_FILE_BYTES, compact_table
from cartlake.sources.lake import Lake
from cartlake.sources.landing import land_files, raw_inventory
from cartlake.sources.raw_files import scan_raw_files
from cartlake.sources.storage import run_folder
from cartlake.streaming.feeds import (
    MAX_FILES_PER_BATCH,
    REFRESH_SECONDS,
    Feeds,
    await_all,
)

log = logging.getLogger(__name__)


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=70)


def _get_job_options(job: Callable, **options: object) -> dict[str, object]:
    """Return the options that are set and that the job's signature accepts."""
    parameters = inspect.signature(job).parameters
    return {
        name: value
        for name, value in options.items()
        if value is not None and name in parameters
    }


def _ingest_exports(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy the CSV files of an export folder to the raw zone, and verify that all arrived."""
    _write_or_show(land_files(spark, arguments.source, arguments.lake), arguments)


def _list_raw_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the files in the raw zone with their sizes."""
    _write_or_show(raw_inventory(spark, arguments.lake), arguments)


def _inspect_raw_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show which raw files load, and which required columns they lack."""
    files = scan_raw_files(spark, Lake(spark, arguments.lake).raw_zone)
    _write_or_show(
        infer_column_types(files) if arguments.types else files.report(), arguments
    )


def _check_schema_drift(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Detect schema drift in the raw files since the previous check."""
    _write_or_show(
        detect_schema_drift(
            spark,
            arguments.source or Lake(spark, arguments.lake).raw_zone,
            arguments.lake,
        ),
        arguments,
    )


def _compact_table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact the small files in each partition of a Parquet table."""
    _write_or_show(
        compact_table(spark, arguments.table, arguments.target_bytes), arguments
    )


def _run_batch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the batch job: load the raw zone, clean it, derive the metrics and publish them all."""
    retry_policies = (
        StageRetryPolicies().without_delays()
        if arguments.no_retry_delay
        else StageRetryPolicies()
    )
    report = BatchJob(
        spark, arguments.lake, arguments.as_of, arguments.date_format, retry_policies
    ).run()
    if not report.ok:
        raise LakeError(
            report.error or f"could not write {', '.join(report.write_errors)}"
        )


def _audit_outputs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Read the published outputs back, and show their row counts and control totals."""
    _write_or_show(audit_outputs(spark, arguments.lake), arguments)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run streaming queries that update tables as files arrive in the lake's drop zone."""
    trigger_seconds = None if arguments.once else arguments.every
    feeds = Feeds(
        Lake(spark, arguments.lake),
        trigger_seconds,
        arguments.max_files,
        arguments.date_format,
    )
    stream_jobs = [STREAMS[name] for name in arguments.names]
    await_all(
        query
        for job in stream_jobs
        for query in job(feeds, **_get_job_options(job, as_of=arguments.as_of))
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a report, check, model or table job on a folder of Parquet exports."""
    job = SNAPSHOT_JOBS[arguments.name]
    options = _get_job_options(
        job,
        lake_root=arguments.lake,
        as_of=arguments.as_of,
        cutoff=arguments.cutoff,
        day_first=arguments.day_first,
    )
    _write_or_show(job(spark, arguments.snapshot, **options), arguments)


def _format_job_help(jobs: dict[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    lake_args, output_args, as_of_args, date_format_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake_args.add_argument("--lake", required=True, help="the root of the lake")
    output_args.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to print"
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    as_of_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day at which ages and recency are counted",
    )
    date_format_args.add_argument(
        "--date-format",
        help="a format such as D/M/YYYY, a Spark datetime pattern, 'infer' or 'infer-day-first'",
    )

    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("land", _ingest_exports, lake_args, output_args).add_argument(
        "source", help="the export folder"
    )
    add_command("inventory", _list_raw_files, lake_args, output_args)
    add_command("inspect", _inspect_raw_files, lake_args, output_args).add_argument(
        "--types", action="store_true", help="show column types"
    )
    add_command("drift", _check_schema_drift, lake_args, output_args).add_argument(
        "source", nargs="?", help="a folder other than the raw zone"
    )
    run_parser = add_command("run", _run_batch, lake_args, as_of_args, date_format_args)
    run_parser.add_argument(
        "--no-retry-delay", action="store_true", help="try failed stages again at once"
    )
    add_command("audit", _audit_outputs, lake_args, output_args)
    compact_parser = add_command("compact", _compact_table, output_args)
    compact_parser.add_argument("table", help="the table's folder")
    compact_parser.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of a merged file",
    )

    stream_parser = add_command(
        "stream", _run_stream, lake_args, as_of_args, date_format_args
    )
    stream_parser.add_argument(
        "names",
        nargs="+",
        choices=STREAMS,
        metavar="name",
        help="one of the streams below",
    )
    stream_parser.add_argument(
        "--every", type=int, default=REFRESH_SECONDS, help="seconds between batches"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="take what has arrived, then stop"
    )
    stream_parser.add_argument(
        "--max-files",
        type=int,
        default=MAX_FILES_PER_BATCH,
        help="files of a feed per batch",
    )

    job_parser = add_command("job", _run_job, as_of_args, output_args)
    job_parser.add_argument(
        "name", choices=SNAPSHOT_JOBS, metavar="name", help="one of the jobs below"
    )
    job_parser.add_argument("snapshot", help="the folder of Parquet exports")
    job_parser.add_argument(
        "--lake",
        help="where the job keeps its tables and models; by default they are not kept",
    )
    job_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="the day before which a model learns"
    )
    job_parser.add_argument(
        "--day-first",
        action="store_true",
        help="read ambiguous dates with the day first",
    )
    for command_parser, jobs in ((stream_parser, STREAMS), (job_parser, SNAPSHOT_JOBS)):
        command_parser.epilog, command_parser.formatter_class = (
            _format_job_help(jobs),
            argparse.RawDescriptionHelpFormatter,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    try:
        with run_folder(spark):
            arguments.action(spark, arguments)
    except LakeError as error:
        log.error("%s", error)
        return 1
    return 0
