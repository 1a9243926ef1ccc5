"""Command-line interface. Arguments are validated before Spark starts, so an invalid one produces no output files."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import STANDARD_PROGRAMME, Programme
from cohortwatch.functions.times import parse_cutoff
from cohortwatch.jobs.catalogue import JOBS
from cohortwatch.plans.exports import (
    export_detail_bases,
    export_monitoring_bases,
    read_exported_base,
)
from cohortwatch.plans.feed_intake import build_base_from_feed
from cohortwatch.plans.intake import build_base_from_uploads
from cohortwatch.plans.upload_sync import UploadSync
from cohortwatch.reports.participation import cohort_means, participation_report
from cohortwatch.reports.quality import preview
from cohortwatch.sources.csv_lines import read_lines
from cohortwatch.sources.folders import write_table
from cohortwatch.sources.scenarios import SCENARIO_LABELS, STAGE_LABELS
from cohortwatch.sources.tables import open_course
from cohortwatch.streaming.landing import CsvLandingJob

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

MAX_DISPLAY_ROWS = 100
DATA_DIR_HELP = "folder with the course's CSV files or Parquet tables"


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export each scenario's monitoring base as CSV."""
    return export_monitoring_bases(
        open_course(spark, args.data_dir), args.out_dir, args.cutoff, args.labels
    )


def export_detail(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export each legacy stage's detail base as CSV."""
    return export_detail_bases(
        open_course(spark, args.data_dir), args.out_dir, args.labels
    )


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print per-item participation for one scenario or stage label."""
    course = open_course(spark, args.data_dir)
    logs_by_label = course.sparse_pairs([args.label]) or course.dense_pairs(
        [args.label]
    )
    if not logs_by_label:
        raise SystemExit(
            f"{args.data_dir} has no complete pair of logs for {args.label}"
        )
    return participation_report(course.roster(), logs_by_label[args.label])


def inspect_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print an exported base's schema and preview its first rows."""
    base = read_exported_base(spark, args.path)
    base.printSchema()
    return preview(base)


def from_uploads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build and export a monitoring base from directories of uploaded CSV files, quarantining invalid lines."""
    lines = read_lines(spark, args.folders)
    return cohort_means(
        build_base_from_uploads(
            lines, args.out_dir, args.cutoff, args.sessions, args.assignments
        )
    )


def sync_uploads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally sync stored logs and progress with a directory of event CSV files."""
    sync = UploadSync(spark, args.out_dir, Programme(args.sessions, args.assignments))
    changes = sync.sync_folder(args.folder, args.verify)
    print(
        "Files:",
        ", ".join(
            f"{len(files)} {change_type}"
            for change_type, files in changes._asdict().items()
        ),
    )
    return sync.progress()


def from_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a monitoring base from saved pages of the platform's JSON event feed, quarantining invalid records."""
    _, base = build_base_from_feed(
        open_course(spark, args.data_dir).roster(),
        args.folder,
        args.out_dir,
        args.cutoff,
    )
    return cohort_means(base)


def land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest the event CSV files added to a landing directory since the last run."""
    job = CsvLandingJob(spark, args.out_dir)
    job.start(args.folder, args.every).awaitTermination()
    return job.read()


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in job on a directory of Parquet tables."""
    result = JOBS[args.job](spark, args.data_dir, **_get_job_options(args))
    return write_table(result, args.save) if args.save else result


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="cohortwatch", description="Participation monitoring for online courses."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Command, **options) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, **options
        )
        sub.set_defaults(action=action)
        return sub

    def add_cutoff(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--cutoff",
            type=_parse_cutoff_arg,
            metavar="YYYY-MM-DD",
            help="count only events from before this day",
        )

    for name, action, labels in (
        ("export", export, SCENARIO_LABELS),
        ("export-detail", export_detail, STAGE_LABELS),
    ):
        sub = add_command(name, action)
        sub.add_argument("data_dir", help=DATA_DIR_HELP)
        sub.add_argument("--out-dir", required=True)
        sub.add_argument("--labels", nargs="+", default=labels)
        if action is export:
            add_cutoff(sub)

    sub = add_command("report", report)
    sub.add_argument("data_dir", help=DATA_DIR_HELP)
    sub.add_argument("--label", default=SCENARIO_LABELS[0])

    add_command("inspect", inspect_export).add_argument("path")

    sub = add_command("from-uploads", from_uploads)
    sub.add_argument("folders", nargs="+")
    sub.add_argument("--out-dir", required=True)
    sub.add_argument("--sessions", type=int, help="by default the highest in the files")
    sub.add_argument(
        "--assignments", type=int, help="by default the highest in the files"
    )
    add_cutoff(sub)

    sub = add_command("sync-uploads", sync_uploads)
    sub.add_argument("folder")
    sub.add_argument("--out-dir", required=True)
    sub.add_argument("--sessions", type=int, default=STANDARD_PROGRAMME.sessions)
    sub.add_argument("--assignments", type=int, default=STANDARD_PROGRAMME.assignments)
    sub.add_argument(
        "--verify",
        action="store_true",
        help="also read the files whose size and time are unchanged",
    )

    sub = add_command("from-feed", from_feed)
    sub.add_argument("folder")
    sub.add_argument("data_dir", help="folder with the course's roster")
    sub.add_argument("--out-dir", required=True)
    add_cutoff(sub)

    sub = add_command("land", land)
    sub.add_argument("folder")
    sub.add_argument("--out-dir", required=True)
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, such as '1 minute'",
    )

    jobs_help = "\n".join(
        f"  {name}: {job.__doc__}" for name, job in JOBS.items()
    ).replace("%", "%%")
    sub = add_command("run", run, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub.epilog = f"jobs of %(prog)s:\n{jobs_help}"
    sub.add_argument("job", choices=JOBS, metavar="JOB")
    sub.add_argument("data_dir")
    sub.add_argument("--out-dir", help="where the job keeps what it stores")
    sub.add_argument(
        "--save",
        metavar="FOLDER",
        help="also write the job's whole result here, as Parquet",
    )
    add_cutoff(sub)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.action is run:
        for option in (
            _get_job_options(args).keys()
            - inspect.signature(JOBS[args.job]).parameters.keys()
        ):
            parser.error(f"{args.job} takes no --{option.replace('_', '-')}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cohortwatch").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("cohortwatch").getOrCreate()
    args.action(spark, args).show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_cutoff_arg(text: str) -> date:
    try:
        return parse_cutoff(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _get_job_options(args: argparse.Namespace) -> dict:
    return {
        name: value
        for name in ("out_dir", "cutoff")
        if (value := getattr(args, name)) is not None
    }
