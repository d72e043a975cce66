"""Command-line interface for the preparation pipeline, its individual stages, and the batch and live jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from somnigrid.functions.clocks import UTC
from somnigrid.jobs import BATCH_JOBS, LIVE_JOBS
from somnigrid.plans.csv_export import export_stored_tables
from somnigrid.plans.in_place import prepare_in_place
from somnigrid.plans.ingest import tree_to_tables
from somnigrid.plans.preprocess import preprocess_devices
from somnigrid.plans.protocol import PhaseMatchMode
from somnigrid.plans.refresh import refresh_after_uploads
from somnigrid.plans.release_changes import compare_releases
from somnigrid.plans.resume import continue_cohort_run
from somnigrid.plans.segmentation import segment_stored_devices
from somnigrid.plans.training_set import prepare_cohort, publish, training_manifest
from somnigrid.plans.tree_sync import sync_tree
from somnigrid.plans.upkeep import compact_tables, withdraw_subjects
from somnigrid.releases import ReleaseLog
from somnigrid.session import build_session
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sinks.released_files import VersionedFileStore
from somnigrid.sinks.subject_table import MOST_RUNS, MOST_SUPERSEDED_SHARE
from somnigrid.sources.dropped_rows import STRICT_SETTING
from somnigrid.sources.tree_manifest import MANIFESTS_SETTING, TreeManifest
from somnigrid.storage import checkpoint_to_shared_storage

_ARGUMENTS = {
    "study": {
        "help": "a tree of vendor CSV exports, or a folder of raw Parquet tables"
    },
    "output": {"help": "the folder for the stored tables"},
    "tables": {"help": "a new folder for the raw Parquet tables"},
    "table": {"help": "the folder of one stored table, such as OUT/training_set"},
    "files": {"help": "the folder of a CSV export: OUT/device_csv or OUT/training_csv"},
    "target": {"help": "a new folder for the copy"},
    "--release": {
        "type": int,
        "help": "the number of a release (default: the current one)",
    },
    "earlier": {"type": int, "help": "the number of a release"},
    "later": {"type": int, "help": "the number of the release to compare it with"},
    "--keep": {
        "type": int,
        "default": 2,
        "help": "how many of the latest releases are to stay readable (default: 2)",
    },
    "leaving": {"nargs": "+", "metavar": "subject", "help": "the subjects to take out"},
    "--runs": {
        "type": int,
        "default": MOST_RUNS,
        "help": "how many runs a table may read (default: %(default)s)",
    },
    "--superseded": {
        "type": float,
        "default": MOST_SUPERSEDED_SHARE,
        "help": "the share of a run's subjects that may be replaced or withdrawn (default: %(default)s)",
    },
    "manifest": {
        "help": "the folder of a tree's manifest, such as OUT/exports or OUT/synced"
    },
    "inbox": {
        "help": "the folder in which Parquet files arrive, under the name of their raw table"
    },
    "job": {
        "choices": sorted(BATCH_JOBS),
        "metavar": "job",
        "help": "one of: %(choices)s",
    },
    "live_job": {
        "choices": sorted(LIVE_JOBS),
        "metavar": "job",
        "help": "one of: %(choices)s",
    },
    "--zone": {
        "default": UTC,
        "help": "the site's time zone, for the devices with epoch clocks (default: UTC)",
    },
    "--subjects": {
        "nargs": "+",
        "help": "redo only these subjects and leave the others as they are",
    },
    "--matching": {
        "type": PhaseMatchMode,
        "default": PhaseMatchMode.TIME_OF_DAY,
        "help": "compare with the phase bounds by time_of_day (default) or absolute date and time",
    },
    "--instalments": {
        "type": int,
        "default": 1,
        "help": "into how many parts to divide the unfinished subjects",
    },
    "--stop-after": {"type": int, "help": "end this attempt after so many instalments"},
    "--since": {
        "required": True,
        "help": "take in the files uploaded after this time, such as '2024-05-01 00:00:00'",
    },
    "--output-dir": {"help": "where a job that stores tables puts them"},
    "--save": {
        "help": "write the job's result to this new Parquet folder instead of printing its first rows"
    },
    "--every": {
        "help": "keep running with this trigger interval, such as '30 seconds'; else stop once caught up"
    },
}


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all three stages, from raw exports to the training set."""
    published = prepare_cohort(
        spark, args.study, args.output, args.zone, args.subjects, args.matching
    )
    training_manifest(published).show()


def _preprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage one: write one normalised table per subject and device."""
    preprocess_devices(spark, args.study, args.output, args.zone, args.subjects).show()


def _segment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage two: merge the stored device tables and segment them into phases."""
    segment_stored_devices(
        spark, args.study, args.output, args.subjects, args.matching
    ).groupBy("phase").count().show()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage three: regroup the stored phase tables into the training folders."""
    training_manifest(publish(OutputStore(spark, args.output))).show()


def _export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export each stored device and phase table as one CSV file per subject."""
    device_file_count, training_file_count = export_stored_tables(
        OutputStore(spark, args.output), args.subjects
    )
    print(
        f"{device_file_count} device files and {training_file_count} training files written"
    )


def _copy_release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a CSV release to a new, unversioned folder, verifying each file."""
    VersionedFileStore(spark, args.files).copy_to(args.target, args.release)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if any CSV file of a release is missing or has been altered."""
    faults_df = checkpoint_to_shared_storage(
        VersionedFileStore(spark, args.files).faults(args.release)
    )
    if count := faults_df.count():
        faults_df.show(truncate=False)
        raise SystemExit(f"damaged files: {count}")
    print("all files are as they were released")


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore a table or CSV export to an earlier release."""
    restored = ReleaseLog(spark, args.table).restore(args.earlier)
    print(f"release {args.earlier} is current again as release {restored.number}")


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the phase tables for all subjects that earlier attempts did not complete."""
    options = (args.instalments, args.stop_after, args.zone, args.matching)
    print(
        f"{continue_cohort_run(spark, args.study, args.output, *options)} subjects finished"
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess subjects with newly uploaded files across all stored tables."""
    refreshed_count = refresh_after_uploads(
        spark, args.study, args.output, args.since, args.zone, args.matching
    )
    print(f"{refreshed_count} subjects refreshed")


def _prepare_in_place(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all three stages and write their CSV files into the study's directory tree."""
    prepare_in_place(
        spark, args.study, args.output_dir, args.zone, args.subjects, args.matching
    ).show(truncate=False)


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the raw record store with an export tree, reading only new or changed exports."""
    sync_tree(spark, args.study, args.output).groupBy("change_kind").count().show()


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the seconds that differ between two releases of the training set."""
    compare_releases(OutputStore(spark, args.output), args.earlier, args.later).show()


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a stored table that its latest releases do not reference."""
    for folder in ReleaseLog(spark, args.table).unused_folders(args.keep):
        print(folder)


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish new releases of all stored tables and CSV exports, excluding the given subjects."""
    outputs = _require_existing_outputs(spark, args.output)
    withdraw_subjects(
        outputs,
        spark.createDataFrame(
            [(subject_id,) for subject_id in args.leaving], "subject_id STRING"
        ),
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact all stored tables by merging runs that are small or largely superseded."""
    for name, count in compact_tables(
        _require_existing_outputs(spark, args.output), args.runs, args.superseded
    ).items():
        print(f"{name}: {count} runs merged")


def _require_existing_outputs(spark: SparkSession, folder: str) -> OutputStore:
    """Open the output store, or exit if it is empty, so that a mistyped path is not a silent no-op."""
    if (
        not (outputs := OutputStore(spark, folder)).stored_tables()
        and not outputs.device_csv.releases.count()
    ):
        raise SystemExit(f"nothing has been stored in {folder}")
    return outputs


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count each file's malformed lines by reason and quarantine status."""
    if not (manifest := TreeManifest(spark, args.manifest)).releases.count():
        raise SystemExit(f"{args.manifest} holds no manifest")
    quarantine_df = manifest.quarantine_status()
    if args.save:
        quarantine_df.write.parquet(args.save)
    else:
        quarantine_df.groupBy("status", "source_file", "reason").count().orderBy(
            "count", ascending=False
        ).show(truncate=False)


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse a tree of vendor exports once into raw Parquet tables."""
    tree_to_tables(spark, args.study, args.tables)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any batch job by name, with its default settings."""
    job = BATCH_JOBS[args.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.study, output_dir=args.output_dir)
        if accepts_output_dir
        else job(spark, args.study)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def _run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a live job, or resume it from its checkpoint."""
    LIVE_JOBS[args.live_job](spark, args.output).start(
        args.inbox, args.every
    ).awaitTermination()


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], None], list[str]]
] = {
    "prepare": (_prepare, ["study", "output", "--zone", "--subjects", "--matching"]),
    "prepare-in-place": (
        _prepare_in_place,
        ["study", "--output-dir", "--zone", "--subjects", "--matching"],
    ),
    "preprocess": (_preprocess, ["study", "output", "--zone", "--subjects"]),
    "segment": (_segment, ["study", "output", "--subjects", "--matching"]),
    "publish": (_publish, ["output"]),
    "export-csv": (_export_csv, ["output", "--subjects"]),
    "hand-over": (_copy_release, ["files", "target", "--release"]),
    "verify": (_verify, ["files", "--release"]),
    "restore": (_restore, ["table", "earlier"]),
    "resume": (
        _resume,
        ["study", "output", "--instalments", "--stop-after", "--zone", "--matching"],
    ),
    "refresh": (_refresh, ["study", "output", "--since", "--zone", "--matching"]),
    "compare": (_compare, ["output", "earlier", "later"]),
    "unused": (_list_unused, ["table", "--keep"]),
    "withdraw": (_withdraw, ["output", "leaving"]),
    "compact": (_compact, ["output", "--runs", "--superseded"]),
    "quarantine": (_quarantine, ["manifest", "--save"]),
    "sync": (_sync, ["study", "output"]),
    "convert": (_convert, ["study", "tables"]),
    "run": (_run, ["job", "study", "--output-dir", "--save"]),
    "live": (_run_live, ["live_job", "inbox", "output", "--every"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="somnigrid", description="Prepare and analyse a wearable sleep study."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="release no table that would drop a malformed time",
    )
    parser.add_argument(
        "--manifests",
        help="a folder in which jobs without an output folder keep a tree's manifest",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("somnigrid").setLevel(logging.INFO)
    settings = {
        STRICT_SETTING: "true" if args.strict else None,
        MANIFESTS_SETTING: args.manifests,
    }
    args.action(
        build_session(
            args.master, {name: value for name, value in settings.items() if value}
        ),
        args,
    )
