"""Long-format per-second table of all eight heart-rate sources, used as the base for device comparisons."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import applewatch, ecg, emfit, empatica, fitbit, polar, ticwatch
from somnigrid.functions.clocks import SECOND, floor_to_bucket, timestamp
from somnigrid.functions.expressions import exprs, strings
from somnigrid.functions.measures import bpm_from_interval, is_valid_bpm
from somnigrid.operators.stack import union_by_name
from somnigrid.sources.study import Study, open_study

# The wristband provides two sources: its reported heart rate and one derived from inter-beat intervals.
_WRISTBAND_CHANNELS = {"empatica": "Hr", "ibi_empatica": "Ibi"}

_DEVICE_SAMPLE_LOADERS: dict[str, Callable[[Study], DataFrame]] = {
    "emfitqs": lambda study: emfit.samples(
        study["emfit_files"], ["hr_emfitqs"]
    ).withColumnRenamed("hr_emfitqs", "hr"),
    "polarh10": lambda study: polar.samples(study["polar_files"]),
    "ticwatch": lambda study: ticwatch.samples(study["ticwatch_rows"]),
    "fitbit": lambda study: fitbit.samples(study["fitbit_rows"]),
    "applewatch": lambda study: applewatch.samples(
        applewatch.filter_first_export(study["applewatch_rows"])
    ),
    "biosignalsplux": lambda study: ecg.samples(study["ecg_rows"]),
}

OTHER_DEVICES = tuple(_DEVICE_SAMPLE_LOADERS)
SOURCES = (*_WRISTBAND_CHANNELS, *OTHER_DEVICES)
WATCHES = ("ticwatch", "fitbit", "applewatch")

# Ground-truth heart-rate sources, in priority order.
ECG, CHEST_STRAP = REFERENCE_SOURCES = ("biosignalsplux", "polarh10")


def readings(study: Study, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Return ``subject_id``, ``source``, ``t`` and unmasked ``bpm`` for all source records with a parseable time."""
    source_dfs = [
        _DEVICE_SAMPLE_LOADERS[source](study).selectExpr(
            "subject_id", f"'{source}' AS source", "t", "hr AS bpm"
        )
        for source in sources
        if source not in _WRISTBAND_CHANNELS
    ]
    channels = [
        _WRISTBAND_CHANNELS[source]
        for source in sources
        if source in _WRISTBAND_CHANNELS
    ]
    if channels:
        source_dfs.append(
            empatica.samples(study["empatica_channels"], *channels).selectExpr(
                "subject_id",
                "IF(channel = 'Hr', 'empatica', 'ibi_empatica') AS source",
                "t",
                f"IF(channel = 'Hr', reading, {bpm_from_interval('reading')}) AS bpm",
            )
        )
    return union_by_name(source_dfs)


def get_valid_readings(study: Study, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Return the readings with a valid heart rate, with ``t`` truncated to the second."""
    valid_df = readings(study, sources).filter(is_valid_bpm("bpm"))
    return valid_df.selectExpr(
        "subject_id", "source", f"{floor_to_bucket(SECOND)} AS t", "bpm"
    )


def seconds(study: Study, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Compute the median ``bpm`` and the count of valid readings per subject, source and second."""
    by_second = get_valid_readings(study, sources).groupBy("t", "subject_id", "source")
    return by_second.agg(*exprs("median(bpm) AS bpm", "count(*) AS reading_count"))


def compute_bucket_medians(study: Study, bucket_width: int) -> DataFrame:
    """Return one row per subject and time bucket, with up to eight source medians in ``rates``, sorted by source."""
    bucketed_df = seconds(study).selectExpr(
        "subject_id", "source", f"{floor_to_bucket(bucket_width)} AS t", "bpm"
    )
    return (
        bucketed_df.repartition("t", "subject_id")
        .groupBy("t", "subject_id", "source")
        .agg(*exprs("median(bpm) AS bpm"))
        .groupBy("t", "subject_id")
        .agg(*exprs("sort_array(collect_list(struct(source, bpm))) AS rates"))
    )


def best_reference(over: str = "") -> str:
    """Build an aggregate or window expression for the reference rate per subject and second: ECG, else chest strap."""
    return (
        "coalesce("
        + ", ".join(
            f"max(IF(source = '{name}', bpm, NULL)) {over}"
            for name in REFERENCE_SOURCES
        )
        + ")"
    )


def with_reference(seconds_df: DataFrame) -> DataFrame:
    """Return consumer-device rows with the ``reference_bpm`` for the same subject and second, or null if missing."""
    enriched_df = seconds_df.selectExpr(
        "*", f"{best_reference('OVER (PARTITION BY t, subject_id)')} AS reference_bpm"
    )
    return enriched_df.filter(f"source NOT IN ({strings(REFERENCE_SOURCES)})")


def reference_pairs(study: Study) -> DataFrame:
    """Return the per-second consumer-device readings that have a reference rate, with their ``error`` against it."""
    paired_df = with_reference(seconds(study)).filter("reference_bpm IS NOT NULL")
    return paired_df.selectExpr(
        "subject_id",
        "source",
        "t",
        "bpm",
        "reference_bpm",
        "bpm - reference_bpm AS error",
    )


def heart_rate_seconds(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the cleaned heart rate per subject, source and second."""
    return seconds(open_study(spark, study_dir)).selectExpr(
        "subject_id", "source", f"{timestamp()} AS ts", "bpm", "reading_count"
    )
