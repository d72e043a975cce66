"""Resample signals into coarser time buckets or convert them to a site's local time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import accelerometer, empatica
from somnigrid.functions.clocks import (
    SECOND,
    floor_to_bucket,
    truncate_to_second,
    time_of_day,
    timestamp,
)
from somnigrid.functions.expressions import exprs
from somnigrid.functions.measures import is_valid_bpm
from somnigrid.heart_rate.seconds import readings
from somnigrid.sources.study import open_study

# Heart rate sources that record epoch timestamps and therefore need converting to local time.
EPOCH_CLOCK_SOURCES = ("empatica", "emfitqs", "ticwatch")


def downsample_channels(
    spark: SparkSession, study_dir: str, every_seconds: int = 30
) -> DataFrame:
    """Compute each wristband signal's exact median, min and max per bucket. The 30 s default matches sleep scoring."""
    study = open_study(spark, study_dir)
    axis_structs = ", ".join(
        f"struct('{axis}' AS signal_name, {axis} AS value)"
        for axis in accelerometer.AXES
    )
    acc_df = accelerometer.samples(study["empatica_acc"]).selectExpr(
        "subject_id", "t", f"inline(array({axis_structs}))"
    )
    channels_df = empatica.samples(study["empatica_channels"]).selectExpr(
        "subject_id",
        "t",
        "channel AS signal_name",
        f"{empatica.MASKED_READING} AS value",
    )
    return (
        acc_df.unionByName(channels_df)
        .filter("value IS NOT NULL")
        .selectExpr(
            "subject_id",
            "signal_name",
            f"{floor_to_bucket(every_seconds * SECOND)} AS t",
            "value",
        )
        .groupBy("t", "subject_id", "signal_name")
        .agg(
            *exprs(
                "count(*) AS n",
                "median(value) AS median_value",
                "min(value) AS least",
                "max(value) AS most",
            )
        )
        .selectExpr(
            "subject_id",
            "signal_name",
            f"{timestamp()} AS bucket_ts",
            "n AS sample_count",
            "median_value",
            "least AS min_value",
            "most AS max_value",
        )
    )


def site_zone_clock(
    spark: SparkSession, study_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Return per-second median heart rates in the site's local time, for devices that record epoch timestamps.

    When daylight saving time ends, both occurrences of the repeated hour are aggregated into the same rows.
    """
    median_exprs = (
        f"median(IF(source = '{source}', bpm, NULL)) AS hr_{source}"
        for source in EPOCH_CLOCK_SOURCES
    )
    return (
        readings(open_study(spark, study_dir), EPOCH_CLOCK_SOURCES)
        .filter(is_valid_bpm("bpm"))
        .selectExpr(
            "subject_id",
            "source",
            "bpm",
            f"{truncate_to_second(timestamp('t', zone))} AS t",
        )
        .groupBy("t", "subject_id")
        .agg(*exprs(*median_exprs))
        .selectExpr(
            "subject_id",
            f"{timestamp()} AS ts",
            f"{time_of_day()} AS time_of_day",
            "* EXCEPT (t, subject_id)",
        )
    )
