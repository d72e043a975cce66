"""Streaming jobs for wristband data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import accelerometer, empatica
from somnigrid.functions.activity import level_code
from somnigrid.functions.clocks import MINUTE, SECOND, floor_to_bucket, timestamp
from somnigrid.functions.expressions import exprs
from somnigrid.functions.measures import finite_or_null, norm
from somnigrid.sinks.history import CELL_KEYS
from somnigrid.streaming.live_job import LiveAggregate, LiveCells, LiveRuns
from somnigrid.streaming.replay import replay


class SecondMedians(LiveCells):
    """Computes the exact per-second median of each channel."""

    tables = ("empatica_channels",)
    keys = ("ts", "subject_id", "channel")

    def readings(self, channels: DataFrame) -> DataFrame:
        return empatica.samples(channels).selectExpr(
            "subject_id",
            "channel",
            f"{floor_to_bucket(SECOND)} AS t",
            f"{empatica.MASKED_READING} AS value",
        )

    def derive(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.groupBy(
            *exprs("subject_id", "channel", f"{timestamp()} AS ts")
        ).agg(
            *exprs(
                "sum(copies) AS row_count",
                "percentile(value, 0.5, copies) AS median_value",
            )
        )


class ChannelStatus(LiveAggregate):
    """Tracks each channel's latest value by event time, regardless of arrival order."""

    tables = ("empatica_channels",)
    keys = ("subject_id", "channel")

    def aggregate(self, channels: DataFrame) -> DataFrame:
        return (
            channels.selectExpr(
                *self.keys,
                f"{accelerometer.CLOCK.micros} AS t",
                f"{finite_or_null('reading')} AS reading",
            )
            .selectExpr(
                *self.keys,
                "IF(t IS NULL OR reading IS NULL, NULL, struct(t, reading)) AS usable",
            )
            .groupBy(*self.keys)
            .agg(
                *exprs(
                    "count(*) AS row_count",
                    "count_if(usable IS NULL) AS unusable_count",
                    "max(usable) AS latest",
                )
            )
        )

    def result(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "* EXCEPT (latest)",
            f"{timestamp('latest.t')} AS last_ts",
            "latest.reading AS last_reading",
        )


class ActivityMinutes(LiveCells):
    """Computes the activity level per clock minute. Resent samples are deduplicated and sparse minutes are scaled up."""

    tables = ("empatica_acc",)
    keys = ("minute_ts", "subject_id")
    ignores_repeats = True

    def readings(self, raw_df: DataFrame) -> DataFrame:
        """Select complete samples, truncating ``t`` to the minute to save space. ``ts_machine`` still distinguishes them."""
        samples_df = accelerometer.get_complete_samples(raw_df)
        return samples_df.selectExpr(
            "subject_id",
            f"{floor_to_bucket(MINUTE)} AS t",
            "ts_machine",
            *accelerometer.AXES,
        )

    def condense(self, readings_df: DataFrame) -> DataFrame:
        return super().condense(readings_df).drop("copies")

    def derive(self, readings_df: DataFrame) -> DataFrame:
        activity_count_expr = (
            f"{accelerometer.EpochRule().length} * avg({norm(accelerometer.AXES)})"
        )
        return (
            readings_df.distinct()
            .groupBy(*exprs("subject_id", f"{timestamp()} AS minute_ts"))
            .agg(
                *exprs(
                    "count(*) AS sample_count",
                    f"{activity_count_expr} AS activity_count",
                )
            )
            .selectExpr("*", f"{level_code('activity_count')} AS level_code")
        )


class WearSessions(LiveRuns):
    """Sessionizes samples into periods when the wristband was connected. A late sample bridging a gap merges two sessions."""

    tables = ("empatica_acc",)
    measures = {"row_count": ("sum", "copies")}

    longest_step = 150 * SECOND

    def readings(self, raw_df: DataFrame) -> DataFrame:
        return accelerometer.samples(raw_df).select("subject_id", "t")

    def condense(self, readings_df: DataFrame) -> DataFrame:
        """Reduce each ``longest_step`` bucket to its first and last timestamps, as no session gap can fit inside it."""
        endpoints_df = (
            readings_df.groupBy(
                *exprs(
                    "subject_id",
                    f"t div {self.longest_step}",
                    f"t div {self.cell_width}",
                )
            )
            .agg(
                *exprs("array_distinct(array(min(t), max(t))) AS ends", "count(*) AS n")
            )
            .selectExpr("subject_id", "n", "posexplode(ends) AS (place, t)")
        )
        return self.with_cells(
            endpoints_df.selectExpr("subject_id", "t", "IF(place = 0, n, 0) AS copies")
        )

    def points(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.groupBy("t", *CELL_KEYS).agg(*exprs("sum(copies) AS copies"))


def stream_second_medians(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a study through ``SecondMedians`` and return the per-second medians of the wristband's channels."""
    return replay(SecondMedians(spark, output_dir), study_dir)


def stream_channel_status(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a study through ``ChannelStatus`` and return each channel's latest value and row counts."""
    return replay(ChannelStatus(spark, output_dir), study_dir)


def stream_activity_minutes(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a study through ``ActivityMinutes`` and return every minute's activity count and level."""
    return replay(ActivityMinutes(spark, output_dir), study_dir)


def stream_wear_sessions(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a study through ``WearSessions`` and return the wristband's connected sessions."""
    return replay(WearSessions(spark, output_dir), study_dir)
