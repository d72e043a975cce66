"""Audit the pipeline's assumptions about the wristband: shared timestamps, sampling rate, clock drift and wear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import accelerometer, empatica
from somnigrid.functions.clocks import (
    MINUTE,
    SECOND,
    EpochSeconds,
    floor_to_bucket,
    timestamp,
)
from somnigrid.functions.expressions import double, exprs
from somnigrid.functions.paths import CHANNELS
from somnigrid.operators.blocks import (
    BLOCK_DURATION,
    BLOCK_ID_EXPR,
    over_all_blocks,
    over_preceding_blocks,
    lag_expr,
    with_summary_and_duplicate_counts,
)
from somnigrid.operators.runs import summarize_runs
from somnigrid.sources.schemas import FILE_KEYS
from somnigrid.sources.study import open_study


def channel_fanout_audit(spark: SparkSession, study_dir: str) -> DataFrame:
    """Report per subject how many timestamps the channels share and how much duplicates inflate the aligned table.

    A timestamp's fanout is the product of its per-channel row counts, computed without materializing those rows.
    """
    count_exprs = [f"count_if(channel = '{channel}')" for channel in CHANNELS]
    fanout_df = (
        empatica.get_sample_timestamps(
            open_study(spark, study_dir), *empatica.CHANNEL_COLUMNS
        )
        .groupBy("ts_machine", "subject_id")
        .agg(
            *exprs(
                f"{' + '.join(count_exprs)} AS row_count",
                f"{' + '.join(f'int({count} > 0)' for count in count_exprs)} AS channel_count",
                f"{' * '.join(f'greatest({count}, 1)' for count in count_exprs)} AS fanout",
            )
        )
    )
    return fanout_df.groupBy("subject_id").agg(
        *exprs(
            "sum(row_count) AS input_rows",
            "count(*) AS instant_count",
            "count_if(channel_count > 1) AS shared_instants",
            "count_if(fanout > 1) AS repeated_instants",
            "sum(fanout) AS aligned_rows",
            "max(fanout) AS max_fanout",
        )
    )


def sampling_rate_audit(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute each wristband file's actual sampling rate from the median interval between distinct timestamps."""
    keys = [*FILE_KEYS, "channel"]
    timestamps_df = with_summary_and_duplicate_counts(
        empatica.get_sample_timestamps(open_study(spark, study_dir)).selectExpr(
            *keys, "t", f"{BLOCK_ID_EXPR} AS block"
        ),
        keys,
        ["max(t) AS last_t"],
        [f"max(last_t) {over_preceding_blocks(keys)} AS before_block"],
    )
    # The step is zero for a duplicate timestamp and null for a file's first timestamp.
    return (
        timestamps_df.selectExpr(
            *keys,
            "copies",
            f"t - coalesce({lag_expr('t', keys)}, before_block) AS step",
        )
        .groupBy(*keys, "step")
        .agg(*exprs("count(*) AS n", "sum(copies) AS copies"))
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(copies) AS row_count",
                "sum(IF(step = 0, 0, n)) AS stamp_count",
                f"percentile(nullif(step, 0), 0.5, n) / {SECOND} AS median_step_s",
                f"max(nullif(step, 0)) / {SECOND} AS max_step_s",
            )
        )
        .selectExpr("*", "1 / median_step_s AS rate_hz")
    )


def wristband_clock_drift(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate the offset and drift between the wristband and receiver clocks for each accelerometer file.

    The least-squares fit takes a single pass. Moments are computed per hour, relative to the start of that hour to
    preserve full timestamp precision, and then pooled.
    """
    hourly_moments_df = (
        accelerometer.CLOCK.place(open_study(spark, study_dir)["empatica_acc"])
        .filter(EpochSeconds("ts_empt").readable)
        .selectExpr(
            *FILE_KEYS,
            "ts_machine",
            "ts_machine - ts_empt AS y",
            f"{floor_to_bucket(BLOCK_DURATION)} div {SECOND} AS hour",
        )
        .selectExpr("*", "ts_machine - hour AS x")
        .groupBy("hour", *FILE_KEYS)
        .agg(
            *exprs(
                "count(*) AS n",
                "min(ts_machine) AS first_stamp",
                "max(ts_machine) AS last_stamp",
                "avg(x) AS mean_x",
                "avg(y) AS y",
                "var_pop(x) AS variance",
                "covar_pop(x, y) AS covariance",
            )
        )
    )
    file_window = over_all_blocks(FILE_KEYS)
    centred_df = hourly_moments_df.selectExpr(
        "*", f"hour - min(first_stamp) {file_window} + mean_x AS x"
    ).selectExpr(
        "*",
        *(
            f"{axis} - sum(n * {axis}) {file_window} / sum(n) {file_window} AS d{axis}"
            for axis in "xy"
        ),
    )
    return (
        centred_df.groupBy(*FILE_KEYS)
        .agg(
            *exprs(
                "sum(n) AS sample_count",
                "max(last_stamp) - min(first_stamp) AS span_s",
                "sum(n * x) / sum(n) AS x",
                "sum(n * y) / sum(n) AS y",
                "try_divide(sum(n * (covariance + dx * dy)), sum(n * (variance + dx * dx))) AS slope",
            )
        )
        .filter("span_s > 0")
        .selectExpr(
            *FILE_KEYS,
            "sample_count",
            "span_s",
            "y - slope * x AS offset_s",
            "slope * 1e6 AS drift_ppm",
        )
    )


def off_wrist_periods(
    spark: SparkSession,
    study_dir: str,
    below_celsius: float = 30,
    below_microsiemens: float = 0.05,
    max_step_minutes: int = 5,
    min_minutes: int = 3,
) -> DataFrame:
    """Detect non-wear periods, in which both skin temperature and skin conductance are below their thresholds."""
    keys = ["subject_id"]
    flagged_minutes_df = (
        empatica.samples(
            open_study(spark, study_dir)["empatica_channels"], "Tmp", "Gsr"
        )
        .selectExpr(
            "subject_id", "channel", "reading", f"{floor_to_bucket(MINUTE)} AS t"
        )
        .groupBy("t", "subject_id")
        .agg(
            *exprs(
                *(
                    f"median(IF(channel = '{name}', reading, NULL)) AS {name}"
                    for name in ("Tmp", "Gsr")
                )
            )
        )
        .filter("Tmp IS NOT NULL AND Gsr IS NOT NULL")
        .selectExpr(
            "*",
            f"Tmp < {double(below_celsius)} AND Gsr < {double(below_microsiemens)} AS is_off",
        )
    )
    periods_df = summarize_runs(
        flagged_minutes_df,
        keys,
        max_step_minutes * MINUTE,
        {"minute_count": ("sum", "int(is_off)"), "min_temp": ("min", "Tmp")},
        continues=f"is_off = {lag_expr('is_off', keys)}",
        keep=f"minute_count >= {min_minutes}",
    )
    return periods_df.selectExpr(
        "subject_id",
        f"{timestamp('first_t')} AS first_minute",
        f"{timestamp('last_t')} AS last_minute",
        "minute_count",
        "min_temp",
    )
