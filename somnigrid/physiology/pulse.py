"""Heart rate estimation and beat detection from the wristband's raw 64 Hz pulse waveform."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from somnigrid.devices import empatica
from somnigrid.functions.clocks import MILLISECOND, SECOND, floor_to_bucket, timestamp
from somnigrid.functions.expressions import double, exprs
from somnigrid.functions.measures import MAX_BPM, MIN_BPM
from somnigrid.operators.blocks import (
    BLOCK_ID_EXPR,
    between,
    block_window_spec,
    lag_expr,
    with_block_overlap,
)
from somnigrid.operators.runs import with_run_start
from somnigrid.physiology.movement import compute_movement
from somnigrid.session import get_task_count
from somnigrid.sources.study import open_study

_SUBJECT_KEYS = ["subject_id"]
_DROPOUT_GAP = 300 * MILLISECOND

# A beat is the maximum of the smoothed waveform within the refractory period (the shortest valid beat interval).
# To reject noise and the dicrotic wave of a slow pulse, it must also lie in the top fraction of the waveform's range
# within the longest valid beat interval, which always contains a true beat.
_SMOOTHING_WINDOW = 40 * MILLISECOND
_REFRACTORY_PERIOD = 250 * MILLISECOND
_PEAK_TOP_FRACTION = "0.35D"
_MAX_BEAT_INTERVAL = 60 * SECOND // MIN_BPM


def _estimate_dominant_rates(offsets: pd.Series, readings: pd.Series) -> pd.DataFrame:
    """Return each window's dominant frequency, as an integer bpm, and its amplitude."""
    rates = np.arange(MIN_BPM, MAX_BPM + 1)
    estimates = []
    for micros, waveform in zip(offsets, readings):
        # Multiply the previous rate's phasors by the 1 bpm phasors to avoid evaluating trig functions for every rate.
        phasors = np.tile(np.exp(-2j * np.pi * micros / (60 * SECOND)), (len(rates), 1))
        phasors[0] = phasors[0] ** MIN_BPM * (waveform - waveform.mean())
        magnitudes = np.abs(np.cumprod(phasors, axis=0).sum(axis=1))
        estimates.append(
            (rates[magnitudes.argmax()], 2 * magnitudes.max() / len(waveform))
        )
    return pd.DataFrame(estimates, columns=["pulse_bpm", "amplitude"])


def pulse_rate_from_waveform(
    spark: SparkSession, study_dir: str, window_seconds: int = 8, min_samples: int = 480
) -> DataFrame:
    """Estimate the dominant pulse rate in tumbling windows aligned to the start of each continuous run."""
    waveform_df = empatica.get_channel_series(
        open_study(spark, study_dir)["empatica_channels"], "Bvp"
    )
    windows_df = (
        with_run_start(waveform_df, _SUBJECT_KEYS, _DROPOUT_GAP)
        .selectExpr(
            "subject_id",
            "t",
            "reading",
            f"(t - run_start) % {window_seconds * SECOND} AS since",
        )
        .selectExpr("*", "t - since AS window_t")
        .groupBy("window_t", "subject_id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(since, reading))) AS wave",
                "min(reading) < max(reading) AS varies",
            )
        )
        .where(f"varies AND size(wave) >= {min_samples}")
        .repartition(get_task_count(spark), "window_t", "subject_id")
    )
    dominant_rate_udf = pandas_udf(
        _estimate_dominant_rates, "pulse_bpm INT, amplitude DOUBLE"
    )
    return windows_df.withColumn(
        "pulse", dominant_rate_udf("wave.since", "wave.reading")
    ).selectExpr(
        "subject_id",
        f"{timestamp('window_t')} AS window_ts",
        "bigint(size(wave)) AS sample_count",
        "pulse.*",
    )


def detect_systolic_peaks(waveform_df: DataFrame) -> DataFrame:
    """Return a pulse waveform's systolic peaks, with their ``amplitude`` and the ``interval`` since the previous peak.

    The interval is null after a dropout. All steps share one shuffle, and the wide windows scan only turning points.
    """
    overlap = 2 * (_MAX_BEAT_INTERVAL + _DROPOUT_GAP)
    over_block = f"OVER ({block_window_spec(_SUBJECT_KEYS)})"
    smoothed_df = with_block_overlap(waveform_df, overlap, overlap).selectExpr(
        "*",
        f"avg(reading) {between(_SUBJECT_KEYS, -_SMOOTHING_WINDOW, _SMOOTHING_WINDOW)} AS level",
        f"coalesce(t - lag(t) {over_block} > {_DROPOUT_GAP}, true) AS resumes",
        f"coalesce(lead(t) {over_block} - t > {_DROPOUT_GAP}, true) AS breaks_off",
    )
    turning_points_df = smoothed_df.selectExpr(
        "*",
        f"(level - lag(level) {over_block}) * (lead(level) {over_block} - level) <= 0 AS turns",
        f"count_if(resumes) {over_block} AS stretch",
    ).where("turns OR resumes OR breaks_off")
    over_max_interval = between(_SUBJECT_KEYS, -_MAX_BEAT_INTERVAL, _MAX_BEAT_INTERVAL)
    is_above_threshold = f"crest - level < {_PEAK_TOP_FRACTION} * (crest - trough)"
    peaks_df = turning_points_df.selectExpr(
        "*",
        f"coalesce(level > max(level) {between(_SUBJECT_KEYS, -_REFRACTORY_PERIOD, -1)}, true) AS tops_earlier",
        f"level >= max(level) {between(_SUBJECT_KEYS, 0, _REFRACTORY_PERIOD)} AS tops_later",
        f"min(level) {over_max_interval} AS trough",
        f"max(level) {over_max_interval} AS crest",
    ).where(
        f"tops_earlier AND tops_later AND {is_above_threshold} AND NOT (resumes OR breaks_off)"
    )
    interval_expr = f"t - {lag_expr('t', _SUBJECT_KEYS)}"
    is_successive = f"stretch = {lag_expr('stretch', _SUBJECT_KEYS)} AND {interval_expr} <= {_MAX_BEAT_INTERVAL}"
    return (
        peaks_df.selectExpr(
            "block",
            "subject_id",
            "t",
            "level - trough AS amplitude",
            f"IF({is_successive}, {interval_expr}, NULL) AS interval",
        )
        .where(f"block = {BLOCK_ID_EXPR}")
        .drop("block")
    )


def pulse_beat_detection(
    spark: SparkSession, study_dir: str, max_movement: float = 0.1
) -> DataFrame:
    """Detect heartbeats and flag each as accepted if wrist movement in that second is at most ``max_movement``.

    A beat in a second without accelerometer samples has null ``movement`` and is accepted.
    """
    study = open_study(spark, study_dir)
    peaks_df = detect_systolic_peaks(
        empatica.get_channel_series(study["empatica_channels"], "Bvp")
    )
    movement_df = compute_movement(study["empatica_acc"], SECOND).withColumnRenamed(
        "t", "second_t"
    )
    return (
        peaks_df.selectExpr("*", f"{floor_to_bucket(SECOND)} AS second_t")
        .join(movement_df, ["second_t", "subject_id"], "left")
        .selectExpr(
            "subject_id",
            f"{timestamp()} AS beat_ts",
            "amplitude",
            f"`interval` / {SECOND} AS interval_s",
            "movement",
            f"coalesce(movement <= {double(max_movement)}, true) AS is_accepted",
        )
    )
