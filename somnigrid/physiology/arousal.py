"""Arousal metrics: spontaneous skin conductance responses and physiological responses to tagged events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import empatica
from somnigrid.functions.clocks import MILLISECOND, SECOND, floor_to_bucket, timestamp
from somnigrid.functions.expressions import double, exprs, strings
from somnigrid.operators.blocks import lag_expr
from somnigrid.operators.runs import summarize_runs
from somnigrid.operators.stack import union_by_name
from somnigrid.sources.study import open_study

RESPONSE_CHANNELS = ("Gsr", "Hr", "Tmp")

_SUM_COLUMNS = ("n", "total")

# Skin conductance is sampled at 4 Hz, so this gap tolerates one missing sample.
_MAX_SAMPLE_GAP = 600 * MILLISECOND


def skin_conductance_responses(
    spark: SparkSession, study_dir: str, min_microsiemens: float = 0.05
) -> DataFrame:
    """Return each continuous rise in skin conductance of at least ``min_microsiemens``, with amplitude and duration."""
    keys = ["subject_id"]
    responses_df = summarize_runs(
        empatica.get_channel_series(
            open_study(spark, study_dir)["empatica_channels"], "Gsr"
        ),
        keys,
        _MAX_SAMPLE_GAP,
        {"onset_level": ("min", "reading"), "peak_level": ("max", "reading")},
        continues=f"reading > {lag_expr('reading', keys)}",
        keep=f"round(peak_level - onset_level, 6) >= {double(min_microsiemens)}",
    )
    return responses_df.selectExpr(
        "subject_id",
        f"{timestamp('first_t')} AS onset_ts",
        f"{timestamp('last_t')} AS peak_ts",
        f"(last_t - first_t) / {SECOND} AS rise_s",
        "onset_level",
        "peak_level - onset_level AS amplitude",
    )


def tag_event_response(
    spark: SparkSession, study_dir: str, window_seconds: int = 120
) -> DataFrame:
    """Compute mean skin conductance, heart rate and temperature before and after each event button press.

    Time buckets are as wide as the window, so each window is a suffix of one bucket plus a prefix of the next. Suffix
    and prefix sums therefore include only samples in the window, and a burst of presses never duplicates samples.
    """
    keys = ["subject_id", "channel"]
    width = window_seconds * SECOND
    target_channel_expr = f"explode(IF(channel = 'Tag', array({strings(RESPONSE_CHANNELS)}), array(channel)))"
    samples_df = (
        empatica.samples(
            open_study(spark, study_dir)["empatica_channels"], "Tag", *RESPONSE_CHANNELS
        )
        .selectExpr(
            "subject_id",
            "t",
            "channel = 'Tag' AS is_press",
            f"IF(channel = 'Tag', NULL, {empatica.MASKED_READING}) AS value",
            f"{target_channel_expr} AS concerns",
        )
        .withColumnRenamed("concerns", "channel")
        .groupBy("t", *keys)
        .agg(
            *exprs(
                "max(is_press) AS is_press", "count(value) AS n", "sum(value) AS total"
            )
        )
    )
    bounds_expr = f"stack(4, false, true, t - {width}, false, false, t, true, true, t, true, false, t + {width})"
    bounds_df = samples_df.filter("is_press").selectExpr(
        *keys, "t AS press", f"{bounds_expr} AS (is_after, opens, t)"
    )
    bucket_window = f"PARTITION BY cell, {', '.join(keys)} ORDER BY t"
    suffix_window = f"{bucket_window} DESC"
    prefix_window = f"{bucket_window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partial_sum_exprs = (
        f"IF(opens, sum({name}) OVER ({suffix_window}), sum({name}) OVER ({prefix_window})) AS {name}"
        for name in _SUM_COLUMNS
    )
    agg_exprs = []
    for side, side_filter in (
        ("before", "FILTER (WHERE NOT is_after)"),
        ("after", "FILTER (WHERE is_after)"),
    ):
        agg_exprs.append(f"coalesce(sum(n) {side_filter}, 0) AS {side}_count")
        agg_exprs.append(
            f"try_divide(sum(total) {side_filter}, sum(n) {side_filter}) AS {side}_mean"
        )
    return (
        union_by_name([samples_df, bounds_df])
        .selectExpr("*", f"{floor_to_bucket(width)} AS cell")
        .selectExpr(*keys, "press", "is_after", *partial_sum_exprs)
        .filter("press IS NOT NULL")
        .groupBy(*exprs("subject_id", f"{timestamp('press')} AS tag_ts", "channel"))
        .agg(*exprs(*agg_exprs))
    )
