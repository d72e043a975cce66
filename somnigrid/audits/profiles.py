"""Cohort-wide profiles of the wristband's channels, computed with fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import empatica
from somnigrid.functions.clocks import DAY, SECOND
from somnigrid.functions.expressions import exprs
from somnigrid.functions.measures import finite_or_null
from somnigrid.sources.study import open_study

PERCENTILES = (1, 25, 50, 75, 99)

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# HyperLogLog with 2**16 registers has a standard error of about 0.4%.
_REGISTER_BITS = 16


def approx_channel_quantiles(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute approximate percentiles of each channel's unmasked readings, per subject and for the whole cohort."""
    quantiles = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    finite_df = open_study(spark, study_dir)["empatica_channels"].filter(
        f"{finite_or_null('reading')} IS NOT NULL"
    )
    return (
        finite_df.groupingSets(
            [["channel", "subject_id"], ["channel"]], "channel", "subject_id"
        )
        .agg(
            *exprs(
                "count(*) AS reading_count",
                f"approx_percentile(reading, array({quantiles}), {_PERCENTILE_ACCURACY}) AS p",
            )
        )
        .selectExpr(
            "IF(subject_id IS NULL, 'cohort', 'subject') AS scope",
            "coalesce(subject_id, '') AS subject_id",
            "channel",
            "reading_count",
            *(
                f"p[{index}] AS p{percentile:02}"
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def approx_covered_seconds(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate distinct subject-seconds of signal per channel and month, with totals deduplicated across channels."""
    sketches_df = (
        empatica.get_sample_timestamps(open_study(spark, study_dir))
        .selectExpr(
            "channel",
            f"trunc(date_from_unix_date(int(t div {DAY})), 'month') AS month",
            f"xxhash64(subject_id, t div {SECOND}) AS subject_second",
        )
        .groupBy("channel", "month")
        .agg(
            *exprs(
                "count(*) AS n",
                f"hll_sketch_agg(subject_second, {_REGISTER_BITS}) AS sketch",
            )
        )
    )
    return (
        sketches_df.cube("channel", "month")
        .agg(
            *exprs(
                "sum(n) AS row_count",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS covered_seconds",
            )
        )
        .selectExpr(
            """CASE WHEN channel IS NULL AND month IS NULL THEN 'all'
                    WHEN channel IS NULL THEN 'month'
                    WHEN month IS NULL THEN 'channel'
                    ELSE 'channel_month' END AS scope""",
            "coalesce(channel, '') AS channel",
            "coalesce(substring_index(string(month), '-', 2), '') AS month_text",
            "row_count",
            "covered_seconds",
        )
    )
