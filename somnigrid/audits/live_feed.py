"""Reconcile the wristband's live feed with its exported files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import empatica
from somnigrid.functions.clocks import HOUR, SECOND, floor_to_bucket, timestamp
from somnigrid.functions.expressions import exprs
from somnigrid.operators.stack import union_by_name
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sinks.subject_table import by_day
from somnigrid.storage import checkpoint_to_shared_storage

_SAMPLE_COLUMNS = ("t", "subject_id", "channel", "reading")


def reconcile_live_feed(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report matched, lost, feed-only and resent sample counts, and feed latency, per subject, channel and hour.

    A sample is identified by its time and reading. Both tables are unioned and grouped by sample, which deduplicates
    rows before the shuffle. The ``backfill`` table is overwritten with the distinct lost samples.
    """
    outputs = OutputStore(spark, output_dir)
    study = outputs.open_study(study_dir, tables=["empatica_channels", "empatica_feed"])
    timestamped_df = empatica.samples(
        study["empatica_channels"], watch=study.watch("empatica_channels")
    )
    exported_df = timestamped_df.selectExpr(*_SAMPLE_COLUMNS, "true AS is_exported")
    samples_df = checkpoint_to_shared_storage(
        union_by_name(
            [
                exported_df,
                empatica.parse_feed_samples(
                    study["empatica_feed"], study.watch("empatica_feed")
                ),
            ]
        )
        .groupBy(*_SAMPLE_COLUMNS)
        .agg(
            *exprs(
                "count(is_exported) > 0 AS is_exported",
                f"(min(arrived_t) - t) / {SECOND} AS delay",
                "min(arrived_t) < max(arrived_t) AS is_resent",
            )
        )
    )
    lost_df = samples_df.filter("delay IS NULL").selectExpr(
        "subject_id", "channel", f"{timestamp()} AS ts", "reading"
    )
    outputs.table("backfill").rebuild(by_day(lost_df))
    return samples_df.groupBy(
        *exprs(
            "subject_id", "channel", f"{timestamp(floor_to_bucket(HOUR))} AS hour_ts"
        )
    ).agg(
        *exprs(
            "count(delay) FILTER (WHERE is_exported) AS matched_count",
            "count_if(delay IS NULL) AS lost_count",
            "count_if(NOT is_exported) AS stray_count",
            "count_if(is_resent) AS resent_count",
            "median(delay) FILTER (WHERE is_exported) AS median_delay_s",
            "max(delay) FILTER (WHERE is_exported) AS max_delay_s",
        )
    )
