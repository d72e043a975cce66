"""Per-visit phase boundaries for subjects with multiple lab visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import HOUR, timestamp
from somnigrid.functions.expressions import exprs
from somnigrid.operators.blocks import BLOCK_ID_EXPR, over_preceding_blocks
from somnigrid.plans.protocol import Protocol, extract_strap_times, extract_wrist_times
from somnigrid.sources.study import open_study

VISIT_GAP = 6 * HOUR


def compute_visit_anchors(times_df: DataFrame) -> DataFrame:
    """Sessionize the unioned wristband and chest strap times, and return the anchors per subject and ``visit_no``.

    A new visit starts after a gap of more than six hours between wristband samples, so only the first sample in an
    hour can start one. Visits are therefore detected on hourly aggregates: the wristband time range, plus the chest
    strap time ranges before that first sample and from it onwards.
    """
    hourly_df = (
        times_df.selectExpr("*", "coalesce(wrist_t, strap_t) AS t")
        .selectExpr("*", f"{BLOCK_ID_EXPR} AS block")
        .groupBy("block", "subject_id")
        .agg(
            *exprs(
                "min(wrist_t) AS wrist_first",
                "max(wrist_t) AS wrist_last",
                "collect_set(strap_t) AS strap",
            )
        )
        .selectExpr(
            "* EXCEPT (strap)",
            "filter(strap, second -> second < wrist_first) AS early",
            "filter(strap, second -> wrist_first IS NULL OR second >= wrist_first) AS late",
        )
        .selectExpr(
            "* EXCEPT (early, late)",
            *(
                f"array_{agg}({column}) AS {column}_{agg}"
                for column in ("early", "late")
                for agg in ("min", "max")
            ),
        )
    )
    gap_expr = f"wrist_first - max(wrist_last) {over_preceding_blocks(['subject_id'])}"
    sessionized_df = hourly_df.selectExpr(
        "*",
        f"wrist_first IS NOT NULL AND coalesce({gap_expr} > {VISIT_GAP}, true) AS starts_visit",
    ).selectExpr(
        "*",
        "int(count_if(starts_visit) OVER (PARTITION BY subject_id ORDER BY block)) AS current",
    )
    return (
        sessionized_df.selectExpr(
            "subject_id",
            """stack(2, current, wrist_first, late_min, late_max,
                        current - int(starts_visit), NULL, early_min, early_max)
               AS (visit_no, t0, strap_first, strap_last)""",
        )
        .filter("visit_no > 0")
        .groupBy("subject_id", "visit_no")
        .agg(
            *exprs(
                "min(t0) AS t0",
                "min(strap_first) AS strap_first",
                "max(strap_last) AS strap_last",
            )
        )
    )


def visit_phases(
    spark: SparkSession, study_dir: str, protocol: Protocol = Protocol()
) -> DataFrame:
    """Return the resting, sleeping and activity intervals for each visit."""
    study = open_study(spark, study_dir)
    times_df = extract_wrist_times(study["empatica_acc"]).unionByName(
        extract_strap_times(study["polar_files"])
    )
    return protocol.bounds(compute_visit_anchors(times_df)).selectExpr(
        "subject_id",
        "visit_no",
        "phase",
        f"{timestamp('lo')} AS lo",
        f"{timestamp('hi')} AS hi",
    )
