"""Confidence intervals for device errors, using a subject-level cluster bootstrap.

Readings within a subject are not independent, so the subject is the resampling unit. Subjects are numbered and
partitioned into shards. Each resample's draws are allocated to shards by seeded binomial splits that every task can
reproduce independently. This gives exact sampling with replacement, with no task holding more than one shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.expressions import double, exprs
from somnigrid.heart_rate.seconds import reference_pairs
from somnigrid.operators.blocks import with_row_number
from somnigrid.sources.study import open_study
from somnigrid.storage import checkpoint_to_shared_storage

SUBJECTS_PER_SHARD = 512

# Decimal sums are order-independent, so reruns produce identical results.
_EXACT_DECIMAL_TYPE = "DECIMAL(28, 12)"
_NUMBERING_BLOCKS = 1024


def sample_shard_draw_counts(
    start: int, num_subjects: int, shard_size: int, resamples: int, seed: int
) -> np.ndarray:
    """Sample how many of each resample's ``num_subjects`` draws fall in the shard beginning at row ``start``."""
    lo = 0
    hi = num_subjects
    draws = np.full(resamples, num_subjects)
    while hi - lo > shard_size:
        mid = lo + shard_size * (-(-(hi - lo) // shard_size) // 2)
        lower_draws = np.random.default_rng([seed, lo, hi]).binomial(
            draws, (mid - lo) / (hi - lo)
        )
        lo, hi, draws = (
            (lo, mid, lower_draws) if start < mid else (mid, hi, draws - lower_draws)
        )
    return draws


def bootstrap_means(
    totals_df: DataFrame,
    resamples: int,
    confidence: float,
    seed: int,
    shard_size: int = SUBJECTS_PER_SHARD,
) -> DataFrame:
    """Compute a percentile interval for the pooled mean per ``source``, from each subject's ``total`` and ``n``."""

    def resample_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("row_no")
        start = int(shard["row_no"].iloc[0])
        num_subjects = int(shard["key_rows"].iloc[0])
        draws = sample_shard_draw_counts(
            start, num_subjects, shard_size, resamples, seed
        )
        draw_counts = np.random.default_rng(
            [seed, start, start + len(shard)]
        ).multinomial(draws, np.full(len(shard), 1 / len(shard)))
        sums = {name: draw_counts @ shard[name].to_numpy() for name in ("total", "n")}
        return pd.DataFrame(
            {
                "source": shard["source"].iloc[0],
                "resample": np.arange(resamples),
                **sums,
            }
        )

    numbered_df = with_row_number(
        totals_df,
        ["source"],
        "subject_id",
        f"pmod(hash(subject_id), {_NUMBERING_BLOCKS})",
    )
    quantiles = {"ci_low": (1 - confidence) / 2, "ci_high": (1 + confidence) / 2}
    return (
        numbered_df.selectExpr(
            "source",
            "double(total) AS total",
            "n",
            "row_no",
            "key_rows",
            f"row_no div {shard_size} AS shard",
        )
        .groupBy("source", "shard")
        .applyInPandas(
            resample_shard, "source STRING, resample BIGINT, total DOUBLE, n BIGINT"
        )
        .groupBy("source", "resample")
        .agg(
            *exprs(
                f"double(sum(CAST(total AS {_EXACT_DECIMAL_TYPE}))) / sum(n) AS mean"
            )
        )
        .groupBy("source")
        .agg(
            *exprs(
                *(
                    f"percentile_disc({double(p)}) WITHIN GROUP (ORDER BY mean) AS {name}"
                    for name, p in quantiles.items()
                )
            )
        )
    )


def bootstrap_device_error(
    spark: SparkSession,
    study_dir: str,
    resamples: int = 4000,
    confidence: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Compute each consumer device's mean absolute heart-rate error with a bootstrap confidence interval."""
    totals_df = checkpoint_to_shared_storage(
        reference_pairs(open_study(spark, study_dir))
        .groupBy("source", "subject_id")
        .agg(
            *exprs(
                f"sum(CAST(abs(error) AS {_EXACT_DECIMAL_TYPE})) AS total",
                "count(*) AS n",
            )
        )
    )
    observed_df = totals_df.groupBy("source").agg(
        *exprs(
            "count(*) AS subject_count",
            "sum(n) AS pair_count",
            "double(sum(total)) / sum(n) AS mae",
        )
    )
    return observed_df.join(
        bootstrap_means(totals_df, resamples, confidence, seed), "source"
    )
