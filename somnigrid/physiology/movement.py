"""A wrist movement metric that is independent of the accelerometer's unit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from somnigrid.devices import accelerometer
from somnigrid.functions.clocks import MINUTE, floor_to_bucket
from somnigrid.functions.expressions import exprs

MIN_SAMPLES = 8


def relative_spread_expr(spread_expr: str, mean_expr: str) -> str:
    """Build an expression for spread divided by mean, yielding 0 if the mean is 0 or the ratio is null or NaN."""
    return f"nanvl(coalesce(try_divide({spread_expr}, {mean_expr}), 0), 0)"


def compute_movement(
    raw_acc_df: DataFrame, width: int = MINUTE, also: Sequence[str] = ()
) -> DataFrame:
    """Compute the magnitude's coefficient of variation per subject and time bucket with at least ``MIN_SAMPLES``.

    ``also`` lists additional aggregate expressions to evaluate over the complete samples.
    """
    return (
        accelerometer.get_complete_samples(raw_acc_df)
        .selectExpr("* EXCEPT (t)", f"{floor_to_bucket(width)} AS t")
        .groupBy("t", "subject_id")
        .agg(
            *exprs(
                "count(*) AS n",
                f"{relative_spread_expr('stddev_pop(magnitude)', 'avg(magnitude)')} AS movement",
                *also,
            )
        )
        .filter(f"n >= {MIN_SAMPLES}")
        .drop("n")
    )
