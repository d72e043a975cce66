"""Salted joins for attaching group aggregates to rows when the group key is skewed.

Each row gets a salt. The group summary uses normal partial aggregation, also collects the salts in use, and is
joined back once per salt. Small groups add no overhead, and hot keys are spread across tasks without skew detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from somnigrid.functions.expressions import exprs

NUM_SALT_BUCKETS = 4096


def salt_expr(*columns: str) -> str:
    """Build the ``salt`` select expression by hashing columns that distinguish rows within a group."""
    return f"CAST(pmod(xxhash64({', '.join(columns)}), {NUM_SALT_BUCKETS}) AS SMALLINT) AS salt"


def aggregate_salted(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Return one row per ``key`` with the ``agg_exprs`` and the group's distinct ``salts``."""
    return df.groupBy(key).agg(*exprs(*agg_exprs, "collect_set(salt) AS salts"))


def join_salted_summary(
    df: DataFrame, summary_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join salted rows to their summary, or to any DataFrame derived from it that retains the ``salts`` column."""
    exploded_df = summary_df.selectExpr("* EXCEPT (salts)", "explode(salts) AS salt")
    return df.join(exploded_df, [key, "salt"], how).drop("salt")
