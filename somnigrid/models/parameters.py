"""Helpers for inlining model parameters as SQL literals and building small result DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from somnigrid.functions.expressions import double, string_literal
from somnigrid.sources.schemas import empty_table


def to_sql_literal(value: object) -> str:
    """Convert a string, a number, or a sequence or mapping of them to a SQL literal.

    Spark passes array and map literals to generated code by reference, so a loop that changes only such a literal
    compiles its code once.
    """
    if isinstance(value, str):
        return string_literal(value)
    if isinstance(value, Mapping):
        return f"map({', '.join(f'{to_sql_literal(key)}, {to_sql_literal(item)}' for key, item in value.items())})"
    if isinstance(value, (Sequence, np.ndarray)):
        return f"array({', '.join(to_sql_literal(item) for item in value)})"
    return f"{value}L" if isinstance(value, (int, np.integer)) else double(value)


def create_result_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of result rows without starting Python workers."""
    if not rows:
        return empty_table(spark, schema)
    structs = ", ".join(
        f"struct({', '.join(to_sql_literal(value) for value in row)})" for row in rows
    )
    return (
        spark.range(1, numPartitions=1)
        .selectExpr(f"inline(array({structs}))")
        .toDF(*StructType.fromDDL(schema).names)
    )
