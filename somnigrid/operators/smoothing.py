"""Exact penalised least-squares smoothing of series of any length.

Each row is a node in a path graph, with an observation ``weight`` and an edge to the previous node weighted by
1 / seconds between them. The smoothed values solve a tridiagonal system over the key's full history. The system is
solved by substructuring, so no task holds more than a day of rows:

1. reduce each day to its boundary (first and last) nodes by exactly eliminating the interior nodes;
2. solve the reduced system of boundary nodes, two per day, for each key;
3. solve each day's interior nodes given its boundary values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from somnigrid.functions.clocks import DAY, SECOND
from somnigrid.session import get_task_count


def solve_tridiagonal(
    node_weights: np.ndarray, weighted_sums: np.ndarray, edge_weights: np.ndarray
) -> list[float]:
    """Solve the tridiagonal system with the Thomas algorithm, in a subtraction-free form for numerical stability."""
    weights = node_weights.tolist()
    rhs = weighted_sums.tolist()
    edges = edge_weights.tolist()
    for node, edge_weight in enumerate(edges):
        factor = edge_weight / (edge_weight + weights[node])
        weights[node + 1] += factor * weights[node]
        rhs[node + 1] += factor * rhs[node]
    levels = [rhs[-1] / weights[-1]]
    for node in reversed(range(len(edges))):
        levels.append(
            (rhs[node] + edges[node] * levels[-1]) / (weights[node] + edges[node])
        )
    return levels[::-1]


def _compute_edge_weights(nodes: pd.DataFrame) -> np.ndarray:
    return SECOND / np.diff(nodes["t"].to_numpy())


def _reduce_day_to_boundaries(day: pd.DataFrame) -> pd.DataFrame:
    day = day.sort_values("t")
    if len(day) == 1:
        return day.assign(inner_link=np.nan)
    weights = day["weight"].tolist()
    rhs = day["pull"].tolist()
    edge_weights = _compute_edge_weights(day).tolist()
    edge_to_first = edge_weights[0]
    for node in range(1, len(day) - 1):
        pivot = edge_to_first + edge_weights[node] + weights[node]
        for neighbour, edge_weight in (
            (0, edge_to_first),
            (node + 1, edge_weights[node]),
        ):
            weights[neighbour] += edge_weight * weights[node] / pivot
            rhs[neighbour] += edge_weight * rhs[node] / pivot
        edge_to_first *= edge_weights[node] / pivot
    ends = day.iloc[[0, -1]]
    return ends.assign(
        weight=[weights[0], weights[-1]],
        pull=[rhs[0], rhs[-1]],
        inner_link=[np.nan, edge_to_first],
    )


def _solve_boundaries(ends: pd.DataFrame) -> pd.DataFrame:
    ends = ends.sort_values("t")
    intraday_weights = ends["inner_link"].to_numpy(dtype=float)[1:]
    edge_weights = np.where(
        np.isnan(intraday_weights), _compute_edge_weights(ends), intraday_weights
    )
    levels = solve_tridiagonal(
        ends["weight"].to_numpy(), ends["pull"].to_numpy(), edge_weights
    )
    return ends.drop(columns="inner_link").assign(level=levels)


def _solve_day_interior(day: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
    day = day.sort_values("t")
    levels = ends.sort_values("t")["level"].tolist()
    if len(day) > 2:
        edge_weights = _compute_edge_weights(day)
        weights = day["weight"].to_numpy(copy=True)[1:-1]
        rhs = day["pull"].to_numpy(copy=True)[1:-1]
        for boundary in (0, -1):
            weights[boundary] += edge_weights[boundary]
            rhs[boundary] += edge_weights[boundary] * levels[boundary]
        levels[1:1] = solve_tridiagonal(weights, rhs, edge_weights[1:-1])
    return day.assign(level=levels)


def smooth_series(df: DataFrame) -> DataFrame:
    """Add the smoothed ``level`` to rows of ``series``, ``t``, ``weight`` and ``pull`` (weighted sum of observations).

    For each series, the levels minimise the weighted squared residuals plus each squared first difference
    divided by its time step in seconds. ``t`` must be unique per series.
    """
    num_partitions = get_task_count(df.sparkSession)
    day_keys = ["series", "day"]
    by_day_df = df.selectExpr("*", f"t div {DAY} AS day").repartition(
        num_partitions, *day_keys
    )
    boundary_schema, level_schema = (
        by_day_df.selectExpr("*", f"double(NULL) AS {name}").schema
        for name in ("inner_link", "level")
    )
    boundaries_df = by_day_df.groupBy(*day_keys).applyInPandas(
        _reduce_day_to_boundaries, boundary_schema
    )
    solved_df = (
        boundaries_df.repartition(num_partitions, "series")
        .groupBy("series")
        .applyInPandas(_solve_boundaries, level_schema)
    )
    return (
        by_day_df.groupBy(*day_keys)
        .cogroup(solved_df.groupBy(*day_keys))
        .applyInPandas(_solve_day_interior, level_schema)
        .drop("day")
    )
