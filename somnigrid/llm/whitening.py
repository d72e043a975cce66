"""PCA whitening for embeddings: project onto the leading principal components and scale each to unit variance.

Spark computes the mean in one pass and the centred cross-products in a second, so a large common offset causes no
loss of precision. Only the covariance matrix, whose size depends on the dimension alone, is collected to the driver,
which finds its eigenpairs by spectrum slicing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from somnigrid.functions.expressions import double, exprs, identifier
from somnigrid.llm.batches import apply_in_batches
from somnigrid.llm.spectrum import count_eigenvalues_above, leading_eigenpairs
from somnigrid.llm.vectors import to_matrix, is_complete_expr
from somnigrid.storage import checkpoint_to_shared_storage, read_text, write_text

DEFAULT_COMPONENTS = 8

# Components that explain less than this fraction of the total variance are only rounding noise.
_MIN_VARIANCE_RATIO = 1e-11

# Spark's maximum decimal precision, and a bound on the rounding error of subtracting two 64-bit integers as doubles.
_DIGITS, _ROUNDING = 38, 4096


def _valid_vector_expr(
    vector_column: str, dim: int, element_type: str = "DOUBLE"
) -> str:
    """Build SQL that casts a vector's elements to ``element_type``; null unless it is complete and of size ``dim``."""
    vector = identifier(vector_column)
    return f"IF({is_complete_expr(vector)} AND size({vector}) = {dim}, CAST({vector} AS ARRAY<{element_type}>), NULL)"


def _try_add(first: float | None, second: float | None) -> float | None:
    """Add two values like Spark's ``try_add``: return None if either is None or on 64-bit integer overflow."""
    total = None if first is None or second is None else first + second
    return None if isinstance(total, int) and not -(2**63) <= total < 2**63 else total


@dataclass(frozen=True)
class Moments:
    """The ``count``, ``mean`` and population ``covariance`` of a set of vectors.

    The per-dimension ``sums`` are exact for integers, and None on 64-bit overflow.
    """

    count: int
    sums: list[float | None]
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, vector_column: str) -> Moments:
        """Compute moments in two passes over complete vectors of the most common dimension (the largest on ties)."""
        vector = identifier(vector_column)
        clamped_mean_expr = (
            "least(greatest(avg(double(entry)), min(entry)), max(entry)) AS mean"
        )
        most_common = (
            df.filter(is_complete_expr(vector))
            .selectExpr(
                f"size({vector}) AS width", f"posexplode({vector}) AS (place, entry)"
            )
            .groupBy("width", "place")
            .agg(*exprs("count(*) AS n", "try_sum(entry) AS total", clamped_mean_expr))
            .groupBy("n", "width")
            .agg(
                *exprs("sort_array(collect_list(struct(place, total, mean))) AS places")
            )
            .orderBy(desc("n"), desc("width"))
            .first()
        )
        if most_common is None:
            return cls(0, [], np.zeros(0), np.zeros((0, 0)))
        count, dim, dim_stats = most_common
        mean = np.array([stats.mean for stats in dim_stats])

        def compute_partial_scatter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scatter = np.zeros((dim, dim))
            for batch in batches:
                centred = to_matrix(batch["vector"].drop_null(), dim) - mean
                scatter += centred.T @ centred
            lower_triangle = scatter[np.tril_indices(dim)]
            yield pa.record_batch(
                {"cell": np.arange(len(lower_triangle)), "total": lower_triangle}
            )

        vectors_df = df.selectExpr(
            f"{_valid_vector_expr(vector_column, dim)} AS vector"
        )
        cells = (
            vectors_df.mapInArrow(compute_partial_scatter, "cell BIGINT, total DOUBLE")
            .groupBy("cell")
            .sum("total")
            .toArrow()
        )
        covariance = np.zeros((dim, dim))
        covariance[np.tril_indices(dim)] = cells.sort_by("cell")[1].to_numpy() / count
        return cls(
            count,
            [stats.total for stats in dim_stats],
            mean,
            covariance + np.tril(covariance, -1).T,
        )

    def merged(self, other: Moments) -> Moments:
        """Merge the moments of two sets of vectors without rescanning either (Chan, Golub and LeVeque, 1979).

        Only the difference between the means is multiplied, so a common offset still causes no loss of precision.
        Either set may be empty. Raises ``ValueError`` if the dimensions differ.
        """
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.mean) != len(other.mean):
            raise ValueError(
                f"vectors of the widths {len(self.mean)} and {len(other.mean)} have no common moments"
            )
        count = self.count + other.count
        delta = other.mean - self.mean
        self_weight = self.count / count
        other_weight = other.count / count
        within = self_weight * self.covariance + other_weight * other.covariance
        between = self_weight * other_weight * np.outer(delta, delta)
        return Moments(
            count,
            list(map(_try_add, self.sums, other.sums)),
            self.mean + other_weight * delta,
            within + between,
        )

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each row's squared distance from the mean times the squared count, as an exact decimal for integers.

        With sums = count * centre + remainder, each row needs two dot products of its deltas from the centre, which
        stay small. Only the three final terms need arbitrary precision. Values that overflow a decimal are null.
        """
        if vectors.dtype.kind == "f":
            return pa.array(
                np.square(vectors - self.mean).sum(axis=1) * float(self.count) ** 2
            )
        if None in self.sums:
            return pa.nulls(len(vectors), pa.decimal128(_DIGITS))
        max_delta = np.abs(vectors - self.mean).max(initial=0) + _ROUNDING
        dtype = (
            np.int64
            if max_delta * max(max_delta, self.count) * len(self.mean) < 2**62
            else object
        )
        centre, remainder = (
            part.astype(dtype)
            for part in np.divmod(np.array(self.sums, np.int64), self.count)
        )
        deltas = vectors.astype(dtype) - centre
        squares, cross_terms = (
            (deltas * factor).sum(axis=1).astype(object)
            for factor in (deltas, remainder)
        )
        exact = (
            self.count**2 * squares
            - 2 * self.count * cross_terms
            + sum(value**2 for value in remainder.tolist())
        )
        return pa.array(
            np.where(exact < 10**_DIGITS, exact, None), pa.decimal128(_DIGITS)
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the training ``moments``, principal ``axes`` (one per row) and their ``variances``."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(
        cls, moments: Moments, num_components: int = DEFAULT_COMPONENTS
    ) -> Whitening:
        """Build a model from the top ``num_components`` principal components, capped at the covariance's rank."""
        rank = count_eigenvalues_above(
            moments.covariance, _MIN_VARIANCE_RATIO * np.trace(moments.covariance)
        )
        return cls(
            moments, *leading_eigenpairs(moments.covariance, min(num_components, rank))
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def project(self, vectors: pa.Array) -> pa.ListArray:
        """Project complete vectors of the fitted dimension onto the whitened components, preserving nulls."""
        centred = to_matrix(vectors, len(self.moments.mean)) - self.moments.mean
        projected = centred @ (self.axes.T / np.sqrt(self.variances))
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projected.shape[1]
        return pa.ListArray.from_arrays(
            offsets, projected.ravel(), mask=vectors.is_null()
        )


def fit_whitening(
    df: DataFrame,
    num_components: int = DEFAULT_COMPONENTS,
    vector_column: str = "embedding",
) -> Whitening:
    """Fit a whitening model on the vectors of the most common dimension, including duplicates.

    Null, empty and incomplete vectors are ignored. The model has fewer than ``num_components`` components if the
    vectors span fewer dimensions, and none if the input is empty or constant. Components with equal variance form an
    arbitrary orthogonal basis of their eigenspace.
    """
    return Whitening.of(Moments.of(df, vector_column), num_components)


def refit_whitening(
    previous: Whitening,
    new_df: DataFrame,
    num_components: int = DEFAULT_COMPONENTS,
    vector_column: str = "embedding",
) -> Whitening:
    """Update a model incrementally, matching ``fit_whitening`` on the combined data while scanning only ``new_df``.

    Each axis is sign-aligned with the previous axis at the same index, so a small update does not flip a component.
    Empty input adds nothing. Raises ``ValueError`` if the most common dimension differs from the model's.
    """
    fitted = Whitening.of(
        previous.moments.merged(Moments.of(new_df, vector_column)), num_components
    )
    signs = np.ones((len(fitted.axes), 1))
    signs[
        [
            i
            for i, (old, new) in enumerate(zip(previous.axes, fitted.axes))
            if old @ new < 0
        ]
    ] = -1
    return Whitening(fitted.moments, fitted.variances, fitted.axes * signs)


def save_whitening(spark: SparkSession, whitening: Whitening, path: str) -> None:
    """Save the model to a new JSON file so that later jobs can project queries into the same space as the corpus."""
    write_text(spark, path, json.dumps(asdict(whitening), default=np.ndarray.tolist))


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load a model written by ``save_whitening``. The round trip is bit-exact."""
    saved = json.loads(read_text(spark, path))
    moments = saved["moments"]
    variances = np.array(saved["variances"])
    dim = len(mean := np.array(moments["mean"]))
    fitted = Moments(
        moments["count"],
        moments["sums"],
        mean,
        np.reshape(moments["covariance"], (dim, dim)),
    )
    return Whitening(
        fitted, variances, np.reshape(saved["axes"], (len(variances), dim))
    )


def whiten(
    df: DataFrame, whitening: Whitening, vector_column: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` array column without a shuffle.

    All rows are kept, including duplicates. Vectors that are null, incomplete or of the wrong dimension yield null.
    """
    vector_expr = _valid_vector_expr(vector_column, len(whitening.moments.mean))
    return df.withColumn(
        "whitened", apply_in_batches(whitening.project, vector_expr, "ARRAY<DOUBLE>")
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return max(abs(covariance - identity)) over all rows of the ``whitened`` column, or 0 if it has no vectors."""
    covariance = Moments.of(whitened_df, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_whitened_components(
    df: DataFrame,
    num_components: int = DEFAULT_COMPONENTS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Fit and apply a whitening model, returning one row per fitted vector and 1-based ``component``.

    Alongside ``whitened``, each row has the fitted vector count ``n``, the component's ``explained`` variance ratio,
    the measured ``identity_error``, and the vector's ``deviation``: n squared times its squared distance from the
    mean. For integer vectors ``deviation`` is exact, or null on 64-bit overflow, which happens at a few million rows;
    ``wide_deviation`` holds the same value with up to 38 digits. Null and duplicate IDs are kept and other columns are
    ignored. The result is empty if the model has no components.
    """
    vectors_df = df.selectExpr(
        f"{identifier(id_column)} AS vec_id", f"{identifier(vector_column)} AS vector"
    )
    whitening = fit_whitening(vectors_df, num_components, "vector")
    moments = whitening.moments
    dim = len(whitening.moments.mean)
    element_type, wide_type = (
        ("BIGINT", f"DECIMAL({_DIGITS})")
        if vectors_df.dtypes[1][1].endswith("int>")
        else ("DOUBLE", "DOUBLE")
    )

    def compute_measures(batch: pa.Array) -> pa.StructArray:
        columns = moments.deviations(to_matrix(batch, dim)), whitening.project(batch)
        return pa.StructArray.from_arrays(columns, ["wide_deviation", "whitened"])

    schema = f"STRUCT<wide_deviation: {wide_type}, whitened: ARRAY<DOUBLE>>"
    measures_df = vectors_df.withColumn(
        "measures",
        apply_in_batches(
            compute_measures, _valid_vector_expr("vector", dim, element_type), schema
        ),
    )
    whitened_df = checkpoint_to_shared_storage(
        measures_df.select("vec_id", "measures.*")
    )
    explained_expr = (
        f"CAST(array({', '.join(map(double, whitening.explained))}) AS ARRAY<DOUBLE>)"
    )
    return whitened_df.selectExpr(
        "vec_id", "wide_deviation", "posexplode(whitened) AS (place, value)"
    ).selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{moments.count}L AS n",
        f"try_cast(wide_deviation AS {element_type}) AS deviation",
        "value AS whitened",
        f"get({explained_expr}, place) AS explained",
        f"{double(identity_error(whitened_df))} AS identity_error",
        "wide_deviation",
    )
