"""Near-duplicate detection for embeddings: find candidates with spherical-cap filters, then verify cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from somnigrid.functions.expressions import double, exprs, identifier
from somnigrid.llm import block_join
from somnigrid.llm.batches import bounded_slices, fingerprint, lengths, run_bounds
from somnigrid.llm.cap_filters import CentredFilters, min_squared_radius
from somnigrid.llm.vectors import to_matrix
from somnigrid.operators.lookup import LookupTable
from somnigrid.operators.salted import join_salted_summary, salt_expr, aggregate_salted
from somnigrid.storage import Materializer, checkpoint_to_shared_storage, scratch_tables

_CONTENT_TYPE = "STRUCT<scope: STRING, vectors: ARRAY<ARRAY<DOUBLE>>>"
_VALUES_PER_BATCH = 1 << 18

# Conditions for centring a scope's vectors: minimum vector count, minimum mean cosine similarity, and maximum standard
# deviation of their cosine similarity to the centre.
_CENTRED_COUNT = 256
_CENTRED_FROM = 0.2
_CENTRED_DEVIATION = 0.2


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors of equal dimension as rows, scaled losslessly by powers of two so that squaring cannot overflow."""
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _batch_by_dimension(
    vectors: pa.ListArray, centres: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indices, L2-normalised vectors and centres for each batch of vectors with the same dimension."""
    for batch_slice in bounded_slices(vectors, _VALUES_PER_BATCH):
        dimensions = lengths(vectors[batch_slice])
        for dimension in np.unique(dimensions).tolist():
            indices = batch_slice.start + np.flatnonzero(dimensions == dimension)
            rows = _matrix(vectors.take(indices))
            batch_centres = to_matrix(centres.take(indices), dimension)
            yield indices, rows / np.linalg.norm(
                rows, axis=1, keepdims=True
            ), batch_centres


def _compute_centres(items: DataFrame, threshold: float) -> LookupTable:
    """Compute ``centre``, the mean unit vector, for each scope whose vectors share a direction but are not all close.

    A large cluster of near-duplicates also skews the mean, but in that case the other vectors do not share its direction.
    """
    with_max_abs = items.selectExpr(
        "scope", "vector", "greatest(array_max(vector), -array_min(vector)) AS peak"
    )
    with_norm = with_max_abs.selectExpr(
        "*",
        "sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x / peak, 2))) AS length",
    )
    candidate_centres = LookupTable(
        with_norm.selectExpr(
            "scope", "peak", "length", "posexplode(vector) AS (place, entry)"
        )
        .groupBy("scope", "place")
        .agg(*exprs("avg(entry / peak / length) AS mean", "count(*) AS n"))
        .filter(f"n >= {_CENTRED_COUNT}")
        .groupBy("scope")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(place, mean))).mean AS centre",
                "sum(mean * mean) AS cosine",
            )
        )
        .filter(
            f"cosine BETWEEN {double(_CENTRED_FROM)} AND {double(1 - min_squared_radius(threshold))}"
        ),
        ["scope"],
    )
    dot_expr = "aggregate(zip_with(vector, centre, (x, mean) -> x / peak * mean), 0D, (total, x) -> total + x)"
    by_scope = candidate_centres.join(
        with_norm if candidate_centres.row_count else with_norm.limit(0)
    ).groupBy("scope")
    stddev_checks = by_scope.agg(
        *exprs(
            f"stddev({dot_expr} / length / sqrt(cosine)) <= {double(_CENTRED_DEVIATION)} AS is_even"
        )
    )
    return LookupTable(
        candidate_centres.table.join(
            stddev_checks.filter("is_even"), "scope", "semi"
        ).drop("cosine"),
        ["scope"],
    )


def _with_nearest(
    filters: Mapping[int, CentredFilters], items: pa.RecordBatch
) -> pa.RecordBatch:
    nearest = np.empty(len(items), np.int64)
    for indices, rows, centres in _batch_by_dimension(items["vector"], items["centre"]):
        nearest[indices] = filters[rows.shape[1]].nearest(rows, centres)
    return items.drop_columns("centre").append_column("nearest", pa.array(nearest))


def _build_block_content(
    items: pa.RecordBatch, block_bounds: np.ndarray
) -> pa.StructArray:
    vectors = pa.ListArray.from_arrays(block_bounds, items["vector"])
    return pa.StructArray.from_arrays(
        [items["scope"].take(block_bounds[:-1]), vectors], ["scope", "vectors"]
    )


def _find_passed_filters(
    filters: Mapping[int, CentredFilters], blocks: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the distinct filters passed by at least one vector in each block."""
    vectors = blocks["vectors"].flatten()
    vector_to_block = np.repeat(np.arange(len(blocks)), lengths(blocks["vectors"]))
    matches = []
    for indices, rows, centres in _batch_by_dimension(
        vectors, blocks["centre"].take(vector_to_block)
    ):
        parent_indices, filter_ids = filters[rows.shape[1]].passed(rows, centres)
        matches.append(np.stack([filter_ids, vector_to_block[indices[parent_indices]]]))
    matches = np.concatenate(matches, axis=1)
    filter_ids, parent_indices = matches[:, np.lexsort(matches)]
    run_starts = run_bounds(parent_indices, filter_ids)[:-1]
    offsets = np.searchsorted(
        parent_indices[run_starts], np.arange(len(blocks) + 1)
    ).astype(np.int32)
    filter_lists = pa.ListArray.from_arrays(offsets, filter_ids[run_starts])
    return blocks.drop_columns(["vectors", "centre"]).append_column(
        "filters", filter_lists
    )


def _match_by_cosine(
    host: pa.StructScalar, guest: pa.StructScalar, threshold: float
) -> np.ndarray:
    left = _matrix(host["vectors"].values)
    right = _matrix(guest["vectors"].values)
    similarities = (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )
    return (similarities >= threshold) & (host["scope"] == guest["scope"])


def _find_links(
    items: DataFrame,
    threshold: float,
    recall: float,
    block_items: int,
    materialize: Materializer,
) -> DataFrame:
    max_scope_sizes = (
        items.groupBy("scope", "load")
        .count()
        .groupBy("load")
        .agg(*exprs("max(count)"))
        .collect()
    )
    centres = _compute_centres(items, threshold)
    filter_args = threshold, recall, centres.row_count > 0
    filters = {
        dimension: CentredFilters.with_recall(dimension, max_size, *filter_args)
        for dimension, max_size in max_scope_sizes
    }
    assigned_items = centres.join(
        items.select("scope", "node", "copies", "load", "vector"), "left"
    ).mapInArrow(
        lambda batches: (_with_nearest(filters, batch) for batch in batches),
        "scope STRING, node BIGINT, copies BIGINT, load INT, vector ARRAY<DOUBLE>, nearest BIGINT",
    )
    with_family = materialize(
        assigned_items.selectExpr(
            "* EXCEPT (nearest)", "concat(nearest, ' ', scope) AS family"
        )
    )
    blocks = materialize(
        block_join.pack_blocks(
            with_family, [], _build_block_content, _CONTENT_TYPE, block_items
        )
    )
    block_filters = centres.join(
        blocks.select("block", "load", "content.*"), "left"
    ).mapInArrow(
        lambda batches: (_find_passed_filters(filters, batch) for batch in batches),
        "scope STRING, block BIGINT, load BIGINT, filters ARRAY<BIGINT>",
    )
    postings = materialize(block_filters).selectExpr(
        "block", "load", "explode(transform(filters, no -> xxhash64(scope, no))) AS key"
    )
    pairs = block_join.find_candidate_block_pairs(blocks, postings, materialize)
    return materialize(
        block_join.verified_links(
            blocks, pairs, lambda host, guest: _match_by_cosine(host, guest, threshold)
        )
    )


def embedding_components(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    threshold: float = 0.93,
    recall: float = 0.999,
    block_items: int = block_join.BLOCK_ITEMS,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's id, ``n_links`` (number of direct links), ``component_id`` (smallest id in its component) and
    ``kept``.

    Two rows are linked if their labels are equal and their cosine similarity, in double precision, is at least
    ``threshold`` (inclusive). There are no false positives. A pair exactly at the threshold is found with probability
    ``recall``, more similar pairs with higher probability, and identical vectors always. Without a ``label_column`` all
    rows are compared.

    A row has no links if its label is null or its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Duplicate rows are linked like any other exact match. A row
    with a null id is linked as usual but never supplies the component id. Other columns are ignored, and empty input
    gives empty output. ``block_items`` limits the number of vectors that one task compares at once.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    is_valid_expr = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    with_scope = embeddings.selectExpr(
        f"{identifier(id_column)} AS id",
        f"CAST({identifier(vector_column)} AS ARRAY<DOUBLE>) AS vector",
        f"CAST({identifier(label_column) if label_column else 0} AS STRING) AS label",
    ).selectExpr(
        "id",
        "vector",
        f"IF({is_valid_expr}, concat(size(vector), ' ', label), NULL) AS scope",
    )
    dedup_key = fingerprint(
        "concat(scope, ' ', xxhash64(vector), ' ', xxhash64(scope, vector))"
    )
    with scratch_tables(embeddings.sparkSession) as materialize:
        rows = materialize(
            with_scope.selectExpr(
                "*",
                f"coalesce({dedup_key}, X'') AS item",
                salt_expr("monotonically_increasing_id()"),
            )
        )
        distinct_vectors = aggregate_salted(
            rows.filter("scope IS NOT NULL"),
            "item",
            "count(*) AS copies",
            "min(id) AS first_id",
            "first(scope) AS scope",
            "first(vector) AS vector",
        )
        items = materialize(
            distinct_vectors.selectExpr(
                "*", "size(vector) AS load", "monotonically_increasing_id() AS node"
            )
        )
        links = _find_links(items, threshold, recall, block_items, materialize)
        item_components = block_join.with_components(
            items.drop("scope", "vector"), links, materialize
        )
        result = join_salted_summary(rows, item_components, "item", "left").selectExpr(
            "id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        return checkpoint_to_shared_storage(
            result.selectExpr("*", "id <=> component_id AS kept").withColumnRenamed(
                "id", id_column
            )
        )
