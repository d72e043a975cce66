"""Exact Jaccard similarity self-join of documents on word shingles, using grouped prefix filtering.

When all sets are sorted in one global order, two similar sets must share a shingle within a short prefix of each. Sets
with the same prefix and size pass or fail that filter together, so they are collapsed into a group. Pairs of groups are
filtered before being expanded and verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).
Shingles unique to one text sort first and cannot match, so they are counted but not stored.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from somnigrid.functions.expressions import exprs, identifier
from somnigrid.llm import block_join
from somnigrid.llm.batches import fingerprint, lengths, run_bounds, sanitize_text
from somnigrid.llm.shingles import build_ordered_shingle_sets
from somnigrid.operators.lookup import LookupTable
from somnigrid.operators.salted import join_salted_summary, salt_expr, aggregate_salted
from somnigrid.operators.stack import union_by_name
from somnigrid.storage import Materializer, checkpoint_to_shared_storage, scratch_tables

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_GROUPS_TYPE = (
    "ARRAY<STRUCT<size: BIGINT, prefix: ARRAY<BIGINT>, members: ARRAY<ARRAY<BIGINT>>>>"
)
_COLUMNS_PER_BATCH = 4096


def _group_by_size_and_prefix(
    sets: pa.RecordBatch, block_bounds: np.ndarray
) -> pa.ListArray:
    """Group the sets within each block by size and prefix."""
    offsets = np.union1d(
        block_bounds,
        run_bounds(sets["size"].to_numpy(), sets["prefix_hash"].to_numpy()),
    )
    group_keys = [sets[name].take(offsets[:-1]) for name in ("size", "prefix")]
    members = pa.ListArray.from_arrays(offsets, sets["shared"])
    groups = pa.StructArray.from_arrays(
        [*group_keys, members], ["size", "prefix", "members"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, block_bounds).astype(np.int32), groups
    )


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes between the left and right sets by multiplying indicator matrices."""
    sets = pa.concat_arrays([left, right])
    encoded = sets.flatten().dictionary_encode()
    set_indices = np.repeat(np.arange(len(sets)), lengths(sets))
    codes = encoded.indices.to_numpy()
    present_by_side = np.zeros((2, len(encoded.dictionary)), bool)
    present_by_side[(set_indices >= len(left)).view(np.uint8), codes] = True
    in_both = present_by_side.all(axis=0)
    set_indices = set_indices[in_both[codes]]
    columns = (np.cumsum(in_both) - 1)[codes[in_both[codes]]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, column_count := in_both.sum(), _COLUMNS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
        indicators = np.zeros(
            (len(sets), min(_COLUMNS_PER_BATCH, column_count - start)), np.float32
        )
        indicators[set_indices[in_batch], columns[in_batch] - start] = 1
        overlaps += (indicators[: len(left)] @ indicators[len(left) :].T).astype(
            np.int64
        )
    return overlaps


def _match_by_jaccard(
    host_block: pa.ListScalar, guest_block: pa.ListScalar, threshold: Fraction
) -> np.ndarray:
    """Filter two blocks' group pairs by size and prefix, then expand the remaining pairs and verify their members."""
    numerator, denominator = threshold.as_integer_ratio()
    host = host_block.values
    guest = guest_block.values
    host_sizes = host.field("size").to_numpy()[:, None]
    guest_sizes = guest.field("size").to_numpy()
    is_candidate = denominator * np.minimum(
        host_sizes, guest_sizes
    ) >= numerator * np.maximum(host_sizes, guest_sizes)
    is_candidate &= _count_overlaps(host.field("prefix"), guest.field("prefix")) > 0

    host_members = host.field("members")
    guest_members = guest.field("members")
    host_group, guest_group = (
        np.repeat(np.arange(len(members)), lengths(members))
        for members in (host_members, guest_members)
    )
    matches = is_candidate[np.ix_(host_group, guest_group)]
    rows = np.flatnonzero(matches.any(axis=1))
    columns = np.flatnonzero(matches.any(axis=0))
    intersection_sizes = _count_overlaps(
        host_members.flatten().take(rows), guest_members.flatten().take(columns)
    )
    union_sizes = (
        host_sizes[host_group[rows]]
        + guest_sizes[guest_group[columns]]
        - intersection_sizes
    )
    matches[np.ix_(rows, columns)] &= (
        denominator * intersection_sizes >= numerator * union_sizes
    )
    return matches


def _min_overlap_expr(threshold: Fraction) -> str:
    """Return a SQL expression for the minimum number of shingles that a set must share with any similar set."""
    return f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"


def _build_blocks_and_postings(
    sets: DataFrame, threshold: Fraction, block_items: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Pack the sets into blocks of groups, and build postings for each block's prefix shingles."""
    numerator, denominator = threshold.as_integer_ratio()
    blocks = materialize(
        block_join.pack_blocks(
            sets,
            ["size", "prefix_hash"],
            _group_by_size_and_prefix,
            _GROUPS_TYPE,
            block_items,
        )
    )

    # Positional filter: the number of shingles left in one set from the first shared shingle bounds the other's size.
    max_overlap_expr = f"{_min_overlap_expr(threshold)} + prefix_size - 1 - place"
    return blocks, materialize(
        blocks.selectExpr(
            "block", "load", "inline(arrays_zip(content.size, content.prefix))"
        )
        .selectExpr(
            "block",
            "load",
            "size",
            "size(prefix) AS prefix_size",
            "posexplode(prefix) AS (place, key)",
        )
        .selectExpr(
            "block",
            "load",
            "key",
            "size",
            f"({max_overlap_expr}) * {numerator + denominator} div {numerator} - size AS reach",
        )
        .groupBy("block", "load", "key")
        .agg(*exprs("min(size) AS size", "max(reach) AS reach"))
    )


def _find_links(
    sets: DataFrame,
    threshold: Fraction,
    block_items: int,
    flood_from: int | None,
    materialize: Materializer,
) -> DataFrame:
    """Return all links or, if ``flood_from`` is set, enough links to produce the same connected components."""
    # Near-duplicates usually have the same minimum frequent shingle, which makes it a good blocking key (``family``).
    with_prefix = sets.selectExpr(
        "*",
        "size(shared) AS load",
        f"slice(shared, 1, size(shared) - {_min_overlap_expr(threshold)} + 1) AS prefix",
        "xxhash64(prefix) AS prefix_hash",
        "array_min(slice(shared, size(prefix), load)) AS family",
    )
    compare = partial(_match_by_jaccard, threshold=threshold)
    blocks, postings = _build_blocks_and_postings(
        with_prefix, threshold, block_items, materialize
    )
    large_clusters = (
        block_join.find_large_clusters(
            blocks, postings, compare, flood_from, materialize
        )
        if flood_from
        else None
    )
    if large_clusters is not None:
        # Key each large cluster by its root. Roots are non-negative, so setting the sign bit on other keys avoids collisions.
        family_expr = "coalesce(root, family | shiftleft(1L, 63)) AS family"
        regrouped = with_prefix.join(large_clusters, "node", "left").selectExpr(
            "* EXCEPT (family, root)", family_expr
        )
        blocks, postings = _build_blocks_and_postings(
            regrouped, threshold, block_items, materialize
        )
    size_condition = "host.size <= guest.reach AND guest.size <= host.reach"
    pairs = block_join.find_candidate_block_pairs(
        blocks, postings, materialize, size_condition, large_clusters
    )
    links = materialize(block_join.verified_links(blocks, pairs, compare))
    return links if large_clusters is None else union_by_name([links, large_clusters])


def _assign_components(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    threshold: float,
    block_items: int,
    materialize: Materializer,
    flood_from: int | None = None,
) -> DataFrame:
    """Return each row's ``id``, ``fingerprint``, ``n_shingles``, ``component_id`` and ``n_links`` (from ``_find_links``)."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive and threshold in (0, 1]")
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.selectExpr(
        f"{identifier(id_column)} AS id", f"{sanitize_text(text_column)} AS text"
    )
    rows = materialize(
        texts.selectExpr(
            "id",
            f"{fingerprint('text')} AS fingerprint",
            "octet_length(text) AS bytes",
            salt_expr("monotonically_increasing_id()"),
        )
    )
    total_bytes = rows.selectExpr("coalesce(sum(bytes), 0)").first()[0]

    # Sets of equal size that differ only in their unique shingles are equally similar to every other set. If they also
    # match each other, they are collapsed into one representative.
    can_collapse_expr = f"size(shared) * {threshold_ratio.denominator}L >= (2 * size - size(shared)) * {threshold_ratio.numerator}"
    dedup_key = (
        "CAST(concat_ws(' ', size, xxhash64(shared), xxhash64(size, shared)) AS BINARY)"
    )
    sets = materialize(
        build_ordered_shingle_sets(texts, total_bytes, shingle_words, threshold_ratio)
        .filter("size > 0")
        .selectExpr(
            "*",
            f"IF({can_collapse_expr}, {dedup_key}, fingerprint) AS item",
            salt_expr("fingerprint"),
        )
    )
    text_counts = aggregate_salted(
        rows, "fingerprint", "count(*) AS copies", "min(id) AS first_id"
    )
    distinct_texts = materialize(
        sets.drop("shared").join(
            text_counts.withColumnRenamed("salts", "row_salts"), "fingerprint"
        )
    )
    item_counts = aggregate_salted(
        distinct_texts, "item", "sum(copies) AS copies", "min(first_id) AS first_id"
    )
    items = materialize(
        item_counts.selectExpr("*", "monotonically_increasing_id() AS node")
    )

    joinable_sets = (
        sets.filter("shared IS NOT NULL")
        .select("item", "size", "shared")
        .dropDuplicates(["item"])
    )
    links = _find_links(
        joinable_sets.join(items.select("item", "node", "copies"), "item"),
        threshold_ratio,
        block_items,
        flood_from,
        materialize,
    )

    item_components = block_join.with_components(items, links, materialize).select(
        "item", "salts", "n_links", "component_id"
    )
    text_components = join_salted_summary(
        distinct_texts, item_components, "item"
    ).selectExpr("fingerprint", "row_salts AS salts", "size", "n_links", "component_id")
    return join_salted_summary(rows, text_components, "fingerprint", "left").selectExpr(
        "id",
        "fingerprint",
        "coalesce(size, 0) AS n_shingles",
        "coalesce(component_id, id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def jaccard_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_items: int = block_join.BLOCK_ITEMS,
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns each row's id, ``n_shingles``, ``component_id`` (smallest id in its component) and ``n_links`` (number of
    direct links).

    Text is split into words on ASCII whitespace, with A to Z lowercased. Its shingle set contains the 64-bit hashes of
    its distinct n-grams of ``shingle_words`` words; a shorter text is a single shingle. Two rows are linked if the
    Jaccard similarity of their sets is at least ``threshold``. The comparison uses integer arithmetic, so pairs exactly
    at the threshold are linked.

    A text that is null or has no words has no shingles and no links. Texts are never truncated. Duplicate rows are
    linked like any other exact match. A row with a null id is linked as usual but never supplies the component id.
    Other columns are ignored. ``block_items`` limits the number of sets that one task compares at once and does not
    affect the result.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        components = _assign_components(
            docs,
            id_column,
            text_column,
            shingle_words,
            threshold,
            block_items,
            materialize,
        )
        return checkpoint_to_shared_storage(
            components.drop("fingerprint").withColumnRenamed("id", id_column)
        )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_items: int = block_join.BLOCK_ITEMS,
    flood_from: int = block_join.HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each component (see ``jaccard_components``), with all its columns.

    Among rows with the same id and text, the one whose other columns sort first as JSON is kept. A row with a null id
    is dropped if its component has any non-null id; otherwise each distinct text is kept. All texts without words are
    kept. Links are not counted, so near-duplicates that fill ``flood_from`` blocks are not compared with each other
    once they are known to be connected. Neither ``flood_from`` nor ``block_items`` affects the result.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        components = _assign_components(
            docs,
            id_column,
            text_column,
            shingle_words,
            threshold,
            block_items,
            materialize,
            flood_from,
        )
        retention_aggs = exprs(
            "count(*) AS copies", "any(id <=> component_id) AS stays"
        )
        return _filter_retained_rows(
            docs,
            materialize(components.groupBy("id", "fingerprint").agg(*retention_aggs)),
            id_column,
            text_column,
        )


def _filter_retained_rows(
    docs: DataFrame, retention_flags: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row for each (``id``, ``fingerprint``) pair whose ``stays`` flag is true.

    Rows with a unique id only need filtering against the excluded ids. Texts are rehashed, and full rows grouped,
    only if some ids are null or duplicated.
    """
    id_flags = (
        retention_flags.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*exprs("sum(copies) = 1 AND every(stays) AS is_plain"))
    )
    excluded_ids = LookupTable(id_flags.filter("NOT is_plain").select("id"), ["id"])
    retained = retention_flags.filter("stays")
    ambiguous = union_by_name(
        [retained.filter("id IS NULL"), excluded_ids.matching(retained)]
    )
    ambiguous_keys = LookupTable(
        ambiguous.selectExpr("struct(id, fingerprint) AS key"), ["key"]
    )

    id_expr = f"{identifier(id_column)} AS id"
    tiebreaker_expr = f"to_json(struct(* EXCEPT ({identifier(text_column)}))) AS rest"
    key_expr = f"struct({id_expr}, {fingerprint(sanitize_text(text_column))} AS fingerprint) AS key"
    unique_id_rows = excluded_ids.not_matching(
        docs.selectExpr(id_expr, "struct(*) AS row").filter("id IS NOT NULL")
    )
    ambiguous_rows = ambiguous_keys.matching(
        docs.selectExpr(key_expr, "struct(*) AS row", tiebreaker_expr)
    )
    deduplicated_rows = ambiguous_rows.groupBy("key").agg(
        *exprs("min_by(row, rest) AS row")
    )
    return unique_id_rows.select("row.*").union(deduplicated_rows.select("row.*"))
