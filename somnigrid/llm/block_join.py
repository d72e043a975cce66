"""Block-based similarity join that avoids materializing all pairs within a large cluster of near-duplicates.

Similar items are packed into blocks of bounded size, and each block emits one posting per distinct filter key.
Joining on those keys yields candidate block pairs. A task compares two blocks as matrices and emits, for each member,
only its link count and one edge that preserves connectivity. Most blocks hold one or two items; a large cluster of
near-duplicates fills many blocks, whose pairs are distributed across all tasks. When only connected components are
needed, large clusters are connected first, in linear time, and pairs of blocks within them are then skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from somnigrid.functions.expressions import exprs
from somnigrid.llm.batches import run_bounds
from somnigrid.llm.components import connected_components, find_component_roots
from somnigrid.operators.lookup import LookupTable
from somnigrid.operators.salted import join_salted_summary, salt_expr, aggregate_salted
from somnigrid.session import get_task_count
from somnigrid.storage import Materializer

BLOCK_ITEMS = 512
HOT_KEY_THRESHOLD = 128

_BLOCK_LOAD = 1 << 17
_POSTINGS_PER_SLICE = 256
_PROBES_PER_SLICE = 16

# Takes the contents of two blocks and returns a boolean matrix marking the linked member pairs.
Compare = Callable[[pa.Scalar, pa.Scalar], np.ndarray]


def pack_blocks(
    items: DataFrame,
    order: Sequence[str],
    content: Callable[[pa.RecordBatch, np.ndarray], pa.Array],
    content_type: str,
    block_items: int,
) -> DataFrame:
    """Pack items into blocks by ``family``. Each item has a unique ``node``, ``copies`` and a ``load`` (value count).

    ``content`` takes a batch of items sorted by ``order`` and the block offsets, and returns one value per block.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            families = batch["family"].dictionary_encode().indices.to_numpy()
            loads = np.maximum(
                batch["load"].to_numpy(), -(-_BLOCK_LOAD // block_items)
            ).astype(np.int64)
            prefix_sums = np.cumsum(loads) - loads
            runs = run_bounds(families)
            offsets = run_bounds(
                families,
                (prefix_sums - np.repeat(prefix_sums[runs[:-1]], np.diff(runs)))
                // _BLOCK_LOAD,
            )
            yield pa.record_batch(
                {
                    "block": batch["node"].take(offsets[:-1]),
                    "load": np.add.reduceat(loads, offsets[:-1]),
                    "nodes": pa.ListArray.from_arrays(offsets, batch["node"]),
                    "copies": pa.ListArray.from_arrays(offsets, batch["copies"]),
                    "content": content(batch, offsets),
                }
            )

    sort_keys = ["family", *order, "node"]
    sorted_items = items.repartitionByRange(
        get_task_count(items.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_items.mapInArrow(
        pack_partition,
        f"block BIGINT, load BIGINT, nodes ARRAY<BIGINT>, copies ARRAY<BIGINT>, content {content_type}",
    )


def find_candidate_block_pairs(
    blocks: DataFrame,
    postings: DataFrame,
    keep: Materializer,
    condition: str = "true",
    large_clusters: DataFrame | None = None,
) -> DataFrame:
    """Return block pairs that share a ``key`` and satisfy ``condition``, plus a self-pair for each multi-item block.

    ``postings`` must include ``block`` and ``load``. In each pair, ``host`` has the larger load and ``guest`` the smaller.
    Each of the ``large_clusters`` must be packed into its own blocks. Blocks of a key's largest cluster are marked
    ``settled``: they are paired with all other blocks for that key, but not with each other.
    """
    aggregations = ["count(*) AS posted"]
    settled_expr = "false"
    if large_clusters is not None:
        postings = postings.join(
            large_clusters.withColumnRenamed("node", "block"), "block", "left"
        )
        aggregations = [*aggregations, "mode(root, true) AS largest"]
        settled_expr = "(root = largest) IS TRUE"
    salted = postings.selectExpr("*", salt_expr("block"))
    key_stats = aggregate_salted(salted, "key", *aggregations).filter("posted > 1")
    slice_count = f"ceil(posted / {_POSTINGS_PER_SLICE})"
    shared_postings = keep(join_salted_summary(salted, key_stats, "key")).selectExpr(
        "*", f"{settled_expr} AS settled"
    )
    hosts = shared_postings.selectExpr(
        "key", f"pmod(xxhash64(block), {slice_count}) AS slice", "struct(*) AS host"
    )
    guests = shared_postings.filter("NOT settled").selectExpr(
        "key",
        f"explode(sequence(0L, {slice_count} - 1)) AS slice",
        "struct(*) AS guest",
    )
    host_is_larger = "(host.load, host.block) > (guest.load, guest.block)"
    return keep(
        hosts.join(guests, ["key", "slice"])
        .filter(f"(host.settled OR {host_is_larger}) AND {condition}")
        .selectExpr(
            f"IF({host_is_larger}, host.block, guest.block)",
            f"IF({host_is_larger}, guest.block, host.block)",
        )
        .toDF("host", "guest")
        .distinct()
        .union(blocks.filter("size(nodes) > 1").select("block", "block"))
    )


def verified_links(blocks: DataFrame, pairs: DataFrame, compare: Compare) -> DataFrame:
    """For each block pair and linked ``node``, return its linked row count and the smallest node it reaches in the pair."""

    def compute_links(host: pa.StructScalar, guest: pa.StructScalar) -> np.ndarray:
        linked = compare(host["content"], guest["content"])
        if host["block"] == guest["block"]:
            linked = np.triu(linked, 1)
        if not linked.any():
            return np.empty((3, 0), np.int64)
        nodes, node_indices = np.unique(
            np.concatenate([host["nodes"].values, guest["nodes"].values]),
            return_inverse=True,
        )
        counts = np.concatenate(
            [
                linked @ guest["copies"].values.to_numpy(),
                host["copies"].values.to_numpy() @ linked,
            ]
        )
        rows, columns = np.nonzero(linked)
        roots = find_component_roots(
            len(nodes), node_indices[rows], node_indices[len(linked) + columns]
        )
        return np.stack([nodes[node_indices], counts, nodes[roots[node_indices]]])[
            :, counts > 0
        ]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.concatenate(
                list(map(compute_links, batch["host_block"], batch["guest_block"])),
                axis=1,
            )
            yield pa.record_batch(list(links), ["node", "n_links", "root"])

    # Shuffle the smaller block (guest) once per pair, and the larger block (host) once per slice of its guests.
    salted = pairs.selectExpr("*", salt_expr("guest"))
    slice_counts = aggregate_salted(
        salted, "host", f"ceil(count(*) / {_PROBES_PER_SLICE}) AS slices"
    )
    hosts, guests = (
        blocks.selectExpr(f"block AS {side}", f"struct(*) AS {side}_block")
        for side in ("host", "guest")
    )
    probes = join_salted_summary(salted, slice_counts, "host").selectExpr(
        "host", "guest", "pmod(xxhash64(guest), slices) AS slice"
    )
    replicated_hosts = slice_counts.join(hosts, "host").selectExpr(
        "host", "host_block", "explode(sequence(0L, slices - 1)) AS slice"
    )
    partitioned_probes = probes.join(guests, "guest").repartition(
        get_task_count(blocks.sparkSession), "host", "slice"
    )
    joined = partitioned_probes.join(replicated_hosts.hint("merge"), ["host", "slice"])
    return joined.select("host_block", "guest_block").mapInArrow(
        verify_partition, "node BIGINT, n_links BIGINT, root BIGINT"
    )


def find_large_clusters(
    blocks: DataFrame,
    postings: DataFrame,
    compare: Compare,
    flood_from: int,
    keep: Materializer,
) -> DataFrame | None:
    """Return each ``node`` verified to be connected to at least ``flood_from`` others, with its cluster's ``root``.

    A key is hot if at least ``flood_from`` blocks share it. Every block with a hot key is compared with that key's
    largest block. Return None if there are no hot keys.
    """
    key_stats = postings.groupBy("key").agg(
        *exprs("count(*) AS posted", "max(struct(load, block)).block AS host")
    )
    hot_keys = keep(key_stats.filter(f"posted >= {flood_from}"))
    if hot_keys.isEmpty():
        return None
    star_pairs = keep(
        LookupTable(hot_keys, ["key"])
        .join(postings)
        .selectExpr("host", "block AS guest")
        .distinct()
    )
    roots = connected_components(
        keep(verified_links(blocks, star_pairs, compare)).filter("node > root"), keep
    )
    members = roots.union(
        roots.selectExpr("root AS node", "root").distinct()
    ).selectExpr("*", salt_expr("node"))
    large_clusters = aggregate_salted(members, "root", "count(*) AS members").filter(
        f"members > {flood_from}"
    )
    return keep(
        join_salted_summary(members, large_clusters, "root").select("node", "root")
    )


def with_components(
    items: DataFrame, links: DataFrame, keep: Materializer
) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the component's minimum ``first_id``. Copies of an item count as linked."""
    roots = connected_components(links.filter("node > root"), keep)
    external_link_counts = links.groupBy("node").agg(*exprs("sum(n_links) AS outside"))
    items_with_roots = keep(
        items.join(external_link_counts, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "struct(* EXCEPT (outside, root), copies - 1 + coalesce(outside, 0) AS n_links) AS item",
            "coalesce(root, node) AS root",
            salt_expr("node"),
        )
    )
    component_ids = aggregate_salted(
        items_with_roots, "root", "min(item.first_id) AS component_id"
    )
    return join_salted_summary(items_with_roots, component_ids, "root").select(
        "item.*", "component_id"
    )
