"""Size-bounded sharding by extendible hashing, using only built-in Spark functions.

A shard holds the rows whose hash begins with its ``prefix`` of ``depth`` bits. Only oversized buckets are split, on
the next hash bit, so when the corpus grows, the shards that still fit keep their ids and their rows. A directory with
one slot per value of the leading hash bits maps each row to its shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from somnigrid.functions.expressions import exprs, identifier
from somnigrid.llm.batches import sanitize_text
from somnigrid.storage import Materializer, scratch_tables

SHARD_BYTES = 16 << 20

_HASH_BITS = 62
_BITS_PER_ITERATION = 6


def _hash_prefix_expr(depth: int | str, hash_expr: str = "hash") -> str:
    return f"shiftright({hash_expr}, {_HASH_BITS} - ({depth}))"


def _row_hash_expr(id_column: str, text_column: str) -> str:
    return f"shiftrightunsigned(xxhash64({identifier(id_column)}, {sanitize_text(text_column)}), {64 - _HASH_BITS})"


def _build_candidate_buckets(
    rows: DataFrame, depths: range, max_bytes: int
) -> DataFrame:
    """Return the buckets at ``depths`` that are the root or have a split parent, flagging those to ``split`` again."""
    agg_exprs = (
        "sum(n_rows) AS n_rows",
        "sum(n_bytes) AS n_bytes",
        "min(lowest) AS lowest",
        "max(highest) AS highest",
    )
    max_depth = depths[-1]
    sibling_window = "OVER (PARTITION BY depth, shiftright(prefix, 1))"
    parent_split = f"sum(n_bytes) {sibling_window} > {max_bytes} AND min(lowest) {sibling_window} < max(highest) {sibling_window}"
    return (
        rows.selectExpr(
            f"{_hash_prefix_expr(max_depth)} AS cell",
            "1L AS n_rows",
            "n_bytes",
            "hash AS lowest",
            "hash AS highest",
        )
        .groupBy("cell")
        .agg(*exprs(*agg_exprs))
        .selectExpr("*", f"explode(sequence({depths[0]}, {max_depth})) AS depth")
        .groupBy(*exprs("depth", f"shiftright(cell, {max_depth} - depth) AS prefix"))
        .agg(*exprs(*agg_exprs))
        .selectExpr("*", f"depth = 0 OR {parent_split} AS reached")
        .filter("reached")
        .selectExpr(
            "depth",
            "prefix",
            "n_rows",
            "n_bytes",
            f"n_bytes > {max_bytes} AND lowest < highest AS split",
        )
    )


def _find_leaf_buckets(
    rows: DataFrame, initial_depth: int, max_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return the unsplit buckets. Each iteration resolves several hash bits for rows still in oversized buckets."""
    candidate_dfs = []
    depths = range(initial_depth + 1)
    while True:
        candidate_dfs.append(
            materialize(_build_candidate_buckets(rows, depths, max_bytes))
        )
        oversized = (
            candidate_dfs[-1].filter(f"split AND depth = {depths[-1]}").select("prefix")
        )
        if oversized.isEmpty():
            return (
                reduce(DataFrame.union, candidate_dfs).filter("NOT split").drop("split")
            )
        rows = materialize(
            rows.join(
                oversized, expr(f"{_hash_prefix_expr(depths[-1])} = prefix"), "semi"
            )
        )
        depths = range(
            depths.stop, min(depths.stop + _BITS_PER_ITERATION, _HASH_BITS + 1)
        )


@dataclass(frozen=True)
class ShardedDataset:
    """A dataset stored as shards. A ``shard_id`` is a binary 1 followed by the bits of the shard's prefix."""

    rows: DataFrame
    directory: DataFrame

    def manifest(self) -> DataFrame:
        """Return one row per shard: ``shard_id``, ``depth``, ``prefix``, ``n_rows``, ``n_bytes`` and ``oversized``."""
        return self.directory.drop("slot").distinct()


def write_shards(
    docs: DataFrame,
    folder: str,
    max_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ShardedDataset:
    """Write ``shards/shard_id=...``, one Parquet file each with at most ``max_bytes`` of text, and their ``directory``.

    Rows are hashed by id and text, so a dominant source or heavily duplicated text does not cause skew. Null text is
    treated as empty, and a null id is hashed like any other value. Data over the limit that cannot be split by hash
    (a single long text, or rows with identical id and text) gets its own shard, marked ``oversized``. The
    ``max_bytes`` limit is inclusive. Empty buckets produce no shard, so neither does an empty table. All columns are
    stored; an existing ``shard_id`` column is replaced. The folder must not already contain shards.
    """
    spark = docs.sparkSession
    hash_expr = _row_hash_expr(id_column, text_column)
    with scratch_tables(spark) as materialize:
        rows = materialize(
            docs.selectExpr(
                f"{hash_expr} AS hash",
                f"octet_length({sanitize_text(text_column)}) AS n_bytes",
            )
        )
        row_count, total_bytes = rows.selectExpr(
            "count(*)", "coalesce(sum(n_bytes), 0)"
        ).first()
        slot_bits = min(total_bytes // max_bytes, row_count).bit_length() + 1
        # A shard shallower than the directory spans consecutive slots. The few deeper shards share a slot.
        hash_start, hash_end = (
            f"shiftleft({prefix}, {_HASH_BITS} - depth)"
            for prefix in ("prefix", "prefix + 1")
        )
        slots = _find_leaf_buckets(rows, slot_bits, max_bytes, materialize).selectExpr(
            f"explode(sequence({_hash_prefix_expr(slot_bits, hash_start)}, {_hash_prefix_expr(slot_bits, f'{hash_end} - 1')})) AS slot",
            "shiftleft(1L, depth) | prefix AS shard_id",
            "*",
            f"n_bytes > {max_bytes} AS oversized",
        )
        slots.hint("rebalance").write.parquet(f"{folder}/directory")
    directory = spark.read.schema(slots.schema).parquet(f"{folder}/directory")

    join_condition = expr(
        f"{_hash_prefix_expr(slot_bits)} = slot AND {_hash_prefix_expr('depth')} = prefix"
    )
    sharded_docs = (
        docs.select(
            expr(f"{hash_expr} AS hash"),
            struct(*map(identifier, docs.drop("shard_id").columns)).alias("row"),
        )
        .join(directory, join_condition)
        .select("row.*", "shard_id")
    )
    sharded_docs.repartition("shard_id").write.partitionBy("shard_id").parquet(
        f"{folder}/shards"
    )
    return ShardedDataset(
        spark.read.schema(sharded_docs.schema).parquet(f"{folder}/shards"), directory
    )
