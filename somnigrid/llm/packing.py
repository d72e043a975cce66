"""Pack topically related documents into training sequences.

The corpus is partitioned into shards of a few megabytes, colocating documents with the same most distinctive term. Each
shard has a BM25 index. A context window starts with a seed document, the index ranks the unused documents against that
seed, and the top matches fill the window. The document that overflows is split, and its remainder seeds the next
window, so only the last window of a shard can be partially filled. See Zhao et al., "Analysing the Impact of Sequence
Composition on Language Model Pre-Training" (2024).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from somnigrid.functions.expressions import exprs, identifier
from somnigrid.llm.batches import (
    apply_in_batches,
    bounded_slices,
    bounds,
    get_byte_buffer,
    split_byte_buffer,
    lengths,
    sanitize_text,
)
from somnigrid.llm.bm25 import (
    CorpusStatistics,
    Postings,
    ShardIndex,
    compute_corpus_counts,
)
from somnigrid.llm.document_ids import DocumentEncoder
from somnigrid.operators.lookup import LookupTable
from somnigrid.session import get_core_count
from somnigrid.storage import checkpoint_to_shared_storage

WINDOW = 2048
SHARD_BYTES = 4 << 20

# Fixed overhead per document, so that empty documents also count towards the shard size.
_DOCUMENT_BYTES = 256
_SHARDS_PER_TASK = 8
_ID_BYTES = 4
_MODEL_INPUT_BATCH_BYTES = 1 << 20
_MODEL_INPUT_SCHEMA = "sequence_id BIGINT, input_ids ARRAY<INT>, segment_ids ARRAY<INT>, position_ids ARRAY<INT>"
_PIECE_SCHEMA = "start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"


def compute_retrieval_order(
    token_counts: Sequence[int], index: ShardIndex, window: int
) -> list[int]:
    """Return the document indices in packing order. Score ties are broken in favour of the earlier document.

    If a document ends exactly on a window boundary, the earliest unused document becomes the next seed.
    """
    order = []
    unused = np.ones(len(token_counts), bool)
    filled_tokens = 0
    while len(order) < len(token_counts):
        scores = np.where(
            unused,
            index.scores_of_unused(order[-1], unused) if filled_tokens else 0,
            -1.0,
        )
        target_tokens = window if filled_tokens else 1
        while filled_tokens < target_tokens and len(order) < len(token_counts):
            order.append(best := int(scores.argmax()))
            unused[best], scores[best] = False, -1
            filled_tokens += token_counts[best]
        filled_tokens %= window
    return order


def _pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, window: int, first_sequence_id: int
) -> pa.RecordBatch:
    """Concatenate the documents' token ids and split them at every document and window boundary."""
    doc_bounds = bounds(token_ids).astype(np.int64)
    piece_bounds = np.union1d(doc_bounds, np.arange(0, doc_bounds[-1], window))
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
    token_bytes = (
        token_ids.flatten().to_numpy().astype("<u4", copy=False).view(np.uint8)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "ids": split_byte_buffer(
                token_bytes, piece_bounds * _ID_BYTES, pa.binary()
            ),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": first_sequence_id + starts // window,
            "offset": starts % window,
        }
    )


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of at most twice ``target_bytes``, unless a single row is larger. A typical shard fits in one."""
    buffer, buffered_bytes = [], 0
    for rows in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in bounded_slices(batch["text"], target_bytes)
    ):
        buffer.append(rows)
        buffered_bytes += int(lengths(rows["text"]).sum()) + _DOCUMENT_BYTES * len(rows)
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _with_shard(
    texts: DataFrame, corpus_counts: DataFrame, shard_count: int, shard_bytes: int
) -> DataFrame:
    """Assign shards by topic hash. Topics larger than a quarter of a shard are salted into quarter-shard buckets."""
    with_topic = texts.withColumn(
        "topic",
        apply_in_batches(
            lambda batch: pa.array(Postings.of(batch).topics), "text", "BIGINT"
        ),
    )
    salt_counts = corpus_counts.filter("topic IS NOT NULL").selectExpr(
        "topic", f"ceil(4 * n / {shard_bytes}) AS quarters"
    )
    shard_expr = f"pmod(xxhash64(topic, pmod(xxhash64(doc_id, text), quarters)), {shard_count}) AS shard"
    return (
        LookupTable(salt_counts, ["topic"])
        .join(with_topic, "left")
        .selectExpr(shard_expr, "doc_id", "text")
    )


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Every token belongs to exactly one piece.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its token
    ``ids`` as little-endian 32-bit integers, a ``sequence_id`` and its ``offset`` in that sequence. Term statistics
    cover the whole corpus, and neighbours come from the seed's shard. The texts are read twice and shuffled once.

    A null or empty text is encoded as just the end token, and a long text spans as many windows as it needs. Score ties
    are broken by the smallest document id, nulls last. Duplicate rows are packed once per occurrence. Other columns are
    ignored regardless of their names, and empty input produces no pieces. The result does not depend on the order
    or partitioning of the rows.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    spark = docs.sparkSession
    texts = docs.selectExpr(
        f"{identifier(id_column)} AS doc_id", f"{sanitize_text(text_column)} AS text"
    )
    corpus_counts = checkpoint_to_shared_storage(
        compute_corpus_counts(texts, _DOCUMENT_BYTES).filter(
            f"topic IS NULL OR 4 * n > {shard_bytes}"
        )
    )
    corpus_stats = CorpusStatistics.of(corpus_counts)
    shard_count = (
        1
        + (corpus_stats.byte_count + _DOCUMENT_BYTES * corpus_stats.text_count)
        // shard_bytes
    )
    broadcast_stats = spark.sparkContext.broadcast(corpus_stats)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() << 32
        for batch in _rebatch_by_size(batches, 4 * shard_bytes):
            batch_texts = batch["text"].cast(pa.string())
            token_ids = broadcast_encoder.value(batch_texts)
            order = compute_retrieval_order(
                lengths(token_ids).tolist(),
                ShardIndex(batch_texts, broadcast_stats.value),
                window,
            )
            yield (
                pieces := _pieces(
                    batch["doc_id"].take(order),
                    token_ids.take(order),
                    window,
                    next_sequence_id,
                )
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1

    return (
        _with_shard(texts, corpus_counts, shard_count, shard_bytes)
        .repartition(
            max(get_core_count(spark), shard_count // _SHARDS_PER_TASK), "shard"
        )
        .sortWithinPartitions("shard", texts["doc_id"].asc_nulls_last(), "text")
        .groupBy("shard")
        .applyInArrow(pack_shard, f"doc_id {texts.dtypes[0][1]}, {_PIECE_SCHEMA}")
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces into one row per ``sequence_id``, with ``n_tokens``, ``ids``, ``doc_ids`` and ``offsets``.

    Token ids are padded to the window size unless the token count is a power of two. Empty input gives empty output.
    """
    sorted_pieces_expr = (
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    concat_ids_expr = (
        "aggregate(pieces.ids, X'', (earlier, next) -> concat(earlier, next))"
    )
    padded_size_expr = (
        f"int(IF(bit_count(n_tokens) = 1, n_tokens, {window}) * {_ID_BYTES})"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(*exprs("sum(length) AS n_tokens", sorted_pieces_expr))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"rpad({concat_ids_expr}, {padded_size_expr}, X'{pad_id.to_bytes(_ID_BYTES, 'little').hex()}') AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _build_model_input_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    sequence_lengths = lengths(batch["ids"]) // _ID_BYTES
    sequence_bounds = np.append(0, sequence_lengths.cumsum()).astype(np.int32)
    positions = np.arange(sequence_lengths.sum())
    sequence_starts = sequence_bounds[:-1].repeat(sequence_lengths)
    piece_starts = (
        sequence_bounds[:-1].repeat(lengths(batch["offsets"]))
        + batch["offsets"].flatten().to_numpy()
    )
    piece_indices = np.searchsorted(piece_starts, positions, "right") - 1
    is_token = positions - sequence_starts < batch["n_tokens"].to_numpy().repeat(
        sequence_lengths
    )
    columns = {
        "input_ids": get_byte_buffer(batch["ids"]).view("<u4"),
        "segment_ids": (piece_indices - piece_indices[sequence_starts] + 1) * is_token,
        "position_ids": (positions - piece_starts[piece_indices]) * is_token,
    }
    list_columns = {
        name: pa.ListArray.from_arrays(sequence_bounds, values.astype(np.int32))
        for name, values in columns.items()
    }
    return pa.record_batch({"sequence_id": batch["sequence_id"], **list_columns})


def build_model_inputs(sequences: DataFrame) -> DataFrame:
    """Build the arrays for intra-document attention from the output of ``assemble_sequences``, without a shuffle.

    Alongside ``input_ids``, ``segment_ids`` numbers the pieces from 1 and ``position_ids`` restarts at 0 in each piece;
    both are 0 for padding. Pieces from duplicate rows or with null ids are treated like any other segment. Other
    columns are ignored, and empty input gives empty output.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from (
                _build_model_input_batch(batch[batch_slice])
                for batch_slice in bounded_slices(
                    batch["ids"], _MODEL_INPUT_BATCH_BYTES
                )
            )

    return sequences.select("sequence_id", "n_tokens", "ids", "offsets").mapInArrow(
        convert_batches, _MODEL_INPUT_SCHEMA
    )
