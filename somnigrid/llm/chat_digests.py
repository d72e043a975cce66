"""Round-trip digests of formatted conversations, used to verify that formatting neither drops nor injects content."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from somnigrid.llm.chat import (
    ChatTemplate,
    assemble_conversations,
    build_chat_segments,
    extract_loss_texts,
    parse_turns,
)

_CONVERSATIONS_PER_BATCH = 5000
_OUTPUT_COLUMNS = (
    "conv_id",
    "n_turns",
    "sha2(turns, 256) AS turns_sha256",
    "loss_chars",
    "sha2(learned, 256) AS loss_sha256",
    "formatted_chars",
    "valid",
)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    is_valid = True
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["learned"].encode())
        counts = {name: count + part[name] for name, count in counts.items()}
        is_valid &= part["valid"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests, "valid": is_valid}


def _digest_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, key=itemgetter("conv_id"))
    )
    for rows in batched(digests, _CONVERSATIONS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), schema)


def compute_chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the conversations, parse them back, and hash the turns and the text included in the loss.

    The turns digest covers each turn's role and text, each followed by a newline. SHA-256 is sequential, so the parts
    of a long conversation are formatted and parsed in parallel, then streamed in order through a single task.
    Nulls, ties, duplicates and other columns are handled as in ``build_chat_segments``. Empty input gives empty output.
    """
    parts = (
        assemble_conversations(build_chat_segments(turns, template))
        .withColumns({"parsed": parse_turns(template), "spans": extract_loss_texts()})
        .selectExpr(
            "conv_id",
            "first_turn",
            "is_whole",
            r"array_join(transform(parsed, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS turns",
            "array_join(spans, '') AS learned",
            "bigint(size(parsed)) AS n_turns",
            "bigint(length(learned)) AS loss_chars",
            "bigint(length(text)) AS formatted_chars",
            "size(problems) = 0 AS valid",
        )
    )
    single_part_digests = parts.where("is_whole").selectExpr(*_OUTPUT_COLUMNS)
    multipart_rows = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    schema = to_arrow_schema(single_part_digests.schema.toNullable())
    return single_part_digests.union(
        multipart_rows.mapInArrow(
            lambda batches: _digest_batches(batches, schema),
            single_part_digests.schema.toNullable(),
        )
    )
