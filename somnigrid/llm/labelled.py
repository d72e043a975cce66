"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from somnigrid.functions.expressions import exprs, identifier
from somnigrid.llm.batches import sanitize_text

MAX_TRAINING_ROWS = 20_000


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str,
    text_column: str,
    max_rows: int,
) -> DataFrame:
    """Return at most ``max_rows`` distinct (``text``, ``label``) pairs, sampled deterministically by id hash.

    Labels other than 0 and 1 are ignored. Null ids and ids with conflicting labels are excluded. If an id has several
    texts, the one that sorts first is used.
    """
    id_expr = f"{identifier(id_column)} AS id"
    consistent_labels = (
        labels.selectExpr(
            id_expr, f"try_cast({identifier(label_column)} AS DOUBLE) AS label"
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(
            *exprs(
                "CAST(min(label) AS INT) AS label", "min(label) = max(label) AS agreed"
            )
        )
        .filter("agreed")
        .join(docs.selectExpr(id_expr).distinct(), "id", "semi")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("id"), "id").limit(max_rows)
    texts = docs.selectExpr(id_expr, f"{identifier(text_column)} AS text").join(
        broadcast(sampled_labels), "id"
    )
    text_per_id = texts.groupBy("id", "label").agg(
        *exprs(f"min({sanitize_text('text')}) AS text")
    )
    return text_per_id.select("text", "label").distinct()
