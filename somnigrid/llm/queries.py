"""Queries that run each operator over its full input table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.expressions import double
from somnigrid.llm import bpe, corpus
from somnigrid.llm.batches import sanitize_text
from somnigrid.llm.decontamination import with_contamination
from somnigrid.llm.embedding_dedup import embedding_components
from somnigrid.llm.jaccard_join import jaccard_components
from somnigrid.llm.packing import pack_documents
from somnigrid.llm.quality import with_quality
from somnigrid.llm.sharding import write_shards
from somnigrid.llm.token_counts import longest_prefix_within, with_token_counts
from somnigrid.llm.toxicity import with_toxicity
from somnigrid.llm.web_archive import WebArchive
from somnigrid.storage import resolve_output_folder


def _load_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return corpus.table(spark, corpus_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored: DataFrame, score_column: str, held_out_expr: str, threshold: float
) -> DataFrame:
    prediction_expr = f"CAST({score_column} >= {double(threshold)} AS INT) AS predicted"
    return scored.selectExpr(
        "doc_id",
        f"{held_out_expr} AS held_out",
        f"{score_column} AS score",
        prediction_expr,
    )


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        _load_texts(spark, corpus_dir), corpus.load_byte_vocabulary(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_budgets(
    spark: SparkSession,
    corpus_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token count, whether it exceeds ``limit``, and how many leading characters fit."""
    counted = with_token_counts(
        _load_texts(spark, corpus_dir), corpus.load_piece_vocabulary(tokenizer_dir)
    )
    return counted.withColumn(
        "chars_within_limit", longest_prefix_within(limit)
    ).selectExpr(
        "doc_id",
        f"CAST(octet_length({sanitize_text('text')}) AS BIGINT) AS n_bytes",
        "CAST(n_tokens AS BIGINT) AS n_tokens",
        f"n_tokens > {limit} AS over_limit",
        "chars_within_limit",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, its prediction, and whether its label was held out from training."""
    scored = with_quality(
        _load_texts(spark, corpus_dir), corpus.train_quality_model(spark, corpus_dir)
    )
    return _select_predictions(
        scored, "quality_score", corpus.QUALITY_HELD_OUT, corpus.QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, its prediction, and whether its label was held out from training."""
    scored = with_toxicity(
        _load_texts(spark, corpus_dir), corpus.train_toxicity_model(spark, corpus_dir)
    )
    return _select_predictions(
        scored, "toxicity.score", corpus.TOXICITY_HELD_OUT, corpus.TOXICITY_THRESHOLD
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, its benchmark match count, and the location of the closest match."""
    flagged = with_contamination(
        _load_texts(spark, corpus_dir), corpus.table(spark, corpus_dir, "benchmark")
    )
    closest = flagged.selectExpr(
        "*",
        "size(benchmark_matches) AS n_items",
        "get(benchmark_matches, 0) AS closest",
    )
    return closest.select("doc_id", "contaminated", "n_items", "closest.*")


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's links, component and representative flag at cosine similarity 0.93 within its label."""
    return embedding_components(
        corpus.table(spark, corpus_dir, "embeddings"), threshold=0.93
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component and links at Jaccard similarity 0.85 over four-word shingles."""
    return jaccard_components(
        _load_texts(spark, corpus_dir), shingle_words=4, threshold=0.85
    )


def document_shards(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to size-bounded shards, then read back each document's shard and size in bytes."""
    shards = write_shards(
        corpus.table(spark, corpus_dir, "documents"),
        resolve_output_folder(spark, output_dir, "shards"),
    )
    return shards.rows.selectExpr(
        "doc_id",
        "shard_id",
        "substr(bin(shard_id), 2) AS hash_prefix",
        f"CAST(octet_length({sanitize_text('text')}) AS BIGINT) AS n_bytes",
    )


def archive_round_trip(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages and fetch them through the index, returning each record's type, payload size and SHA-1."""
    pages = corpus.table(spark, corpus_dir, "pages")
    records = WebArchive.write(
        pages, resolve_output_folder(spark, output_dir, "archive")
    ).fetch(pages)
    return records.selectExpr(
        "page_id",
        "CAST(length(payload) AS BIGINT) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def packed_documents(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents by lexical similarity into 2,048-token sequences, returning each segment's position and CRC-32."""
    segments = pack_documents(
        _load_texts(spark, corpus_dir), corpus.load_document_encoder(tokenizer_dir)
    )
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
