"""Read a corpus directory's Parquet tables, and train or load the models and vocabularies its jobs use."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from somnigrid.llm.boosted_trees import Forest
from somnigrid.llm.bpe import ByteVocabulary
from somnigrid.llm.document_ids import DocumentEncoder
from somnigrid.llm.quality import fit_quality
from somnigrid.llm.token_counts import PieceVocabulary
from somnigrid.llm.toxicity import ToxicityModel
from somnigrid.llm.toxicity_fit import fit_toxicity

# Holdout sets: these documents' labels must be excluded from training so each classifier can be evaluated on them.
QUALITY_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
TOXICITY_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, corpus_dir: str) -> Forest:
    """Train the quality classifier on the labels outside the holdout set."""
    train_labels = table(spark, corpus_dir, "labels").filter(f"NOT {QUALITY_HELD_OUT}")
    return fit_quality(table(spark, corpus_dir, "documents"), train_labels)


def train_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    train_labels = table(spark, corpus_dir, "labels").filter(f"NOT {TOXICITY_HELD_OUT}")
    return fit_toxicity(table(spark, corpus_dir, "documents"), train_labels)


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> ByteVocabulary:
    """Load the multilingual byte-level vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return ByteVocabulary.load(
        Path(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
        )
    )


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> PieceVocabulary:
    """Load the SentencePiece vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return PieceVocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def load_document_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Load the word-level BPE from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). The end-of-document ID is 1."""
    return DocumentEncoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
    )
