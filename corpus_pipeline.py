"""Corpus pipeline: filter out toxic, low-quality, duplicate and contaminated documents, then tokenize the rest.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory containing the labels and
the benchmark. Filtering stages preserve all input columns, regardless of their names. Null text is treated as empty,
long texts are not truncated, and empty input produces empty output. Tie-breaking is left to the operators.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from somnigrid.functions.expressions import double
from somnigrid.llm import bpe, corpus
from somnigrid.llm.batches import sanitize_text
from somnigrid.llm.decontamination import with_contamination
from somnigrid.llm.jaccard_join import drop_near_duplicates
from somnigrid.llm.quality import with_quality
from somnigrid.llm.toxicity import with_toxicity
from somnigrid.storage import exists, move, resolve_output_folder, read_text, write_text


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct, to avoid name collisions with columns that operators add."""
    return docs.selectExpr("text", "struct(*) AS row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the abuse grammar scores as toxic. Duplicate rows are kept or dropped together."""
    scored_df = with_toxicity(
        _wrap_rows(docs), corpus.train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(
        f"toxicity.score < {double(corpus.TOXICITY_THRESHOLD)}"
    ).select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Duplicate rows get the same result, as do all empty texts."""
    scored_df = with_quality(
        _wrap_rows(docs), corpus.train_quality_model(spark, sf_dir)
    )
    return scored_df.filter(
        f"quality_score >= {double(corpus.QUALITY_THRESHOLD)}"
    ).select("row.*")


def drop_repeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of exact or near duplicates (five-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or edited. Duplicate rows are kept or dropped together."""
    flagged_df = with_contamination(
        _wrap_rows(docs), corpus.table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``restores_text`` (whether decoding reproduces the text).

    Existing columns with these three names are overwritten. All other columns are preserved.
    """
    decoded_df = bpe.round_trip(_wrap_rows(docs), corpus.load_byte_vocabulary())
    row = (
        col("row")
        .withField("token_ids", col("token_ids"))
        .withField("n_tokens", size("token_ids"))
        .withField(
            "restores_text", expr(f"decoded = CAST({sanitize_text('text')} AS BINARY)")
        )
    )
    return decoded_df.select(row.alias("row")).select("row.*").drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_repeated),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def _record_or_verify_source(spark: SparkSession, folder: str, sf_dir: str) -> None:
    """Record the input fingerprint and settings in a new output folder, or verify that an existing one matches them."""
    table_paths = [
        f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    ]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    (fingerprint,) = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    settings = {
        "stages": list(dict(STAGES)),
        "toxic_from": corpus.TOXICITY_THRESHOLD,
        "good_from": corpus.QUALITY_THRESHOLD,
    }
    provenance = json.dumps({"inputs": fingerprint, **settings})
    path = f"{folder}/made_from.json"
    if not any(
        exists(spark, f"{folder}/{name}") for name in ("made_from.json", *dict(STAGES))
    ):
        write_text(spark, path, provenance)
    elif not exists(spark, path) or read_text(spark, path) != provenance:
        raise FileExistsError(f"{folder} holds the stages of other inputs or settings")


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the output of the last stage.

    Each stage's output is written under ``output_dir`` (by default a new folder on shared storage) and read back for
    the next stage. A rerun on the same folder resumes after the last completed stage, or raises ``FileExistsError``
    if the input files or settings have changed.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus")
    if output_dir:
        _record_or_verify_source(spark, folder, sf_dir)
    docs = corpus.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not exists(spark, path := f"{folder}/{name}"):
            stage(spark, docs, sf_dir).write.parquet(
                staging_path := f"{folder}/draft-{name}-{uuid.uuid4().hex}"
            )
            move(spark, staging_path, path)
        docs = spark.read.parquet(path)
    return docs
