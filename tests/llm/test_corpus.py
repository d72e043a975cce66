"""Tests for the queries on a generated corpus and for the pipeline on synthetic data with known bad documents."""

from hashlib import sha256
from zlib import crc32

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from somnigrid.definitions import build_definition_sql
from somnigrid.llm import corpus, queries
from tests.llm.support import (
    collect_sorted_by_id,
    make_documents_df,
    encode_with_tiktoken,
    generate_words,
    generate_prose,
)
from tests.support import (
    assert_same_rows,
    to_pandas,
    get_file_mtimes,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, data_dir, query, label, folds, held_out
):
    scored_pdf = to_pandas(query(spark, str(data_dir / "sf0.01")))
    assert list(scored_pdf["held_out"]) == [
        crc32(str(doc_id).encode()) % folds == held_out
        for doc_id in scored_pdf["doc_id"]
    ]
    eval_pdf = scored_pdf[scored_pdf["held_out"]].merge(
        pd.read_parquet(data_dir / "sf0.01/labels.parquet")
    )
    assert (eval_pdf["predicted"] == eval_pdf[label]).groupby(
        eval_pdf[label]
    ).mean().min() > 0.85


@pytest.mark.parametrize(
    ("query", "table", "name"),
    [
        (queries.similar_documents, "documents", "document_components"),
        (queries.archive_round_trip, "pages", "archived_pages"),
    ],
)
def test_query_matches_sql_definition(spark, data_dir, query, table, name):
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / f"sf0.001/{table}.parquet")).create_view(
            table
        )
        expected = (
            connection.sql(build_definition_sql(name)).to_arrow_table().to_pandas()
        )
    assert_same_rows(query(spark, str(data_dir / "sf0.001")), expected)


def test_bpe_digests_match_tiktoken_ids_and_source_text(spark, data_dir):
    texts = pd.read_parquet(data_dir / "sf0.001/documents.parquet").sort_values(
        "doc_id"
    )["text"]
    expected = [
        (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in zip(
            texts, encode_with_tiktoken(corpus.load_byte_vocabulary(), texts)
        )
    ]
    actual = collect_sorted_by_id(
        queries.bpe_round_trip(spark, str(data_dir / "sf0.001"))
    )
    assert [tuple(row.values())[1:] for row in actual] == expected


def test_token_limit_is_inclusive(spark, tmp_path):
    texts = [None, "é", " ".join(["a"] * 4096), " ".join(["a"] * 4097)]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_tuples(
        queries.token_budgets(spark, str(tmp_path)).select(
            "n_bytes", "n_tokens", "over_limit"
        )
    )
    assert actual == [
        (0, 0, False),
        (2, 1, False),
        (8191, 4096, False),
        (8193, 4097, True),
    ]


def test_contamination_and_shard_queries_return_one_row_per_document(spark, tmp_path):
    item = " ".join(generate_words(20, 0))
    make_documents_df(spark, [None, f"So {item}!", "é"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pd.DataFrame({"item_id": [7], "text": [item]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    actual = collect_sorted_tuples(
        queries.benchmark_contamination(spark, str(tmp_path))
    )
    assert actual == [
        (0, False, 0, *[None] * 4),
        (1, True, 1, 0, 7, 1, 20),
        (2, False, 0, *[None] * 4),
    ]
    shards_df = queries.document_shards(spark, str(tmp_path))
    assert collect_sorted_tuples(shards_df.select("doc_id", "n_bytes")) == [
        (0, 0),
        (1, len(item) + 4),
        (2, 2),
    ]


def test_embedding_links_require_similarity_threshold_and_same_label(spark, tmp_path):
    above, below = (
        [cosine, sign * (1 - cosine**2) ** 0.5]
        for cosine, sign in ((0.9301, 1), (0.9299, -1))
    )
    vectors = {
        "vec_id": range(4),
        "embedding": [[1.0, 0.0], above, below, [1.0, 0.0]],
        "label": [0, 0, 0, 1],
    }
    pd.DataFrame(vectors).to_parquet(tmp_path / "embeddings.parquet")
    result_df = queries.similar_embeddings(spark, str(tmp_path)).select(
        "vec_id", "n_links", "component_id", "kept"
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 0, 3, True),
    ]


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    item = " ".join(generate_words(25, -1000))
    clean_texts = [generate_prose(60 + seed, seed) for seed in range(60)]
    bad_texts_by_stage = {
        "toxicity": [
            generate_prose(80, seed) + " You idiot." for seed in range(100, 110)
        ],
        "quality": [
            "!! ".join(generate_words(80, seed)).upper() for seed in range(110, 120)
        ],
        "near_duplicates": [clean_texts[0], clean_texts[1] + " And more."],
        "decontamination": [f"{generate_prose(80, 120)} {item}."],
    }
    texts = [
        *clean_texts,
        *(text for bad_texts in bad_texts_by_stage.values() for text in bad_texts),
    ]
    docs_df = make_documents_df(
        spark, texts, "toxicity", "row", "contaminated", "decoded", "n_tokens"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels = {
        "doc_id": range(80),
        "toxic": [0] * 60 + [1] * 10 + [0] * 10,
        "quality": [1] * 70 + [0] * 10,
    }
    pd.DataFrame(labels).to_parquet(tmp_path / "labels.parquet")
    pd.DataFrame({"item_id": [0], "text": [item]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )

    rows = collect_sorted_by_id(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )
    assert [row["token_ids"] for row in rows] == encode_with_tiktoken(
        corpus.load_byte_vocabulary(), clean_texts
    )
    assert all(row["restores_text"] for row in rows)
    assert all(
        (row["decoded"], row["n_tokens"]) == ("clash", len(row["token_ids"]))
        for row in rows
    )
    remaining_bad_texts = texts[len(clean_texts) :]
    for stage, bad_texts in bad_texts_by_stage.items():
        stage_pdf = pd.read_parquet(tmp_path / "out" / stage).sort_values("doc_id")
        remaining_bad_texts = remaining_bad_texts[len(bad_texts) :]
        assert (
            list(stage_pdf) == docs_df.columns
            and list(stage_pdf["text"]) == clean_texts + remaining_bad_texts
        )

    original_mtimes = get_file_mtimes(tmp_path)
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).count() == len(clean_texts)
    assert get_file_mtimes(tmp_path) == original_mtimes
    pd.DataFrame({"item_id": [0], "text": ["another item"]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    with pytest.raises(FileExistsError, match="other inputs"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))


def test_deduplication_resolves_ties_and_null_ids_regardless_of_input_order(spark):
    first, second, third = (generate_prose(100, seed) for seed in range(3))
    expected = [
        (1, first, "a"),
        (2, second, "c"),
        (None, third, "e"),
        (None, f"{third} More.", "f"),
    ]
    rows = [*expected, (1, first, "b"), (None, second, "d"), (None, third, "g")]
    for ordered_rows in (rows, rows[::-1]):
        docs_df = spark.createDataFrame(
            ordered_rows, "doc_id BIGINT, text STRING, source STRING"
        )
        assert (
            collect_sorted_tuples(corpus_pipeline.drop_repeated(spark, docs_df, ""))
            == expected
        )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, stage):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pd.DataFrame({"doc_id": [0], "toxic": [0], "quality": [1]}).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.DataFrame({"item_id": [0], "text": ["an item that no text holds"]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    rows = [
        (None, "a", None),
        (1, None, "x"),
        (2, "", "x"),
        (3, generate_prose(50_000, 0), "x"),
        (4, "b", "x"),
        (4, "b", "x"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, row STRING")
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    assert len(run_stage(spark, docs_df, str(tmp_path)).collect()) == len(rows) - (
        stage == "near_duplicates"
    )
    assert run_stage(spark, docs_df.limit(0), str(tmp_path)).collect() == []
