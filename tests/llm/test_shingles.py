"""Test single-level and multi-level aggregation of shingle frequencies, using synthetic texts."""

from fractions import Fraction

import pytest

from somnigrid.llm import shingles
from tests.llm.support import make_documents_df, generate_prose
from tests.support import collect_sorted_tuples


def test_multi_level_aggregation_matches_single_level_shingle_order(spark, monkeypatch):
    texts = [
        f"{generate_prose(30, 0)} {generate_prose(20, seed % 7)} {generate_prose(10, seed % 25)} {generate_prose(5, seed)}"
        for seed in range(60)
    ]
    docs_df = make_documents_df(spark, [*texts, ""])
    single_level_rows = collect_sorted_tuples(
        shingles.build_ordered_shingle_sets(docs_df, 0, 3, Fraction(1, 2))
    )
    monkeypatch.setattr(shingles, "FAN_BITS", 2)
    assert (
        collect_sorted_tuples(
            shingles.build_ordered_shingle_sets(
                docs_df, 40 * shingles.CHUNK_BYTES, 3, Fraction(1, 2)
            )
        )
        == single_level_rows
    )
    assert sum(shared is not None for *_, shared in single_level_rows) == len(texts)


@pytest.mark.parametrize("range_bits", [8, 19])
def test_rows_emitted_per_chunk_do_not_grow_with_corpus_size(
    spark, monkeypatch, range_bits
):
    monkeypatch.setattr(shingles, "FAN_BITS", 7)
    chunk_df = spark.createDataFrame(
        [(0, [generate_prose(1500, 0)] * 2)], "chunk BIGINT, texts ARRAY<STRING>"
    )
    assert (
        shingles._ShingleFrequencyCounter(5, Fraction(4, 5), range_bits)
        .totals(chunk_df)
        .count()
        == 2**shingles.FAN_BITS
    )
