"""Test retrieval-based packing against a reference BM25 and the tokenizers library, using synthetic texts."""

import math
import random
import re
from collections import Counter, defaultdict
from string import punctuation
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from somnigrid.llm import corpus, queries
from somnigrid.llm.bm25 import CorpusStatistics, ShardIndex, compute_corpus_counts
from somnigrid.llm.document_ids import DocumentEncoder
from somnigrid.llm.packing import build_model_inputs, pack_documents, assemble_sequences
from somnigrid.llm.word_memory import WordEncodingCache
from somnigrid.llm.word_merges import LETTERS, WordMerges
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    generate_prose,
    tokenizer_file,
)
from tests.support import collect_sorted_tuples

ENCODER = corpus.load_document_encoder()
REFERENCE_TOKENIZER = Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))


def library_ids(text, library=REFERENCE_TOKENIZER):
    return [*library.encode(text or "", add_special_tokens=False).ids, 1]


def reference_bm25(texts):
    """Return the BM25 score matrix, indexed by query then document, using each text as a query."""
    term_freqs = [Counter(re.findall("[a-z0-9]+", text.lower())) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(texts)

    def score_term(term, tf):
        idf = math.log(
            1 + (len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    return [
        [sum(score_term(term, tf) for term in query) for tf in term_freqs]
        for query in term_freqs
    ]


def collect_in_sequence_order(pieces_df):
    return sorted(
        pieces_df.toArrow().to_pylist(),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


def get_validated_sequence_sizes(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous and non-empty."""
    sizes = Counter()
    for piece in pieces:
        assert piece["offset"] == sizes[piece["sequence_id"]] and piece["length"] > 0
        sizes[piece["sequence_id"]] += piece["length"]
    return sizes


FRAGMENTS = [
    *"aZséÀÿ×÷5'.,!<|> \t\n\x0b\x1c\x85\xa0\u0301\u0338ΣİJ\u030c中",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.goes_by_words
    assert ENCODER(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_batched_bpe_merges_match_reference_tokenizer():
    rng = random.Random(0)
    tokens = sorted(
        token
        for token in REFERENCE_TOKENIZER.get_vocab()
        if re.fullmatch("[a-z]+", token)
    )
    words = [
        "".join(rng.choices(parts, k=rng.randint(1, 6)))
        for parts in (tokens, LETTERS, "ah")
        for _ in range(4000)
    ]
    assert WordMerges(REFERENCE_TOKENIZER)(pa.array(words)).to_pylist() == [
        library_ids(word)[:-1] for word in words
    ]


SHARED_PREFIX_WORDS = st.builds(
    lambda size, suffix: "a" * size + suffix,
    st.integers(0, 18),
    st.text("a\0é", max_size=2),
)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.lists(SHARED_PREFIX_WORDS), max_size=3), max_size=4),
    st.sampled_from([1, 10]),
    st.integers(0, 999),
)
def test_word_cache_returns_correct_ids_at_any_capacity(batches, slot_bits, max_bytes):
    def encode_as_bytes(words):
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.uint32())
        )

    cache = WordEncodingCache(encode_as_bytes, max_bytes, slot_bits)
    for texts in batches * 2:
        ids = cache(pa.array(texts, pa.list_(pa.string())))
        assert ids.to_pylist() == [list("".join(words).encode()) for words in texts]


def test_accented_letters_and_symbols_before_punctuation_match_reference_tokenizer():
    texts = [
        f"a{chr(codepoint)}{punct}{suffix}"
        for codepoint in range(0xA0, 0x110)
        for punct in punctuation
        for suffix in ("", "s")
    ]
    assert ENCODER(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    path = tokenizer_file("byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS[1:]
    encoder = DocumentEncoder(path, end_id=1)
    tokenizer = Tokenizer.from_file(str(path))
    assert not encoder.goes_by_words
    assert encoder(pa.array(texts)).to_pylist() == [
        library_ids(text, tokenizer) for text in texts
    ]


def test_shard_scores_use_global_corpus_statistics(spark):
    texts = [
        " ".join(random.Random(seed).choices(generate_words(60, 0), k=seed)).title()
        for seed in range(40)
    ]
    index = ShardIndex(
        pa.array(texts[:10]),
        CorpusStatistics.of(compute_corpus_counts(make_documents_df(spark, texts))),
    )
    assert np.allclose(
        [index.scores(query) for query in range(10)],
        np.array(reference_bm25(texts))[:10, :10],
    )


def test_windows_are_filled_with_nearest_unused_neighbours_of_seed_document(spark):
    texts = [
        " ".join(random.Random(seed).choices(generate_words(60, 0), k=seed % 23))
        for seed in range(80)
    ]
    texts += texts[5:8]
    scores = reference_bm25(texts)
    unused_ids = set(range(len(texts)))
    for piece in collect_in_sequence_order(
        pack_documents(make_documents_df(spark, texts), ENCODER, window=64)
    ):
        if piece["offset"] == 0:
            seed_id, expected_id = piece["doc_id"], min(unused_ids, default=None)
        else:
            expected_id = min(
                unused_ids,
                key=lambda doc_id: (-round(scores[seed_id][doc_id], 9), doc_id),
            )
        if piece["start"] == 0:
            assert piece["doc_id"] == expected_id
            unused_ids.remove(expected_id)
    assert not unused_ids


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(30_000, 0),
        *(generate_prose(40, seed) for seed in range(100)),
    ]
    docs_df = make_documents_df(
        spark, texts, "shard", "topic", "ids", "offset", "quarters"
    )
    pieces = collect_in_sequence_order(
        pack_documents(docs_df, ENCODER, window=100, shard_bytes=20_000)
    )
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(ids_by_doc[piece["doc_id"]])
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert ids_by_doc == dict(enumerate(map(library_ids, texts)))
    assert all(
        piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]]) for piece in pieces
    )
    sizes = get_validated_sequence_sizes(pieces)
    unfilled_per_shard = Counter(
        sequence_id >> 32 for sequence_id, size in sizes.items() if size != 100
    )
    assert (
        max(sizes.values()) == 100
        and 5 < len(unfilled_per_shard) >= unfilled_per_shard.total() - 1
    )
    assert pieces == collect_in_sequence_order(
        pack_documents(docs_df.repartition(7), ENCODER, window=100, shard_bytes=20_000)
    )


def test_sharding_colocates_topics_and_spreads_skewed_duplicates(spark):
    texts = [
        f"{generate_prose(10, seed)} {f'topic{seed % 20} ' * 5}" for seed in range(100)
    ] + ["all the same"] * 2000
    pieces_df = pack_documents(
        make_documents_df(spark, texts), ENCODER, shard_bytes=20_000
    )
    shard_by_doc = dict(
        collect_sorted_tuples(pieces_df.selectExpr("doc_id", "sequence_id >> 32"))
    )
    assert all(
        shard_by_doc[doc_id] == shard_by_doc[doc_id % 20] for doc_id in range(100)
    )
    assert max(Counter(shard_by_doc.values()).values()) < 300


def test_packing_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = spark.createDataFrame(
        [("a", "one two")] * 500 + [(None, None)] * 2, "name STRING, body STRING"
    )
    pieces = collect_in_sequence_order(
        pack_documents(docs_df, ENCODER, 3, 1000, "name", "body")
    )
    assert Counter(piece["doc_id"] for piece in pieces if piece["start"] == 0) == {
        "a": 500,
        None: 2,
    }
    assert get_validated_sequence_sizes(pieces).total() == 500 * 3 + 2
    assert (
        assemble_sequences(
            pack_documents(make_documents_df(spark, []), ENCODER)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("text", "padding"), [("a b c d e f g h i j", 0), ("a b c d e f g h i", 5)]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, text, padding):
    rows = collect_sorted_by_id(
        assemble_sequences(
            pack_documents(make_documents_df(spark, [text, None]), ENCODER, 8),
            8,
            pad_id=7,
        ),
        "sequence_id",
    )
    ids = np.frombuffer(b"".join(row["ids"] for row in rows), "<u4")
    assert ids.tolist() == [*library_ids(text), 1] + [7] * padding
    assert [row["doc_ids"] for row in rows] == [[0], [0, 1]]


def test_packed_documents_query_matches_reference_checksums_with_minimal_padding(
    spark, data_dir
):
    texts = pd.read_parquet(data_dir / "sf0.001/documents.parquet").set_index("doc_id")[
        "text"
    ]
    ids_by_doc = {
        doc_id: np.array(library_ids(text), "<u4") for doc_id, text in texts.items()
    }
    pieces = collect_in_sequence_order(
        queries.packed_documents(spark, str(data_dir / "sf0.001"))
    )
    assert all(
        crc32(ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]])
        == piece["ids_crc32"]
        for piece in pieces
    )
    sizes = get_validated_sequence_sizes(pieces)
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (sizes.total(), len(sizes), max(sizes.values())) == (
        total_tokens,
        math.ceil(total_tokens / 2048),
        2048,
    )


def test_model_inputs_assign_segment_and_position_ids_per_piece(spark):
    texts = [None, "", "a short text", "a short text", "one two three " * 100_000]
    pieces_df = pack_documents(
        make_documents_df(spark, texts), ENCODER, window=1000
    ).checkpoint()
    expected = defaultdict(list)
    for sequence_id, _, ids in collect_sorted_tuples(
        pieces_df.select("sequence_id", "offset", "ids")
    ):
        segment_id = expected[sequence_id][-1][1] + 1 if expected[sequence_id] else 1
        expected[sequence_id] += [
            (token_id, segment_id, position)
            for position, token_id in enumerate(np.frombuffer(ids, "<u4").tolist())
        ]
    packed_df = (
        assemble_sequences(pieces_df, window=1000, pad_id=7)
        .coalesce(1)
        .selectExpr("*", "0 AS input_ids")
    )
    actual = {
        sequence_id: list(zip(*arrays))
        for sequence_id, *arrays in collect_sorted_tuples(build_model_inputs(packed_df))
    }
    assert actual == {
        seq_id: tokens + [(7, 0, 0)] * (1000 - len(tokens))
        for seq_id, tokens in expected.items()
    }
    assert build_model_inputs(packed_df.limit(0)).collect() == []
