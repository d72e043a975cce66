"""Tests for BPE encoding against tiktoken and for the encode/decode round trip."""

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from somnigrid.llm import bpe
from somnigrid.llm.batches import get_byte_buffer
from somnigrid.llm.words import classify_characters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    encode_with_tiktoken,
    generate_prose,
    tokenizer_file,
)
from tests.support import get_physical_plan

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "v",
    "e",
    " ",
    "\n",
    "　",
    " ",
    "\x1c",
    "é",
    "1",
    "²",
    "!",
    "中",
    "😀",
    "\x00",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.ByteVocabulary.load(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_split_words_matches_regex(texts):
    assert bpe.split_words(pa.array(texts)).to_pylist() == [
        regex.findall(bpe.SPLIT_PATTERN, text) for text in texts
    ]


@pytest.mark.parametrize("pattern", [r"\s", r"\p{L}", r"\p{N}"])
def test_character_classes_match_tiktoken(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=BYTE_VOCABULARY, special_tokens={}
    )
    data = get_byte_buffer(pa.array([all_chars]))
    matched = data[classify_characters(data, [pattern]) == 0].tobytes().decode()
    assert set(matched) == set(encoding.decode(encoding.encode_ordinary(all_chars)))


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(300, seed) for seed in range(20)),
        generate_prose(200_000, 0),
    ]
    encoded_df = bpe.encode(
        make_documents_df(spark, texts, "Token_IDs", "decoded"),
        vocabulary,
        replay_bytes=4000,
    )
    decoded_df = bpe.decode(encoded_df, vocabulary)
    rows = collect_sorted_by_id(decoded_df)
    assert [row["token_ids"] for row in rows] == encode_with_tiktoken(vocabulary, texts)
    assert [row["decoded"].decode() for row in rows] == [text or "" for text in texts]
    assert decoded_df.columns == ["doc_id", "text", "source", "token_ids", "decoded"]
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert (
        collect_sorted_by_id(
            bpe.round_trip(
                make_documents_df(spark, texts, "Token_IDs", "decoded"), vocabulary
            )
        )
        == rows
    )


def test_leftmost_pair_merges_first_and_whole_word_tokens_skip_merging(spark):
    custom_vocab = bpe.ByteVocabulary.from_ranks(
        {**BYTE_VOCABULARY, b"aa": 256, b"aaaa": 257, b"xyz": 258}, pattern=r"\w+|\W"
    )
    texts = ["aaa", "aaaaaaa", "xyz xyzx"]
    actual = [
        row["token_ids"]
        for row in collect_sorted_by_id(
            bpe.encode(make_documents_df(spark, texts), custom_vocab)
        )
    ]
    assert (
        actual
        == [[256, 97], [257, 256, 97], [258, 32, 120, 121, 122, 120]]
        == encode_with_tiktoken(custom_vocab, texts)
    )


def test_decode_handles_null_and_unknown_ids(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(0, None), (1, [None, -1, 10**6])], "doc_id INT, token_ids ARRAY<INT>"
    )
    assert [
        row["decoded"].decode()
        for row in collect_sorted_by_id(bpe.decode(ids_df, vocabulary))
    ] == ["", "�" * 3]


def test_replaces_invalid_utf8_and_handles_empty_input(spark, vocabulary):
    invalid_df = spark.sql("SELECT 0 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert (
        bpe.encode(invalid_df, vocabulary).select("token_ids").first()[0]
        == encode_with_tiktoken(vocabulary, ["a�"])[0]
    )
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
