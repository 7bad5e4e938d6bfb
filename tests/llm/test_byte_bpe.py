"""Byte-level BPE against the tiktoken library, and back to the text."""

import random

import pytest
import tiktoken

from deskpulse.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, merge_bytes, parse_ranks, read_ranks


@pytest.fixture(scope="module")
def table():
    return read_ranks()


def texts():
    rng = random.Random(5)
    parts = ["the", " the", "  ", " ", "\n", "\n ", " \n", "\t", " ", "  ", "don't", "'re", "x" * 40, "é", "ß", "日本語", "٣", "²", "Ⅷ", "½",
             "\U0001f600", "é", "\x00", "<|endoftext|>", "123", "4.5", "...", "--", "\r\n", "\x1c", "\x85", "﻿"]
    fixed = [None, "", " ", "  ", "a ", " a", "a  b", "a \n b", "word" * 20_000, " " * 5_000 + "x", "ab " * 30_000]
    return fixed + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(1500)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, table):
    known = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(table), special_tokens={})
    rows = [(i, t, "extra") for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = decode_ids(encode_texts(df, table, decoded_column="at_once"), table).collect()
    assert len(got) == len(rows) and all(r["decoded"] == r["at_once"] for r in got)
    for r in got:
        assert r["token_ids"] == known.encode_ordinary(r["text"] or ""), r["text"][:50]
        assert bytes(r["decoded"]).decode() == (r["text"] or "")


def test_ties_merge_from_the_left():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 4}
    assert merge_bytes(b"aaaa" + b"b", ranks) == [2, 4]
    assert merge_bytes(b"aaab", ranks) == [2, 3]


def test_unknown_ids_and_empty_table(spark, table):
    df = spark.createDataFrame([([5, -1],), (None,), ([],)], "token_ids array<int>")
    assert [r["decoded"] for r in decode_ids(df, table).collect()] == [None, None, b""]
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), table).count() == 0
