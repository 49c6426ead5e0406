"""Tokens against the tiktoken library, and exact round trips."""

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from crumbwise.llm.byte_bpe import Tokenizer, decode, encode, round_trips

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    with open(PATH, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(reference):
    rng = random.Random(3)
    parts = ["'", "s", "re", "ve", "ll", "'s", "'re", "r", "t", " ", "  ", "\n", "\t", "\r\n", " ", "　", "7", "½", "a", "É", "日本", "!", "…", "👍🏽", "́", "word", "<|endoftext|>"]
    made_up = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(4000)]
    made_up += [None, "", "x" * 5000, "ab" * 3000 + "!?" * 2000, " " * 300]
    with open(PATH, "rb") as f:
        tokenizer = Tokenizer(f.read())
    for text, (ids, ends) in zip(made_up, tokenizer.encode(pa.array(made_up)), strict=True):
        assert ids.tolist() == reference.encode_ordinary(text or ""), repr(text)
        assert tokenizer.decode(ids, ends) == (text or "").encode()
    assert tokenizer.decode(np.empty(0, np.int32), np.empty(0, np.int32)) == b""


def test_tables(spark, reference):
    rows = [(1, "It's a test", "x"), (1, "It's a test", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = encode(docs, PATH).collect()
    assert sorted(r.token_ids for r in got) == sorted([reference.encode_ordinary("It's a test")] * 2 + [[], []])
    assert sorted(r.decoded for r in decode(encode(docs, PATH), PATH).collect()) == ["", "", "It's a test", "It's a test"]
    assert round_trips(docs, PATH).count() == 4
    assert encode(docs.limit(0), PATH).collect() == []
