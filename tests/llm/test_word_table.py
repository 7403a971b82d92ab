"""Encoding by distinct words against the tokenizer library on whole texts, made up here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from commsettle.llm.encoding import tokenizer_path
from commsettle.llm.word_table import decode_documents, encode_documents, round_trip_digests

TEXTS = [
    "It's 3,5 we'll   see  \n\n x\t y ", "", None, " ", "a" * 5000, "中文字 и русский текст 123", "x y\u0085z   q", "<|endoftext|>", "end  <|endoftext|> <|endoftext|>go",
    "\x1c\x1d control \x00 zero", "é combining 👩‍👩‍👧 family", "!!! ??? *** '' 's 't", "word " * 90_000, "leading and trailing   ", "\n", "  two", "Ünïcödé straße ŉ ǆ",
]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "repeated id"), (3, "repeated id"), (None, "no id at all")]


@pytest.mark.parametrize("common", [1 << 20, 12, 0])
def test_ids_and_text_are_the_librarys(spark, common):
    """Whether words are common, as with the default, or looked up by a join."""
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in ROWS], "doc_id long, text string, row int, word string").repartition(3)
    encoded = encode_documents(docs, path, common=common).cache()
    found = sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in encoded.collect()), key=str)
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in ROWS]
    assert found == sorted(want, key=str)
    assert sorted(map(tuple, decode_documents(encoded, path).collect()), key=str) == sorted(((i, t or "") for i, t in ROWS), key=str)
    digests = [(i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()) for (_, t), (i, ids) in zip(ROWS, want, strict=True)]
    assert sorted(map(tuple, round_trip_digests(docs, path, common).collect()), key=str) == sorted(digests, key=str)


def test_no_documents(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert round_trip_digests(nothing, path).count() == 0
    assert encode_documents(nothing, path).count() == 0
