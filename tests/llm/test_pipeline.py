"""The stages of the corpus pipeline on made-up rows that share ids or texts, or have no id."""

from __future__ import annotations

import random
from collections import Counter

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

RNG = random.Random(11)
WORDS = "the river house was seen by many people who came from far to look at its old stone walls and wide garden".split()


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) + RNG.choice(["", "", "s", "ly", "er"]) for _ in range(n))


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def run(spark, name, rows, schema="doc_id long, text string, lang string, n_chars int"):
    docs = spark.createDataFrame(rows, schema).repartition(2)
    out = stage(name)(spark, docs, "")
    assert out.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in out.collect())


def test_a_rejected_row_takes_no_other_along(spark):
    good = [prose(120) for _ in range(6)]
    rows = [(i, t, "en", 1) for i, t in enumerate(good)] + [(0, "too short", "en", 1), (None, "short too", "en", 1), (None, good[5] + " end", "en", 1), (9, None, None, None)]
    assert run(spark, "quality rules", rows) == Counter([*enumerate(good), (None, good[5] + " end")])


@pytest.mark.parametrize("name", ["exact duplicates", "near duplicates"])
def test_one_of_equal_rows_stays(spark, name):
    a, b, c, d = (prose(80) for _ in range(4))
    rows = [(1, a, "en", 1), (1, a, "en", 1), (None, b, "en", 1), (None, b, "en", 1), (2, c, "en", 1), (2, d, "en", 1)]
    assert run(spark, name, rows) == Counter([(1, a), (None, b), (2, c), (2, d)])


def test_no_text_is_lost_on_the_way(spark):
    a, b = prose(90), prose(90)
    docs = spark.createDataFrame([(1, a, 7), (1, a, 7), (None, b, 7)], "doc_id long, text string, row int")
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "row"], name
    assert Counter(r.text for r in docs.collect()) == Counter([a, b])
    pieces = corpus_pipeline.packed_sequences(spark, docs, "")
    assert {r.doc_id for r in pieces.collect()} == {1, None}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n_chars int")
    for _, function in corpus_pipeline.STAGES:
        docs = function(spark, docs, "")
        assert docs.count() == 0
