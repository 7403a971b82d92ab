"""The licence scan against plain searches through each text's words."""

from __future__ import annotations

import random
import re

import pytest

from commsettle.llm import licenses
from commsettle.llm.licenses import PHRASES, TEMPLATES, scan_licenses


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(words, phrase):
    phrase = phrase.split()
    return [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    filler = "the code of this file may be used by all rights and public license general version cc reserved gnu apache".split()
    out = [None, "", "cc by", " ".join(notice for _, notice, _ in TEMPLATES)]
    for _ in range(60):
        parts = [" ".join(rng.choices(filler, k=rng.randint(0, 12))) for _ in range(4)]
        notices = [rng.choice(TEMPLATES)[1] for _ in range(rng.randint(0, 3))]
        out.append(" / ".join(p for pair in zip(parts, [*notices, *[""] * 4], strict=False) for p in pair))
    return out


def test_base_columns_and_every_notice(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, ["x"]) for i, t in enumerate(texts)], "doc_id long, text string, n_words int, met array<string>")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words, row = words_of(text), found[i]
        starts = {label: places(words, phrase) for phrase, label in PHRASES.items()}
        flat = sorted(s for at in starts.values() for s in at)
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(flat), flat[0] if flat else None, flat[-1] if flat else None)
        base = {label for label, at in starts.items() if at}
        assert row.base_labels == ",".join(sorted(base))
        whole = {label for label, notice, _ in TEMPLATES if places(words, " ".join(words_of(notice)))}
        assert set(row.labels.split(",")) - {""} >= base | whole, text


def test_many_licence_words_take_seconds(spark):
    long = "gnu general public license version 3 apache mit " * 15_000
    row = scan_licenses(spark.createDataFrame([(1, long)], "doc_id long, text string")).first()
    assert row.n_base == 15_000 and "gpl-3.0" in row.labels.split(",")


def test_only_words_of_texts_that_may_hold_a_phrase_are_kept(spark, monkeypatch):
    """Everyday words that notices also use do not make a text worth a search."""
    kept = []
    monkeypatch.setattr(licenses, "written", lambda df, name: kept.append(df) or df)
    texts = ["The general terms of this software are public", "A version of the source with the same conditions", "released under the MIT license", "all rights reserved", "no such word"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["", "", "mit", "reserved", ""]
    assert [r.doc_id for r in kept[0].where("words is not null").orderBy("doc_id").collect()] == [2, 3]
