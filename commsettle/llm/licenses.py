"""Licence notices found by a positional index of rare words.

For each notice template, the words that are rarest in the corpus and stand in a
file are looked up in an index of the templates: word to (template, position).
Where words of a file point to the same start of the same template, their
relative positions agree.
Such a place counts when the template's mandatory key phrase stands there word
for word.

Everything runs as Spark expressions over one row per document. Which licence
words a document has is found by one set operation. Most documents lack a word
of every phrase and every key phrase, so their places are not looked at.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commsettle.llm.common import id_and_text, written

#: Phrases that are reported wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, notice, and the key phrase in it without which the notice does not count.
TEMPLATES = [
    ("agpl-3.0", "licensed under the GNU Affero General Public License version 3", "gnu affero general public license"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-nd", "licensed under CC BY-ND 4.0", "cc by nd"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc0", "released under CC0 1.0 Universal public domain dedication", "cc0 1 0"),
    ("gpl-2.0", "licensed under the GNU General Public License version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License version 3", "gnu general public license version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("lgpl", "licensed under the GNU Lesser General Public License version 3", "gnu lesser general public license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

#: Words too common to look up.
COMMON = "a all and any are as at be by following for free from in into is it not of on or person that the this to under use v with without".split()

#: Words that are looked up for each notice template, of those in the file.
RAREST = 3
_BETWEEN_WORDS = "[\\x00-/:-@\\[-`{-\\x7f]+"


def _split(text: str) -> list[str]:
    return [w for w in re.split(_BETWEEN_WORDS, text.lower()) if w]


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _rare(word: str) -> bool:
    return len(word) > 1 and word not in COMMON


def _stands_at(words: Column, start: Column, phrase: list[str]) -> Column:
    """Whether the words of `phrase` stand in `words` from `start` (from 0) on."""
    found = F.get(words, start) == phrase[0]
    for i, word in enumerate(phrase[1:], 1):
        found = found & (F.get(words, start + i) == word)
    return F.coalesce(found, F.lit(False))


def _postings(templates: list[tuple[str, list[str], list[str]]]) -> Column:
    """Map of each uncommon word to the templates and positions where it stands."""
    places: dict[str, list[Column]] = {}
    for number, (_, notice, _) in enumerate(templates):
        for position, word in enumerate(notice):
            if _rare(word):
                places.setdefault(word, []).append(F.struct(F.lit(number).alias("template"), F.lit(position).alias("position")))
    return F.create_map(*[c for word, found in places.items() for c in (F.lit(word), F.array(*found))])


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of every document.

    Words are runs of letters, digits and characters beyond ASCII, compared
    without case. Returns doc_id, n_words, n_base (places of the phrases in
    `PHRASES`), first_word and last_word (smallest and largest start, words from
    0, or null), base_labels, labels (with those of notices), and score: 1 where
    a phrase stands, else the largest share of a notice's words found in place.

    A null or empty text has no words, empty labels and score 0. Each row is
    scanned on its own, so repeated rows and rows without an id give a row
    each. An empty table gives an empty result. Other columns are ignored.
    """
    known = [(label, _split(notice), _split(key)) for label, notice, key in templates or TEMPLATES]
    phrases = [(_split(phrase), label) for phrase, label in PHRASES.items()]
    # A phrase is found by its longest word, wherever in the phrase that stands.
    anchors = {max(phrase, key=len) for phrase, _ in phrases}
    vocabulary = sorted({w for _, notice, _ in known for w in notice if _rare(w)} | anchors)

    texts = id_and_text(docs, id_col, text_col)
    split = texts.select("doc_id", F.array_remove(F.split(F.lower("text"), _BETWEEN_WORDS), "").alias("words"))
    met = split.select("doc_id", "words", F.array_intersect("words", _strings(vocabulary)).alias("met"))

    def possible(phrase: Iterable[str]) -> Column:
        """Whether the document has every word of the phrase that is in the vocabulary."""
        return reduce(and_, [F.array_contains("met", w) for w in sorted({*phrase} & {*vocabulary})], F.lit(True))

    noticed = reduce(or_, [possible(key) for key in sorted({tuple(key) for _, _, key in known})], F.lit(False))
    has = (F.size("met") > 0) & reduce(or_, [possible(phrase) for phrase, _ in phrases], noticed)
    files = written(met.select("doc_id", F.size("words").cast("long").alias("n_words"), "met", F.when(has, F.col("words")).alias("words")), "licence-words")

    # At most as many rows as the vocabulary has words.
    counts = {r[0]: r[1] for r in files.select(F.explode("met").alias("word")).groupBy("word").count().collect()}
    total = files.count()
    rarity = {w: math.log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}

    words = F.col("words")
    places = F.sequence(F.lit(0), F.size(words) - 1)
    nowhere = F.array().cast("array<int>")
    by_rarity = [sorted({w for w in notice if _rare(w)}, key=lambda w: (-rarity[w], w)) for _, notice, _ in known]
    rarest = F.array_distinct(F.flatten(F.array(*[F.slice(F.filter(_strings(ranked), lambda w: F.array_contains("met", w)), 1, RAREST) for ranked in by_rarity])))

    def phrase_places(phrase: list[str], label: str) -> Column:
        found = F.filter(F.when(possible(phrase), places).otherwise(nowhere), lambda i: _stands_at(words, i, phrase))
        return F.transform(found, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))

    def starts(place: Column) -> Column:
        found = F.try_element_at(_postings(known), F.get(words, place))
        return F.transform(found, lambda p: F.struct(p["template"].alias("template"), (place - p["position"]).alias("start")))

    def verified(at: Column) -> Column:
        ok = F.lit(False)
        for number, (_, notice, key) in enumerate(known):
            offset = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
            ok = F.when(at["template"] == number, _stands_at(words, at["start"] + offset, key)).otherwise(ok)
        return ok

    notices = _nested([notice for _, notice, _ in known])

    def share(at: Column) -> Column:
        notice = F.get(notices, at["template"])
        in_place = F.filter(F.sequence(F.lit(0), F.size(notice) - 1), lambda i: F.coalesce((at["start"] + i >= 0) & (F.get(words, at["start"] + i) == F.get(notice, i)), F.lit(False)))
        return F.size(in_place) / F.size(notice)

    looked_up = files.where("words is not null").select(
        "doc_id",
        "n_words",
        "words",
        F.array_sort(F.flatten(F.array(*[phrase_places(phrase, label) for phrase, label in phrases]))).alias("base"),
        rarest.alias("rarest"),
        F.when(noticed, places).otherwise(nowhere).alias("places"),
    )
    found = F.transform(F.filter("places", lambda i: F.array_contains("rarest", F.get(words, i))), starts)
    pointed = looked_up.withColumn("pointed", F.array_sort(F.flatten(F.filter(found, lambda f: f.isNotNull()))))
    # Two words must agree on where the notice starts. Equal starts are neighbours, and the last of them is taken.
    agreed = pointed.withColumn("agreed", F.filter("pointed", lambda a, i: (i > 0) & (a == F.get("pointed", i - 1)) & ~a.eqNullSafe(F.get("pointed", i + 1))))
    notes = agreed.withColumn("notices", F.filter("agreed", verified))
    names = _strings([label for label, _, _ in known])
    base_labels = F.array_distinct(F.transform("base", lambda b: b["label"]))
    scored = notes.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.get("base", F.lit(0))["at"].cast("long").alias("first_word"),
        F.when(F.size("base") > 0, F.get("base", F.size("base") - 1)["at"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.transform("notices", lambda n: F.get(names, n["template"])))), ",").alias("labels"),
        F.when(F.size("base") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(F.transform("notices", share)), F.lit(0.0))).alias("score"),
    )
    none = F.lit(None).cast("long")
    plain = files.where("words is null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_base"), none.alias("first_word"), none.alias("last_word"), F.lit("").alias("base_labels"), F.lit("").alias("labels"), F.lit(0.0).alias("score"))
    return scored.union(plain)


def _nested(lists: list[list[str]]) -> Column:
    return F.array(*[_strings(v) for v in lists])
