"""The filter audit against filtering a few made-up documents in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from commsettle.llm.filter_audit import audit_filters

LONG = " ".join(f"word{i}" for i in range(250))
ROWS = [
    (1, LONG, "web"), (2, LONG, "web"), (3, LONG, None), (4, LONG + " # x", "web"), (5, "AB c", "web"),
    (6, "ab " * 300, "web"), (7, None, "books"), (8, "", "books"), (9, "", None), (10, LONG.upper(), "books"),
    (11, "\x0b\x1c a b 中", "books"), (11, "\x0b\x1c a b 中", "books"), (11, "another text", "web"),
    (None, LONG, "web"), (None, LONG, "web"), (12, "x" * 100_000, "web"), (0, LONG + " # x", "web"),
]
LABELS = [(1, 1, 0), (2, 1, 0), (4, 0, 1), (5, 1, 1), (5, 0, None), (11, 1, 0), (99, 1, 1), (None, 1, 1)]


def brute_force(rows, labels):
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    judged = []
    for doc_id, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), smaller)
        judged.append((part or "", {k for k, bad in zip("ABCDE", tests, strict=True) if bad}, doc_id in good, doc_id in toxic))
    found, shapley = {}, Counter()
    for part in {j[0] for j in judged}:
        rows_of = [j for j in judged if j[0] == part]
        for order in permutations("ABCDE"):
            left = rows_of
            for step, k in enumerate(order, 1):
                out, left = [j for j in left if k in j[1]], [j for j in left if k not in j[1]]
                shapley[part, k] += len(out)
                fails = [j for j in rows_of if k in j[1]]
                found[part, "".join(order), step] = (len(left), len(out), len(fails) - len(out), sum(j[1] == {k} for j in fails), sum(j[2] for j in out), sum(j[3] for j in out))
    return {key: (*v, shapley[key[0], key[1][key[2] - 1]]) for key, v in found.items()}


def test_every_order_matches_filtering_in_turn(spark):
    docs = spark.createDataFrame([(*r, 1, 2) for r in ROWS], "doc_id long, text string, source string, failed int, digest int").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(docs, labels).collect()}
    assert found == brute_force(ROWS, LABELS)


def test_no_documents_and_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], "doc_id long, text string, source string"), labels).count() == 0
    one = spark.createDataFrame([(1, LONG, "web")], "doc_id long, text string, source string")
    rows = audit_filters(one, labels).collect()
    assert len(rows) == 600 and all(r.kept == 1 and r.good_lost == r.shapley == 0 for r in rows)
