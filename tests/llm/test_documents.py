"""Document operators against plain brute-force versions, on rows made up here.

The texts, abusive words and damaged records below are invented for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import shutil
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from commsettle.llm import exact_dedup, fertility, fixity, licenses, near_dedup, packing, piece_encoding, repeated_text, token_records, toxicity, warc
from commsettle.llm.components import connected_components
from commsettle.llm.encoding import PieceEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, keep_id long, row string, spans int, n int"


def made_up_documents() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, and odd rows: null, empty, repeated, long."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(2, 9))) for _ in range(900)]

    def text(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    passage, base = text(60), text(120).split()
    rows: list[tuple[int | None, str | None]] = [(i, text(rng.randint(1, 150))) for i in range(40)]
    rows += [(100 + i, f"{text(30)} {passage} {text(30)}") for i in range(8)]
    for i in range(25):
        near = list(base)
        for _ in range(rng.randint(0, 7)):
            near[rng.randrange(len(near))] = rng.choice(words)
        rows.append((200 + i, " ".join(near)))
    rows += [(300, rows[3][1]), (301, rows[3][1].upper().replace("É", "é").replace("Ñ", "ñ")), (302, None), (303, ""), (304, " \n\t "), (305, "one two"), (306, "ONE two")]
    rows += [(307, "-" * 900), (308, "ab" * 700 + "\n" + "ab" * 300), (309, text(6_000)), (None, rows[5][1]), (310, "x  y \n\n it's 3,5 <|endoftext|> 中文 é"), (311, "a b c"), (311, "a b c")]
    return rows


ROWS = made_up_documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "clash", 2, 3) for i, t in ROWS], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def same_rows(found, expected) -> None:
    assert Counter(map(tuple, found)) == Counter(expected)


def test_exact_duplicates(docs, nothing):
    groups: dict[bytes, list[int | None]] = {}
    for i, t in ROWS:
        groups.setdefault((t or "").encode().lower(), []).append(i)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids]
    same_rows(exact_dedup.exact_duplicates(docs).collect(), expected)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


@pytest.mark.parametrize("values", [[], [7], [0, 1, 2], sorted(random.Random(1).sample(range(1 << 40), 500))])
def test_golomb_round_trip(values):
    coded = np.array(values, np.int64)
    k, unary, rest = exact_dedup.golomb_encode(coded, 0)
    assert exact_dedup.golomb_decode(len(values), k, 0, unary, rest).tolist() == values


def library_ids(name: str, texts: list[str]) -> list[list[int]]:
    return [x.ids for x in Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)]


def encoded(encoder: PieceEncoder, texts: list[str]) -> list[list[int]]:
    return [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_added_tokens_in_a_text_are_encoded_as_the_library_does(name):
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|startoftext|>y <|endoftext|>\n中文 é", "<|ENDOFTEXT|> <|endoftext", "plain words"]
    assert encoded(PieceEncoder(tokenizer_path(name)), texts) == library_ids(name, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_encoding_equals_whole_texts(name):
    encoder = PieceEncoder(tokenizer_path(name), limit=2_000)
    rng = random.Random(2)
    texts = ["".join(rng.choice("\x01ab éÉİñ'sst,.!|12\n\t  ́ж中- \x85") for _ in range(rng.randint(0, 25))) for _ in range(5_000)]
    assert encoded(encoder, texts) == library_ids(name, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_latin_pieces_equal_whole_texts(name):
    encoder = PieceEncoder(tokenizer_path(name), limit=500)
    assert encoder.latin
    pick = random.Random(3)
    odd = " \n\t\r\v\f\x85\xa0'sStTlLveRdé²½¼_39.,-—’…İßµªÀǅɏ\x00\x1b\x7f"
    texts = ["".join(pick.choices(odd, k=pick.randint(0, 40))) for _ in range(3_000)]
    texts += ["<|endoftext|> a </s>", "\x1c a\x1f b", "٣ Σας ΟΔΟΣ", "e\u0301 漢字 é"]
    assert encoded(encoder, texts) == library_ids(name, texts)


def ids_of(name: str, end: int) -> list[list[int]]:
    return [[*ids, end] for ids in library_ids(name, [t or "" for _, t in ROWS])]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_records_round_trip(docs, nothing):
    found = token_records.round_trip(docs, tokenizer_path("byte_bpe_50k.json"), 2).collect()
    expected = [(i, len(ids), crc(ids)) for (i, _), ids in zip(ROWS, ids_of("byte_bpe_50k.json", 2), strict=True)]
    same_rows([(r.doc_id, r.n_tokens, r.ids_crc32) for r in found], expected)
    start = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == start
        start += row.n_tokens
    ordered = [r.doc_id for r in sorted(found, key=lambda r: r.start) if r.doc_id is not None]
    assert ordered == sorted(ordered)
    assert token_records.round_trip(nothing, tokenizer_path("byte_bpe_50k.json"), 2).count() == 0


def test_damaged_record_is_noticed():
    record = bytearray(token_records.frame(b"payload"))
    assert token_records.unframe(bytes(record)) == b"payload"
    for place in range(len(record)):
        spoilt = bytearray(record)
        spoilt[place] ^= 4
        with pytest.raises(token_records.DamagedRecord):
            token_records.unframe(bytes(spoilt))


def test_packing_holds_each_id_once_with_little_padding(docs, nothing):
    found = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer_path("word_bpe_49k.json"), 1, size=256).collect()
    all_ids = {i: ids for (i, _), ids in zip(ROWS, ids_of("word_bpe_49k.json", 1), strict=True) if i is not None}
    place = dict.fromkeys(all_ids, 0)
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        assert r.start == place[r.doc_id] and r.doc_tokens == len(all_ids[r.doc_id])
        assert r.ids_crc32 == crc(all_ids[r.doc_id][r.start : r.start + r.length])
        place[r.doc_id] += r.length
    assert place == {i: len(ids) for i, ids in all_ids.items()}
    sizes: Counter = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes[r.sequence_id]
        sizes[r.sequence_id] += r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes.values())
    assert packing.pack_documents(nothing, tokenizer_path("word_bpe_49k.json"), 1).count() == 0


def test_level_has_the_smallest_sum_of_squares():
    packer, rng = packing.SquaresPacker(12), random.Random(4)
    for n in range(300):
        length = rng.randint(1, 11)

        def squares(level: int, length: int = length) -> int:
            counts = packer.counts.copy()
            counts[level] -= level > 0
            counts[level + length] += level + length < 12
            return int((counts[1:12] ** 2).sum())

        usable = [level for level in range(12 - length + 1) if level == 0 or packer.counts[level]]
        assert squares(packer.level_for(length)) == min(map(squares, usable))
        packer.place(n, 0, length)


def test_quality_counts(docs, nothing):
    model = tokenizer_path("piece_bpe_32k.model")
    expected = []
    for i, t in ROWS:
        text = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    found = fertility.quality_verdicts(docs, model).collect()
    same_rows([r[:7] for r in found], expected)
    assert not any(r.kept and r.base_failed for r in found)
    assert fertility.quality_verdicts(nothing, model).count() == 0


def clean_texts(n: int) -> list[str]:
    """Made-up texts of 60 to 90 common words each."""
    rng = random.Random(12)
    words = "the a of house river stone cloud green walks under morning people water letter garden small window never always between story music paper light".split()
    return [" ".join(rng.choices(words[: rng.randint(12, len(words))], k=rng.randint(60, 90))) for _ in range(n)]


def test_copies_of_one_text_do_not_reject_others(spark):
    texts = clean_texts(150)
    docs = spark.createDataFrame(list(enumerate(texts + texts[:1] * 400)), "doc_id long, text string")
    assert fertility.quality_verdicts(docs, tokenizer_path("piece_bpe_32k.model")).where("not kept").count() == 0


def test_one_rare_character_does_not_reject_a_text(spark):
    texts = clean_texts(100)
    short = [" ".join(t.split()[:22]) for t in texts]
    docs = spark.createDataFrame(list(enumerate([*texts, *short, texts[0] + " \u6f22", short[0] + " \u6f22"])), "doc_id long, text string")
    found = fertility.quality_verdicts(docs, tokenizer_path("piece_bpe_32k.model")).where("doc_id >= 200").collect()
    assert [(r.byte_share > 0, r.kept) for r in found] == [(True, True)] * 2


def test_licence_phrases_and_notices(spark, nothing):
    texts = ["", None, "Licensed under CC BY-NC 4.0.", "x ALL rights-reserved. all Rights Reserved", "the GNU general public license, version 3", "license general public", "Released under the MIT License.", "é Apache License, Version 2.0", "cc", "by cc by"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in found] == [
        (0, 0, None, None, ""), (0, 0, None, None, ""), (7, 1, 2, 2, "cc-by,cc-by-nc"), (7, 2, 1, 4, "reserved"), (7, 1, 2, 2, "gpl,gpl-3.0"),
        (3, 0, None, None, ""), (5, 0, None, None, "mit"), (6, 0, None, None, "apache-2.0"), (1, 0, None, None, ""), (3, 1, 1, 1, "cc-by"),
    ]
    assert licenses.scan_licenses(nothing).count() == 0


@pytest.mark.parametrize("block", [None, 3])
def test_near_duplicates(docs, nothing, monkeypatch, block):
    if block:  # every group is then dealt out as pairs of blocks
        monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", block)
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 600)
    sets = {}
    for i, t in ROWS:
        words = (t or "").encode().lower().split()
        if i is not None:
            sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = near_dedup.near_duplicates(docs).where("doc_id is not null").distinct().collect()
    same_rows(found, [(i, len(sets[i]), component[i], i == component[i]) for i in sets])
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 100L, 101L union all select 7L, 7L"))
    found = dict(connected_components(edges).collect())
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("limit", [1 << 23, 0])
def test_repeated_strings_are_removed(docs, limit):
    texts = [(t or "").encode() for _, t in ROWS]
    often = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = []
    for (doc, _), t in zip(ROWS, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if often[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        expected.append((doc, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    if limit:
        same_rows(repeated_text.repeat_report(docs).collect(), expected)
    else:  # settled by counting alone
        keyed = repeated_text._keyed(docs, "doc_id", "text")
        spans = repeated_text.repeated_spans(keyed, index_limit=0).join(keyed.select("row", "doc_id"), "row").where("doc_id is not null").select("doc_id", "first", "last").distinct().collect()
        by_doc: dict[int, list[tuple[int, int]]] = {}
        for doc, first, last in spans:
            by_doc.setdefault(doc, []).append((first, last))
        for (doc, _), t, row in zip(ROWS, texts, expected, strict=True):
            if doc is not None:
                assert repeated_text.cut_out(t, by_doc.get(doc, []))[1:] == row[2:4]


def test_cleaned_documents_keep_their_columns(docs, nothing):
    cleaned = repeated_text.without_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(ROWS)
    assert repeated_text.without_repeats(nothing).count() == 0


def test_suffix_index():
    rng = random.Random(8)
    for n in range(1, 150):
        data = bytes(rng.choice(b"ab") for _ in range(n)) + b"\xff" + b"ab" * (n % 9)
        order = repeated_text.suffix_order(data)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        lengths = repeated_text.match_lengths(data, order)
        for a, b in zip(order[:-1].tolist(), order[1:].tolist(), strict=True):
            assert lengths[b] == len(os.path.commonprefix([data[a:], data[b:]]))


def test_piece_ids_are_the_librarys(spark, docs, nothing):
    path = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    alphabets = ["ingtheandion", "aab ", " \n\t", "éàüß", "漢字かな", "0123", "привет", "<s>/|👩\u200d"]
    texts = ["", None, " ", "   two  spaces ", "</s> <0x41> <unk>", "x" * 5_000, "theand" * 20_000, "\x00 zero"]
    texts += ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(0, 300))) for _ in range(500)]
    made_up = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(1, "again", "y"), (1, "again", "y"), (None, "no id", None)], "doc_id long, text string, ids string")
    for table in (made_up, docs):
        want = [(r.doc_id, library.encode(r.text or "")) for r in table.select("doc_id", "text").collect()]
        same_rows([(r.doc_id, tuple(r.ids)) for r in piece_encoding.encode_pieces(table, path).collect()], [(i, tuple(ids)) for i, ids in want])
        assert piece_encoding.piece_report(table, path).where("not restored").count() == 0
    assert piece_encoding.piece_report(nothing, path).count() == 0
    # The library reads the mark as a space; here decoding gives it back.
    mark = spark.createDataFrame([(1, "a▁b")], "doc_id long, text string")
    assert piece_encoding.piece_report(mark, path).first().restored


def test_pieces_are_out_as_soon_as_they_are_certain():
    """Merges by brute force on made-up pieces; the search never reads far ahead of what it gives out."""
    scores = {p: -float(i) for i, p in enumerate(["ab", "ba", "aba", "bab", "bb", "abab", "a", "b"])}

    def follows(a, b):
        return piece_encoding.merged(a + b, scores) == ([a, b] if a else [b])

    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice("aabbc") for _ in range(rng.randint(0, 60)))
        read = 0

        def characters(text=text):
            nonlocal read
            for read, c in enumerate(text, 1):
                yield c

        given = []
        for piece in piece_encoding.best_pieces(characters(), scores, piece_encoding.piece_endings(scores), 4, follows):
            assert read == len(text) or read - len("".join(given)) <= 24
            given.append(piece)
        assert given == piece_encoding.merged(text, scores)


def test_severity_on_held_out_documents(spark, nothing):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        bad = rng.choice([0, 0, 0, 2, 5, 9])
        words = [rng.choice("the a tree house river stone cloud green walks".split()) for _ in range(60)] + [rng.choice(["grumbor", "grumboth", "zarkish", "zarkle", "plonkest", "plonked", "vexoid", "vexoom"]) for _ in range(bad)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), bad))
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    model = toxicity.fit_severity(docs, docs.where("doc_id < 400").select("doc_id", (F.col("bad") > 0).cast("int").alias("toxic")))
    found = toxicity.score_severity(docs.where("doc_id >= 400"), model).join(docs.select("doc_id", "bad"), "doc_id").collect()
    assert np.mean([r.toxic == (r.bad > 0) for r in found]) > 0.95
    means = [np.mean([r.expected_severity for r in found if r.bad == b]) for b in (0, 2, 5, 9)]
    assert means == sorted(means)
    assert toxicity.score_severity(nothing, model).count() == 0


def test_fixity_audit(spark):
    """Made-up records of 500 bytes in two archives, one of them with records that moved, changed or went."""
    rows = [(f"a{i % 2}", i, i // 2 * 500, 500, f"{i:064x}") for i in range(2_300)]
    columns = "archive string, record_id long, offset long, length long, digest string"
    other = [(a, i, o + 7 * (i == 999), n, "0" * 64 if i == 1_234 else d) for a, i, o, n, d in rows if i not in (998, 2_299)]
    records, replica = spark.createDataFrame(rows, columns), spark.createDataFrame(other, columns)
    assert fixity.audit(records, records).count() == 0
    found = fixity.audit(records, replica).select("record_id", "finding").collect()
    same_rows(found, [(1_234, "changed"), (998, "missing"), (2_299, "missing"), (999, "moved")])
    assert {(r.record_id, r.finding) for r in fixity.audit(replica, records).where("finding = 'extra'").collect()} == {(998, "extra"), (2_299, "extra")}
    assert fixity.audit(records.limit(0), records.limit(0)).count() == 0


def test_archive_files_are_audited(spark, tmp_path):
    """One spoilt byte, a file cut short and a lost file, all made up, are found in a copy of real archives."""
    rows = [(i, f"http://a.example/{i}", f"<p>{i}" + "é" * (i * 37 % 900), 1) for i in range(600)] + [(None, None, None, 1), (7, "x\r\ny", "", 1), (7, "x\r\ny", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, offset int").repartition(3)
    index = warc.write_archives(pages, str(tmp_path / "own"), archive_bytes=20_000)
    own, copy = tmp_path / "own" / "archives", tmp_path / "copy"
    records = sorted(index.collect(), key=lambda r: (r.archive, r.offset))
    assert Counter(r.page_id for r in records) == Counter(r[0] for r in rows)
    for r in records:
        raw = gzip.decompress((own / r.archive).read_bytes()[r.offset : r.offset + r.length])
        head, body = raw.split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert raw.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n") and int(fields[b"Content-Length"]) == len(body) - 4
        if r.page_id not in (None, 7):
            assert body[:-4].decode() == rows[r.page_id][2]
    shutil.copytree(own, copy)
    assert fixity.audit_archives(index, str(own), str(copy)).count() == 0

    lost, short, spoilt = sorted({r.archive for r in records})[:3]
    (copy / lost).unlink()
    cut = [r for r in records if r.archive == short][-2:]
    (copy / short).write_bytes((own / short).read_bytes()[: cut[0].offset + 5])
    victim = next(r for r in records if r.archive == spoilt)
    data = bytearray((own / spoilt).read_bytes())
    data[victim.offset + 3] ^= 1
    (copy / spoilt).write_bytes(data)
    expected = [(r.archive, r.page_id, "missing") for r in records if r.archive == lost]
    expected += [(short, cut[0].page_id, "changed"), (short, cut[1].page_id, "missing"), (spoilt, victim.page_id, "changed")]
    same_rows(fixity.audit_archives(index, str(own), str(copy)).select("archive", "page_id", "finding").collect(), expected)

    nothing = warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert fixity.audit_archives(nothing, str(tmp_path / "none/archives"), str(copy)).count() == 0
