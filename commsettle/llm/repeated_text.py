"""Passages that occur more than once, found with run-length suffix indexes.

Every 200-byte string that starts in two places is removed wherever it is, byte
for byte, within and across documents.

No index could hold a whole corpus, so places that may repeat are first brought
together. Each 200-byte string has an anchor, the 32 bytes in it whose hash is
least. Equal strings have equal anchors. Neighbouring strings mostly share
theirs, which cuts a text into segments of some 90 strings. Then:

1. A segment whose anchor occurs nowhere else holds nothing repeated.
2. A segment that occurs again as a whole is repeated as a whole.
3. The others, at the edges of repeated passages, are gathered by anchor, one of
   each kind. A suffix index is built over them: the Burrows-Wheeler transform,
   kept as its runs, with the match length sampled at the head of each run.
   From those samples the match length at every other place follows in the order
   of the text, and each match of 200 bytes or more is marked.

Equal segments are counted before they are moved, so a passage in a third of
all documents costs little. An anchor with more different segments than one
task should hold is settled by counting the strings themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commsettle.llm.common import possibly_in, slices, utf8, written

MATCH_BYTES = 200
ANCHOR_BYTES = 32
#: Bytes of segments under one index, and the most that one anchor may have there.
INDEX_BYTES = 1 << 20
SEPARATOR = b"\xff"  # in no UTF-8 text

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_SEGMENT_SQL = "anchor long, digest long, row long, start int, strings int, tied boolean"


def _words(data: bytes) -> np.ndarray:
    """The 8 bytes from each place on, as an integer."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def segments(data: bytes, ends: np.ndarray, length: int = MATCH_BYTES) -> tuple[np.ndarray, ...]:
    """Cut concatenated texts into segments of strings with one anchor.

    Returns per segment: hash of the anchor, index of the text, first string,
    end of the strings (places in `data`), and whether several places in the
    segment tie for the anchor, so that it may repeat itself.
    """
    window = length - ANCHOR_BYTES + 1
    n = len(data) - length + 1
    if n < 1:
        return tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, bool))
    places = len(data) - ANCHOR_BYTES + 1
    words = _words(data)
    hashes = words[:places] * _FACTORS[0]
    for i in range(1, ANCHOR_BYTES // 8):
        hashes += words[8 * i : 8 * i + places] * _FACTORS[i]
    hashes ^= hashes >> np.uint64(29)
    hashes *= _FACTORS[1]
    low = np.uint64((1 << int(places).bit_length()) - 1)
    least = (hashes & ~low) | np.arange(places, dtype=np.uint64)
    span = 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[window - span :][:n])
    chosen = (least & low).astype(np.int64)
    anchors = hashes[chosen]
    # Strings that reach into the next text end a segment and belong to none.
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:n]
    inside = ends[text] - np.arange(n) >= length
    new = np.ones(n, bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], n)
    first, last = first[inside[first]], last[inside[first]]
    return anchors[first], text[first], first, last, chosen[first] != chosen[last - 1]


def _segments(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 19):
            texts = utf8(batch["text"])
            ends = np.cumsum([len(t) for t in texts])
            data = b"".join(texts)
            anchors, text, first, last, tied = segments(data, ends, length)
            view = memoryview(data)
            digests = [xxhash.xxh3_64_intdigest(view[i:j]) for i, j in zip(first.tolist(), (last + length - 1).tolist(), strict=True)]
            starts = first - np.concatenate([[0], ends])[text]
            columns = [anchors.view(np.int64), np.array(digests, np.uint64).view(np.int64), batch["row"].to_numpy()[text], starts.astype(np.int32), (last - first).astype(np.int32), tied]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "digest", "row", "start", "strings", "tied"])

    return cut


def suffix_order(data: bytes) -> np.ndarray:
    """Places of `data` in the order of the text that follows them, by prefix doubling."""
    n = len(data)
    keys = _words(data + b"\0" * 7).byteswap()
    order = np.argsort(keys, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    new = np.ones(n, bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    depth = 8
    while True:
        # A rank is the place of the first suffix of its tie; only ties are sorted on.
        heads = np.flatnonzero(new)
        rank[order] = np.repeat(heads, np.diff(heads, append=n))
        alone = new & np.append(new[1:], True)
        ties = np.flatnonzero(~alone)
        if not len(ties):
            return order
        tied = order[ties]
        keys = (rank[tied] << 32) + rank[np.minimum(tied + depth, n)] + 1
        inner = np.argsort(keys, kind="stable")
        order[ties], keys = tied[inner], keys[inner]
        new[ties[1:]] |= keys[1:] != keys[:-1]
        depth *= 2


def match_lengths(data: bytes, order: np.ndarray) -> np.ndarray:
    """For each place, the length it has in common with its predecessor in suffix order.

    Within a run of the Burrows-Wheeler transform, a place and its predecessor
    follow equal bytes, so the match is one shorter than that of the place
    before. Only run heads are compared; the rest streams from them.
    """
    n = len(data)
    raw = np.frombuffer(data, np.uint8)
    before = raw[order - 1].astype(np.int16)
    before[order == 0] = -1
    heads = np.flatnonzero(before[1:] != before[:-1]) + 1
    at, other = order[heads], order[heads - 1]
    words = _words(data + b"\0" * 16)
    common = np.zeros(len(heads), np.int64)
    going = np.arange(len(heads))
    while len(going):
        i, j = at[going] + common[going], other[going] + common[going]
        difference = words[np.minimum(i, n)] ^ words[np.minimum(j, n)]
        equal = (difference == 0) & (np.maximum(i, j) < n)
        lowest = difference & (~difference + np.uint64(1))
        common[going] += np.where(difference == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        going = going[equal]
    common = np.minimum(common, n - np.maximum(at, other))
    reach = np.zeros(n, np.int64)
    reach[at] = at + common
    return np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)


def repeated_places(data: bytes, length: int) -> np.ndarray:
    """For each place, whether the `length` bytes from there on start elsewhere in `data` too."""
    order = suffix_order(data)
    long = match_lengths(data, order)[order[1:]] >= length
    found = np.zeros(len(data), bool)
    found[order[1:][long]] = True
    found[order[:-1][long]] = True
    return found


def _spans(row: int, start: int, found: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    edges = np.flatnonzero(np.diff(found.astype(np.int8), prepend=0, append=0))
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        yield row, start + first, start + last + length - 1


def _span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([s[i] for s in spans], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int32()))], ["row", "first", "last"])


def _index(length: int):
    """Index a stream of segments sorted by anchor, whole anchors at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size, anchor = 0, None

        def spans() -> list[tuple[int, int, int]]:
            found = repeated_places(SEPARATOR.join(b for _, _, b in held), length)
            out, place = [], 0
            for row, start, piece in held:
                out += _spans(row, start, found[place : place + len(piece) - length + 1], length)
                place += len(piece) + 1
            return out

        for batch in batches:
            for key, row, start, piece in zip(*(batch[c].to_pylist() for c in ("anchor", "row", "start", "piece")), strict=True):
                if key != anchor and size >= INDEX_BYTES:
                    yield _span_batch(spans())
                    held, size = [], 0
                anchor = key
                held.append((row, start, piece))
                size += len(piece)
        if held:
            yield _span_batch(spans())

    return search


def _pieces(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            rows = []
            for row, text, wanted in zip(batch["row"].to_pylist(), utf8(batch["text"]), batch["wanted"].to_pylist(), strict=True):
                rows += [(w["anchor"], w["large"], row, w["start"], text[w["start"] : w["start"] + w["strings"] + length - 1]) for w in wanted]
            types = (pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["anchor", "large", "row", "start", "piece"])

    return cut


def _strings(length: int):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 17):
            for anchor, row, start, piece in zip(*(batch[c].to_pylist() for c in ("anchor", "row", "start", "piece")), strict=True):
                digests = [xxhash.xxh3_64_intdigest(piece[i : i + length]) for i in range(len(piece) - length + 1)]
                n = len(digests)
                columns = [np.full(n, anchor), np.array(digests, np.uint64).view(np.int64), np.full(n, row), np.arange(start, start + n, dtype=np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "digest", "row", "first"])

    return digest


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents under a 64-bit key of id and text, which also tells rows apart that repeat an id.

    All columns but the text travel as one, so their names cannot clash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    return docs.select(F.xxhash64(F.col(id_col), text).alias("row"), F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), rest.alias("rest"))


def repeated_spans(texts: DataFrame, length: int = MATCH_BYTES, index_limit: int = 8 * INDEX_BYTES) -> DataFrame:
    """Byte ranges (row, first, last) of `texts` (row, text) that occur elsewhere; they may overlap.

    An anchor whose different segments have more than `index_limit` bytes is
    settled without an index.
    """
    cut = texts.select("row", "text").mapInArrow(_segments(length), _SEGMENT_SQL)
    again = cut.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("tied").alias("tied")).where("n > 1 or tied")
    # A few segments with an anchor of their own may slip in; they fall away below.
    places = written(possibly_in(cut, F.col("anchor"), again, F.col("anchor")), "segments")

    kinds = places.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.max("tied").alias("tied"), *[F.first(c).alias(c) for c in ("row", "start", "strings")])
    kinds = written(kinds, "segment-kinds")
    whole = places.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"])
    whole = whole.select("row", F.col("start").alias("first"), (F.col("start") + F.col("strings") + (length - 1)).alias("last"))

    anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("tied").alias("tied"), F.min("n").alias("n"), F.sum(F.col("strings") + length).alias("size"))
    # Where every segment is repeated as a whole, nothing is left to find.
    open_anchors = anchors.where("(kinds > 1 or tied) and n = 1").select("anchor", (F.col("size") > index_limit).alias("large"))
    wanted = kinds.join(open_anchors, "anchor").groupBy("row").agg(F.collect_list(F.struct("anchor", "large", "start", "strings")).alias("wanted"))
    pieces = possibly_in(texts, F.col("row"), wanted, F.col("row")).select("row", "text").join(wanted, "row")
    pieces = written(pieces.mapInArrow(_pieces(length), "anchor long, large boolean, row long, start int, piece binary"), "segment-texts")

    small = pieces.where("not large").select("anchor", "row", "start", "piece").repartition("anchor").sortWithinPartitions("anchor")
    matched = small.mapInArrow(_index(length), "row long, first int, last int")
    strings = pieces.where("large").select("anchor", "row", "start", "piece").mapInArrow(_strings(length), "anchor long, digest long, row long, first int")
    common = strings.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", "digest")
    counted = strings.join(common, ["anchor", "digest"]).select("row", "first", (F.col("first") + length).alias("last"))
    return whole.union(matched).union(counted)


def cut_out(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed, and the number of removed runs."""
    kept, removed, runs, end = [], 0, 0, -1
    place = 0
    for first, last in sorted(spans):
        if first > end:
            kept.append(text[place:first])
            runs += 1
            end = first
        removed += max(0, last - end)
        end = place = max(end, last)
    return b"".join([*kept, text[place:]]), removed, runs


def _cut_texts(batch: pa.RecordBatch) -> Iterator[tuple[bytes, bytes, int, int]]:
    for text, spans in zip(utf8(batch["text"]), batch["spans"].to_pylist(), strict=True):
        yield text, *cut_out(text, [(s["first"], s["last"]) for s in spans or ()])


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [(len(text), removed, runs, hashlib.sha256(kept).hexdigest()) for text, kept, removed, runs in _cut_texts(batch)]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        # A cut may fall within a character; what is left of it goes too.
        texts = [kept.decode("utf-8", "ignore") for _, kept, _, _ in _cut_texts(batch)]
        yield pa.RecordBatch.from_arrays([batch["rest"], pa.array(texts, pa.string())], ["rest", "text"])


def _with_spans(docs: DataFrame, length: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Documents with the spans to remove: those that may have any, moved to them, and all others, left in place."""
    texts = _keyed(docs, id_col, text_col)
    spans = written(repeated_spans(texts, length), "repeated-spans")
    by_row = spans.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    rows = spans.select("row").distinct()
    touched = possibly_in(texts, F.col("row"), rows, F.col("row")).join(by_row, "row", "left")
    others = possibly_in(texts, F.col("row"), rows, F.col("row"), negate=True).withColumn("spans", F.lit(None).cast("array<struct<first:int,last:int>>"))
    return touched, others


def without_repeats(docs: DataFrame, length: int = MATCH_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with every byte removed from the text that lies in a repeated string of `length` bytes.

    All columns stay, in their order. Strings are judged on the input, so no
    copy of a repeated passage stays, and a text may end up empty.

    A null text becomes empty. Rows that repeat an id are told apart by their
    text; wholly equal rows are repeats of one another. Rows without an id take
    part. An empty table gives an empty result.
    """
    kinds = _keyed(docs, id_col, text_col).schema
    schema = T.StructType([kinds["rest"], T.StructField("text", T.StringType())])
    parts = [p.select("rest", "text", "spans").mapInArrow(_clean, schema) for p in _with_spans(docs, length, id_col, text_col)]
    return parts[0].union(parts[1]).select(*[F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns])


def repeat_report(docs: DataFrame, length: int = MATCH_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What `without_repeats` removes: doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 (of the bytes left)."""
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    parts = [p.select("doc_id", "text", "spans").mapInArrow(_report, schema) for p in _with_spans(docs, length, id_col, text_col)]
    return parts[0].union(parts[1])
