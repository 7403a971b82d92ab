"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Every block of documents sorts its 48-bit text fingerprints, cuts them by
owner and sends each owner one Golomb-Rice coded list. An owner sees which
fingerprints came from more than one block and answers each list with a
bitmap. Only documents under suspicion then send their text, and grouping by
the text itself settles every case byte for byte, so a chance collision of
fingerprints does no harm.

A fingerprint that a third of all documents share reaches its owner once per
block, and the texts are pre-aggregated before their shuffle, so no group is
ever gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commsettle.llm.common import id_and_text, possibly_in, slices, utf8, written

FINGERPRINT_BITS = 48
BLOCK_DOCS = 65_536
OWNER_PRINTS = 1_000_000

_BLOCKS = "block long, n int, doc_ids binary, digests binary"
_LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def golomb_encode(values: np.ndarray, low: int) -> tuple[int, bytes, bytes]:
    """Sorted distinct integers from `low` on: the parameter, quotients in unary, remainders in binary."""
    if not len(values):
        return 0, b"", b""
    gaps = np.diff(values, prepend=np.int64(low))
    k = max(0, int(np.log2(max(float(gaps.mean()), 1.0))))
    ends = np.cumsum((gaps >> k) + 1)
    unary = np.zeros(int(ends[-1]), np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(k)) & 1
    return k, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def golomb_decode(n: int, k: int, low: int, unary: bytes, rest: bytes) -> np.ndarray:
    if not n:
        return np.empty(0, np.int64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1) << k
    if k:
        bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=n * k).reshape(n, k)
        gaps = gaps + (bits.astype(np.int64) << np.arange(k)).sum(axis=1)
    return low + np.cumsum(gaps)


def _prints(digests: np.ndarray) -> np.ndarray:
    """The first 48 bits of each 32-byte digest as an integer."""
    wide = np.zeros((len(digests), 8), np.uint8)
    wide[:, 2:] = digests[:, : FINGERPRINT_BITS // 8]
    return wide.view(">i8").ravel().astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash texts and gather ids and digests, sorted by fingerprint, into one row per block."""
    part, number = TaskContext.get().partitionId(), 0
    ids: list[int | None] = []
    digests: list[bytes] = []

    def block() -> pa.RecordBatch:
        stacked = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)
        order = np.argsort(_prints(stacked), kind="stable")
        known = np.array([i is not None for i in ids], np.uint8)[order]
        numbers = np.array([i or 0 for i in ids], np.int64)[order]
        row = [[(part << 32) + number], [len(ids)], [known.tobytes() + numbers.tobytes()], [stacked[order].tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["block", "n", "doc_ids", "digests"])

    for batch in slices(batches):
        ids += batch["doc_id"].to_pylist()
        # bytes.lower() changes A-Z alone
        digests += [hashlib.sha256(t.lower()).digest() for t in utf8(batch["text"])]
        if len(ids) >= BLOCK_DOCS:
            yield block()
            ids, digests, number = [], [], number + 1
    if ids:
        yield block()


def _messages(owners: int):
    """Each block's distinct fingerprints, coded once for every owner of a range of them."""
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, digests in zip(batch["block"].to_pylist(), batch["digests"].to_pylist(), strict=True):
                prints = np.unique(_prints(np.frombuffer(digests, np.uint8).reshape(-1, 32)))
                cuts = np.searchsorted(prints, np.arange(owners + 1) * width)
                rows = []
                for owner in np.flatnonzero(np.diff(cuts)).tolist():
                    mine = prints[cuts[owner] : cuts[owner + 1]]
                    rows.append((owner, block, len(mine), *golomb_encode(mine, owner * width)))
                yield pa.RecordBatch.from_pylist([dict(zip(_SENT.names, r, strict=True)) for r in rows], _SENT)

    def answer(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        lists = [golomb_decode(r["n"], r["k"], r["owner"] * width, r["unary"], r["rest"]) for r in rows]
        seen, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared = seen[counts > 1]
        bitmaps = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in lists]
        return pa.table({"block": [r["block"] for r in rows], "owner": [r["owner"] for r in rows], "n": [r["n"] for r in rows], "bitmap": bitmaps}, _ANSWERED)

    return send, answer


_SENT = pa.schema([("owner", pa.int32()), ("block", pa.int64()), ("n", pa.int32()), ("k", pa.int32()), ("unary", pa.binary()), ("rest", pa.binary())])
_ANSWERED = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("n", pa.int32()), ("bitmap", pa.binary())])


def _members(doc_ids: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(doc_ids, np.uint8, n).astype(bool), np.frombuffer(doc_ids, np.int64, n, offset=n)


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents whose fingerprint repeats within their block or, by the owners' bitmaps, beyond it."""
    for batch in batches:
        for row in batch.to_pylist():
            prints = _prints(np.frombuffer(row["digests"], np.uint8).reshape(-1, 32))
            distinct, inverse, counts = np.unique(prints, return_inverse=True, return_counts=True)
            answers = sorted(row["answers"], key=lambda a: a["owner"])
            beyond = np.concatenate([np.unpackbits(np.frombuffer(a["bitmap"], np.uint8), count=a["n"]) for a in answers])
            known, ids = _members(row["doc_ids"], row["n"])
            hit = ((counts > 1) | beyond.astype(bool))[inverse]
            yield pa.RecordBatch.from_arrays([pa.array(ids[hit], pa.int64(), mask=~known[hit])], ["doc_id"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n, doc_ids, digests in zip(*(batch[c].to_pylist() for c in ("n", "doc_ids", "digests")), strict=True):
            known, ids = _members(doc_ids, n)
            texts = [digests[i : i + 32].hex() for i in range(0, 32 * n, 32)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64(), mask=~known), pa.array(texts)], ["doc_id", "text_sha256"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z; the row with the
    largest id stays. Returns doc_id, keep_id, group_size, kept, text_sha256
    (of the lower-cased text).

    A null text is empty, and empty texts are equal to one another. Repeated
    rows count as often as they occur; rows that repeat the kept id are all
    kept. A row without an id never wins over one with an id; a group without
    any id has a null keep_id, and all of its rows are kept. An empty table
    gives an empty result. Other columns are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    blocks = written(texts.mapInArrow(_blocks, _BLOCKS), "fingerprint-blocks")
    total = blocks.agg(F.sum("n")).first()[0] or 0
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // OWNER_PRINTS)
    send, answer = _messages(owners)
    sent = blocks.select("block", "digests").mapInArrow(send, "owner int, block long, n int, k int, unary binary, rest binary")
    answered = sent.groupBy("owner").applyInArrow(answer, "block long, owner int, n int, bitmap binary")
    per_block = answered.groupBy("block").agg(F.collect_list(F.struct("owner", "n", "bitmap")).alias("answers"))
    suspects = blocks.join(per_block, "block").mapInArrow(_suspects, "doc_id long")
    # The text itself is the key: equal bytes meet, and all else falls apart into groups of one.
    verified = (
        possibly_in(texts, F.col("doc_id"), suspects, F.col("doc_id"))
        .groupBy(F.translate("text", *_LETTERS).alias("normal"))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("normal", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = blocks.mapInArrow(_documents, "doc_id long, text_sha256 string").join(verified, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
