"""Near duplicates by MinHash with banding, signature checks and connected components.

1. Each document becomes its set of 5-word shingles, 128 minima of universal
   hashes over it, and 32 bands of four minima. Equal sets collapse into one
   representative, so exact copies cost one row.
2. Documents with a band in common may be near duplicates. Within each such
   bucket the signatures say which pairs come into question, and a spanning
   forest of those pairs goes on, never all pairs.
3. Components of these forests bring together every set that has to be
   compared. Links are confirmed there on the full sets, again as a forest.
4. Components of the confirmed links are the result.

A pair at the threshold shares no band with probability 5e-6 and fails the
signature check with 1e-5.

A forest needs few comparisons: once a document is known to belong to the
largest component of its group, only documents outside of it look at all
others. A group beyond a bounded size is dealt out as pairs of blocks, each in
a task of its own, so every pair of documents still meets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commsettle.llm.common import id_and_text, possibly_in, slices, utf8, written
from commsettle.llm.components import connected_components

SHINGLE_WORDS = 5
HASHES = 128
BANDS = 32
#: Of 128 minima, those that must agree: 96 are expected at the threshold, with a deviation of 4.9.
LEAST_EQUAL = 76
#: Most members of a bucket, and most shingles of a component, that one task compares at once.
BLOCK_MEMBERS = 8_192
BLOCK_SHINGLES = 4_000_000

_rng = np.random.default_rng(20_240_229)
_WORD_WEIGHTS = _rng.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _rng.integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, HASHES, np.uint64)
_BAND_WEIGHTS = _rng.integers(1, 1 << 63, HASHES // BANDS, np.uint64) * np.uint64(2) + np.uint64(1)

_SKETCH_SQL = "doc_id long, n_shingles long, set_id binary, signature binary, bands array<long>"


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words; fewer words count as one run."""
    words = text.lower().split()  # both know ASCII only, as these are bytes
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed += hashes[i : i + n] * _WORD_WEIGHTS[i]
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash a * x + b over the set, upper 32 bits."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        x = shingles[i : i + 1024, None] >> np.uint64(32)
        np.minimum(least, (x * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least >> np.uint64(32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = np.arange(BANDS, dtype=np.uint64) << np.uint64(32)
    for batch in slices(batches):
        sizes, sets, signatures, bands = [], [], [], []
        for text in utf8(batch["text"]):
            shingles = shingle_set(text)
            least = minima(shingles)
            sizes.append(len(shingles))
            sets.append(xxhash.xxh3_128_digest(shingles))
            signatures.append(least.astype(np.uint8).tobytes())
            rows = (least.reshape(BANDS, -1) * _BAND_WEIGHTS).sum(axis=1) + salt
            bands.append((rows ^ (rows >> np.uint64(29))).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "signature", "bands"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([shingle_set(t).tobytes() for t in utf8(batch["text"])], pa.binary())], ["doc_id", "value"])


def forest(n: int, linked: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what all links among `n` members would connect.

    `linked(i)` tells which members i is linked with. Members of the largest
    component need not be asked: whoever lies outside of it has been.
    """
    component, asked, links = np.arange(n), np.zeros(n, bool), []
    while True:
        largest = np.bincount(component).argmax()
        rest = np.flatnonzero((component != largest) & ~asked)
        if not len(rest):
            return links
        i = int(rest[0])
        asked[i] = True
        near = np.flatnonzero(linked(i) & (component != component[i]))
        for j in near[np.unique(component[near], return_index=True)[1]].tolist():
            links.append((i, j))
        component[np.isin(component, component[near])] = component[i]


def _by_signature(values: list[bytes]) -> Callable[[int], np.ndarray]:
    table = np.frombuffer(b"".join(values), np.uint8).reshape(len(values), HASHES)
    return lambda i: (table == table[i]).sum(axis=1) >= LEAST_EQUAL


def _by_full_set(percent: int) -> Callable[[list[bytes]], Callable[[int], np.ndarray]]:
    def index(values: list[bytes]) -> Callable[[int], np.ndarray]:
        sets = [np.frombuffer(v, np.uint64) for v in values]
        sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]

        def linked(i: int) -> np.ndarray:
            first, last = np.searchsorted(shingles, sets[i]), np.searchsorted(shingles, sets[i], "right")
            counts = last - first
            places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
            common = np.bincount(owners[places], minlength=len(sets))
            return 100 * common >= percent * (sizes + sizes[i] - common)

        return linked

    return index


def _forests(index: Callable[[list[bytes]], Callable[[int], np.ndarray]]):
    """Links (a, b) of every group in a stream sorted by group_id, part."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, values = None, [], []

        def links() -> list[tuple[int, int]]:
            return [(ids[i], ids[j]) for i, j in forest(len(ids), index(values))] if len(ids) > 1 else []

        for batch in batches:
            found: list[tuple[int, int]] = []
            for group, part, doc, value in zip(*(batch[c].to_pylist() for c in ("group_id", "part", "doc_id", "value")), strict=True):
                if (group, part) != key:
                    found += links()
                    key, ids, values = (group, part), [], []
                ids.append(doc)
                values.append(value)
            yield _edges(found)
        yield _edges(links())

    return find


def _edges(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def links_within(members: DataFrame, sizes: DataFrame, limit: int, index: Callable) -> DataFrame:
    """Forests of the links within each group of `members` (group_id, doc_id, value).

    `sizes` has the size of each group (group_id, size). One over `limit` is cut
    into blocks, and each pair of blocks is compared in a group of its own.
    """
    blocks = F.ceil(F.col("size") / limit).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    sized = members.join(sizes, "group_id").withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    parts = sized.select("group_id", "doc_id", "value", "own", other.alias("other"))
    part = F.least("own", "other").cast("long") * (1 << 32) + F.greatest("own", "other")
    dealt = parts.select("group_id", part.alias("part"), "doc_id", "value").repartition("group_id", "part").sortWithinPartitions("group_id", "part")
    return dealt.mapInArrow(_forests(index), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The component of near duplicates that each document belongs to.

    Two documents are linked when their shingle sets have `percent` of their
    union in common; `percent` should not be below 75, for which the bands are
    laid out. Returns doc_id, n_shingles, component_id (the smallest id that
    links lead to) and kept (whether that is the document itself).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat an id count as one document when their texts differ, and
    each is returned. Rows without an id are linked with nothing and kept, with
    a null component_id. An empty table gives an empty result. Other columns
    are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    sketches = written(texts.mapInArrow(_sketch, _SKETCH_SQL), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = written(usable.groupBy("set_id").agg(F.min("doc_id").alias("representative")), "equal-sets")
    distinct = written(usable.join(classes.select(F.col("representative").alias("doc_id"), "set_id"), ["doc_id", "set_id"], "left_semi"), "distinct-sets")

    banded = distinct.select(F.explode("bands").alias("group_id"), "doc_id")
    sizes = banded.groupBy("group_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = banded.join(sizes.select("group_id"), "group_id").join(distinct.select("doc_id", F.col("signature").alias("value")), "doc_id")
    candidates = connected_components(links_within(buckets, sizes, BLOCK_MEMBERS, _by_signature))

    groups = written(candidates.select(F.col("component").alias("group_id"), F.col("node").alias("doc_id")).join(distinct.select("doc_id", "n_shingles"), "doc_id"), "candidates")
    weights = groups.groupBy("group_id").agg(F.sum("n_shingles").alias("size"))
    sets = possibly_in(texts, F.col("doc_id"), groups, F.col("doc_id")).mapInArrow(_shingles, "doc_id long, value binary")
    confirmed = connected_components(links_within(sets.join(groups, "doc_id").select("group_id", "doc_id", "value"), weights, BLOCK_SHINGLES, _by_full_set(percent)))

    member_of = classes.join(confirmed, F.col("representative") == F.col("node"), "left").select("set_id", F.coalesce("component", "representative").alias("component"))
    rows = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(member_of, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
