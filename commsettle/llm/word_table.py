"""Byte-pair encoding through a table of distinct words.

A byte-level tokenizer file splits a text into words and merges the bytes within
each. So every distinct word of the corpus is encoded once, and its ids are
joined back wherever the word stands:

1. Tasks split the texts, and Spark counts the words that repeat.
2. The most frequent of them, at most `common`, are encoded and go to every task,
   which puts their numbers in place.
3. Only the other words of each document are shuffled. All copies of a word meet
   in one task, next to each other, and share one encoding.
4. Their ids are joined to the documents, and numbers become ids by position.

Decoding looks up the bytes of every id in the file's vocabulary, whose size is fixed.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commsettle.llm.common import id_and_text, slices, written
from commsettle.llm.encoding import latin_split

#: Most words that are sent to every task: about 80 MB in each Python worker.
COMMON_WORDS = 3 << 17
#: Characters, words or ids of one text that are worked on at a time.
STRETCH = 1 << 18
#: Most distinct words that a task counts at a time, and how often a word must stand there to be handed on.
_HELD, _LEAST = 200_000, 2
#: A place before a single space that stands between two other characters; no word crosses it.
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Characters outside ASCII, Latin letters and common punctuation.
_NOT_LATIN = re.compile("[^\\x00-\\x1b\\x20-\\u024f\\u2010-\\u2027]")

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
_splitters: dict[str, WordSplitter] = {}


class WordSplitter:
    """Splits texts into words as a byte-level tokenizer file does."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(self.tokenizer.to_str())
        latin = latin_split(spec)
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or latin is None:
            raise ValueError(f"{path} is not a byte-level tokenizer that keeps texts as they are")
        self.latin = latin[0]
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text in order, a stretch at a time; an added token is a word."""
        parts = self.added.split(text) if self.added else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield [part]
                continue
            start = 0
            while len(part) - start > STRETCH and (cut := _CUT.search(part, start + STRETCH)):
                yield self._split(part[start : cut.start()])
                start = cut.start()
            yield self._split(part[start:] if start else part)

    def _split(self, text: str) -> list[str]:
        if _NOT_LATIN.search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.latin.findall(text)

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def splitter(path: str) -> WordSplitter:
    """This worker's splitter for a tokenizer file."""
    if path not in _splitters:
        _splitters[path] = WordSplitter(path)
    return _splitters[path]


def repeated_words(texts: DataFrame, path: str) -> DataFrame:
    """word and copies, how often it stands in all texts.

    Words that are rare wherever they are counted are left out. They are no
    candidates for `frequent_words`; which way a word goes changes no result.
    """
    schema = pa.schema([("word", pa.string()), ("copies", pa.int64())])

    def handed_on(seen: Counter) -> pa.RecordBatch:
        often = {w: n for w, n in seen.items() if n >= _LEAST}
        return pa.RecordBatch.from_arrays([pa.array(often.keys(), pa.string()), pa.array(often.values(), pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = splitter(path), Counter()
        for batch in slices(batches, 1 << 20):
            for text in batch["text"].to_pylist():
                for words in split.words(text):
                    seen.update(words)
                    if len(seen) > _HELD:
                        yield handed_on(seen)
                        seen = Counter()
        yield handed_on(seen)

    return texts.select("text").mapInArrow(count, "word string, copies long").groupBy("word").agg(F.sum("copies").alias("copies"))


def frequent_words(table: DataFrame, most: int) -> DataFrame:
    """The words of the table that stand most often, no more than `most` of them."""
    step = F.floor(8 * F.log2("copies"))
    least, total = None, 0
    for row in sorted(table.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row.step
    return table.where(step >= least if least is not None else F.lit(False))


def encode_words(words: DataFrame, path: str) -> DataFrame:
    """`words` with the ids of each; a word that follows itself is encoded once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, last = splitter(path), (None, b"")
        for batch in slices(batches, 1 << 20):
            runs = pc.run_end_encode(batch["word"])
            found = runs.values.to_pylist()
            ids = [last[1], *split.encode(found[1:])] if found[:1] == [last[0]] else split.encode(found)
            last = found[-1], ids[-1]
            lengths = np.diff(runs.run_ends.to_numpy(), prepend=0)
            column = pa.array(ids, pa.binary()).take(pa.array(np.repeat(np.arange(len(ids)), lengths)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "ids"])

    return words.mapInArrow(encode, T.StructType([*words.schema.fields, T.StructField("ids", T.BinaryType())]))


def end_to_end(items: pa.LargeBinaryArray, numbers: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The byte strings of these numbers one after the other, and where each begins, with the last one's end."""
    found = items.take(pa.array(numbers))
    _, ends, data = found.buffers()
    ends = np.frombuffer(ends, np.int64, len(numbers) + 1)
    return memoryview(data or b"")[: ends[-1]], ends


class _Numbers(dict):
    """Numbers of known words; any other word gets the next one after them when first met."""

    def __init__(self, words: list[str]):
        super().__init__(zip(words, range(len(words)), strict=True))
        self.known = len(words)
        self.others: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        return self.others.setdefault(word, self.known + len(self.others))


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers in little space: mostly small ones, so equal bytes are brought together."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u4").view("u1").reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd", asbytes=True), "u1")
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _placed_words(docs: DataFrame, tokenizer: str, common: int, id_col: str, text_col: str) -> tuple[DataFrame, Step]:
    """Documents as word numbers with the ids of their own words, and the step that makes ids of them."""
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    table = written(repeated_words(texts, tokenizer), "repeated-words")
    top = encode_words(frequent_words(table, common), tokenizer).toArrow().sort_by([("copies", "descending"), ("word", "ascending")])
    # Sent as arrays: a worker keeps what it was sent, and as Python objects that would take several times the memory.
    words, ids = pa.array(top["word"].to_pylist(), pa.string()), pa.array(top["ids"].to_pylist(), pa.large_binary())
    common_words, common_ids = spark.sparkContext.broadcast(words), spark.sparkContext.broadcast(ids)

    def place(want: str):
        """Per document the numbers of its words, or the words that are not common."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers = _Numbers(common_words.value.to_pylist())
            for batch in slices(batches, 1 << 20):
                counts, packed, others = [], [], []
                for text in batch["text"].to_pylist():
                    if want == "others":
                        # In the order in which their numbers are given out.
                        others.append(list(dict.fromkeys([w for words in splitter(tokenizer).words(text) for w in words if w not in numbers])))
                        continue
                    numbers.others = {}
                    found = np.concatenate([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in splitter(tokenizer).words(text)])
                    counts.append(len(found))
                    packed.append(_pack(found))
                keys = [batch[c] for c in ("doc_id", "row", "digest")]
                if want == "numbers":
                    yield pa.RecordBatch.from_arrays([*keys, pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], names=["doc_id", "row", "digest", "n_words", "numbers"])
                else:
                    yield pa.RecordBatch.from_arrays([*keys[1:], pa.array(others, pa.list_(pa.string()))], names=["row", "digest", "others"])

        return run

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common_ids.value
        for batch in slices(batches, 1 << 20):
            own = [[item[4:] for item in found or []] for found in batch["found"].to_pylist()]
            # The documents' own words are numbered on through the batch.
            before = np.cumsum([0, *map(len, own)])
            numbers = [_unpack(packed, n) for packed, n in zip(batch["numbers"].to_pylist(), batch["n_words"].to_pylist(), strict=True)]
            for part, base in zip(numbers, before, strict=False):
                part[part >= len(known)] += base
            items = pa.concat_arrays([known, pa.array([ids for found in own for ids in found], pa.large_binary())])
            data, ends = end_to_end(items, np.concatenate(numbers))
            edges = ends[np.cumsum([0, *map(len, numbers)])].tolist()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([data[a:b] for a, b in zip(edges, edges[1:], strict=False)], pa.binary())], names=["doc_id", "ids"])

    # Rows with the same key have the same text, so they share what is found for either.
    keyed = texts.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("row"), F.xxhash64("text").alias("digest"), "text")
    others = keyed.mapInArrow(place("others"), "row long, digest long, others array<string>").select("row", "digest", F.posexplode("others").alias("position", "word"))
    encoded = encode_words(others.repartition("word").sortWithinPartitions("word"), tokenizer)
    # Position and ids in one value take half the space of a structure; its order is that of the positions.
    packed = F.concat(F.unhex(F.lpad(F.hex("position"), 8, "0")), "ids")
    found = encoded.groupBy("row", "digest").agg(F.array_sort(F.collect_set(packed)).alias("found"))
    placed = keyed.mapInArrow(place("numbers"), "doc_id long, row long, digest long, n_words long, numbers binary")
    joined = placed.join(found, ["row", "digest"], "left")
    return joined.select("doc_id", "n_words", "numbers", "found"), resolve


def encode_documents(docs: DataFrame, tokenizer: str, common: int = COMMON_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids of every document, as the tokenizer library gives them for the whole text.

    ids are little-endian unsigned 32-bit integers. A null or empty text has none.
    Every row is encoded, also those that repeat an id or have none. Other columns
    are ignored.
    """
    placed, resolve = _placed_words(docs, tokenizer, common, id_col, text_col)
    return placed.mapInArrow(resolve, "doc_id long, ids binary")


class Decoder:
    """Looks up the bytes of each id in a tokenizer file's vocabulary."""

    def __init__(self, path: str):
        split = splitter(path)
        vocabulary = split.tokenizer.get_vocab(with_added_tokens=True)
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        pieces = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            pieces[i] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
        self.pieces = pa.array(pieces, pa.large_binary())
        self.decimals = pa.array([b"%d," % i for i in range(len(pieces))], pa.large_binary())

    def text(self, ids: bytes) -> Iterator[str]:
        """The decoded text, a stretch at a time; bytes that are no character are replaced."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        numbers = np.frombuffer(ids, "<u4")
        for i in range(0, len(numbers), STRETCH):
            yield reader.decode(end_to_end(self.pieces, numbers[i : i + STRETCH])[0])
        yield reader.decode(b"", True)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and text of every row of ids as `encode_documents` returns them."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(tokenizer)
        for batch in slices(batches, 1 << 20):
            texts = ["".join(decoder.text(ids)) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str, common: int = COMMON_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes every document as above, without keeping ids or text.

    Returns doc_id, n_tokens, and the SHA-256 of the ids, as decimals joined by
    commas, and of the decoded text.
    """
    placed, resolve = _placed_words(docs, tokenizer, common, id_col, text_col)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(tokenizer)
        for batch in resolve(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                numbers, listed, decoded = np.frombuffer(ids, "<u4"), sha256(), sha256()
                for i in range(0, len(numbers), STRETCH):
                    part, _ = end_to_end(decoder.decimals, numbers[i : i + STRETCH])
                    listed.update(part if i + STRETCH < len(numbers) else part[:-1])
                for text in decoder.text(ids):
                    decoded.update(text.encode())
                rows.append((doc_id, len(numbers), listed.hexdigest(), decoded.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return placed.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
