"""SentencePiece encoding by a streaming Viterbi search, and decoding.

The search reads characters one by one and keeps, for every boundary within
reach of the longest piece, the last piece of the best path to it. As soon as all
paths that may still win run through one boundary, the ids before it are final
and leave the window, so a text of any length needs little memory.

A BPE model ranks merges, not sums of scores. There, a path is the model's own
segmentation exactly if the merges would leave each two neighbours of it as they
are. So every boundary has one last piece that can follow the path before it, and
the ids are those of the SentencePiece library.

What the search finds for the start of a word holds for every word that starts so.
Words that are new are therefore searched in sorted order, each from where it
differs from the one before.

Characters without a piece become byte pieces, so decoding restores every text.
This includes the mark that stands for a space in the model's pieces; the
library reads it as a space.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Container, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commsettle.llm.common import id_and_text, slices, utf8

#: Longer words, in characters, are encoded anew in every text.
LONGEST_KNOWN = 100
#: About as many characters of texts are encoded together.
TOGETHER = 1 << 20
_SPACE_MARK = "▁"
_ROW = pa.schema([("doc_id", pa.int64()), ("n_pieces", pa.int64()), ("ids_crc32", pa.int64()), ("restored", pa.bool_())])
_models: dict[str, PieceModel] = {}


def piece_endings(pieces: Iterable[str]) -> set[str]:
    """All that pieces can end with; looking back for a piece may stop at what is not among them."""
    return {p[i:] for p in pieces for i in range(len(p))}


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """A short text after all merges: always the best-scored pair first, the left one of equals."""
    parts = list(text)
    while len(parts) > 1:
        pairs = [scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
        best = max(pairs)
        if best == -math.inf:
            break
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def last_piece(text: str, end: int, last: list[str], pieces: Container[str], endings: set[str], follows: Callable[[str, str], bool]) -> str:
    """The last piece of the best path to a boundary; `last` has those of the boundaries before, first what stands before the text."""
    part = text[end - 1 : end]
    if follows(last[end - 1], part):
        return part
    for start in range(end - 2, -1, -1):
        part = text[start:end]
        if part in pieces:
            if follows(last[start], part):
                return part
        elif part not in endings:
            break
    raise ValueError(f"no piece can end the text {text[:end]!r}")


def pieces_of_sorted(texts: Iterable[str], pieces: Container[str], endings: set[str], follows: Callable[[str, str], bool]) -> Iterator[list[str]]:
    """The pieces of each of many short texts in sorted order; a common start is searched once."""
    before, last = "", [""]
    for text in texts:
        same = 0
        for a, b in zip(before, text, strict=False):
            if a != b:
                break
            same += 1
        del last[same + 1 :]
        for end in range(same + 1, len(text) + 1):
            last.append(last_piece(text, end, last, pieces, endings, follows))
        yield _path(last, len(text))
        before = text


def best_pieces(characters: Iterable[str], pieces: Container[str], endings: set[str], longest: int, follows: Callable[[str, str], bool]) -> Iterator[str]:
    """The pieces of a text, each as soon as it is certain; a character without a piece stands alone.

    `follows` tells whether a piece may stand after another, or first after "".
    """
    text = ""  # since the last certain boundary
    last = [""]  # by boundary, that one included: the last piece of the path to it
    for character in characters:
        text += character
        end = len(text)
        last.append(last_piece(text, end, last, pieces, endings, follows))
        if end >= 2 * longest and end % longest == 0:
            # Later pieces start at one of the last `longest` boundaries.
            alive = set(range(end - longest + 1, end + 1))
            while len(alive) > 1:
                latest = max(alive)
                alive.remove(latest)
                alive.add(latest - len(last[latest]))
            if boundary := alive.pop():
                yield from _path(last, boundary)
                text = text[boundary:]
                last = last[boundary:]
    yield from _path(last, len(text))


def _path(last: list[str], end: int) -> list[str]:
    found = []
    while end:
        found.append(last[end])
        end -= len(last[end])
    return found[::-1]


class PieceModel:
    """Pieces of a SentencePiece BPE file; remembers the ids of at most `limit` words."""

    def __init__(self, path: str, limit: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.GetPieceSize()
        self.pieces: dict[str, int] = {}
        scores: dict[str, float] = {}
        self.bytes = np.zeros(256, np.uint32)
        self.spelled: list[bytes] = []
        for i in range(size):
            piece = model.IdToPiece(i)
            if model.IsByte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.spelled.append(bytes([int(piece[1:-1], 16)]))
            elif model.IsControl(i) or model.IsUnknown(i) or model.IsUnused(i):
                self.spelled.append(b"")
            else:
                piece = piece.replace(_SPACE_MARK, " ")
                self.pieces[piece], scores[piece] = i, model.GetScore(i)
                self.spelled.append(piece.encode())
        self.longest = max(map(len, self.pieces))
        self.endings = piece_endings(self.pieces)
        self.follows = lru_cache(1 << 18)(lambda a, b: merged(a + b, scores) == ([a, b] if a else [b]))
        self.table = pa.array(self.spelled, pa.large_binary())
        # Where no piece goes on from another character to a space, each such place is a boundary of every path.
        apart = not any(re.search("[^ ] ", p) for p in self.pieces)
        self.parts = re.compile(" *[^ ]+| +" if apart else "(?s).+")
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.packed = {p: i.to_bytes(4, "little") for p, i in self.pieces.items()}

    def _ids(self, pieces: Iterable[str]) -> bytes:
        packed = self.packed
        return b"".join([packed[p] if p in packed else self.bytes[list(p.encode())].astype("<u4").tobytes() for p in pieces])

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text, which gets a space in front as the model's words have; none for an empty one."""
        together: list[list[str]] = []
        size = 0
        for text in texts:
            together.append(self.parts.findall(" " + text) if text else [])
            size += len(text)
            if size > TOGETHER:
                yield from self._encode(together)
                together, size = [], 0
        yield from self._encode(together)

    def _encode(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        new = set().union(*texts).difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known, new = {}, set().union(*texts)
        long = [part for part in new if len(part) > LONGEST_KNOWN]
        short = sorted(new.difference(long))
        self.known.update(zip(short, map(self._ids, pieces_of_sorted(short, self.pieces, self.endings, self.follows)), strict=True))
        for part in long:
            self.known[part] = self._ids(best_pieces(part, self.pieces, self.endings, self.longest, self.follows))
        for parts in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<u4")
        for part in long:
            del self.known[part]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text in UTF-8, without the space in front."""
        if not len(ids):
            return b""
        found = self.table.take(pa.array(ids))
        offsets = np.frombuffer(found.buffers()[1], np.int64, len(ids) + 1)
        return found.buffers()[2].to_pybytes()[offsets[0] + 1 : offsets[-1]]


def piece_model(path: str) -> PieceModel:
    """This worker's model for a file."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of every document: doc_id, ids.

    A null or empty text has no ids. Each row
    is encoded on its own, repeated ones and those without an id included. An
    empty table gives an empty result. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in slices(batches, 1 << 20):
            ids = [found.astype(np.int32) for found in pieces.encode_all(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids array<int>")


def piece_report(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As `encode_pieces`, but doc_id, n_pieces, ids_crc32 and whether decoding restored the text."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in slices(batches):
            rows = []
            for doc_id, ids, raw in zip(batch["doc_id"].to_pylist(), pieces.encode_all(batch["text"].to_pylist()), utf8(batch["text"]), strict=True):
                rows.append((doc_id, len(ids), zlib.crc32(ids.tobytes()), pieces.decode(ids) == raw))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ROW, strict=True)], schema=_ROW)

    return id_and_text(docs, id_col, text_col).mapInArrow(report, "doc_id long, n_pieces long, ids_crc32 long, restored boolean")
