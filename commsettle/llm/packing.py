"""Packing token ids into training windows by the sum-of-squares rule.

What a document has beyond full windows is placed at once, on arrival, into a
window of that fill level whose use leaves the sum of the squared counts of
partly filled windows smallest. Only the counts by level decide, and they fit
an array as long as a window, whatever the number of documents. Such a packing
keeps many levels open, so a later document finds one that it completes.

The windows still open when a task ends are joined: the emptiest are cut and
moved into the fullest, and the last rest is cut into powers of two, which
need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from commsettle.llm.common import id_and_text, slices
from commsettle.llm.encoding import encoder

_PIECES = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


class SquaresPacker:
    """Assigns pieces of documents to windows of `size` tokens.

    A piece is (document, start, length); `closed` receives each full window
    as a list of pieces.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list[tuple[int, int, int]]]] = [[] for _ in range(size + 1)]

    def level_for(self, length: int) -> int:
        """The fill level (0: a new window) where `length` more tokens cost least.

        Moving one window from level h to h + length changes the sum of squares
        by 2 * (count[h + length] - count[h]) + 2. Empty and full windows don't
        count. The fullest level wins a tie.
        """
        counts = self.counts
        levels = np.arange(self.size - length, -1, -1)
        after = np.where(levels + length == self.size, 0, 2 * counts[levels + length] + 1)
        before = np.where(levels == 0, 0, 1 - 2 * counts[levels])
        cost = np.where((levels > 0) & (counts[levels] == 0), np.iinfo(np.int64).max, after + before)
        return int(levels[np.argmin(cost)])

    def place(self, doc: int, start: int, length: int) -> list[tuple[int, int, int]] | None:
        """Place a piece shorter than a window; the window, if that fills it."""
        level = self.level_for(length)
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append((doc, start, length))
        if level + length == self.size:
            return window
        self.open[level + length].append(window)
        self.counts[level + length] += 1
        return None

    def finish(self) -> Iterator[list[tuple[int, int, int]]]:
        """Close what is open: fullest windows first, filled up from the emptiest."""
        windows = [w for level in range(self.size - 1, 0, -1) for w in self.open[level]]
        self.__init__(self.size)
        while windows:
            window = windows.pop(0)
            room = self.size - sum(p[2] for p in window)
            while room and windows:
                doc, start, length = windows[-1].pop()
                taken = min(room, length)
                window.append((doc, start, taken))
                room -= taken
                if taken < length:
                    windows[-1].append((doc, start + taken, length - taken))
                elif not windows[-1]:
                    windows.pop()
            yield from [window] if not room else self._powers(window)

    @staticmethod
    def _powers(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
        left = sum(p[2] for p in pieces)
        pieces = pieces[::-1]
        while left:
            need = 1 << (left.bit_length() - 1)
            left -= need
            window = []
            while need:
                doc, start, length = pieces.pop()
                taken = min(need, length)
                window.append((doc, start, taken))
                need -= taken
                if taken < length:
                    pieces.append((doc, start + taken, length - taken))
            yield window


def _packer(tokenizer: str, end_id: int, size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer)
        end = np.array([end_id], ids_of.dtype).tobytes()
        packer, sequence = SquaresPacker(size), TaskContext.get().partitionId() << 40
        #: Of documents with a piece in an open window: id and ids of the rest beyond full windows.
        rests: dict[int, tuple[int | None, int, int, np.ndarray]] = {}
        number = 0

        def rows(window: list[tuple[int, int, int]]) -> list[tuple]:
            nonlocal sequence
            out, offset = [], 0
            for doc, start, length in window:
                doc_id, total, first, ids = rests[doc]
                part = ids[start - first : start - first + length]
                out.append((doc_id, start, length, zlib.crc32(part.astype("<u4").tobytes()), total, sequence, offset))
                offset += length
            sequence += 1
            return out

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True) if found else [()] * len(_PIECES)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_PIECES)

        for batch in slices(batches):
            found: list[tuple] = []
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), ids_of.encode(batch["text"].to_pylist()), strict=True):
                ids = np.frombuffer(packed + end, ids_of.dtype)
                full = len(ids) // size * size
                rests[number] = (doc_id, len(ids), 0, ids)
                for start in range(0, full, size):
                    found += rows([(number, start, size)])
                if full == len(ids):
                    del rests[number]
                else:
                    rests[number] = (doc_id, len(ids), full, ids[full:].copy())
                    if window := packer.place(number, full, len(ids) - full):
                        found += rows(window)
                        for doc, _, _ in window:
                            del rests[doc]
                number += 1
            yield batch_of(found)
        for window in packer.finish():
            yield batch_of(rows(window))

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document, followed by `end_id`, into sequences of at most `size` tokens.

    Returns a row per piece: doc_id, start (ids of its document before it),
    length, ids_crc32 (of the ids as 32-bit integers), doc_tokens, sequence_id
    and offset within that sequence. Each id lies in one piece. Sequences are
    `size` long, but for at most log2(size) in each task whose length is a
    smaller power of two.

    A null or empty text is the end id alone. Repeated rows and rows without an
    id are packed like any other. An empty table gives an empty result. Other
    columns are ignored.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(_packer(tokenizer, end_id, size), ", ".join(f"{f.name} long" for f in _PIECES))
