"""Token ids in length-delimited binary files, with an offset index beside them.

A record is framed as

    length of the payload     8 bytes, little-endian
    masked CRC-32 of that     4 bytes
    payload                   token ids, little-endian, 2 or 4 bytes each
    masked CRC-32 of that     4 bytes

so a reader can follow a file from its start or, by the index, fetch records
in any order, and notices damage either way. Files hold documents in ascending
order of id; the index is a Parquet table.

A task that is run again writes a new file. The index names only the files of
the attempts that succeeded, and readers go by the index.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commsettle.functions.workspace import new_work_dir
from commsettle.llm.common import id_and_text, slices
from commsettle.llm.encoding import encoder

_MASK = 0xA282EAD8
_INDEX = pa.schema([("doc_id", pa.int64()), ("shard", pa.int32()), ("file", pa.string()), ("position", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("before", pa.int64()), ("width", pa.int32())])
_INDEX_SQL = "doc_id long, shard int, file string, position long, n_bytes long, n_tokens long, before long, width int"
_READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


class DamagedRecord(ValueError):
    """A record whose checksums or length do not fit its bytes."""


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    length, check = record[:8], record[8:12]
    if len(record) < 16 or struct.unpack("<I", check)[0] != masked_crc(length) or struct.unpack("<Q", length)[0] != len(record) - 16:
        raise DamagedRecord("length")
    payload = record[12:-4]
    if struct.unpack("<I", record[-4:])[0] != masked_crc(payload):
        raise DamagedRecord("payload")
    return payload


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _writer(tokenizer: str, end_id: int, folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer)
        end = np.array([end_id], ids_of.dtype).tobytes()
        shard, store, sink, position, before = TaskContext.get().partitionId(), None, None, 0, 0
        for batch in slices(batches):
            if sink is None:
                store, path = _filesystem(folder)
                store.create_dir(path, recursive=True)
                name = f"{path}/tokens-{shard:05d}-{uuid.uuid4().hex[:12]}.rec"
                sink = store.open_output_stream(name)
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), ids_of.encode(batch["text"].to_pylist()), strict=True):
                record = frame(ids + end)
                sink.write(record)
                n = len(ids) // ids_of.dtype.itemsize + 1
                rows.append((doc_id, shard, name, position, len(record), n, before, ids_of.dtype.itemsize))
                position, before = position + len(record), before + n
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _INDEX, strict=True)], schema=_INDEX)
        if sink is not None:
            sink.close()

    return write


def write_records(docs: DataFrame, tokenizer: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append `end_id`, and write the ids under `folder`; returns the index.

    The index has a row per document: doc_id, file, position and n_bytes of its
    record, n_tokens, width (bytes an id), and start, the number of ids of all
    documents before it. A null text is empty and has the end id alone. Rows
    without an id come first. Rows that repeat an id each get a record, side by
    side. An empty table writes no file. Other columns are ignored.
    """
    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    path = f"{folder.rstrip('/')}/index"
    ordered.mapInArrow(_writer(tokenizer, end_id, f"{folder.rstrip('/')}/data"), _INDEX_SQL).write.parquet(path)
    index = docs.sparkSession.read.schema(_INDEX_SQL).parquet(path)
    # One row per file: as many as the writing tasks.
    files = index.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    return index.join(F.broadcast(offsets), "shard").select("doc_id", "file", "position", "n_bytes", "n_tokens", "width", (F.col("offset") + F.col("before")).alias("start"))


def records(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of each row of an index, in the order of the rows, checked as they are read."""
    opened, name = None, None
    for file, position, n_bytes, width in zip(*(batch[c].to_pylist() for c in ("file", "position", "n_bytes", "width")), strict=True):
        if file != name:
            if opened is not None:
                opened.close()
            store, path = _filesystem(file)
            opened, name = store.open_input_file(path), file
        yield np.frombuffer(unframe(opened.read_at(n_bytes, position)), f"<u{width}")
    if opened is not None:
        opened.close()


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for ids in records(batch)]
        lengths, sums = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], schema=_READ)


def read_digests(index: DataFrame) -> DataFrame:
    """Read every record back by its index row: doc_id, start, n_tokens, ids_crc32 (of 32-bit ids)."""
    return index.select("doc_id", "start", "file", "position", "n_bytes", "width").mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def round_trip(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write all documents into a new folder of the shared work area and read them back."""
    return read_digests(write_records(docs, tokenizer, end_id, new_work_dir(docs.sparkSession, "token-records")))
