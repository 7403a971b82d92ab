"""WARC archives written, and read back record by record, by Spark tasks.

Pages go to archives in ascending order of their id; a task begins a new archive
when one is full. Each record is compressed by itself, as is usual for .warc.gz. The index tells where each record lies, so any copy of the
archives can be read by it, in parallel and in spite of damaged headers.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commsettle.llm.common import slices, utf8
from commsettle.llm.token_records import _filesystem as filesystem

ARCHIVE_BYTES = 64 << 20
TASK_BYTES = 32 << 20

_INDEX = pa.schema([("archive", pa.string()), ("record_id", pa.string()), ("page_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())])
_INDEX_SQL = "archive string, record_id string, page_id long, offset long, length long"
_HASHED = pa.schema([("archive", pa.string()), ("record_id", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("digest", pa.string())])
_HASHED_SQL = "archive string, record_id string, offset long, length long, digest string"


def warc_record(record_id: str, date: str, url: bytes, body: bytes) -> bytes:
    """One resource record of WARC 1.1; line breaks in the address are escaped."""
    url = url.replace(b"\r", b"%0D").replace(b"\n", b"%0A")
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n"
    return b"".join((head.encode(), b"WARC-Target-URI: ", url, b"\r\n\r\n", body, b"\r\n\r\n"))


def _writer(folder: str, date: str, archive_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        store.create_dir(path, recursive=True)
        task, sink, name, offset = TaskContext.get().partitionId(), None, "", 0
        for batch in slices(batches):
            rows = []
            for page_id, url, html in zip(batch["page_id"].to_pylist(), utf8(batch["url"]), utf8(batch["html"]), strict=True):
                if sink is None or offset >= archive_bytes:
                    if sink is not None:
                        sink.close()
                    name, offset = f"pages-{task:05d}-{uuid.uuid4().hex}.warc.gz", 0
                    sink = store.open_output_stream(f"{path}/{name}", compression=None)
                record_id = uuid.uuid4().urn
                record = gzip.compress(warc_record(record_id, date, url, html), 1, mtime=0)
                sink.write(record)
                rows.append((name, record_id, page_id, offset, len(record)))
                offset += len(record)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _INDEX, strict=True)], schema=_INDEX)
        if sink is not None:
            sink.close()

    return write


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a record of an archive under `folder`; returns the index.

    The index has archive (a file in `folder`/archives), record_id, page_id, offset
    and length, as stored. A null address or page is empty. Pages without an id come first,
    and pages that repeat one get a record each. An empty table writes no archive.
    Other columns are ignored. The index names only archives of tasks that
    succeeded; what a lost task wrote is never read.
    """
    folder = folder.rstrip("/")
    text = {name: F.coalesce(F.col(col), F.lit("")).alias(name) for name, col in {"url": url_col, "html": html_col}.items()}
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), *text.values())
    # The hash parts pages that share an id, or have none.
    ordered = rows.withColumn("part", F.xxhash64("url", "html")).repartitionByRange("page_id", "part").sortWithinPartitions("page_id", "part").drop("part")
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    ordered.mapInArrow(_writer(f"{folder}/archives", date, archive_bytes), _INDEX_SQL).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(_INDEX_SQL).parquet(f"{folder}/index")


def _hasher(folder: str):
    def hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for archive, record_id, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "record_id", "offset", "length")), strict=True):
                if archive != name:
                    if source is not None:
                        source.close()
                    name = archive
                    try:
                        source = store.open_input_file(f"{path}/{archive}")
                        size = source.size()
                    except FileNotFoundError:
                        source, size = None, 0
                if offset < size:
                    found = source.read_at(min(length, size - offset), offset)
                    rows.append((archive, record_id, offset, len(found), hashlib.sha256(found).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _HASHED, strict=True)], schema=_HASHED)
        if source is not None:
            source.close()

    return hash_records


def hashed_records(index: DataFrame, archives: str) -> DataFrame:
    """Hash the bytes that a folder of archives really has where the index places each record.

    Returns archive, record_id, offset, length and digest. A record that is cut off
    has the bytes left of it; one of which nothing is left gives no row.
    """
    spark = index.sparkSession
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_BYTES)
    dealt = index.repartition(tasks, "archive", F.floor(F.col("offset") / (TASK_BYTES // 8))).sortWithinPartitions("archive", "offset")
    return dealt.mapInArrow(_hasher(archives), _HASHED_SQL)
