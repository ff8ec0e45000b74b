"""Token ids in length-delimited binary records, with an index for reads in any order.

A record is the payload's length (8 bytes), its masked checksum (4), the
payload, its masked checksum (4) and a line feed, all numbers little-endian.
The payload is the document id (8), whether it has one (1), the width of an id
in bytes (1) and the ids. Checksums are CRC-32, rotated and shifted by a
constant so that a checksum of data that holds checksums stays sound.

Spark's text writer stores the records, so any file system that Spark writes to
will do and a lost task leaves nothing behind. The index is a Parquet table of
its own, with which chosen records are read without decoding the others.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limelight.llm.positions import running_total
from limelight.llm.ranges import in_ranges, split_points, stream_ranges
from limelight.llm.storage import map_batches
from limelight.llm.tokens import TEXT_BYTES, encoder
from limelight.llm.words import chunks

LENGTH, CHECKSUM, HEADER = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<q?B")
MASK = 0xA282EAD8
# Keeps every file small enough to be read by one task.
RECORDS_PER_FILE = 8_000
FIELDS = "path string, offset long, length long, doc_id long, n_tokens long, ids_crc32 long"


def masked(content: bytes) -> bytes:
    value = zlib.crc32(content)
    return CHECKSUM.pack((((value >> 15) | (value << 17)) + MASK) & 0xFFFFFFFF)


def framed(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record, without the line feed that ends it."""
    payload = HEADER.pack(doc_id or 0, doc_id is not None, width) + ids
    length = LENGTH.pack(len(payload))
    return length + masked(length) + payload + masked(payload)


def record_at(content: bytes, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Document id, ids and end of the record at ``offset``; fails on damaged data."""
    length = content[offset : offset + 8]
    start = offset + 12
    if len(length) < 8 or content[offset + 8 : start] != masked(length):
        raise ValueError(f"damaged record length at byte {offset}")
    end = start + LENGTH.unpack(length)[0]
    payload = content[start:end]
    if content[end : end + 4] != masked(payload):
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, present, width = HEADER.unpack_from(payload)
    return doc_id if present else None, np.frombuffer(payload, f"<u{width}", offset=HEADER.size), end + 5


def write_records(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text (NULL: empty), append ``end_id``, and store the records in ascending order of id, NULL ids first.

    ``vocabulary`` is a file of the tokenizers library that all executors can open.
    """
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        end = np.array([end_id], encode.type).tobytes()
        for batch in batches:
            for part in chunks(batch, "text", TEXT_BYTES):
                ids = encode.encode([t or "" for t in part["text"].to_pylist()])
                rows = [framed(i, x + end, encode.type.itemsize) for i, x in zip(part["doc_id"].to_pylist(), ids)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    splits = split_points(rows, "doc_id")
    streams = stream_ranges(in_ranges(rows, "doc_id", splits), splits, F.col("doc_id").asc_nulls_first(), "text")
    records = map_batches(streams.select("doc_id", "text"), mapped, "record binary")
    (records.select(F.col("record").cast("string")).write
     .option("lineSep", "\n").option("compression", "none").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            content, offset, rows = content.as_py(), 0, []
            while offset < len(content):
                doc_id, ids, end = record_at(content, offset)
                rows.append((path.as_py(), offset, end - offset, doc_id, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                offset = end
            if rows:
                types = [pa.string(), *[pa.int64()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [f.split()[0] for f in FIELDS.split(", ")])


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records back: where each lies (path, offset, length), its doc_id, n_tokens, ids_crc32, and the tokens before it (start)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    found = map_batches(files, _indexed, FIELDS)
    # Files are numbered by task, and within a task by order.
    part, number = (F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)\.", i).cast("long") for i in (1, 2))
    return running_total(found, F.lit(0), part, [number, F.col("offset")], F.col("n_tokens"), "start")


def write_index(spark: SparkSession, folder: str, index_folder: str) -> DataFrame:
    """Store what ``index_records`` finds in ``folder`` as the table ``index_folder`` and return that table."""
    index_records(spark, folder).write.parquet(index_folder)
    return spark.read.parquet(index_folder)


def _at_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, offsets in zip(batch["content"], batch["offsets"]):
            content = content.as_py()
            found = [record_at(content, offset)[:2] for offset in offsets.as_py()]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()),
                                              pa.array([ids.astype(np.int64) for _, ids in found], pa.list_(pa.int64()))], ["doc_id", "ids"])


def read_records(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return doc_id and ids of the records whose doc_id is in ``wanted``, found through the stored ``index``.

    Only files that hold such a record are opened, and only those records are
    decoded. A repeated id brings all its records once; NULL and unknown ids bring none.
    """
    places = index.join(wanted.select("doc_id"), "doc_id", "left_semi").groupBy("path").agg(F.collect_list("offset").alias("offsets"))
    paths = [row.path for row in places.select("path").toLocalIterator()]  # names of files, as in any listing
    if not paths:
        return index.sparkSession.createDataFrame([], "doc_id long, ids array<long>")
    files = index.sparkSession.read.format("binaryFile").load(paths).select("path", "content")
    return map_batches(files.join(places, "path").select("content", "offsets"), _at_offsets, "doc_id long, ids array<long>")
