"""Token ids of a corpus in binary files, in ascending order of document id.

A file holds the ids of its documents end to end, in 2 bytes each if the vocabulary allows, else 4.
The places where documents end, and the document ids, are Elias-Fano coded: any document is found
without a table of 64-bit offsets. Files are made and read by Spark tasks of one file each, so that
none is larger than ``FILE_TOKENS`` and one document.

Layout, little-endian: ``HEAD`` (mark, range, file within the range, bytes an id, documents without
an id of their own, token ids, least document id), document ids above the least, document ends, token
ids, a line break.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm import elias_fano
from starloom.llm.library_tokens import byte_level
from starloom.llm.text_arrays import chunks
from starloom.session import shuffle_tasks

HEAD = struct.Struct("<8sIIBQQq")
MARK = b"TOKENS-1"
FILE_TOKENS = 1 << 24
_WIDE = 1 << 20  # text bytes encoded at once


class TokenFile(NamedTuple):
    """One file of documents. The first ``nameless`` ones have no document id."""

    place: tuple[int, int]
    nameless: int
    least: int
    names: elias_fano.SortedNumbers
    ends: elias_fano.SortedNumbers
    ids: np.ndarray

    def doc_ids(self) -> np.ndarray:
        """Ids of the documents that have one, in order."""
        with np.errstate(over="ignore"):
            return (self.names.at(np.arange(self.names.count)) + np.uint64(self.least % (1 << 64))).view(np.int64)

    def bounds(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the documents at these places begin and end in ``ids``."""
        ends = self.ends.at(documents).astype(np.int64)
        begins = np.zeros_like(ends)
        begins[documents > 0] = self.ends.at(documents[documents > 0] - 1)
        return begins, ends


def pack(place: tuple[int, int], doc_ids: list[int | None], sizes: list[int], ids: np.ndarray, width: int) -> bytes:
    """The contents of one file. Documents without an id come first, the others in ascending order."""
    known = np.array([i for i in doc_ids if i is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    with np.errstate(over="ignore"):
        names = known.view(np.uint64) - np.uint64(least % (1 << 64))
    ends = np.cumsum(np.array(sizes, np.uint64), dtype=np.uint64)
    return b"".join([HEAD.pack(MARK, *place, width, len(doc_ids) - len(known), len(ids), least),
                     elias_fano.encode(names).to_bytes(), elias_fano.encode(ends).to_bytes(),
                     ids.astype(f"<u{width}").tobytes()])


def unpack(data: bytes) -> TokenFile:
    """Open the contents of one file; its ids stay where they are."""
    mark, part, block, width, nameless, size, least = HEAD.unpack_from(data)
    if mark != MARK:
        raise ValueError("not a file of token ids")
    names, at = elias_fano.decode(data, HEAD.size)
    ends, at = elias_fano.decode(data, at)
    return TokenFile((part, block), nameless, least, names, ends, np.frombuffer(data, f"<u{width}", size, at))


def _size(data: bytes) -> tuple[int, int, int]:
    """Where a file belongs, and how many token ids it holds."""
    _, part, block, _, _, size, _ = HEAD.unpack(data)
    return part, block, size


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end: int | None = None,
                      file_tokens: int = FILE_TOKENS) -> None:
    """Encode each whole ``text`` (null counts as empty) with the byte-level vocabulary file at
    ``vocabulary``, append the id ``end`` if given, and write files in ascending order of ``doc_id``.

    Documents without an id come first; those that share one are ordered by a hash of their text. An
    empty table gives no files. Columns other than ``doc_id`` and ``text`` are not read."""
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    laid = docs.select(F.col("doc_id").cast("long"), "text") \
        .repartitionByRange(shuffle_tasks(spark), *order).sortWithinPartitions(*order)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level(spec.value)
        last = max(encoder.library.max_token_value, end or 0)
        width, part, block = (2 if last < 1 << 16 else 4), TaskContext.get().partitionId(), 0
        names, sizes, held, count = [], [], [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"file": [pack((part, block), names, sizes, np.concatenate(held), width)]})

        for batch in batches:
            for some in chunks(batch, size=_WIDE):
                ids, bounds = encoder.encode([t or "" for t in some.column("text").to_pylist()])
                if end is not None:
                    ids = np.insert(ids, bounds[1:], end)
                    bounds = bounds + np.arange(len(bounds))
                names += some.column("doc_id").to_pylist()
                sizes += np.diff(bounds).tolist()
                held.append(ids.astype(f"<u{width}"))
                count += len(ids)
                if count >= file_tokens:
                    yield file()
                    names, sizes, held, count, block = [], [], [], 0, block + 1
        if names:
            yield file()

    # Spark's text writer puts out the bytes as they are, and a line break after each row.
    files = laid.mapInArrow(encode, "file binary").select(F.col("file").cast("string").alias("value"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (token ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, a checksum of its ids as 32-bit integers."""
    files = spark.read.format("binaryFile").load(path).where("length > 1").select("content")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([_size(data.as_py()) for data in batch.column("head")], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], ["part", "block", "size"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                file = unpack(data.as_buffer().to_pybytes())
                begins, ends = file.bounds(np.arange(file.ends.count))
                sums = [zlib.crc32(file.ids[b:e].astype("<u4")) for b, e in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([None] * file.nameless + file.doc_ids().tolist(), pa.int64()),
                    "part": pa.array([file.place[0]] * len(ends), pa.int64()),
                    "block": pa.array([file.place[1]] * len(ends), pa.int64()),
                    "begin": begins, "n_tokens": ends - begins, "ids_crc32": pa.array(sums, pa.int64())})

    sizes = files.select(F.substring("content", 1, HEAD.size).alias("head")) \
        .mapInArrow(heads, "part long, block long, size long")
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    ahead = sizes.select("part", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ahead"))
    found = files.mapInArrow(
        documents, "doc_id long, part long, block long, begin long, n_tokens long, ids_crc32 long")
    return found.join(ahead, ["part", "block"]).select(
        "doc_id", (F.col("ahead") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
