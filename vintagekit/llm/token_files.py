"""Token-id files: one compressed frame for each document, and a table to seek by.

A file is a row of independent zstandard frames, one for each document, followed by
two skippable frames that ordinary decompressors pass over:

* the document ids, as signed 64-bit integers in the order of the frames;
* a seek table in zstandard's public seekable layout: compressed size, decompressed
  size and a checksum (the low half of XXH64 of the decompressed bytes) of every frame.

A reader takes the table from the end of the file, and then reads and decompresses only
the documents asked for.  Ids are stored as unsigned 16- or 32-bit little-endian
integers; the first byte of the directory frame says how wide they are.

Documents are range-partitioned by id, so files follow each other in ascending order
and every task writes one file while its rows stream past.  Each attempt of a task
writes under a name of its own and the list of files holds those of successful
attempts only, so lost executors and repeated tasks do no harm.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm.arrow_rows import slices, texts
from vintagekit.llm.word_ids import VOCABULARY, tokenizer_file, word_encoder
from vintagekit.session import fresh_dir
from vintagekit.sources.tables import read_table

END_ID = 1
#: Distinct words kept by one Python worker.  Encoding a word again takes longer than anything
#: else here, and the task holds little more than these words.
MOST_WORDS = 1_000_000
#: Frame markers of the zstandard format, and the one that closes a seekable file.
SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NO_DOC_ID = -(1 << 63)  # a document without id


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents one after another to a binary stream."""

    def __init__(self, out: BinaryIO, width: int = 2, level: int = 1) -> None:
        import zstandard

        self.out, self.width = out, width
        self.compressor = zstandard.ZstdCompressor(level=level, write_content_size=True)
        self.entries: list[bytes] = []
        self.doc_ids: list[int] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = ids.astype(f"<u{self.width}").tobytes()
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.entries.append(struct.pack("<III", len(frame), len(data), _checksum(data)))
        self.doc_ids.append(NO_DOC_ID if doc_id is None else doc_id)
        self.n_tokens += len(ids)

    def close(self) -> None:
        directory = bytes([self.width]) + np.array(self.doc_ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(directory)) + directory)
        self.entries.append(struct.pack("<III", len(directory) + 8, 0, _checksum(b"")))
        table = b"".join(self.entries) + struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)


class TokenFileReader:
    """Reads chosen documents, or all in order, from a seekable stream."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self.file = file
        count, flags, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEKABLE or not flags & HAS_CHECKSUMS:
            raise ValueError("not a token-id file: its seek table is missing")
        table = np.frombuffer(self._read(size - 9 - 12 * count, 12 * count), "<u4").reshape(-1, 3)
        self.sizes, self.checksums = table[:-1, :2].astype("i8"), table[:-1, 2]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[:, 0])])
        directory = self._read(int(self.starts[-1]) + 8, int(table[-1, 0]) - 8)
        self.width, self.doc_ids = directory[0], np.frombuffer(directory[1:], "<i8")

    def _read(self, start: int, n: int) -> bytes:
        self.file.seek(start)
        return self.file.read(n)

    def ids(self, k: int) -> np.ndarray:
        """Ids of the k-th document; an error when its checksum doesn't hold."""
        import zstandard

        data = zstandard.ZstdDecompressor().decompress(self._read(int(self.starts[k]), int(self.sizes[k, 0])))
        if _checksum(data) != self.checksums[k]:
            raise ValueError(f"damaged frame {k}: its checksum differs")
        return np.frombuffer(data, f"<u{self.width}")

    def find(self, doc_ids: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """(doc_id, ids) of the documents asked for, decompressing no others."""
        for k in np.flatnonzero(np.isin(self.doc_ids, list(doc_ids))):
            yield int(self.doc_ids[k]), self.ids(k)


def _open(path: str):
    """File system and plain path for a local path or an address that Arrow can open."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not
                                  path.startswith("file://") else path)


MANIFEST = "part int, path string, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, *, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, tokenizer_dir: str | None = None) -> list[tuple[int, str, int, int]]:
    """Encode every text, append ``end_id`` and write files in ascending id order.

    ``folder`` must be reachable from all executors.  Returns one row for each file:
    (part, path, documents, tokens).  Null texts count as empty, and documents without
    an id come first; repeated ids are written as often as they occur.  An empty table
    gives no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer = TaskContext.get().partitionId(), None
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens"
        encoder = word_encoder(tokenizer_file(VOCABULARY, tokenizer_dir), MOST_WORDS)
        end = np.array([end_id], "<u4")
        for batch in slices(batches):
            if writer is None:
                system, plain = _open(path)
                system.create_dir(plain.rpartition("/")[0], recursive=True)
                stream = system.open_output_stream(plain)
                writer = TokenFileWriter(stream, width=2 if len(encoder.ends_word) <= 1 << 16 else 4)
            for doc_id, ids in zip(batch.column("id").to_pylist(), encoder.encode_all(texts(batch, "text"))):
                writer.add(doc_id, np.concatenate([np.frombuffer(ids, "<u4"), end]))
        if writer is not None:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": len(writer.doc_ids),
                                               "n_tokens": writer.n_tokens}],
                                             schema=pa.schema([("part", pa.int32()), ("path", pa.string()),
                                                               ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
                          ).repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first())
    # One small row for each file comes to the driver.
    return sorted(tuple(r) for r in ordered.mapInArrow(write, MANIFEST).collect())


def read_token_files(spark: SparkSession, files: list[tuple[int, str, int, int]]) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: every document of the files, in one task a file.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    starts = np.concatenate([[0], np.cumsum([f[3] for f in files])]).tolist()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            system, plain = _open(file["path"])
            start, rows, held = file["start"], [], 0
            with system.open_input_file(plain) as stream:
                reader = TokenFileReader(stream, stream.size())
                for k, doc_id in enumerate(reader.doc_ids.tolist()):
                    ids = reader.ids(k).astype("<u4")
                    rows.append((None if doc_id == NO_DOC_ID else doc_id, start, len(ids), ids.tobytes()))
                    start, held = start + len(ids), held + 4 * len(ids)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    listed = spark.createDataFrame([(f[1], s) for f, s in zip(files, starts)], "path string, start long")
    return listed.repartition(max(1, len(files))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all stored documents, read the files back, and describe each document."""
    files = write_token_files(read_table(spark, tables_dir, "documents"), fresh_dir(spark, "token-files"))
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
