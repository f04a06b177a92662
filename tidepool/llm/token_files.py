"""Token ids in compressed binary files that are read in parts.

A file holds whole documents in the order of their keys.  Its ids, unsigned
little-endian 32-bit numbers, are cut between documents into zstandard frames
that do not depend on each other.  Two skippable frames follow: an index of the
documents, and at the very end the seek table of the public "seekable format",
with the sizes and the checksum of every frame.  Any zstandard tool can
decompress a file, and a reader that wants a few documents fetches and checks
only their frames.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import map_arrow, parts, saved
from tidepool.llm.tokens import WordEncoder

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 20
FOOTER, FOOTER_BYTES = "<IBI", 9  # frames, descriptor, magic number
CHECKSUMS = 0x80


def checksum(frame: bytes) -> int:
    return xxhash.xxh64_intdigest(frame) & 0xFFFFFFFF


class Writer:
    """Writes one file, document by document."""

    def __init__(self, out) -> None:
        self.out, self.held, self.size = out, [], 0
        self.frames: list[tuple[int, int, int]] = []
        self.keys: list[int] = []
        self.counts: list[int] = []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, key: int, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.counts.append(len(ids))
        self.held.append(ids.astype("<u4").tobytes())
        self.size += 4 * len(ids)
        if self.size >= FRAME_BYTES:
            self.flush()

    def flush(self) -> None:
        if self.held:
            plain = b"".join(self.held)
            packed = self.packer.compress(plain)
            self.out.write(packed)
            self.frames.append((len(packed), len(plain), checksum(plain)))
            self.held, self.size = [], 0

    def close(self) -> None:
        self.flush()
        index = self.packer.compress(np.array([self.keys, self.counts], "<i8").tobytes())
        self.out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        self.frames.append((len(index) + 8, 0, checksum(b"")))
        table = b"".join(struct.pack("<III", *f) for f in self.frames) + struct.pack(FOOTER, len(self.frames), CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.out.close()


class Reader:
    """Reads chosen documents of one file; ``file`` can seek."""

    def __init__(self, file) -> None:
        self.file = file
        size = file.seek(0, 2)
        file.seek(size - FOOTER_BYTES)
        count, descriptor, magic = struct.unpack(FOOTER, file.read(FOOTER_BYTES))
        if magic != SEEKABLE or descriptor != CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        file.seek(size - FOOTER_BYTES - 12 * count)
        self.frames = np.frombuffer(file.read(12 * count), "<u4").reshape(-1, 3)
        self.places = np.concatenate(([0], np.cumsum(self.frames[:, 0].astype(np.int64))))
        file.seek(int(self.places[-2]) + 8)
        packed = file.read(int(self.frames[-1, 0]) - 8)
        self.keys, self.counts = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), "<i8").reshape(2, -1)
        self.starts = np.cumsum(self.counts) - self.counts

    def frame(self, k: int) -> np.ndarray:
        packed, size, expected = map(int, self.frames[k])
        self.file.seek(int(self.places[k]))
        plain = zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=size)
        if len(plain) != size or checksum(plain) != expected:
            raise ValueError(f"frame {k} is damaged")
        return np.frombuffer(plain, "<u4")

    def read(self, keys: Sequence[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
        """Key, ids of the file before it, and ids of each wanted document, or
        of all.  Only the frames that hold one are decompressed."""
        begins = np.concatenate(([0], np.cumsum(self.frames[:-1, 1].astype(np.int64) // 4)))
        wanted = np.arange(len(self.keys)) if keys is None else np.flatnonzero(np.isin(self.keys, keys))
        frames = np.searchsorted(begins, self.starts[wanted], side="right") - 1
        held, ids = -1, np.empty(0, "<u4")
        for i, k in zip(wanted.tolist(), frames.tolist()):
            if not self.counts[i]:
                yield int(self.keys[i]), int(self.starts[i]), ids[:0]
                continue
            if k != held:
                held, ids = k, self.frame(k)
            at = int(self.starts[i] - begins[k])
            yield int(self.keys[i]), int(self.starts[i]), ids[at : at + int(self.counts[i])]


def write(documents: DataFrame, folder: str, tokenizer: str, *, text: str = "text", key: str = "doc_id", end: int = 2, rows_each: int = 20_000) -> DataFrame:
    """Tokenise whole texts (null counts as empty), close each by the id ``end``
    and write them in ascending order of their keys; null keys come first, as
    the smallest number.  Returns the list of files in order: ``file``,
    ``documents``, ``tokens`` and ``start`` (tokens in the files before it).

    folder: a URI that all executors reach.  A file belongs to the result only
    if the task that wrote it succeeded; what a lost task left is not listed.
    """
    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("key"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))

    def store(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, name = WordEncoder(tokenizer), None, f"{uuid.uuid4().hex}.tokens.zst"
        for whole in source:
            for at in range(0, whole.num_rows, 3_000):
                batch = whole.slice(at, 3_000)
                if writer is None:
                    files, path = pa.fs.FileSystem.from_uri(folder)
                    files.create_dir(path, recursive=True)
                    writer = Writer(files.open_output_stream(f"{path}/{name}", compression=None))
                for k, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                    writer.add(k, np.append(ids, np.uint32(end)))
        if writer:
            writer.close()
            columns = [[f"{folder}/{name}"], [writer.keys[0]], [writer.keys[-1]], [len(writer.keys)], [sum(writer.counts)]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["file", "first", "last", "documents", "tokens"])

    # The texts' hashes spread a key that very many rows share over several
    # files, which first and last key still put in order.
    count = max(documents.sparkSession.sparkContext.defaultParallelism, -(-documents.count() // rows_each))
    ordered = rows.repartitionByRange(count, "key", F.xxhash64("text")).sortWithinPartitions("key")
    files = saved(map_arrow(ordered, store, "file string, first long, last long, documents long, tokens long"), "token-files")
    before = F.sum("tokens").over(Window.orderBy("first", "last", "file")) - F.col("tokens")
    return files.withColumn("start", before).drop("first", "last")


def read(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``ids`` of
    every document in the files of ``write``; frames are checked."""

    def load(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, path = pa.fs.FileSystem.from_uri(name)
                with system.open_input_file(path) as file:
                    held: list[tuple[int, int, bytes]] = []
                    for k, at, ids in Reader(file).read():
                        held.append((k, start + at, ids.tobytes()))
                        if len(held) == 2_000:
                            yield _documents(held)
                            held = []
                    if held:
                        yield _documents(held)

    spark = files.sparkSession
    each = files.select("file", "start").repartition(parts(spark, files.count(), 1), "file")
    return map_arrow(each, load, "doc_id long, start long, ids binary")


def _documents(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    kinds = pa.int64(), pa.int64(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "ids"])
