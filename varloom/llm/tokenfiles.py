"""Token-ID files that readers can enter anywhere.

A file holds one independent zstandard frame per document (its token ids as
little-endian unsigned 32-bit integers), then the documents' ids in a frame of
their own, and ends with the seek table of the public seekable format: the
compressed and plain size and a checksum of each frame, and a footer. Any
zstandard tool unpacks it; a reader of one document fetches the table, then
that document's bytes alone.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varloom.llm.wordtable import WordTable
from varloom.session import scratch_dir, stored

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Plain bytes of token ids after which a task begins its next file.
FILE_BYTES = 256 << 20
ID_TYPE = np.dtype("<u4")
MANIFEST = "part int, number int, path string, documents long, tokens long"


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, or of a plain path."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{os.path.abspath(uri)}")


class FrameWriter:
    """Writes one file; it gets its name only when it is complete."""

    def __init__(self, uri: str):
        self.fs, self.path = opened(uri)
        self.draft = f"{self.path}.{os.getpid()}.{os.urandom(4).hex()}.draft"
        self.file = self.fs.open_output_stream(self.draft)
        self.table = bytearray()
        self.ids: list[int] = []
        self.tokens = 0
        self.packer = zstandard.ZstdCompressor(level=1, write_checksum=True)

    def frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.file.write(packed)
        self.table += struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.frame(ids)
        self.ids.append(doc_id)
        self.tokens += len(ids) // ID_TYPE.itemsize

    def close(self) -> None:
        self.frame(np.array(self.ids, "<i8").tobytes())
        table = bytes(self.table) + struct.pack("<IBI", len(self.table) // 12, 0x80, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        self.fs.move(self.draft, self.path)


class FrameReader:
    """Reads single documents of a file. `ids`: the document of each frame."""

    def __init__(self, uri: str):
        system, path = opened(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        table = self.file.read_at(12 * count, size - 9 - 12 * count)
        self.packed, self.plain, self.sums = np.frombuffer(table, "<u4").reshape(-1, 3).T.astype(np.int64)
        self.at = np.cumsum(self.packed) - self.packed
        self.lengths = self.plain[:-1] // ID_TYPE.itemsize
        self.unpacker = zstandard.ZstdDecompressor()
        self.ids = np.frombuffer(self.frame(count - 1), "<i8")

    def frame(self, k: int) -> bytes:
        data = self.unpacker.decompress(self.file.read_at(int(self.packed[k]), int(self.at[k])), int(self.plain[k]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.sums[k]:
            raise ValueError(f"frame {k} is damaged")
        return data

    def tokens(self, k: int) -> np.ndarray:
        return np.frombuffer(self.frame(k), ID_TYPE)


class WordEncoder(WordTable):
    """Token ids of whole texts as little-endian 32-bit integers."""

    def of_text(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of_units(self, units: str) -> bytes:
        return array("I", [t.id for t in self.split_units(units)]).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(self.values_of(text))


@lru_cache(maxsize=1)
def encoder_of(path: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs."""
    return WordEncoder(path)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text, append `end_id` and write the ids in ascending document order.

    Returns the files in order: path, documents, tokens, and start, the number of
    ids in all files before. A null text is empty, so it has the end id alone;
    equal document ids lie next to each other; documents without id are left
    out. A task that runs again writes its files anew under the same names.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        encoder, end = encoder_of(tokenizer), np.array(end_id, ID_TYPE).tobytes()
        out, held, done = None, 0, []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    path = f"{folder}/tokens-{part:06d}-{len(done):04d}.zst"
                    out, held = FrameWriter(path), 0
                ids = encoder.encode(text.as_py() or "") + end
                out.add(doc_id, ids)
                held += len(ids)
                if held >= FILE_BYTES:
                    out.close()
                    done.append((part, len(done), path, len(out.ids), out.tokens))
                    out = None
        if out is not None:
            out.close()
            done.append((part, len(done), path, len(out.ids), out.tokens))
        types = (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else [[]] * 5, types)],
                                         ["part", "number", "path", "documents", "tokens"])

    system, path = opened(folder)
    system.create_dir(path)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(write, MANIFEST), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files.

    start: number of ids in all documents before; ids_crc32: checksum of the
    document's ids as they were read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                file = FrameReader(path)
                sums = [zlib.crc32(file.frame(k)) for k in range(len(file.ids))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.ids), pa.array(start + np.cumsum(file.lengths) - file.lengths),
                     pa.array(file.lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded(documents: DataFrame, tokenizer: str, **options) -> DataFrame:
    """Write the documents' token files to a new shared folder and read them back."""
    folder = scratch_dir(documents.sparkSession, "tokens")
    return read_token_files(write_token_files(documents, folder, tokenizer, **options))
