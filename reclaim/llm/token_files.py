"""Token files: one zstandard frame per document, with a seek table at the end.

Layout of a file, all numbers little-endian:

* for each document one independent zstandard frame of its ids, 2 or 4 bytes each
* a skippable frame with the bytes per id (8 bytes) and the documents' keys (8 bytes each)
* a skippable frame with the seek table of zstandard's seekable format: compressed size,
  size and XXH64 checksum (low 32 bits) of every frame, their number and a magic number

A reader finds a document by its key and decompresses that frame only.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reclaim.llm.tokens import encoder, in_batches
from reclaim.sources.stages import Stages

_KEYS, _SEEK, _END = 0x184D2A5C, 0x184D2A5E, 0x8F92EAB1
_CHECKSUMS = 0x80
_FOOTER = struct.Struct("<IBI")
_BATCH_BYTES = 8 << 20


class TokenFileWriter:
    """Writes documents in the order given; the file appears under its name when closed."""

    def __init__(self, store: fs.FileSystem, path: str, id_bytes: int):
        self.store, self.path, self.id_bytes = store, path, id_bytes
        self._out = store.open_output_stream(f"{path}.part", compression=None)
        self._pack = zstandard.ZstdCompressor(level=3).compress
        self._frames: list[bytes] = []
        self._keys: list[int] = []

    def add(self, key: int, ids: np.ndarray) -> None:
        body = ids.astype(f"<u{self.id_bytes}").tobytes()
        frame = self._pack(body)
        self._out.write(frame)
        self._keys.append(key)
        self._frames.append(struct.pack("<III", len(frame), len(body), xxhash.xxh64_intdigest(body) & 0xFFFFFFFF))

    def close(self) -> None:
        keys = struct.pack("<q", self.id_bytes) + np.array(self._keys, "<i8").tobytes()
        table = b"".join(self._frames) + _FOOTER.pack(len(self._frames), _CHECKSUMS, _END)
        for magic, body in ((_KEYS, keys), (_SEEK, table)):
            self._out.write(struct.pack("<II", magic, len(body)) + body)
        self._out.close()
        self.store.move(f"{self.path}.part", self.path)


class TokenFile:
    """Reads documents of a token file by place or key."""

    def __init__(self, store: fs.FileSystem, path: str):
        self._in = store.open_input_file(path)
        size = self._in.size()
        n, _, magic = _FOOTER.unpack(self._in.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _END:
            raise ValueError(f"{path} is not a token file")
        table = size - _FOOTER.size - 12 * n
        self.frames = np.frombuffer(self._in.read_at(12 * n, table), "<u4").reshape(-1, 3).astype(np.int64)
        head = self._in.read_at(8 * n + 8, table - 8 - 8 * n - 8)
        self.id_bytes, self.keys = int(np.frombuffer(head[:8], "<i8")[0]), np.frombuffer(head[8:], "<i8")
        self._ends = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        self._unpack = zstandard.ZstdDecompressor().decompress

    def __len__(self) -> int:
        return len(self.keys)

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at ``place``, checked against its checksum."""
        packed, size, checksum = self.frames[place]
        body = self._unpack(self._in.read_at(int(packed), int(self._ends[place])), max_output_size=int(size))
        if xxhash.xxh64_intdigest(body) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {self.keys[place]}: its ids do not match their checksum")
        return np.frombuffer(body, f"<u{self.id_bytes}").astype(np.uint32)

    def find(self, key: int) -> np.ndarray | None:
        """The ids of the document with ``key``; files of ``write`` are sorted by key."""
        at = int(np.searchsorted(self.keys, key))
        return self.ids(at) if at < len(self.keys) and self.keys[at] == key else None


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every text, end it with ``end_id`` and write the ids in order of ``key``.

    ``key`` is a whole number without nulls.  Returns the list of files: (file, part,
    n_docs, n_ids), in which part gives their order.  A task that is run again writes a
    new file; only files in the list belong to the result.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key").withColumn("part", F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        encode, out, n_ids = encoder(tokenizer), None, 0
        for batch in batches:
            texts = (t.as_py() for t in batch["text"])
            for k, ids in zip(batch["key"].to_pylist(), encode.encode(texts)):
                if out is None:
                    store.create_dir(root, recursive=True)
                    part = batch["part"][0].as_py()
                    out = TokenFileWriter(store, f"{root}/{part:06d}-{uuid.uuid4().hex}.ids.zst", encode.id_bytes())
                ids = np.append(ids, np.uint32(end_id))
                out.add(k, ids)
                n_ids += len(ids)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [out.path], "part": pa.array([part], pa.int32()),
                                              "n_docs": [len(out._keys)], "n_ids": [n_ids]})

    return Stages(docs.sparkSession, "token-files").keep(
        rows.mapInArrow(run, "file string, part int, n_docs bigint, n_ids bigint"), "files")


def read(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed files: (key, start, ids).

    ``start`` is the number of ids before the document over all files in order, ``ids``
    its ids as little-endian unsigned 32-bit numbers.
    """
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                for some in in_batches(documents(TokenFile(store, path), start), lambda row: len(row[2]) + 64, _BATCH_BYTES):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), kinds)], ["key", "start", "ids"])

    def documents(file: TokenFile, start: int) -> Iterator[tuple[int, int, bytes]]:
        for place, key in enumerate(file.keys.tolist()):
            ids = file.ids(place)
            yield key, start, ids.astype("<u4").tobytes()
            start += len(ids)

    kinds = (pa.int64(), pa.int64(), pa.binary())
    return placed.repartition(max(1, files.count())).mapInArrow(run, "key bigint, start bigint, ids binary")
