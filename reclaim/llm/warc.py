"""WARC archives with dictionary-compressed records.

Each ``.warc.zst`` file starts with a skippable frame that holds a zstandard dictionary
built from the first records of that file; every record follows as a frame of its own,
compressed with the dictionary.  Pages with a payload that another page has already are
written as revisit records that refer to it.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclaim.llm.tokens import in_batches
from reclaim.sources.stages import Stages

#: Magic number of the frame that holds the dictionary.
_DICTIONARY = 0x184D2A5D
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records a dictionary is built from, their total bytes, and the dictionary's size.
SAMPLE, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 4 << 20, 64 << 10
_HEADER = re.compile(r"(?m)^([^:\r\n]+):[ \t]*(.*?)\r?$")
_BATCH_BYTES = 8 << 20


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP header only.

    The HTTP header of a revisit keeps the payload's length.  White space and control
    characters in a URL are percent-encoded, as a header value cannot hold them.
    """
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of what the records share; an untrained one where they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_file(store: fs.FileSystem, path: str, records: Iterator[bytes]) -> int:
    """Write records to one archive, which appears under its name when complete."""
    first = next(in_batches(islice(records, SAMPLE), len, SAMPLE_BYTES), [])
    shared = _dictionary(first)
    n, pack = 0, zstandard.ZstdCompressor(level=3, dict_data=shared).compress
    with store.open_output_stream(f"{path}.part", compression=None) as out:
        body = shared.as_bytes()
        out.write(struct.pack("<II", _DICTIONARY, len(body)) + body)
        for one in chain(first, records):
            out.write(pack(one))
            n += 1
    store.move(f"{path}.part", path)
    return n


def read_file(store: fs.FileSystem, path: str) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """The WARC header, HTTP header and payload of each record of an archive."""
    with store.open_input_stream(path, compression=None) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != _DICTIONARY:
            raise ValueError(f"{path} does not start with a dictionary")
        body = source.read(size)
        kind = zstandard.DICT_TYPE_AUTO
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(body, dict_type=kind))
        held, ended = b"", False
        with unpack.stream_reader(source, read_across_frames=True) as records:
            while True:
                while (at := held.find(b"\r\n\r\n")) < 0 and not ended:
                    held, ended = held + (more := records.read(1 << 16)), not more
                if at < 0:
                    if held.strip():
                        raise ValueError(f"{path} ends inside a record")
                    return
                head = dict(_HEADER.findall(held[:at].decode()))
                rest = at + 4 + int(head["Content-Length"]) + 4
                parts, have = [held], len(held)
                while have < rest:
                    if not (more := records.read(max(1 << 16, rest - have))):
                        raise ValueError(f"{path} ends inside a record")
                    parts.append(more)
                    have += len(more)
                held = b"".join(parts)
                http, _, payload = held[at + 4:rest - 4].partition(b"\r\n\r\n")
                yield head, dict(_HEADER.findall(http.decode())), payload
                held = held[rest:]


def write(pages: DataFrame, folder: str, html: str = "html", url: str = "url", key: str = "page_id",
          min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every page; returns the list of archives (file, n_records).

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest key is the response and the others revisit it.  A null page has an empty
    payload.  ``date`` is the capture time put on all records.  A task that is run again
    writes a new file; only files in the list belong to the result.
    """
    stages = Stages(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("bigint").alias("key"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    copies = rows.where(F.octet_length("payload") >= min_bytes).groupBy("sha1").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("sha1", "first")
    joined = rows.join(stages.keep(copies, "copies"), "sha1", "left").select(
        "key", "url", "payload", "sha1", F.when((F.octet_length("payload") >= min_bytes) & (F.col("first") != F.col("key")), F.col("first")).alias("first"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for k, u, p, sha1, first in zip(*(batch[c] for c in ("key", "url", "payload", "sha1", "first"))):
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                yield record(k.as_py(), u.as_py(), p.as_py(), digest, first.as_py(), date)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = records(batches)
        if (first := next(made, None)) is not None:
            store, root = fs.FileSystem.from_uri(folder)
            store.create_dir(root, recursive=True)
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            yield pa.RecordBatch.from_pydict({"file": [path], "n_records": [write_file(store, path, chain([first], made))]})

    return stages.keep(joined.mapInArrow(run, "file string, n_records bigint"), "files")


def read(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives.

    (page_id, url, record_type, payload_digest, refers_to, payload_bytes, payload); the
    payload of a revisit is null, its length that of the page it stands for.
    """
    names = ["page_id", "url", "record_type", "payload_digest", "refers_to", "payload_bytes", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def page(reference: str | None) -> int | None:
        return int(reference.strip("<>").rpartition(":")[2]) if reference else None

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in chain(*(batch["file"].to_pylist() for batch in batches)):
            for head, http, payload in read_file(store, path):
                kind = head["WARC-Type"]
                yield (page(head["WARC-Record-ID"]), head["WARC-Target-URI"], kind, head["WARC-Payload-Digest"].removeprefix("sha1:"),
                       page(head.get("WARC-Refers-To")), int(http["Content-Length"]), payload if kind == "response" else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in in_batches(found(batches), lambda row: len(row[6] or b"") + 200, _BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), kinds)], names)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(
        run, "page_id bigint, url string, record_type string, payload_digest string, refers_to bigint, payload_bytes bigint, payload binary")
