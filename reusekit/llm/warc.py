"""Write pages as WARC archives, make those seekable, and read them back.

`write_archives` writes each archive as one gzip stream, as simple crawlers do. Such a
file can only be read from its start. `normalise_archives` inflates it once and writes
every record as a gzip member of its own, with an index of their offsets beside it, so
`read_records` or any other reader can fetch a single record.

Pages with the same payload are stored once: the one with the largest id is the
response, and the others are revisit records that name it. Short payloads are always
stored. A null page counts as an empty payload.

Ids may be null or repeat; each row still gives one record. A row without an id is always
stored, and so is every row that has the largest id of its payload.

Archives lie in a folder that all executors share. A task that runs again writes new
files, and only files named in a stored list of finished ones are ever read.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit.session import materialize, work_dir

MIN_REVISIT_BYTES = 1000
# A task starts another archive beyond this many bytes of records.
ARCHIVE_BYTES = 512 << 20
LEVEL = 6
_READ = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named as Spark names it; the folder is made if it is missing."""
    store, root = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", re.sub(r"^s3[an]:", "s3:", folder)))
    store.create_dir(root, recursive=True)
    return store, root


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: an HTTP response, whose body is left out if it revisits another."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or _name(page_id)[1:-1]),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": _REVISIT}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """page_id, payload bytes, payload digest in hex, record type and the page it refers to."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    name = fields["WARC-Record-ID"][10:-1]
    page = int(name) if name else None
    if fields["WARC-Type"] == "response":
        return page, len(payload), hashlib.sha1(payload).hexdigest(), "response", None
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    return page, length, digest, "revisit", int(fields["WARC-Refers-To"][10:-1])


def inflate(stream: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces."""
    member = zlib.decompressobj(31)
    while data := stream.read(_READ):
        while data:
            yield member.decompress(data, _READ)
            while member.unconsumed_tail:
                yield member.decompress(member.unconsumed_tail, _READ)
            data = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)
            elif not data:
                break


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from a stream of WARC bytes; one record is held at a time."""
    held = bytearray()
    size = -1  # of the record that begins `held`, once its header is complete
    for piece in pieces:
        held += piece
        while True:
            if size < 0:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                size = end + 8 + int(re.search(rb"\r\nContent-Length: (\d+)", held[:end])[1])
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
            size = -1
    if held:
        raise ValueError("the archive ends within a record")


def revisits(pages: DataFrame, least: int = MIN_REVISIT_BYTES) -> DataFrame:
    """page_id, digest and refers_to of each page whose payload another page with a larger id has too."""
    payloads = pages.where(F.octet_length("html") >= least).select("page_id", F.sha1("html").alias("digest"))
    shared = payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    shared = shared.where(F.col("copies") > 1).select("digest", "refers_to")
    return payloads.join(shared, "digest").where(F.col("page_id") < F.col("refers_to")).select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record for each row of `pages` (page_id, url, html); returns the `path` of each archive."""
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    known = materialize(revisits(pages), "revisits")  # its size is then known, and a small one is not shuffled with
    own = pages.select("page_id", "url", "html", F.sha1("html").alias("digest"))
    rows = own.join(known, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        out, path, size = None, "", 0
        for batch in batches:
            for page, url, html, refers_to in zip(*batch.columns, strict=True):
                if out is None:
                    path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    raw = store.open_output_stream(path, compression=None)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=LEVEL, mtime=0)
                data = record(page.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                out.write(data)
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    raw.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path]})
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return materialize(rows.mapInArrow(write, "path string"), "archives")


def _one_each(paths: DataFrame) -> DataFrame:
    """A task for each row."""
    return paths.repartition(max(paths.count(), 1))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives so that each record is a gzip member; returns `path` and `index` of each.

    The index has a line for each record: offset, length and record id.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path, at = f"{root}/{uuid.uuid4().hex}.records.warc.gz", 0
                with (
                    store.open_input_stream(source, compression=None) as given,
                    store.open_output_stream(path, compression=None) as out,
                    store.open_output_stream(f"{path}.index", compression=None) as index,
                ):
                    for data in split_records(inflate(given)):
                        member = gzip.compress(data, LEVEL, mtime=0)
                        name = re.search(rb"\r\nWARC-Record-ID: (\S+)", data)[1]
                        index.write(b"%d %d %s\n" % (at, len(member), name))
                        out.write(member)
                        at += len(member)
                yield pa.RecordBatch.from_pydict({"path": [path], "index": [f"{path}.index"]})

    return materialize(_one_each(archives).mapInArrow(rewrite, "path string, index string"), "normalised-archives")


def read_records(archives: DataFrame, folder: str) -> DataFrame:
    """What each record says of its page, fetched by the offsets in the index."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        store, _ = _store(folder)
        for batch in batches:
            for path, index in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                with store.open_input_file(path) as data, store.open_input_stream(index, compression=None) as lines:
                    rows = []
                    for line in lines.read().splitlines():
                        at, length, _ = line.split(b" ", 2)
                        rows.append(parse_record(gzip.decompress(data.read_at(int(length), int(at)))))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return _one_each(archives).mapInArrow(read, RECORDS)


def round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives in a new shared folder, normalise those, and read all records."""
    folder = work_dir(pages.sparkSession, "warc")
    return read_records(normalise_archives(write_archives(pages, folder), folder), folder)
