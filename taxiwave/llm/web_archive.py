"""Web archives (WARC) with a two-level capture index.

Tasks write pages as WARC files of separately compressed records. Captures
are indexed by their reversed-host URL key: the sorted index is cut into
compressed blocks, and a sparse directory keeps the first and last key of
each block. A lookup searches the directory, reads the one block that can
hold the key, searches that, and reads only the bytes of the record.

Files are reached through the file system of the working folder, so every
executor and the driver see the same ones. A task that runs again writes new
files; the index names only those of the attempt that succeeded.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging

#: Payloads of at least this many bytes are stored once and then referred to.
SHARED_BYTES = 1000
#: Size at which a task begins a new archive file, and a reader a new task.
ARCHIVE_BYTES, READ_BYTES = 1 << 30, 1 << 26
#: Captures in one block of the index.
BLOCK_LINES = 1000
CAPTURE = "key string, page_id long, file string, offset long, length long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload binary, "
          "payload_digest string")


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder; ``file:/x`` and plain paths are accepted."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return FileSystem.from_uri(uri)


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that pages of one site sort together.

    Scheme, port, a leading ``www.`` and the fragment are left out and case is
    ignored: ``https://www.Example.com/a?b#c`` gives ``com,example)/a?b``.
    """
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return " ".join((url or "").lower().split())
    query = f"?{parts.query}" if parts.query else ""
    return " ".join(f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower().split())


def record_bytes(page_id: str, url: str | None, payload: bytes, digest: str, original: str | None) -> bytes:
    """One compressed record; with an ``original`` page it refers to that one's payload."""
    revisit = original is not None
    head = [b"WARC/1.1", b"WARC-Type: " + (b"revisit" if revisit else b"response"),
            b"WARC-Record-ID: <urn:page:%s>" % page_id.encode(),
            b"WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)),
            b"Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append(b"WARC-Target-URI: " + b" ".join(url.encode(errors="replace").splitlines()))
    if revisit:
        head += [b"WARC-Refers-To: <urn:page:%s>" % original.encode(),
                 b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    head.append(b"Content-Length: %d" % len(block))
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple:
    """The columns of :data:`RECORD` from one compressed record; a revisit has no payload."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])

    def number(name: bytes) -> int | None:
        digits = fields.get(name, b"").rpartition(b":")[2].rstrip(b">")
        return int(digits) if digits else None

    kind = fields[b"WARC-Type"].decode()
    payload = rest[:int(fields[b"Content-Length"])].partition(b"\r\n\r\n")[2]
    stated = base64.b32decode(fields[b"WARC-Payload-Digest"].rpartition(b":")[2]).hex()
    digest = hashlib.sha1(payload).hexdigest() if kind == "response" else stated
    if digest != stated:
        raise ValueError(f"page {fields[b'WARC-Record-ID'].decode()} does not match its digest")
    url = fields.get(b"WARC-Target-URI")
    return (number(b"WARC-Record-ID"), url and url.decode(), kind, number(b"WARC-Refers-To"),
            payload if kind == "response" else None, digest)


def records_frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload", "payload_digest"],
                       dtype=object)
    return out.astype({"page_id": "Int64", "refers_to": "Int64"})


@dataclass
class Archive:
    """Archive files in ``folder`` and the directory of their index blocks."""

    folder: str
    directory: DataFrame

    def captures(self) -> DataFrame:
        """All index entries, ``key, page_id, file, offset, length``."""
        folder = self.folder

        def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            fs, root = open_folder(folder)
            for batch in batches:
                for block in batch.itertuples():
                    yield entries_frame(read_block(fs, root, block))

        return self.directory.mapInPandas(unpack, CAPTURE)

    def records(self) -> DataFrame:
        """Every record, read in long runs of neighbouring byte ranges."""
        folder = self.folder

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            fs, root = open_folder(folder)
            for batch in batches:
                for name, part in batch.groupby("file", sort=False):
                    with fs.open_input_file(f"{root}/{name}") as file:
                        for at in range(0, len(part), 200):
                            some = part.iloc[at:at + 200]
                            yield records_frame([parse_record(file.read_at(n, o))
                                                 for o, n in zip(some["offset"].tolist(), some["length"].tolist())])

        stretch = F.floor(F.col("offset") / READ_BYTES)
        ranges = self.captures().select("file", "offset", "length").repartition("file", stretch)
        return ranges.sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)

    def lookup(self, urls: list[str]) -> DataFrame:
        """The records captured for any of ``urls``, a list short enough to send to every task."""
        folder, keys = self.folder, sorted({url_key(u) for u in urls})

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            fs, root = open_folder(folder)
            for batch in batches:
                for block in batch.itertuples():
                    at = bisect_left(keys, block.first_key)
                    if at == len(keys) or keys[at] > block.last_key:
                        continue
                    lines = read_block(fs, root, block)
                    for key in keys[at:]:
                        if key > block.last_key:
                            break
                        rows = []
                        for line in lines[bisect_left(lines, (key,)):]:
                            if line[0] != key:
                                break
                            with fs.open_input_file(f"{root}/{line[2]}") as file:
                                rows.append(parse_record(file.read_at(int(line[4]), int(line[3]))))
                        yield records_frame(rows)

        near = self.directory.where((F.col("last_key") >= keys[0]) & (F.col("first_key") <= keys[-1])) if keys else (
            self.directory.limit(0))
        return near.mapInPandas(search, RECORD)


def read_block(fs: FileSystem, root: str, block) -> list[tuple]:
    """The entries of one index block in key order, fields as text."""
    with fs.open_input_file(f"{root}/{block.file}") as file:
        lines = zlib.decompress(file.read_at(block.length, block.offset)).decode()
    return [tuple(line.split("\t")) for line in lines.split("\n")]


def entries_frame(lines: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(lines, columns=["key", "page_id", "file", "offset", "length"])
    out["page_id"] = pd.array([int(i) if i else None for i in out["page_id"].tolist()], dtype="Int64")
    return out.astype({"offset": "int64", "length": "int64"})


def with_originals(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, original`` of pages.

    Of equal payloads of at least :data:`SHARED_BYTES` bytes, the page with
    the largest id holds the payload and is the ``original`` of the others.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = pages.where(F.length("payload") >= SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    original = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    return pages.join(shared.drop("copies"), "digest", "left").withColumn("original", original)


def write_archive(spark: SparkSession, pages: DataFrame) -> Archive:
    """Write ``pages(page_id, url, html)`` as archives and index them.

    A null page is an empty payload, and a null URL has the key of an empty
    one. Rows with a repeated id, or without one, become records of their own.
    """
    staging = Staging(spark, "web-archive")
    folder = staging.path("files")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = open_folder(folder)
        fs.create_dir(root, recursive=True)
        file, name, offset = None, "", ARCHIVE_BYTES
        for batch in batches:
            rows = []
            for page_id, url, payload, digest, original in zip(*(batch[c] for c in batch.columns)):
                if offset >= ARCHIVE_BYTES:
                    if file:
                        file.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    file = fs.open_output_stream(f"{root}/{name}", compression=None)
                data = record_bytes(page_id, url, payload, digest, original)
                file.write(data)
                rows.append((url_key(url), page_id, name, offset, len(data)))
                offset += len(data)
            yield entries_frame(rows)
        if file:
            file.close()

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = open_folder(folder)
        file, name, offset = None, f"{uuid.uuid4().hex}.index", 0
        for batch in batches:
            blocks = []
            for at in range(0, len(batch), BLOCK_LINES):
                part = batch.iloc[at:at + BLOCK_LINES]
                columns = [part[c].astype(str) for c in part.columns]
                data = zlib.compress("\n".join(map("\t".join, zip(*columns))).encode())
                file = file or fs.open_output_stream(f"{root}/{name}", compression=None)
                file.write(data)
                blocks.append((part["key"].iloc[0], part["key"].iloc[-1], name, offset, len(data)))
                offset += len(data)
            yield pd.DataFrame(blocks, columns=["first_key", "last_key", "file", "offset", "length"])
        if file:
            file.close()

    # Ids travel as text: pandas would turn a column of numbers with nulls into floats.
    text = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id")
    rows = with_originals(pages).select(text, "url", "payload", "digest", F.col("original").cast("string"))
    written = staging.write(rows.mapInPandas(write, CAPTURE), "captures")
    order = written.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").select(
        "key", text, "file", "offset", "length")
    return Archive(folder, staging.write(order.mapInPandas(
        index, "first_key string, last_key string, file string, offset long, length long"), "directory"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back through the index.

    A revisit's size is that of the payload it refers to.
    """
    archive = write_archive(spark, read_table(spark, data_dir, "pages", ("page_id", "url", "html")))
    size = F.length("payload").cast("long").alias("payload_bytes")
    rows = archive.records().select("page_id", size, "payload_digest", "record_type", "refers_to")
    rows = Staging(spark, "web-archive-read").write(rows, "records")
    referred = rows.where("refers_to is not null").select(F.col("refers_to").alias("page_id")).distinct()
    originals = rows.where("record_type = 'response'").select("page_id", "payload_bytes").join(referred, "page_id")
    originals = originals.toDF("refers_to", "original_bytes")
    found = rows.join(originals, "refers_to", "left")
    return found.select("page_id", F.when(F.col("record_type") == "revisit", F.col("original_bytes")).otherwise(
        F.col("payload_bytes")).alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
