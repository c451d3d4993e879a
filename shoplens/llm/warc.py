"""Write pages as WARC archives, index them by URL, and read captures back.

Archives hold one gzip member per record, so a record can be read alone.
Pages with equal payloads are stored once; the others are *revisit* records.
The index has two levels: capture lines, sorted by the URL with its host
reversed, lie in compressed blocks; each index file ends with a sparse
directory of its blocks. A lookup binary-searches the index files, then one
directory, then one block, and then reads just the record's bytes.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.scratch import new_folder, stored

BLOCK = 1000  # captures in an index block
GZIP = 31  # zlib window bits of a gzip member


def url_key(url: str | None) -> str:
    """The URL with its host reversed, as ``org,example)/path?query``; scheme, fragment and white space go."""
    url = "".join((url or "").split())
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or ""), parts.port
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){parts.path or '/'}{query}"


def _packed(data: bytes) -> bytes:
    pack = zlib.compressobj(4, zlib.DEFLATED, GZIP)
    return pack.compress(data) + pack.flush()


def record(number: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: the page's response, or a revisit of the record ``refers_to``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{number}>",
            f"WARC-Target-URI: {url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Headers of a record, the length of its full payload, and the payload as stored."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return fields, length, payload


def _write_records(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for number, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(base)
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                packed = _packed(record(number or "", "".join((url or "").split()), payload, refers_to, date))
                out.write(packed)
                rows.append({"key": url_key(url), "file": name, "offset": at, "length": len(packed)})
                at += len(packed)
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))
        if out is not None:
            out.close()
    return run


def _write_index(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, out, at, lines, blocks, start = f"{uuid.uuid4().hex}.cdx.gz", None, 0, [], [], None

        def flush():
            nonlocal at, lines
            packed = _packed("\n".join(lines).encode())
            blocks.append(f"{lines[0].split(' ')[0]} {at} {len(packed)}")
            out.write(packed)
            at, lines = at + len(packed), []

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(base)
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                    start = row
                lines.append(" ".join(map(str, row)))
                if len(lines) == BLOCK:
                    flush()
        if out is not None:
            if lines:
                flush()
            directory = _packed("\n".join(blocks).encode())
            out.write(directory)
            out.close()
            yield pa.RecordBatch.from_pydict({"first": [start[0]], "first_file": [start[1]], "first_offset": [start[2]],
                                              "file": [name], "offset": [at], "length": [len(directory)]})
    return run


@dataclass(frozen=True)
class Archive:
    """A folder of archives and index files. ``parts``: first key, name and directory range of each index file, in the order of their captures."""

    folder: str
    parts: list[tuple[str, str, int, int]]


def write_archive(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", least: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Write a record per row to new archives in the shared folder, and their index.

    Of rows with equal payloads of at least ``least`` bytes, that with the
    largest ``key`` holds the payload and the others refer to it; rows that
    repeat this key hold it too. A null html is an empty payload, a null URL
    an empty one. Files that a failed task leaves are in no index.
    """
    spark = pages.sparkSession
    folder = new_folder(spark, "warc")
    body = F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{key}`").alias("id"), F.col(f"`{url}`").alias("url"), body.alias("payload"),
                        F.sha1(body).alias("digest"))
    first = (pages.select(F.col(f"`{key}`").alias("id"), F.sha1(body).alias("digest"), F.length(body).alias("size"))
             .where(F.col("size") >= least).groupBy("digest").agg(F.max("id").alias("first")))
    told = rows.join(first, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload",
        F.when(F.col("first") != F.coalesce(F.col("id"), F.col("first") - 1), F.col("first").cast("string")).alias("refers_to"))
    captures = stored(told.mapInArrow(_write_records(folder, date), "key string, file string, offset long, length long"),
                      "captures")
    order = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    parts = order.mapInArrow(_write_index(folder), "first string, first_file string, first_offset long, "
                             "file string, offset long, length long").collect()
    # Many captures of one URL fill several files, so the first key alone doesn't order them.
    return Archive(folder, [(first, *place) for first, _, _, *place in sorted(tuple(p) for p in parts)])


def _look_up(archive: Archive):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(archive.folder)
        held: dict[str, tuple] = {}

        def read(level: str, name: str, offset: int, length: int):
            """The lines of a block or directory, split into fields; the last one of each level is kept."""
            if held.get(level, (None,))[0] != (name, offset):
                with store.open_input_file(f"{base}/{name}") as file:
                    text = zlib.decompress(file.read_at(length, offset), GZIP).decode()
                lines = [line.split(" ") for line in text.split("\n")]
                held[level] = ((name, offset), lines, [x[0] for x in lines])
            return held[level][1:]

        heads = [p[0] for p in archive.parts]
        for batch in batches:
            found = []
            for key in batch.column("key").to_pylist():
                part = max(bisect.bisect_left(heads, key) - 1, 0)
                while part < len(heads) and heads[part] <= key:
                    blocks, firsts = read("directory", *archive.parts[part][1:])
                    block = max(bisect.bisect_left(firsts, key) - 1, 0)
                    while block < len(firsts) and firsts[block] <= key:
                        lines, keys = read("block", archive.parts[part][1], int(blocks[block][1]), int(blocks[block][2]))
                        found += lines[bisect.bisect_left(keys, key):bisect.bisect_right(keys, key)]
                        block += 1
                    part += 1
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([x[0] for x in found], pa.string()), "file": pa.array([x[1] for x in found], pa.string()),
                "offset": pa.array([int(x[2]) for x in found], pa.int64()),
                "length": pa.array([int(x[3]) for x in found], pa.int64())})
    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([url_key(u) for u in batch.column(0).to_pylist()], pa.string())], ["key"])


def find_captures(archive: Archive, urls: DataFrame, url: str = "url") -> DataFrame:
    """(key, file, offset, length) of every capture of the URLs; scheme and fragment make no difference."""
    keys = stored(urls.select(F.col(f"`{url}`")).mapInArrow(_keys, "key string").distinct(), "keys")
    return (keys.repartitionByRange("key").sortWithinPartitions("key")
            .mapInArrow(_look_up(archive), "key string, file string, offset long, length long"))


def _read_records(folder: str, payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            rows = []
            for of, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if of != name:
                    name, file = of, store.open_input_file(f"{base}/{of}")
                fields, size, payload = parse(zlib.decompress(file.read_at(length, offset), GZIP))
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                response = fields["WARC-Type"] == "response"
                if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record in {of} at {offset}")
                bare = lambda x: x and (x.removeprefix("<urn:page:").removesuffix(">") or None)
                rows.append({"id": bare(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
                             "record_type": fields["WARC-Type"], "refers_to": bare(fields.get("WARC-Refers-To")),
                             "payload_bytes": size, "payload_digest": digest,
                             "payload": payload if payloads and response else None})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                *((c, pa.string()) for c in ("id", "url", "record_type", "refers_to")), ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()), ("payload", pa.binary())]))
    return run


def read_captures(archive: Archive, captures: DataFrame, payloads: bool = True) -> DataFrame:
    """The records at the given places, each checked against its digest.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload,
    for revisits too; ``payload`` is null for these, and without ``payloads``.
    """
    places = captures.select("file", "offset", "length").repartition("file").sortWithinPartitions("file", "offset")
    return places.mapInArrow(_read_records(archive.folder, payloads), "id string, url string, record_type string, "
                             "refers_to string, payload_bytes long, payload_digest string, payload binary")
