"""Web archives: WARC records in ZIP packages, written and read in ranges.

A package is a ZIP file whose members are stored as they are: ``archive/data.warc.gz`` with
one gzip member per record, and ``indexes/index.jsonl`` with each record's offset and length.
A reader finds both from the ZIP's central directory and then reads only the ranges it needs.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_table, stored, with_group_stats
from tallyspark.session import run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Payloads from this size on are stored once; records per package; bytes read at a time.
LEAST_SHARED, PACKAGE_RECORDS, RANGE_BYTES = 1000, 50_000, 4 << 20


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it, such as ``file:/folder/name``."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", path))


def warc_record(row: dict, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the response."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + row["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", row["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_package(rows: list[dict] | Iterator[dict], folder: str, name: str, date: str) -> tuple[str, int]:
    """Writes up to ``PACKAGE_RECORDS`` rows, first under a hidden name; a repeated task replaces its own file."""
    store, root = opened(folder)
    draft, index = f"{root}/_{name}.{uuid.uuid4().hex}", []
    with store.open_output_stream(draft) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
            at = 0
            for row in rows:
                record = warc_record(row, date)
                member.write(record)
                index.append(json.dumps({"id": row["page_id"], "offset": at, "length": len(record)}))
                at += len(record)
        package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
    store.move(draft, f"{root}/{name}")
    return f"{folder}/{name}", len(index)


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Writes a WARC record for every row of ``pages`` (page_id, url, html) to packages in ``folder``.

    The payload is the html in UTF-8; null counts as empty.  Of equal payloads of
    ``LEAST_SHARED`` bytes or more, the one with the largest page_id is stored and the others
    refer to it.  Rows that repeat that page_id are all stored.  Other columns are ignored.
    An empty table writes no packages.

    Returns the packages: path, records.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    revisits = with_group_stats(
        rows.where(F.col("payload_bytes") >= LEAST_SHARED).select("page_id", "payload_digest"),
        "payload_digest",
        "page_id",
        {"refers_to": F.max("page_id")},
        {"refers_to": F.max("refers_to")},
    ).where("refers_to > page_id")
    repeated = stored(revisits.select("page_id", "refers_to").distinct(), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, packages = TaskContext.get().partitionId(), 0
        waiting = (row for batch in batches for at in range(len(batch)) for row in batch.slice(at, 1).to_pylist())
        for first in waiting:
            some = (row for _, row in zip(range(PACKAGE_RECORDS - 1), waiting))
            path, n = write_package(chained(first, some), folder, f"pages-{part:05d}-{packages:04d}.wacz", date)
            packages += 1
            yield pa.RecordBatch.from_pylist([{"path": path, "records": n}])

    store, root = opened(folder)
    store.create_dir(root, recursive=True)
    return stored(rows.join(repeated, "page_id", "left").mapInArrow(write, "path string, records long"), "packages")


def chained(first: dict, rest: Iterator[dict]) -> Iterator[dict]:
    yield first
    yield from rest


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and size of every stored member, from the central directory at the file's end."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 42)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    length, start = struct.unpack_from("<2I", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<2Q", file.read_at(56, at), 40)
    directory, at, found = file.read_at(length, start), 0, {}
    while at < length:
        (method,) = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<2I3H", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # 64-bit values, in this order, for those fields that are full
                wide = list(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (wide.pop(0) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + n :]
        if method and name.startswith(("archive/", "indexes/")):
            raise ValueError(f"{name} is compressed; only stored members can be read in ranges")
        if method == 0:
            lengths = struct.unpack_from("<2H", file.read_at(30, header), 26)
            found[name] = (header + 30 + sum(lengths), packed)
        at += 46 + name_size + extra_size + note_size
    return found


def indexed(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Start and length of every record of a package, archive member by archive member.

    An index line names its member (``filename``) if there are several.  Records without an index would
    be lost, so a member that its lines do not cover from end to end is an error.
    """
    found = members(file)
    archives = {n.removeprefix("archive/"): at for n, at in found.items() if n.startswith("archive/")}
    lines: dict[str, list[tuple[int, int]]] = {name: [] for name in archives}
    for name, (start, size) in found.items():
        for line in file.read_at(size, start).splitlines() if name.startswith("indexes/") else []:
            entry = json.loads(line)
            member = entry.get("filename") or (next(iter(archives)) if len(archives) == 1 else None)
            if member not in lines:
                raise ValueError(f"an index line names no archive member: {entry}")
            lines[member].append((entry["offset"], entry["length"]))
    for member, (start, size) in archives.items():
        at = 0
        for offset, length in sorted(lines[member]):
            if offset != at:
                break
            yield start + offset, length
            at += length
        if at != size:
            raise ValueError(f"archive/{member} is not covered by its index from byte {at}")


def ranges(path: str) -> Iterator[dict]:
    """Consecutive records of a package in ranges of about ``RANGE_BYTES``."""
    store, name = opened(path)
    with store.open_input_file(name) as file:
        first, size, lengths = 0, 0, []
        for start, length in indexed(file):
            if lengths and (size >= RANGE_BYTES or start != first + size):
                yield {"path": path, "start": first, "lengths": lengths}
                lengths = []
            if not lengths:
                first, size = start, 0
            lengths.append(length)
            size += length
        if lengths:
            yield {"path": path, "start": first, "lengths": lengths}


def parsed(record: bytes) -> dict:
    """Fields of one compressed record."""
    head, _, block = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To"),
        "url": fields["WARC-Target-URI"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": None if revisit else payload,
    }


RECORD = pa.schema(
    [(n, pa.string()) for n in ("record_id", "record_type", "refers_to", "url", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the packages (``*.wacz``) in ``folder``, read in ranges without unpacking.

    Returns record_id, record_type, refers_to, url, payload_digest, payload_bytes and payload
    (null for revisits).  All stored members under ``archive/`` are read, as the indexes under
    ``indexes/`` list their records; what cannot be read is an error.  A folder without packages
    gives an empty result.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                yield pa.RecordBatch.from_pylist(list(ranges(path)), schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = opened(row["path"])
                with store.open_input_file(name) as file:
                    content, at, found = file.read_at(sum(row["lengths"]), row["start"]), 0, []
                for length in row["lengths"]:
                    found.append(parsed(content[at : at + length]))
                    at += length
                yield pa.RecordBatch.from_pylist(found, RECORD)

    packages = spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder).select("path")
    located = packages.mapInArrow(locate, "path string, start long, lengths array<long>")
    return located.repartition("path", "start").mapInArrow(
        read,
        "record_id string, record_type string, refers_to string, url string, payload_digest string,"
        " payload_bytes long, payload binary",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and reads them back; size and digest of responses are those of the payload read."""
    folder = run_dir(spark, "llm/archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).cast("long")
    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
