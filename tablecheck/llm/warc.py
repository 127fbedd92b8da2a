"""Web archives packed in ZIP files: a writer, and a reader that never unpacks.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, one
gzip member per WARC record, and ``indexes/index.cdxj``, one JSON line per record
with its place in the archive. The reader takes the ZIP's directory from the end
of the file (ZIP64 too), finds both members there, and reads the byte range of
each record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import time
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.storage import written
from tablecheck.session import open_storage, run_folder

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"

#: Payloads below this length are always stored in full.
MIN_REVISIT_BYTES = 1000

#: A package is closed once its archive has this many bytes.
PACKAGE_BYTES = 32 << 20

#: The reader fetches neighbouring records together, up to this many bytes.
READ_BYTES = 4 << 20


# ---- records ---------------------------------------------------------------

def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record, dated now: a response, or a revisit without payload if `refers_to` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\r\n]", "", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {target}",
             f"WARC-Date: {time.strftime('%Y-%m-%dT%H:%M:%SZ', time.gmtime())}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return head + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(raw: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in raw.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """Type, ids, digest, payload and full payload length of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http_head, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = warc.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    response = warc["warc-type"] == "response"
    return {"page_id": page("warc-record-id"), "url": warc["warc-target-uri"], "record_type": warc["warc-type"],
            "refers_to": page("warc-refers-to"), "payload": payload if response else None,
            "payload_bytes": len(payload) if response else int(_headers(http_head)["content-length"]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if response
            else warc["warc-payload-digest"].removeprefix("sha1:")}


# ---- packages --------------------------------------------------------------

class _Package:
    """One ZIP package being filled in memory, up to `PACKAGE_BYTES`."""

    def __init__(self) -> None:
        self.archive, self.index = io.BytesIO(), []

    def add(self, record: bytes) -> None:
        packed = gzip.compress(record, 1, mtime=0)
        self.index.append(json.dumps({"offset": self.archive.tell(), "length": len(packed)}))
        self.archive.write(packed)

    def save(self, folder: str) -> str:
        storage, path = open_storage(folder)
        storage.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.zip"
        with storage.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
            z.writestr(ARCHIVE, self.archive.getbuffer())
            z.writestr(INDEX, "\n".join(self.index))
        return f"{folder}/{name}"


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write records (page_id, url, html, digest, refers_to) as packages below `folder`.

    Returns a stored table of the packages' paths. A package of a failed or repeated
    task attempt is in no row of it, so it is never read.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = _Package()
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                package.add(warc_record(page_id, url, html or b"", digest, refers_to))
                if package.archive.tell() >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_pydict({"path": [package.save(folder)]})
                    package = _Package()
        if package.index:
            yield pa.RecordBatch.from_pydict({"path": [package.save(folder)]})

    columns = records.select("page_id", "url", F.col("html").cast("binary"), "digest", "refers_to")
    return written(columns.mapInArrow(pack, "path string"), "warc-packages")


# ---- reader ----------------------------------------------------------------

def zip_members(source, size: int) -> dict[str, tuple[int, int]]:
    """(offset, length) of each stored member, from the directory at the end of a ZIP file.

    `source` needs seek and read only. A member that is compressed is left out, as
    its records cannot be read by range.
    """
    def at(offset: int, length: int) -> bytes:
        source.seek(offset)
        return source.read(length)

    tail_at = max(0, size - 65557)  # the end record and the longest comment
    tail = at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        big_at, = struct.unpack_from("<Q", at(tail_at + end - 20, 20), 8)
        count, length, start = struct.unpack_from("<QQQ", at(big_at, 56), 32)
    directory, members, here = at(start, length), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, here + 10)
        packed, plain, name_len, extra_len, comment_len = struct.unpack_from("<IIHHH", directory, here + 20)
        local, = struct.unpack_from("<I", directory, here + 42)
        name = directory[here + 46:here + 46 + name_len].decode("utf-8")
        extra = directory[here + 46 + name_len:here + 46 + name_len + extra_len]
        while len(extra) >= 4:
            tag, field_len = struct.unpack_from("<HH", extra)
            if tag == 1:  # ZIP64: only the fields that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{field_len // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + field_len:]
        if method == 0:
            local_name, local_extra = struct.unpack("<HH", at(local + 26, 4))
            members[name] = (local + 30 + local_name + local_extra, packed)
        here += 46 + name_len + extra_len + comment_len
    return members


def read_package(path: str) -> Iterator[dict]:
    """The records of one package, by byte ranges from its index."""
    storage, local = open_storage(path)
    with storage.open_input_file(local) as source:
        members = zip_members(source, source.size())
        archive, _ = members[ARCHIVE]
        source.seek(members[INDEX][0])
        places = [json.loads(line) for line in source.read(members[INDEX][1]).splitlines()]
        first = 0
        while first < len(places):
            begin, last = places[first]["offset"], first + 1
            while last < len(places) and places[last]["offset"] + places[last]["length"] - begin <= READ_BYTES:
                last += 1
            source.seek(archive + begin)
            block = source.read(places[last - 1]["offset"] + places[last - 1]["length"] - begin)
            for place in places[first:last]:
                yield parse_record(gzip.decompress(block[place["offset"] - begin:][:place["length"]]))
            first = last


RECORD_FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string())])
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
                 "payload_digest string")


def read_packages(packages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """All records of the packages in column `path`; `columns` limits what leaves the reader."""
    fields = pa.schema([f for f in RECORD_FIELDS if columns is None or f.name in columns])
    schema = ", ".join(s for s in RECORD_SCHEMA.split(", ") if s.split()[0] in fields.names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for record in read_package(path):
                    rows.append({name: record[name] for name in fields.names})
                    held += len(rows[-1].get("payload") or b"") + 100
                    if held >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=fields)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=fields)

    tasks = packages.select("path").repartition(packages.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return tasks.mapInArrow(read, schema)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as packages below `folder`; returns their paths.

    A missing page body is an empty payload. Among equal payloads of at least
    `MIN_REVISIT_BYTES`, the one with the largest page id is stored and the others
    refer to it; rows that repeat that largest id are each stored. Pages without an
    id refer to others but nothing refers to them unless all copies lack an id, in which case
    all are stored. Other columns are ignored.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    originals = (hashed.filter(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
                 .filter("copies > 1 and original is not null").select("digest", "original"))
    records = (hashed.join(originals, "digest", "left")
               .withColumn("refers_to", F.expr("if(page_id <=> original, null, original)")))
    return write_packages(records, folder)


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and list their records."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    packages = archive_pages(pages, run_folder(spark, "warc"))
    return read_packages(packages, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
