"""Write web pages to WARC archives and read them back in parallel.

Each record is a gzip member of its own, so a reader can start anywhere: it looks
for the bytes that begin a member, decodes the candidate and accepts it only if a
complete WARC record comes out.  A task takes a byte range of a file and owns the
records that start inside, reading past the range's end to finish the last one.
Archives may lie on any store that pyarrow opens (local or mounted folders, HDFS,
S3, GCS).
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import stored
from millrace.session import new_work_dir

RANGE_BYTES = 32 << 20
MAX_TASKS = 50_000   # beyond this many byte ranges a task reads several
MAGIC = b"\x1f\x8b\x08"
ID = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
RECORD = ("record_id STRING, record_type STRING, url STRING, payload BINARY, payload_bytes LONG, "
          "payload_digest STRING, refers_to STRING")


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Give each page (page_id, url, html) its payload and digest, and the page it revisits.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest
    page_id is kept in full and the others refer to it.
    """
    rows = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    first = (rows.where(F.octet_length("payload") >= min_bytes).groupBy(F.col("digest").alias("d"))
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return (rows.join(stored(first, "repeated-payloads"), F.col("digest") == F.col("d"), "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("d", "first"))


def record_bytes(page_id, url, payload: bytes, digest: str, refers_to, written: str) -> bytes:
    """One WARC record as a gzip member; a page that refers to another holds no payload."""
    lines = ["WARC/1.1", f"WARC-Record-ID: <{ID}{'' if pd.isna(page_id) else int(page_id)}>", f"WARC-Date: {written}",
             f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:  # line breaks would end the header
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if pd.isna(refers_to):
        block = HTTP % len(payload) + payload
        lines += ["WARC-Type: response", "Content-Type: application/http;msgtype=response"]
    else:
        block = b""
        lines += ["WARC-Type: revisit", f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{ID}{int(refers_to)}>",
                  f"X-Payload-Length: {len(payload)}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)


def _open(path: str):
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write marked pages as WARC files, one per task, and return their list (path, bytes, records).

    Only listed files count: a task that is lost and repeated writes a file of another
    name and lists that one.
    """
    folder = folder or new_work_dir(pages.sparkSession, "warc")
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    out.write(record_bytes(row.page_id, row.url, row.payload, row.digest, row.refers_to, written))
                    records += 1
            size = out.tell()
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size], "records": [records]})

    rows = pages.select("page_id", "url", "payload", "digest", "refers_to")
    return stored(rows.mapInPandas(write, "path STRING, bytes LONG, records LONG"), "warc-list")


def _member(file, at: int) -> tuple[bytes, int] | None:
    """The WARC record of the gzip member at an offset and where the member ends, or None if there is none."""
    file.seek(at)
    inflate, out, fed = zlib.decompressobj(31), bytearray(), 0
    try:
        while not inflate.eof:
            data = file.read(1 << 16)
            if not data:
                return None
            fed += len(data)
            out += inflate.decompress(data)
            if len(out) >= 5 and not out.startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return (bytes(out), at + fed - len(inflate.unused_data)) if out.startswith(b"WARC/") else None


def _parsed(record: bytes) -> tuple | None:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    length = fields.get("content-length", "")
    if not length.isdigit() or len(block) < int(length):
        return None
    block, kind = block[:int(length)], fields.get("warc-type")
    payload = None if kind == "revisit" else block
    if kind == "response" and "http" in fields.get("content-type", ""):
        payload = block.partition(b"\r\n\r\n")[2]
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    size = int(fields.get("x-payload-length", 0)) if payload is None else len(payload)
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    return bare("warc-record-id"), kind, fields.get("warc-target-uri"), payload, size, digest, bare("warc-refers-to")


def records_between(file, start: int, end: int) -> Iterator[tuple]:
    """The records whose gzip member starts at an offset from ``start`` up to ``end``."""
    at = start
    while at < end:
        file.seek(at)
        data = file.read(min(1 << 16, end - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        if found < 0:
            at += max(len(data) - len(MAGIC) + 1, 1)
            continue
        member = _member(file, at + found)
        record = member and _parsed(member[0])
        if record:
            yield record
        at = member[1] if record else at + found + 1


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the records of WARC files given as (path, bytes), split into byte ranges.

    Returns record_id, record_type, url, payload, payload_bytes, payload_digest (as the
    record states it) and refers_to.  Revisits have no payload; payload_bytes then is the
    length of the payload they stand for.  Bytes that are no complete record are skipped.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for row in batch.itertuples(index=False):
                store, path = _open(row.path)
                with store.open_input_file(path) as raw:
                    rows, held = [], 0
                    for record in records_between(io.BufferedReader(raw, 1 << 20), row.start, min(row.start + range_bytes, row.bytes)):
                        rows.append(record)
                        held += record[4]
                        if held > 16 << 20 or len(rows) == 5000:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names)

    ranges = files.where("bytes > 0").select("path", "bytes", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    # A stated number of tasks, as adaptive execution would put rows this short into one.
    return ranges.repartition(max(1, min(ranges.count(), MAX_TASKS))).mapInPandas(read, RECORD)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages (page_id, url, html), read the archives and report each page's record.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.  The
    digest of a stored payload is worked out from the bytes that were read.  Null html
    is an empty payload; rows that share the smallest page_id of a payload are all
    stored in full; a page without id refers to others but is referred to by none.
    Other columns are ignored.  An empty table gives an empty result.
    """
    number = lambda c: F.expr(f"try_cast(substring({c}, {len(ID) + 1}) as bigint)")
    return read_archives(write_archives(mark_revisits(pages))).select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
