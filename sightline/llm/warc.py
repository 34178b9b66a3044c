"""Writing and reading web archives (WARC 1.1), one gzip member per record.

A payload that another record already holds is written as a revisit record,
which has the headers and the digest but not the bytes. The reader goes
through an archive once, from front to back, in small blocks: it inflates one
member at a time, takes as many bytes as the headers announce, and checks the
digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.corpus import read_corpus, run_folder
from sightline.session import ship_package

MIN_REVISIT_BYTES = 1000      # smaller payloads are always written in full
ARCHIVE_BYTES = 256 << 20     # a new archive begins beyond this compressed size
BLOCK = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """A record that is cut short, has a wrong length or fails its digest."""


def sha1_label(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def record(kind: str, record_id: str, block: bytes, headers: dict[str, str]) -> bytes:
    """One record as a gzip member. Line breaks and other controls in header values are escaped."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", **headers,
              "WARC-Block-Digest": sha1_label(hashlib.sha1(block).digest()),
              "Content-Length": str(len(block))}
    head = "".join(f"{k}: {''.join(c if c >= ' ' else f'%{ord(c):02X}' for c in v)}\r\n"
                   for k, v in fields.items())
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return (member.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")
            + member.flush())


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                date: str) -> bytes:
    """A page as response record, or as revisit of the page ``refers_to``."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    headers = {"WARC-Date": date, "Content-Type": "application/http; msgtype=response",
               "WARC-Payload-Digest": sha1_label(hashlib.sha1(payload).digest())}
    if url is not None:
        headers["WARC-Target-URI"] = url
    own_id = f"urn:page:{'' if page_id is None else page_id}"
    if refers_to is None:
        return record("response", own_id, http + payload, headers)
    headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    return record("revisit", own_id, http, headers)


def _inflated(file) -> Iterator[tuple[bytes, bool]]:
    """Decompressed blocks of an archive; the flag says that a member ends with the block."""
    member, data = zlib.decompressobj(31), b""
    fresh = True
    while data or (data := file.read(BLOCK)):
        fresh = False
        out = member.decompress(data, BLOCK)
        data = member.unused_data if member.eof else member.unconsumed_tail
        yield out, member.eof
        if member.eof:
            member, fresh = zlib.decompressobj(31), True
    if not fresh:
        raise ArchiveError("the archive ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def read_records(file, keep_payload: bool = True) -> Iterator[dict]:
    """Records of an open archive in order, each with headers, payload size and payload digest.

    Without ``keep_payload`` only digests and sizes are worked out, in
    constant memory.
    """
    blocks = _inflated(file)
    for data, ended in blocks:
        while b"\r\n\r\n" not in data and not ended:
            more, ended = next(blocks)
            data += more
        head, found, data = data.partition(b"\r\n\r\n")
        if not found or not head.startswith(b"WARC/"):
            raise ArchiveError("a record has no WARC headers")
        headers = _fields(head)
        left = int(headers["content-length"])
        block_sum, payload_sum = hashlib.sha1(), hashlib.sha1()
        http: dict[str, str] | None = None if "http" in headers.get("content-type", "") else {}
        start, size, payload = b"", 0, []
        while True:
            part, rest = data[:left], data[left:]
            left -= len(part)
            block_sum.update(part)
            if http is None:
                start += part
                if b"\r\n\r\n" in start:
                    first, _, part = start.partition(b"\r\n\r\n")
                    http = _fields(first)
                else:
                    part = b""
            payload_sum.update(part)
            size += len(part)
            if keep_payload:
                payload.append(part)
            if ended:
                break
            data, ended = next(blocks)
            data = rest + data
        if left or rest != b"\r\n\r\n":
            raise ArchiveError(f"{headers['warc-record-id']}: wrong length")
        if headers.get("warc-block-digest") != sha1_label(block_sum.digest()):
            raise ArchiveError(f"{headers['warc-record-id']}: the block fails its digest")
        full = headers["warc-type"] != "revisit"
        digest = headers.get("warc-payload-digest")
        if full and digest and digest != sha1_label(payload_sum.digest()):
            raise ArchiveError(f"{headers['warc-record-id']}: the payload fails its digest")
        yield {"headers": headers, "payload": b"".join(payload) if keep_payload and full else None,
               "payload_bytes": size if full else int((http or {}).get("content-length", 0)),
               "payload_digest": base64.b32decode(digest[5:]).hex() if digest else None}


def first_copies(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the page that holds an equal payload.

    Of equal payloads of at least ``min_bytes`` the one with the largest
    page_id is written in full. Only digests are grouped, and they are
    combined before the shuffle, so one page copied very often does no harm.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    own = pages.select("page_id", "url", html.alias("html"),
                       F.when(F.octet_length(html) >= min_bytes, F.sha2(html, 256)).alias("same"))
    holders = (own.filter("same IS NOT NULL").groupBy(F.col("same").alias("held"))
               .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1"))
    return own.join(holders, F.col("same") == F.col("held"), "left").select(
        "page_id", "url", "html",
        F.when(F.col("page_id") != F.col("holder"), F.col("holder")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write all pages below ``folder`` and return the list of archives (path, records).

    Each task writes archives under names of its own and reports them in the
    list, which is stored when the task succeeds. Archives of a task that died
    are in no list, so a retry leaves no repeated records.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        file, path, count, written = None, "", 0, 0
        for batch in batches:
            for page, url, html, refers_to in batch.itertuples(index=False):
                if file is None:
                    path, count, written = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = store.open_output_stream(path, compression=None)
                data = page_record(None if pd.isna(page) else int(page), url, html.encode(),
                                   None if pd.isna(refers_to) else int(refers_to), date)
                file.write(data)
                count, written = count + 1, written + len(data)
                if written >= archive_bytes:
                    file.close()
                    file = None
                    yield pd.DataFrame({"path": [path], "records": [count]})
        if file is not None:
            file.close()
            yield pd.DataFrame({"path": [path], "records": [count]})
    listing = pages.select("page_id", "url", "html", "refers_to").mapInPandas(
        run, "path string, records long")
    listing.write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.schema(listing.schema).parquet(f"{folder}/archives")


def read_archives(archives: DataFrame, folder: str, keep_payload: bool = True) -> DataFrame:
    """Records of the listed archives, one task for each few archives."""
    ship_package(archives.sparkSession)

    def row(r: dict) -> tuple:
        number = lambda name: (r["headers"].get(name, "").strip("<>").removeprefix("urn:page:")
                               or None)
        page, refers_to = number("warc-record-id"), number("warc-refers-to")
        return (page and int(page), r["headers"].get("warc-target-uri"), r["headers"]["warc-type"],
                refers_to and int(refers_to), r["payload_bytes"], r["payload_digest"],
                r["payload"] and r["payload"].decode("utf-8", "replace"))

    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest",
               "html"]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=columns)
        return out.astype({"page_id": "Int64", "refers_to": "Int64"})

    def run(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as file:
                    for r in read_records(file, keep_payload):
                        rows.append(row(r))
                        size += 200 + len(r["payload"] or b"")
                        if size >= 8 << 20:
                            yield frame(rows)
                            rows, size = [], 0
                if rows:
                    yield frame(rows)
    count = max(1, archives.count())
    return archives.select("path").repartition(count, "path").mapInPandas(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
             "payload_digest string, html string")


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, read these back, and list every record."""
    folder = run_folder(spark, "archives")
    archives = write_archives(first_copies(read_corpus(spark, root, "pages")), folder)
    return read_archives(archives, folder, keep_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
