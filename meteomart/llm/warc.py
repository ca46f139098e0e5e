"""Web pages in ZIP-packaged WARC archives.

An archive is a ZIP file whose members are stored, not deflated: ``archive/data.warc.gz``,
one gzip member per record, and ``indexes/index.jsonl``, a line per record with its place in
the former.  The reader takes the members' places from the central directory, ZIP64
included, and then reads records by their byte ranges; nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.llm import files
from meteomart.session import run_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_ARCHIVE_BYTES = 1 << 30
_RUN_BYTES = 8 << 20  # neighbouring records are read together up to this size
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def _record_id(page: int | None) -> str:
    """A record name that holds the page's id; the nil UUID without one."""
    value = 0 if page is None else 1 << 64 | page & (1 << 64) - 1
    return f"<urn:uuid:{uuid.UUID(int=value)}>"


def _page_id(record: str) -> int | None:
    value = uuid.UUID(record.strip("<>")[9:]).int
    low = value & (1 << 64) - 1
    return None if not value else low - (1 << 64) if low >> 63 else low


def warc_record(page: int | None, url: str | None, html: str | None, refers_to: int | None,
                is_revisit: bool, date: str) -> bytes:
    """One WARC 1.1 record; a revisit has the response's headers but not its payload."""
    payload = (html or "").encode("utf-8")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:page:unknown")
    block = _HTTP.format(len(payload)).encode() + (b"" if is_revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}",
            f"WARC-Record-ID: {_record_id(page)}", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if is_revisit:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """What a record says of its page."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)^content-length: *(\d+)", http, re.M)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": _page_id(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None,
            "payload": payload if fields["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record; returns the archives' list ``(path, records)``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null text is an empty payload.  Of
    equal payloads the one with the greatest page id is the response, and the others
    revisit it.  Pages without an id never become a response that others refer to, unless no
    equal payload has an id; then each is a response of its own.  Rows that repeat the
    greatest id are all responses.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        digest.alias("digest"))
    first = rows.groupBy(F.col("digest").alias("d")).agg(F.max("page_id").alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (r for b in batches for r in zip(*(b[c].astype(object).where(b[c].notna(), None)
                                                     for c in ("page_id", "url", "html", "first"))))
        record, number = next(records, None), 0
        while record:
            path, index, at = files.new_file(folder, ".wacz", number), [], 0
            with files.create(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
                    while record and at < _ARCHIVE_BYTES:
                        page, url, html, refers = (int(x) if isinstance(x, float) else x for x in record)
                        packed = gzip.compress(warc_record(
                            page, url, html, refers, refers is not None and page != refers, date),
                            5, mtime=0)
                        data.write(packed)
                        index.append(json.dumps({"page": page, "at": at, "size": len(packed)}))
                        at += len(packed)
                        record = next(records, None)
                archive.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
            yield pd.DataFrame({"path": [path], "records": [len(index)]})
            number += 1

    (rows.join(first, F.col("digest") == F.col("d")).select("page_id", "url", "html", "first")
     .mapInPandas(run, "path string, records long").write.parquet(f"{folder}/list"))
    return pages.sparkSession.read.parquet(f"{folder}/list")


def stored_members(f) -> dict[str, tuple[int, int]]:
    """Offset and size of each stored member's data, from the ZIP's central directory."""
    size = f.seek(0, 2) or f.tell()
    tail_at = max(0, size - (1 << 16) - 22 - 20)
    f.seek(tail_at)
    tail = f.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory")
    entries, length, at = struct.unpack("<10xHII", tail[end:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        f.seek(struct.unpack("<8xQ4x", tail[end - 20:end])[0])
        entries, length, at = struct.unpack("<32xQQQ", f.read(56))
    f.seek(at)
    directory, found, pos = f.read(length), {}, 0
    for _ in range(entries):
        method, packed, plain, names, extras, notes, start = struct.unpack(
            "<4x6xH8xIIHHH8xI", directory[pos:pos + 46])
        name = directory[pos + 46:pos + 46 + names].decode("utf-8")
        extra = directory[pos + 46 + names:pos + 46 + names + extras]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: only the values that don't fit above, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                plain, packed, start = (next(wide) if v == 0xFFFFFFFF else v
                                        for v in (plain, packed, start))
            extra = extra[4 + n:]
        if method == 0:
            f.seek(start)
            local = struct.unpack("<26xHH", f.read(30))
            found[name] = (start + 30 + sum(local), packed)
        pos += 46 + names + extras + notes
    return found


def list_records(archives: DataFrame) -> DataFrame:
    """``(path, at, size)`` of every record, from the archives' own indexes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for b in batches for p in b["path"]):
            with files.open_ranges(path) as f:
                members = stored_members(f)
                at, size = members[INDEX]
                f.seek(at)
                lines = [json.loads(x) for x in f.read(size).decode().split("\n") if x]
            yield pd.DataFrame({"path": path, "at": [members[DATA][0] + x["at"] for x in lines],
                                "size": [x["size"] for x in lines]})

    # A number of parts keeps Spark from reading all archives in one task because their list is short.
    return (archives.select("path").repartition(max(1, archives.count()), "path")
            .mapInPandas(run, "path string, at long, size long"))


def read_records(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per record, read by its byte range.

    Archives are split into stretches that different tasks read.  ``payload`` holds the bytes
    of responses if ``with_payload`` is set.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def stretches(places: pd.DataFrame) -> Iterator[list[tuple]]:
        run = []
        for p in zip(places["path"], places["at"], places["size"]):
            if run and (p[0] != run[0][0] or p[1] != run[-1][1] + run[-1][2]
                        or p[1] + p[2] - run[0][1] > _RUN_BYTES):
                yield run
                run = []
            run.append(p)
        if run:
            yield run

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for places in stretches(batch):
                with files.open_ranges(places[0][0]) as f:
                    f.seek(places[0][1])
                    data = f.read(sum(p[2] for p in places))
                first = places[0][1]
                out = pd.DataFrame([parse_record(gzip.decompress(data[at - first:at - first + size]))
                                    for _, at, size in places]).astype({"page_id": "Int64", "refers_to": "Int64"})
                yield out[names + ["payload"] * with_payload]

    places = list_records(archives)
    return (places.repartition(max(1, archives.count()), "path", F.floor(F.col("at") / (4 * _RUN_BYTES)))
            .sortWithinPartitions("path", "at")
            .mapInPandas(run, kinds + ", payload binary" * with_payload))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a fresh run folder and describe each record as read back."""
    return read_records(write_archives(pages, run_folder(pages.sparkSession, "warc")))
