"""Web pages as WARC records inside ZIP packages, read in place by byte ranges.

A package holds ``archive/data.warc.gz``, one gzip member per record, and an index with each
record's offset. Both are stored in the ZIP without compression of its own, so a reader that
knows where a member starts can seek to any record: it parses the ZIP's central directory (the
ZIP64 one too), takes byte ranges of records from the index, and deals these ranges out, so that
one large package is read by many tasks. Nothing is unpacked to disk.
"""

from __future__ import annotations

import gzip
import io
import json
import os
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.components import stored

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RECORDS = ("path string, offset long, record_id string, record_type string, url string, refers_to string, "
           "payload_digest string, full_bytes long, payload binary, error string")


# ---- ZIP packages ----------------------------------------------------------------

class Member(NamedTuple):
    """A file inside a ZIP package: where its bytes start, how many they are, and if they are stored as they are."""

    name: str
    start: int
    length: int
    stored: bool


def _read(file, start: int, length: int) -> bytes:
    file.seek(start)
    data = file.read(length)
    if len(data) < length:
        raise ValueError(f"the package ends before byte {start + length}")
    return data


def zip_members(file, size: int) -> list[Member]:
    """Members of a ZIP package of ``size`` bytes, from its central directory; raises ``ValueError`` if it has none."""
    tail = _read(file, size - min(size, 22 + 0xFFFF), min(size, 22 + 0xFFFF))
    at = tail.rfind(b"PK\5\6")
    while at >= 0 and (at + 22 > len(tail) or at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail)):
        at = tail.rfind(b"PK\5\6", 0, at)  # the signature may also stand in the package's comment
    if at < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    end = size - len(tail) + at
    if (0xFFFF == count or 0xFFFFFFFF in (length, start)) and end >= 20:
        locator = _read(file, end - 20, 20)
        if locator[:4] == b"PK\6\7":
            count, length, start = struct.unpack_from("<QQQ", _read(file, struct.unpack_from("<Q", locator, 8)[0], 56), 32)
    directory, at, members = _read(file, start, length), 0, []
    for _ in range(count):
        if directory[at : at + 4] != b"PK\1\2":
            raise ValueError("broken central directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_n, extra_n, comment_n = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_n].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
        at += 46 + name_n + extra_n + comment_n
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        members.append(Member(name, header, packed, method == 0 and not flags & 1))
    return members


def _data_start(file, member: Member) -> int:
    """First byte of a member's data: behind its local header, whose own length may differ from the directory's."""
    local = _read(file, member.start, 30)
    if local[:4] != b"PK\3\4":
        raise ValueError(f"no local header for {member.name}")
    return member.start + 30 + sum(struct.unpack_from("<HH", local, 26))


class _Range(io.RawIOBase):
    """Part of a file as a file of its own."""

    def __init__(self, file, start: int, length: int):
        self.file, self.left = file, length
        file.seek(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(min(len(buffer), self.left))
        buffer[: len(data)] = data
        self.left -= len(data)
        return len(data)


def _open(path: str):
    filesystem, inner = fs.FileSystem.from_uri(quote(path, safe="/:@"))
    return filesystem.open_input_file(inner)


# ---- WARC records -----------------------------------------------------------------

def _header_text(text: str) -> str:
    """A URL fit for a header line: white space, control and non-ASCII characters in per cent form."""
    return re.sub(r"[^\x21-\x7e]+", lambda m: quote(m[0]), text)


def warc_record(page: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Target-URI: {_header_text(url)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def _headers(file) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case."""
    found = {}
    while (line := file.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("the data ends inside a header")
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def warc_records(file) -> Iterator[tuple]:
    """Records of a WARC stream: id, type, url, refers_to, digest, length of the full payload, payload (none in a revisit)."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at {line[:40]!r}")
        head = _headers(file)
        length = int(head["content-length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError("the data ends inside a record")
        kind, full = head.get("warc-type"), length
        if head.get("content-type", "").startswith("application/http"):
            http = io.BytesIO(block)
            http.readline()
            sent = _headers(http)
            block = block[http.tell() :]
            full = int(sent.get("content-length", len(block)))
        plain = lambda value: value and value.removeprefix("<").removesuffix(">")
        digest = head.get("warc-payload-digest")
        yield (plain(head.get("warc-record-id")), kind, head.get("warc-target-uri"), plain(head.get("warc-refers-to")),
               digest and digest.removeprefix("sha256:"), full, None if kind == "revisit" else block)


# ---- Spark jobs ---------------------------------------------------------------------

def write_packages(pages: DataFrame, folder: str, least_bytes: int = 100, package_bytes: int = 512 << 20,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page of ``page_id``, ``url`` and ``html`` as a record; returns the packages' ``path`` and ``n_records``.

    The payload is the page's HTML in UTF-8. Of pages with equal payloads of ``least_bytes`` or more,
    the one with the smallest id is a response and the others revisit it; all shorter ones are
    responses. Null HTML is empty, a null URL too. Pages without an id are responses, and so is
    every row that repeats the smallest id. Other columns are left out; an empty table gives no package.

    A task writes packages of about ``package_bytes`` under names of its own, and only those of
    tasks that finished are returned, so a task that runs again leaves no record twice.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    whole = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                         payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    long = whole.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    again = long.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()

    def run(batches):
        filesystem, base = fs.FileSystem.from_uri(quote(folder, safe="/:@"))
        filesystem.create_dir(base, recursive=True)
        package = None
        for batch in batches:
            for page, url, payload, digest, refers_to in zip(*(batch.column(i) for i in range(5)), strict=True):
                if package is None:
                    name = f"{uuid.uuid4().hex}.wacz"
                    package = zipfile.ZipFile(filesystem.open_output_stream(f"{base}/{name}"), "w")
                    data, at, lines = package.open(DATA, "w", force_zip64=True), 0, []
                record = gzip.compress(warc_record(page.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py(), date), 1, mtime=0)
                data.write(record)
                place = {"url": _header_text(url.as_py()), "filename": os.path.basename(DATA), "offset": str(at), "length": str(len(record))}
                lines.append(f"{place['url']} {re.sub('[^0-9]', '', date)} {json.dumps(place)}\n")
                at += len(record)
                if at >= package_bytes:
                    yield finish(package, data, lines, name)
                    package = None
        if package is not None:
            yield finish(package, data, lines, name)

    def finish(package, data, lines, name):
        data.close()
        package.writestr(INDEX, "".join(sorted(lines)))
        out = package.fp
        package.close()
        out.close()
        return pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "n_records": pa.array([len(lines)], pa.int64())})

    rows = whole.join(again, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")
    return stored(rows.mapInArrow(run, "path string, n_records long"), "packages")


def record_ranges(packages: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """Byte ranges of about ``range_bytes`` that hold whole records, from the index of each package at ``path``.

    Returns ``path``, ``start``, ``length``, ``gzipped`` and ``error``. A WARC member that the index
    doesn't cover is one range. A file that is no ZIP package, or a WARC member that isn't stored as it
    is, gives a row with ``error`` and no range.
    """

    def ranges(path: str) -> Iterator[tuple]:
        with _open(path) as file:
            members = zip_members(file, file.size())
            starts: dict[str, list[int]] = {}
            for member in members:
                if member.stored and member.name.endswith((".cdx", ".cdxj")):
                    for line in io.BufferedReader(_Range(file, _data_start(file, member), member.length)):
                        place = json.loads(line[line.index(b"{") :])
                        starts.setdefault(place["filename"], []).append(int(place["offset"]))
            for member in members:
                if not member.name.endswith((".warc", ".warc.gz")):
                    continue
                if not member.stored:
                    yield path, None, None, None, f"{member.name} is compressed or encrypted by the package"
                    continue
                begin, cut = _data_start(file, member), 0
                for offset in sorted(starts.get(os.path.basename(member.name), [])):
                    if offset - cut >= range_bytes:
                        yield path, begin + cut, offset - cut, member.name.endswith(".gz"), None
                        cut = offset
                yield path, begin + cut, member.length - cut, member.name.endswith(".gz"), None

    def run(batches):
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                try:
                    found += ranges(path)
                except Exception as error:  # a file that can't be read is reported, the others go on
                    found.append((path, None, None, None, f"{type(error).__name__}: {error}"))
            columns = list(zip(*found, strict=True)) or [()] * 5
            types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["path", "start", "length", "gzipped", "error"])

    return packages.select("path").mapInArrow(run, "path string, start long, length long, gzipped boolean, error string")


def read_packages(packages: DataFrame, range_bytes: int = 16 << 20, batch_bytes: int = 8 << 20) -> DataFrame:
    """Every WARC record of the packages at ``path``, without unpacking them.

    Returns ``path``, ``offset`` (where the range that holds the record starts), ``record_id``, ``record_type``,
    ``url``, ``refers_to``, ``payload_digest`` as recorded, ``full_bytes`` (length of the full payload),
    ``payload`` (null for a revisit) and ``error``. What can't be read is a row with ``error``; the
    records before it are kept.
    """

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for path, start, length, gzipped, error in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if error is None:
                    try:
                        with _open(path) as file:
                            data = io.BufferedReader(_Range(file, start, length), 1 << 20)
                            for record in warc_records(gzip.GzipFile(fileobj=data) if gzipped else data):
                                held.append((path, start, *record, None))
                                size += len(record[-1] or b"")
                                if size >= batch_bytes or len(held) >= 10_000:
                                    yield rows(held)
                                    held, size = [], 0
                    except Exception as problem:
                        error = f"{type(problem).__name__}: {problem}"
                if error is not None:
                    held.append((path, start, *[None] * 7, error))
        yield rows(held)

    def rows(held):
        kinds = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary(), pa.string()]
        columns = list(zip(*held, strict=True)) or [()] * 10
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                          [field.split()[0] for field in RECORDS.split(", ")])

    # Ranges are small rows that stand for much work, so their number of tasks is fixed, not taken from their size.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return record_ranges(packages, range_bytes).repartition(tasks).mapInArrow(run, RECORDS)
