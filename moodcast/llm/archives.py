"""Legacy ARC archives as WARC: read by version and declared lengths, and written with equivalent records.

An ARC file begins with a record that states its version and the fields of all header lines. Version 1 lines have five
fields, version 2 lines ten; the last is the length of what follows. A record's WARC form gets an identifier made from
its place, so a repeated run gives the same one, a timestamp, a type and the SHA-256 digest of its payload.

Files are read and written record by record through ``pyarrow.fs`` and must lie where all executors reach them. A task
writes under a new name and returns it, so the files of lost or repeated tasks are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.staging import stage

#: Payloads shorter than this are stored each time; a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100
#: Bytes of records that readers hand on at a time.
BATCH_BYTES = 8 << 20


def _open(path: str) -> io.BufferedReader:
    system, inner = fs.FileSystem.from_uri(path)
    raw = io.BufferedReader(system.open_input_file(inner), 1 << 20)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) if raw.peek(2)[:2] == b"\x1f\x8b" else raw


@dataclass
class ArcRecord:
    number: int
    url: str
    ip: str
    date: datetime
    content_type: str
    content: bytes

    @property
    def http(self) -> bool:
        return self.content.startswith(b"HTTP/")

    @property
    def head(self) -> bytes:
        """The HTTP status and header lines, with the blank line that ends them."""
        head, blank, _ = self.content.partition(b"\r\n\r\n") if self.http else (b"", b"", b"")
        return head + blank

    @property
    def payload(self) -> bytes:
        return self.content[len(self.head) :]


def read_arc(path: str) -> Iterator[ArcRecord]:
    """The records of an ARC file, the one that describes the file first. Header lines that break the stated form raise."""
    fields = 5
    with _open(path) as file:
        number = 0
        while line := file.readline():
            if not line.strip():
                continue  # records are followed by a line end
            if line.startswith(b"filedesc://"):
                fields = len(line.split())
            parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", fields - 1)
            if len(parts) != fields or not parts[-1].isdigit():
                raise ValueError(f"{path}: record {number} has no valid header line: {line[:200]!r}")
            content = file.read(int(parts[-1]))
            if len(content) < int(parts[-1]):
                raise ValueError(f"{path}: record {number} is cut short")
            if line.startswith(b"filedesc://") and content.count(b"\n") > 1:
                fields = len(content.split(b"\n")[1].split())
            date = datetime.strptime(parts[2][:14].ljust(14, "0"), "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
            yield ArcRecord(number, parts[0], parts[1], date, parts[3], content)
            number += 1


def record_id(path: str, number: int) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{posixpath.basename(path)}#{number}')}"


_INDEX = pa.schema([("path", pa.string()), ("number", pa.int32()), ("url", pa.string()), ("date", pa.string()), ("digest", pa.binary()), ("id", pa.string())])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows = [{"path": path, "number": r.number, "url": r.url, "date": r.date.isoformat(), "digest": hashlib.sha256(r.payload).digest(),
                     "id": record_id(path, r.number)} for r in read_arc(path) if r.http and len(r.payload) >= LEAST_REVISIT_BYTES]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _INDEX)


def _each_apart(paths: DataFrame) -> DataFrame:
    """One file a task."""
    return paths.repartition(max(1, paths.count()))


def convert_arcs(arcs: DataFrame, folder: str) -> DataFrame:
    """Write a WARC file under ``folder`` for each ARC file in ``path`` and return the new files' ``path``.

    Of records with equal payloads of at least 100 bytes the earliest is a response and the others are revisits that
    refer to it; for the same second, file name and place decide. Only digests are compared across files, payloads never
    leave their file. Empty archives give WARC files with nothing but their description.
    """
    arcs = stage(arcs.select("path").distinct(), "arcs")
    index = stage(_each_apart(arcs).mapInArrow(_index, "path string, number int, url string, date string, digest binary, id string"), "arc-index")
    firsts = index.groupBy("digest").agg(F.min(F.struct("date", "path", "number", "id", "url")).alias("first"), F.count("*").alias("times")).where("times > 1")
    again = index.join(firsts, "digest").where("id != first.id")
    revisits = again.groupBy("path").agg(F.collect_list(F.struct("number", "first.id", "first.url", "first.date")).alias("revisits"))
    work = stage(arcs.join(revisits, "path", "left"), "conversions")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                target = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
                _write_warc(row["path"], {r["number"]: r for r in row["revisits"] or []}, target)
                yield pa.RecordBatch.from_pylist([{"path": target}])

    return stage(_each_apart(work).mapInArrow(convert, "path string"), "warcs")


def _write_warc(arc: str, revisits: dict[int, dict], target: str) -> None:
    system, inner = fs.FileSystem.from_uri(target)
    system.create_dir(posixpath.dirname(inner), recursive=True)
    with system.open_output_stream(inner, compression=None) as out:
        for record in read_arc(arc):
            out.write(gzip.compress(warc_record(record, record_id(arc, record.number), revisits.get(record.number)), 4))


def warc_record(record: ArcRecord, name: str, earlier: dict | None) -> bytes:
    """The WARC form of a record; ``earlier`` is the response that a revisit refers to."""
    described = record.url.startswith("filedesc://")
    kind = "warcinfo" if described else "revisit" if earlier else "response" if record.http else "resource"
    block = record.head if earlier else record.content
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": f"{record.date:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename" if described else "WARC-Target-URI": record.url.removeprefix("filedesc://"),
        "WARC-IP-Address": record.ip if record.ip not in ("", "-", "0.0.0.0") else None,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(record.payload).hexdigest()}",
        "Payload-Length": str(len(record.payload)),
        "Content-Type": "application/http; msgtype=response" if record.http else record.content_type,
        "Content-Length": str(len(block)),
    }
    if earlier:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{earlier['id']}>",
                   "WARC-Refers-To-Target-URI": earlier["url"], "WARC-Refers-To-Date": earlier["date"][:19] + "Z"}
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_warc(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, named in lower case, and block of each record."""
    with _open(path) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := file.readline()).strip():
                key, _, value = line.decode("utf-8", "replace").partition(":")
                fields[key.strip().lower()] = value.strip()
            yield fields, file.read(int(fields["content-length"]))


_RECORD = ("record_id string, record_type string, date string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, http_head string, payload binary")


def read_warcs(warcs: DataFrame) -> DataFrame:
    """The records of the WARC files in ``path``. A revisit has the digest and length of its payload, but no payload."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                for fields, block in read_warc(path):
                    head, blank, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    revisit = fields["warc-type"] == "revisit"
                    rows.append((fields["warc-record-id"].strip("<>"), fields["warc-type"], fields["warc-date"], fields.get("warc-target-uri"),
                                 fields["warc-refers-to"].strip("<>") if revisit else None,
                                 fields["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                                 int(fields["payload-length"]) if revisit else len(payload), head.decode("utf-8", "replace"), None if revisit else payload))
                    held += len(block)
                    if held > BATCH_BYTES:
                        yield _records(rows)
                        rows, held = [], 0
                if rows:
                    yield _records(rows)

    return _each_apart(warcs).mapInArrow(read, _RECORD)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _RECORD.split(", ")]
    kinds = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)
