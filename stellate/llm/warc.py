"""Web archives: pages written as WARC records, and read back even from damaged files.

A file is a run of gzip members, one per record. Spark's own text writer puts the files on any storage it knows; what
it needs between two values is an empty gzip member, which every gzip reader passes over. The reader checks each record
(gzip checksum, header, length, payload digest). Where a check fails it looks for the next member or version line that
is valid again, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stellate.session import new_work_path

#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
#: Keeps a file small enough to be read by one task.
RECORDS_PER_FILE = 10_000
DATE = "2024-01-01T00:00:00Z"
GZIP = b"\x1f\x8b\x08"
EMPTY_MEMBER = GZIP + bytes(6) + b"\xff\x03" + bytes(9)
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(re.escape(GZIP) + b"|" + VERSION.pattern)
BATCH_BYTES = 8 << 20

RECORD = ("path string, offset long, length long, error string, record_type string, record_id string, uri string, "
          "refers_to string, payload_digest string, payload_bytes long, payload binary")


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def render_record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """A whole WARC record: a response, or a revisit of the record ``original`` without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.0", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: {record_name(page_id)}", f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if original is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {record_name(original)}", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a record per row of ``pages`` (page_id, url, html) to new files under ``path``. NULL html is empty.

    Of equal payloads of at least ``REVISIT_BYTES`` the page of the largest id is the response, the others revisit it.
    Repeated rows of that page are all responses, as are pages whose equals all lack an id.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.when(F.octet_length(html) >= REVISIT_BYTES, F.sha1(html.cast("binary")))
    marked = pages.select("page_id", "url", html.alias("html"), digest.alias("digest"))
    originals = (marked.where("digest IS NOT NULL").groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    joined = marked.join(originals, "digest", "left")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for page, url, text, original in zip(*(batch[c] for c in ("page_id", "url", "html", "original")), strict=True):
                page, original = page.as_py(), original.as_py()
                record = render_record(page, url.as_py(), text.as_py().encode(), None if original == page else original)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.append(packer.compress(record) + packer.flush())
                size += len(out[-1])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    (joined.select("page_id", "url", "html", "original").mapInArrow(render, "member binary")
     .select(F.col("member").cast("string")).write.option("lineSep", EMPTY_MEMBER.decode("latin-1"))
     .option("encoding", "ISO-8859-1").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


@dataclass
class Found:
    """A record, or a gap if ``error`` is set."""

    offset: int
    length: int
    error: str | None = None
    fields: dict | None = None
    payload: bytes | None = None

    def row(self, path: str) -> tuple:
        f = self.fields or {}
        return (path, self.offset, self.length, self.error, f.get("warc-type"), f.get("warc-record-id"),
                f.get("warc-target-uri"), f.get("warc-refers-to"), f.get("digest"), f.get("bytes"), self.payload)


def unpack_member(data: bytes, start: int) -> tuple[bytes, int | None]:
    """The content of the gzip member at ``start`` and where it ends, None if it is cut off. Raises ValueError if damaged."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    try:
        while not unpacker.eof:
            piece = data[at:at + 65536]
            if not piece:
                return b"".join(parts), None
            parts.append(unpacker.decompress(piece))
            at += len(piece)
    except zlib.error as error:
        raise ValueError("damaged gzip member") from error
    return b"".join(parts), at - len(unpacker.unused_data)


def parse_record(data: bytes, start: int) -> tuple[dict, bytes | None, int]:
    """Header fields, payload and end of the record at ``start``. Raises ValueError if a check fails."""
    if not VERSION.match(data, start):
        raise ValueError("no version line")
    cut = data.find(b"\r\n\r\n", start)
    if cut < 0:
        raise ValueError("header without end")
    lines = data[start:cut].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = cut + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    block = data[cut + 4:end]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields.get("warc-type") == "revisit":
        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        fields |= {"bytes": int(length[1]) if length else None}
        payload = None
    else:
        if stated and base64.b32encode(hashlib.sha1(payload).digest()).decode() != stated:
            raise ValueError("wrong payload digest")
        fields |= {"bytes": len(payload)}
    try:
        fields["digest"] = base64.b32decode(stated).hex() if stated else hashlib.sha1(payload or b"").hexdigest()
    except ValueError as error:
        raise ValueError("unreadable payload digest") from error
    return fields, payload, end + 4


def salvage(data: bytes, start: re.Pattern = START) -> Iterator[Found]:
    """All records of an archive that pass their checks, and the gaps between them, in order.

    ``start`` finds where to go on after a gap. Records and gaps inside a gzip member have the member's place and length.
    Of a member that is cut off, the whole records before the cut are kept; one with a wrong checksum is a gap, as damage
    to its headers would not show.
    """
    at, bad, why = 0, None, ""
    while at < len(data):
        try:
            if start is START and data.startswith(GZIP, at):
                content, end = unpack_member(data, at)
                if end is None:
                    whole = [f for f in salvage(content, VERSION) if f.error is None]
                    if whole and bad is not None:
                        yield Found(bad, at - bad, why)
                        bad = None
                    yield from (replace(f, offset=at, length=len(data) - at) for f in whole)
                    raise ValueError("truncated gzip member")
                inside = (replace(f, offset=at, length=end - at) for f in salvage(content, VERSION))
            else:
                fields, payload, end = parse_record(data, at)
                inside = iter([Found(at, end - at, None, fields, payload)])
        except ValueError as error:
            if bad is None:
                bad, why = at, str(error)
            following = start.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad is not None:
            yield Found(bad, at - bad, why)
            bad = None
        yield from inside
        at = end
    if bad is not None:
        yield Found(bad, len(data) - bad, why)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record under ``path``, and one per gap with ``error``, ``offset`` and ``length`` in bytes of the file.

    Files may be compressed by record, as a whole or not at all. Revisits have no payload but the digest and size of the full one.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in RECORD.split(", ")])

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append(found.row(file.as_py()))
                    size += len(found.payload or b"") + 200
                    if size > BATCH_BYTES:
                        yield packed(rows)
                        rows, size = [], 0
                yield packed(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all ``pages`` to archives and tells from these what became of each page."""
    path = new_work_path(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    number = [F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1) for c in ("record_id", "refers_to")]
    page, original = (F.when(n != "", n.cast("long")) for n in number)
    return read_archives(spark, path).where("error IS NULL").select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", original.alias("refers_to"))
