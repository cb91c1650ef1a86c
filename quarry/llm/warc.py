"""Web archives: writing pages as WARC records, and a reader that salvages damaged files.

Archives are written by Spark's text writer: a record is a line whose separator
is the blank lines that end every WARC record.  In compressed archives each record
is a gzip member of its own.  The reader checks each record.
Where a check fails, it looks for the next version line or compressed member
that starts a sound record, and reports the bytes in between.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import new_work_dir

#: Payloads below this many bytes are always stored in full.
LEAST_SHARED = 100

#: Records in an archive file at most: a reader holds one file at a time.
RECORDS_PER_FILE = 2_000

_URN = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = (
    "path string, offset bigint, length bigint, problem string, record_type string, record_id string, "
    "refers_to string, target_uri string, payload_digest string, payload_bytes bigint, payload binary"
)
_READ_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        *[(n, pa.string()) for n in ("problem", "record_type", "record_id", "refers_to", "target_uri", "payload_digest")],
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _record(digest: Column, size: Column, first: Column) -> Column:
    """The text of one record; ``first`` is the page that holds the payload, if another one does."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    shared = first.isNotNull()
    block = F.when(shared, http).otherwise(F.concat(http, F.col("html")))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(shared, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        _header("WARC-Profile", F.when(shared, F.lit(_PROFILE))),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{_URN}"), first, F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, path: str, compression: str = "none") -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of equal payloads of at least ``LEAST_SHARED`` bytes, the page with the
    smallest id is a response and the others revisit it; rows that repeat
    that id are responses too.  A null ``html`` is an empty payload, a null
    ``url`` leaves out the address, a null id is written as an empty one.
    With ``compression`` ``gzip`` each record is a compressed member of its
    own, so that damage to one leaves the others readable.
    """
    if compression not in ("none", "gzip"):
        raise ValueError(f"compression is none or gzip, not {compression}")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    sized = rows.withColumns({"digest": F.sha2(F.col("html").cast("binary"), 256), "size": F.octet_length("html")})
    shared = (
        sized.filter(F.col("size") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .filter((F.col("copies") > 1) & F.col("first").isNotNull())
        .select(F.col("digest").alias("shared_digest"), "first")
    )
    # One row a digest on the right: Spark splits a digest that many pages share.
    joined = sized.join(shared, F.col("digest") == F.col("shared_digest"), "left")
    first = F.when(F.col("page_id").eqNullSafe(F.col("first")), F.lit(None)).otherwise(F.col("first"))
    records = joined.select(_record(F.col("digest"), F.col("size"), first).alias("value"))
    end = "\r\n\r\n"
    if compression == "gzip":
        # The text writer passes on the bytes of a string as they are.
        records, end = records.mapInArrow(_compress, "value binary").select(F.col("value").cast("string").alias("value")), "\0"
    records.write.option("lineSep", end).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _member(record: bytes) -> bytes:
    """The record as a gzip member without its last byte, a zero that the writer adds as line separator."""
    member = gzip.compress(record + b"\r\n\r\n", 6, mtime=0)
    # A member ends with its plain size, low byte first: from 16 MB on, an empty member has to bring the zero.
    return (member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0))[:-1]


def _compress(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            members = [_member(value.as_buffer().to_pybytes()) for value in batch.column(0).slice(at, 200)]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])


_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"


def _parse(data: bytes, at: int) -> tuple[int, dict] | str:
    """The record at ``at`` and where it ends, or what is wrong there."""
    if not _VERSION.match(data, at):
        return "no version line"
    body = data.find(b"\r\n\r\n", at)
    if body < 0:
        return "headers do not end"
    lines = data[at:body].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not head.get("content-length", "").isdigit():
        return "no content length"
    if not head.get("warc-type") or not head.get("warc-record-id"):
        return "no type or record id"
    end = body + 4 + int(head["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return "block and length differ"
    block = data[body + 4 : end]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in head.get("content-type", "") else (b"", b"", block)
    digest = head.get("warc-payload-digest", "").removeprefix("sha256:") or None
    size, kind = len(payload), head.get("warc-type")
    if kind == "revisit":
        told = re.search(rb"(?i)content-length: *(\d+)", http)
        size = int(told[1]) if told else None
    elif digest and hashlib.sha256(payload).hexdigest() != digest:
        return "payload and digest differ"
    return end + 4, {
        "record_type": kind,
        "record_id": head.get("warc-record-id", "").strip("<>") or None,
        "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": head.get("warc-target-uri"),
        "payload_digest": digest or hashlib.sha256(payload).hexdigest(),
        "payload_bytes": size,
        "payload": None if kind == "revisit" else payload,
    }


def _inflate(data: bytes, at: int) -> tuple[int, bytes, str | None]:
    """Of the compressed member at ``at``: where reading ended, the bytes unpacked until then, and what stopped it early."""
    inflater, plain, step = zlib.decompressobj(31), [], 1 << 16
    while at < len(data):
        before = inflater.copy()
        try:
            plain.append(inflater.decompress(data[at : at + step]))
        except zlib.error as error:
            if step == 1:
                return at, b"".join(plain), f"member: {error}"
            # An error takes the output of its whole step along: come closer in smaller ones.
            inflater, step = before, step // 16
            continue
        at = min(at + step, len(data)) - len(inflater.unused_data)
        if inflater.eof:
            return at, b"".join(plain), None
    return at, b"".join(plain), "member is cut off"


def _sound(data: bytes, at: int) -> tuple[int, list[dict], str | None]:
    """Where reading from ``at`` ended, the records found, one or all of a compressed member, and what is wrong there."""
    if not data.startswith(_MEMBER, at):
        found = _parse(data, at)
        return (at, [], found) if isinstance(found, str) else (found[0], [found[1]], None)
    end, plain, problem = _inflate(data, at)
    records = list(salvage(plain))
    if problem or len(records) == 1 and records[0]["problem"]:
        return end, [r for r in records if not r["problem"]], problem or records[0]["problem"]
    return end, records, None


def salvage(data: bytes) -> Iterator[dict]:
    """Every sound record in a file, and a row with a ``problem`` for each gap between them.

    Records of a compressed member have the place of the member.  A damaged
    member gives the records before the damage, and is part of a gap as well.
    """
    at, gap, problem = 0, None, ""
    starts = re.compile(_VERSION.pattern + b"|" + re.escape(_MEMBER))
    while at < len(data):
        end, records, wrong = _sound(data, at)
        if wrong:
            gap, problem = (at, wrong) if gap is None else (gap, problem)
            # A damaged member may have been read into the next one, but version lines inside it are its own.
            following = (m.start() for m in starts.finditer(data, at + 1) if m[0] == _MEMBER or m.start() >= end)
            end = next(following, len(data))
        elif gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for record in records:
            yield {"problem": None} | record | {"offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def _read(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            path, data = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
            rows, held = [], 0
            for record in salvage(data):
                rows.append({"path": path} | record)
                held += len(record.get("payload") or b"")
                if held > 16_000_000:
                    yield pa.RecordBatch.from_pylist(rows, _READ_ARROW)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _READ_ARROW)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, plain or compressed.

    A row with a ``problem`` is no record: it tells where bytes were left out
    (``offset``, ``length``) and why.  The payload of a revisit is null.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read, _READ)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back and tell what each record holds."""
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path, compression="gzip")
    page = lambda name: F.substring(name, len(_URN) + 1, 40).try_cast("bigint")
    return (
        read_archives(spark, path)
        .filter("problem is null")
        .select(
            page("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            page("refers_to").alias("refers_to"),
        )
    )
