"""Write pages into WARC archives and read them back whole.

Writing gives every page an HTTP response record with a chunked body.  A long
record is cut into segments, and a page whose payload is stored already becomes
a revisit record that refers to it.  Reading joins the segments again, checks
their total length, removes the chunk framing and follows the revisits.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.stored import stored
from clickguard.session import checkpoint_dir

SEGMENT_CHARS = 1 << 16
CHUNK_BYTES = 1 << 13
FILE_RECORDS = 1_000  # 64 MB of text at most, which one task unpacks at once
BREAK = "\r\n"
RECORD_END = BREAK * 2


def digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(text: str) -> str:
    """Frame a body for chunked transfer; chunks end between characters and are sized in bytes."""
    parts = [text[k : k + CHUNK_BYTES] for k in range(0, len(text), CHUNK_BYTES)]
    return "".join(f"{len(p.encode()):x}{BREAK}{p}{BREAK}" for p in [*parts, ""])


def unchunked(body: bytes) -> bytes:
    """Remove the framing of a chunked body."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def record(headers: dict[str, object], block: str) -> str:
    """One record without the line breaks that follow it."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block.encode())}"]
    return BREAK.join(lines) + RECORD_END + block


def page_records(name: str, page: str | None, url: str | None, text: str | None, sha1: str, first: str | None) -> Iterator[str]:
    """The records of one page: a response in one or more segments, or a revisit of the record ``first``."""
    own = {"WARC-Record-ID": f"<urn:uuid:{name}>"} | ({} if page is None else {"Page-ID": page})
    payload = base64.b32encode(bytes.fromhex(sha1)).decode()
    common = {**own, "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{payload}"}
    answer = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Transfer-Encoding: chunked{RECORD_END}"
    if first is not None:
        yield record({"WARC-Type": "revisit", **common, "WARC-Refers-To": f"<urn:uuid:{first}>"}, answer)
        return
    block = answer + chunked(text)
    parts = [block[k : k + SEGMENT_CHARS] for k in range(0, len(block), SEGMENT_CHARS)]
    opening = {"WARC-Type": "response", **common}
    if len(parts) == 1:
        yield record(opening, block)
        return
    yield record({**opening, "WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        segment = uuid.uuid5(uuid.UUID(name), str(number))
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{segment}>", "WARC-Segment-Origin-ID": own["WARC-Record-ID"], "WARC-Segment-Number": number}
        total = {"WARC-Segment-Total-Length": len(block.encode())} if number == len(parts) else {}
        yield record({**more, **total}, part)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> None:
    """Write one or more records for every page to gzip-compressed archives in a new folder.

    Each row gets a record id of its own, also if its page id is null or repeated;
    the page id stands in a header.  Of the rows with equal payloads, one with the
    largest page id holds the payload and the others revisit it.  A null text is an
    empty payload.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    payload = F.unhex(F.sha2(text, 256)).alias("payload")
    rows = pages.select(F.uuid().alias("name"), F.col(id_col).alias("page"), F.col(url_col).alias("url"), payload, F.sha1(text).alias("sha1"))
    rows = stored(rows)  # without the texts; the names must not change
    first = stored(rows.groupBy("payload").agg(F.max(F.struct("page", "name", "url", "sha1")).alias("first")))
    texts = pages.select(payload, text.alias("text")).dropDuplicates(["payload"])
    head = [F.col(f"first.{c}") for c in ("name", "page", "url")]
    responses = texts.join(first, "payload").select(*head, "text", "first.sha1", F.lit(None).cast("string").alias("refers_to"))
    others = rows.join(first, "payload").where(F.col("name") != F.col("first.name"))
    revisits = others.select("name", "page", "url", F.lit(None).cast("string").alias("text"), "sha1", F.col("first.name").alias("refers_to"))
    records = responses.union(revisits).withColumn("page", F.col("page").cast("string"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [r for row in zip(*(c.to_pylist() for c in batch.columns)) for r in page_records(*row)]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])

    # The text writer ends every row with the line breaks that end a record.
    writer = records.mapInArrow(write, "value string").write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of every record of an archive file, compressed or not."""
    data = archive
    if archive[:2] == b"\x1f\x8b":
        parts = []
        while archive:
            member = zlib.decompressobj(31)
            parts.append(member.decompress(archive))
            archive = member.unused_data
        data = b"".join(parts)
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
        size = int(headers["content-length"])
        yield headers, data[end + 4 : end + 4 + size]
        at = end + 8 + size


_RECORD = (
    "record_id string, page_id string, type string, refers_to string, payload_digest string, origin string, segment int, total bigint, content binary"
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, segments apart."""
    names = [c.split()[0] for c in _RECORD.split(", ")]
    kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for h, content in parse(archive.as_py()):
                    name, number, total = h["warc-record-id"], h.get("warc-segment-number"), h.get("warc-segment-total-length")
                    known = h.get("page-id"), h["warc-type"], h.get("warc-refers-to"), h.get("warc-payload-digest", "").removeprefix("sha1:")
                    origin = h.get("warc-segment-origin-id", name) if number else None
                    rows.append((name, *known, origin, int(number or 0), total and int(total), content))
                    size += len(content)
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """Join the segments of each record in order; ``complete`` tells whether none is missing.

    A segment that was archived more than once counts once.
    """
    whole = records.where("origin is null").select("record_id", "page_id", "type", "refers_to", "payload_digest", "content", F.lit(True).alias("complete"))
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    parts = F.sort_array(F.collect_list(F.struct("segment", "content")))
    once = F.filter("parts", lambda part, k: (k == 0) | (part["segment"] != F.get(F.col("parts.segment"), k - 1)))
    joined = (
        records.where("origin is not null")
        .groupBy("origin")
        .agg(first("page_id"), first("type"), first("refers_to"), first("payload_digest"), F.max("total").alias("total"), parts.alias("parts"))
        .withColumn("parts", once)
        .withColumn("content", F.aggregate("parts.content", F.lit(b""), lambda a, b: F.concat(a, b)))
        .withColumn("complete", F.coalesce(F.octet_length("content") == F.col("total"), F.lit(False)))
    )
    return whole.union(joined.select(F.col("origin"), "page_id", "type", "refers_to", "payload_digest", "content", "complete"))


def read_payloads(records: DataFrame) -> DataFrame:
    """Add to whole records the ``payload`` without HTTP header and chunk framing, its size and its digest.

    A revisit has no payload of its own.  ``intact`` tells whether the record is
    complete and its payload has the digest that the archive gives.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, found = [], []
            for kind, content, complete in zip(*(batch.column(c).to_pylist() for c in ("type", "content", "complete"))):
                header, _, body = content.partition(b"\r\n\r\n")
                if kind == "revisit" or not complete:
                    body = None
                elif b"transfer-encoding: chunked" in header.lower():
                    body = unchunked(body)
                payloads.append(body)
                found.append(None if body is None else digest(body))
            columns = [*(batch.column(c) for c in ("record_id", "page_id", "type", "refers_to", "payload_digest")), pa.array(payloads, pa.binary()), pa.array(found, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["record_id", "page_id", "type", "refers_to", "payload_digest", "payload", "found_digest"])

    schema = "record_id string, page_id string, type string, refers_to string, payload_digest string, payload binary, found_digest string"
    decoded = records.mapInArrow(decode, schema)
    return decoded.withColumn("intact", F.coalesce(F.col("found_digest") == F.col("payload_digest"), F.col("type") == "revisit"))


def new_archive_folder(spark: SparkSession) -> str:
    """A folder name not used before, where all executors can write."""
    return f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
