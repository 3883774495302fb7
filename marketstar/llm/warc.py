"""Write web pages as WARC archives and read archives back.

Each page is one HTTP response record with a chunked body. A page whose payload another
record already holds is a ``revisit`` that refers to it. A record longer than a segment is
split: continuation records name the first one and their number, the last one the total
length. The reader puts segments together again, checks that length and decodes the chunks.
"""

from __future__ import annotations

import gzip
import io

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.tables import stored
from marketstar.session import ship_python_code, work_dir

RECORD_END = "\r\n\r\n"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, origin_id string, "
    "segment int, total_length bigint, payload_digest string, block binary"
)


def _record(headers: dict[str, object], block: bytes) -> str:
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]) + block.decode("utf-8")


def _cut(text: bytes, size: int) -> list[bytes]:
    """Pieces of about ``size`` bytes that end between code points."""
    pieces, at = [], 0
    while at < len(text):
        end = min(at + size, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        pieces.append(text[at:end])
        at = end
    return pieces


def page_records(page_id, uri, payload: str, digest: str, refers_to, date: str, segment_bytes: int, chunk_bytes: int = 8192) -> list[str]:
    """The WARC records of one page: one, or several segments where it is long."""
    uri = uri and "".join(c if c > " " else f"%{ord(c):02X}" for c in uri)
    record_id = f"<urn:page:{page_id}>"
    shared = {"WARC-Date": date, "WARC-Target-URI": uri}
    described = {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        revisit = {"WARC-Type": "revisit", "WARC-Record-ID": record_id, **shared, "WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": profile}
        return [_record({**revisit, **described}, b"HTTP/1.1 200 OK\r\n\r\n")]
    chunks = [b"%x\r\n%s\r\n" % (len(c), c) for c in _cut(payload.encode("utf-8"), chunk_bytes)]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = b"".join([head, *chunks, b"0\r\n\r\n"])
    first, *more = _cut(block, segment_bytes)
    response = {"WARC-Type": "response", "WARC-Record-ID": record_id, **shared, **described, "WARC-Segment-Number": 1 if more else None}
    records = [_record(response, first)]
    for n, piece in enumerate(more, 2):
        continuation = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{n}>", **shared}
        continuation |= {"WARC-Segment-Number": n, "WARC-Segment-Origin-ID": record_id}
        continuation["WARC-Segment-Total-Length"] = len(block) if n == len(more) + 1 else None
        records.append(_record(continuation, piece))
    return records


def write_warc(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
    revisit_bytes: int = 1000, segment_bytes: int = 1 << 16, date: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write one record per page as gzipped archives in the folder ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    largest id is stored and the others refer to it. A null payload is written as an
    empty one, a null url without its header. Ids must be unique and not null.
    """
    ship_python_code()
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    large = pages.where(F.octet_length("payload") >= revisit_bytes).select("page_id", "digest")
    originals = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("times")).where("times > 1")
    revisits = stored(large.join(originals, "digest").where("page_id != refers_to").select("page_id", "refers_to"), "revisits")

    def records(ids: pa.Array, urls: pa.Array, payloads: pa.Array, digests: pa.Array, refers: pa.Array) -> pa.Array:
        rows = zip(ids, urls, payloads, digests, refers)
        return pa.array([page_records(*[x.as_py() for x in row], date, segment_bytes) for row in rows], pa.list_(pa.string()))

    text = F.arrow_udf(records, "array<string>")("page_id", "url", "payload", "digest", "refers_to")
    lines = pages.join(revisits, "page_id", "left").select(F.explode(text).alias("value"))
    # A record ends with two line breaks, which Spark's text writer adds as the end of a line.
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", 10_000).text(path)


def parse_warc(archive) -> list[tuple]:
    """Yield the records of an open, uncompressed archive in the columns of ``RECORD_SCHEMA``."""
    while version := archive.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        headers = {}
        while line := archive.readline().strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        number = lambda name: int(headers[name]) if name in headers else None
        yield (
            headers["warc-record-id"], headers["warc-type"], headers.get("warc-target-uri"), headers.get("warc-refers-to"),
            headers.get("warc-segment-origin-id"), number("warc-segment-number"), number("warc-segment-total-length"),
            headers.get("warc-payload-digest"), block,
        )


def _read_records(batches):
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    types = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for content in batch.column(0):
            raw = content.as_py()
            archive = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(raw)) if raw[:2] == b"\x1f\x8b" else io.BytesIO(raw))
            rows, size = [], 0
            for row in parse_warc(archive):
                rows.append(row)
                size += len(row[-1])
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def http_payload(message: bytes) -> bytes:
    """Body of an HTTP message, with its chunks put together where it is chunked."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder: ids, type, target, digest header and decoded ``payload``.

    Segments are grouped by the record they continue and put together in order of their
    number. ``payload`` is null for revisits, and where segments are missing or do not add
    up to the stated length. An archive is read as one value, so it must stay below 2 GB.
    """
    ship_python_code()
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_read_records, RECORD_SCHEMA)
    own = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
    records = stored(records, "warc-records")
    single = records.where("segment is null").select(*own, F.array("block").alias("blocks"), F.lit(True).alias("whole"))
    segments = records.where("segment is not null").withColumn("origin_id", F.coalesce("origin_id", "record_id"))
    first = F.col("segment") == 1
    joined = segments.groupBy("origin_id").agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in own],
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total"),
        F.sum(F.octet_length("block")).alias("found"),
        F.max("segment").alias("last"),
    )
    whole = F.coalesce((F.col("total") == F.col("found")) & (F.size("parts") == F.col("last")), F.lit(False))
    joined = joined.where("record_id is not null").select(*own, F.col("parts.block").alias("blocks"), whole.alias("whole"))

    def decode(blocks: pa.Array, wanted: pa.Array) -> pa.Array:
        return pa.array([http_payload(b"".join(b.as_py())) if w.as_py() else None for b, w in zip(blocks, wanted)], pa.binary())

    wanted = F.col("whole") & (F.col("record_type") == "response")
    return single.union(joined).select(*own, F.arrow_udf(decode, "binary")("blocks", wanted).alias("payload"))


def run_page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size, digest and kind of every page's record, read back from the written archives."""
    path = work_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).cast("long")
    rows = read_warc(spark, path).select(
        number("record_id").alias("page_id"),
        "record_type",
        number("refers_to").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    rows = stored(rows, "read-records")
    own = rows.where("record_type = 'response'")
    held = own.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    again = rows.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(held, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return own.select(*columns).union(again.select(*columns))
