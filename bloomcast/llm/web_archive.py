"""Write web pages as WARC archives and read them back, oversized payloads chunk by chunk."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bloomcast.llm.tables import read_corpus_table
from bloomcast.runtime import scratch_path, ship_package

#: A longer payload is stored as several records of at most this many bytes.
CHUNK_BYTES = 1 << 20
#: Ends a record in the archive; the reader's separator starts at its last byte and takes in the next record's first line.
RECORD_END, VERSION_LINE = "\r\n\r\n", "WARC/1.1\r\n"
_MARK = b"\n" + VERSION_LINE.encode()

_CHUNKS = "page_id bigint, url string, response_id bigint, digest string, payload_bytes bigint, chunk int, last boolean, running_digest string, data binary"
_PAYLOADS = "page_id bigint, payload_bytes bigint, payload_digest string"


def base32(digest: bytes) -> str:
    """A digest as upper-case base32 text."""
    return base64.b32encode(digest).decode()


@F.arrow_udf(StringType())
def base32_text(digests: pa.Array) -> pa.Array:
    """Upper-case base32 text of each binary digest."""
    return pa.array([None if d is None else base32(d) for d in digests.to_pylist()], pa.string())


def cut_payload(payload: memoryview | bytes, chunk_bytes: int) -> Iterator[bytes]:
    """Successive chunks of a payload, the empty payload as one empty chunk.

    A chunk also ends within any text that looks like the first line of a record, so no record
    of an archive holds such a line and archives split at these lines without doubt.
    """
    begin = 0
    while True:
        chunk = bytes(payload[begin:begin + chunk_bytes])
        look = b"\n" + bytes(payload[begin:begin + len(chunk) + len(_MARK)])
        found = look.find(_MARK)
        if 0 <= found < len(chunk):
            chunk = chunk[:found + 3]
        yield chunk
        begin += len(chunk)
        if begin >= len(payload):
            return


def _chunk_rows(chunk_bytes: int):
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("response_id", pa.int64()), ("digest", pa.string()), ("payload_bytes", pa.int64()),
                      ("chunk", pa.int32()), ("last", pa.bool_()), ("running_digest", pa.string()), ("data", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for i in range(len(batch)):
                page_id, url, response_id, digest = (batch[name][i].as_py() for name in ("page_id", "url", "response_id", "digest"))
                payload = memoryview(batch["payload"][i].as_buffer() or b"")
                common = (page_id, url, response_id, base32(digest), len(payload))
                if response_id is not None:
                    rows.append((*common, 0, True, base32(digest), b""))
                    continue
                running, done = hashlib.sha1(), 0
                for number, chunk in enumerate(cut_payload(payload, chunk_bytes)):
                    running.update(chunk)
                    done += len(chunk)
                    rows.append((*common, number, done == len(payload), base32(running.digest()), chunk))
                    held += len(chunk)
                    if held >= chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)

    return cut


def payload_chunks(pages: DataFrame, min_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per page and chunk of its payload (``html`` in UTF-8), with the digest of the payload so far.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest
    ``page_id`` keeps the payload; the others have ``response_id`` set to it and one empty chunk.
    A null payload is an empty one, and a page without an id never refers to another.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    named = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    # One row per repeated digest; a digest that very many pages share is combined before the shuffle.
    repeated = named.where(F.length("payload") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1").select("digest", "largest")
    response = F.when(F.col("page_id") != F.col("largest"), F.col("largest"))
    return named.join(repeated, "digest", "left").select("page_id", "url", response.alias("response_id"), "digest", "payload").mapInArrow(
        _chunk_rows(chunk_bytes), _CHUNKS)


def _record_text(at: str) -> Column:
    """A chunk row as the text of its WARC record, from the version line to the end of its block."""
    page_urn = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    here, first, revisit = F.coalesce(page_urn(F.col("page_id")), F.lit("<urn:page:>")), F.col("chunk") == 0, F.col("response_id").isNotNull()
    segmented = ~first | ~F.col("last")
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("payload_bytes")),
                                  F.lit("\r\n"))).otherwise("")
    part = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.col("chunk").cast("string"), F.lit(">"))
    header = F.concat_ws(
        "", F.lit(VERSION_LINE), line("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        line("WARC-Record-ID", F.when(first, here).otherwise(part)), line("WARC-Date", F.lit(at)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", page_urn(F.col("response_id"))),
                                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))),
        F.when(segmented, F.concat(line("WARC-Segment-Number", F.col("chunk") + 1), line("WARC-Running-Digest", F.concat(F.lit("sha1:"), "running_digest")))),
        F.when(~first, line("WARC-Segment-Origin-ID", here)), F.when(segmented & F.col("last"), line("WARC-Segment-Total-Length", F.col("payload_bytes"))),
        F.when(first, line("Content-Type", F.lit("application/http;msgtype=response"))),
        line("Content-Length", F.octet_length(http) + F.length("data")), F.lit("\r\n"))
    return F.concat(header, http, F.col("data").cast("string"))


def write_archives(chunks: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write chunk rows as gzip-compressed WARC 1.1 files under ``path``, all records dated ``date``.

    A payload of one chunk is a response record; further chunks are continuation records. Spark's own
    text writer ends each record and commits the files, so a task that is lost simply runs again.
    """
    chunks.select(_record_text(date).alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``: type, page, response, segment, declared digest and length, and payload bytes."""
    raw = spark.read.option("lineSep", "\n" + VERSION_LINE).text(path).where("value != ''")
    header = F.substring_index("value", RECORD_END, 1)
    field = lambda name, kind: F.nullif(F.regexp_extract("header", f"(?m)^{name}: *{kind}\r?$", 1), F.lit(""))
    body = F.expr("substring(cast(value as binary), octet_length(header) + 5, cast(length as int))")
    http = F.substring_index(F.col("body").cast("string"), RECORD_END, 1)
    records = raw.withColumn("header", header).withColumn("length", field("Content-Length", "([0-9]+)")).withColumn("body", body)
    records = records.select(
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        F.coalesce(field("WARC-Segment-Origin-ID", "<urn:page:([-0-9]*)>"), field("WARC-Record-ID", "<urn:page:([-0-9]*)>")).cast("bigint").alias("page_id"),
        field("WARC-Refers-To", "<urn:page:([-0-9]+)>").cast("bigint").alias("refers_to"),
        field("WARC-Segment-Number", "([0-9]+)").cast("int").alias("segment"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("payload_digest"), "body").withColumn("http", http)
    continued = F.col("record_type") == "continuation"
    return records.select(
        "record_type", "page_id", "refers_to", "segment", "payload_digest",
        F.when(~continued, F.regexp_extract("http", "Content-Length: ([0-9]+)", 1).cast("bigint")).alias("payload_bytes"),
        F.when(continued, F.col("body")).otherwise(F.expr("substring(body, octet_length(http) + 5)")).alias("data"))


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and length of payloads whose chunks arrive in order; only one chunk is held. Copies of a record count one by one."""
    kind = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    current, segment, copies, size, running = None, 0, 0, 0, hashlib.sha1()

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"page_id": current[0], "payload_bytes": size, "payload_digest": base32(running.digest())}] * copies, schema=kind)

    for batch in batches:
        for i in range(len(batch)):
            page, number = (batch["page_id"][i].as_py(), batch["payload_digest"][i].as_py()), batch["segment"][i].as_py()
            if page != current:
                if current is not None:
                    yield finished()
                current, segment, copies, size, running = page, 0, 0, 0, hashlib.sha1()
            copies += number == 1
            if number > segment:
                data = batch["data"][i].as_buffer()
                running.update(data)
                segment, size = number, size + data.size
    if current is not None:
        yield finished()


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per archived page: ``payload_bytes``, ``payload_digest`` computed from the stored bytes, ``record_type`` and ``refers_to``."""
    ship_package(spark)
    records = read_records(spark, path)
    single = records.where("segment is null").select(
        "page_id", F.when(F.col("record_type") == "revisit", F.col("payload_bytes")).otherwise(F.length("data")).cast("bigint").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(base32_text(F.unhex(F.sha1("data")))).alias("payload_digest"),
        "record_type", "refers_to")
    parts = records.where("segment is not null").select("page_id", "payload_digest", "segment", "data")
    joined = parts.repartition("page_id", "payload_digest").sortWithinPartitions("page_id", "payload_digest", "segment").mapInArrow(_join_segments, _PAYLOADS)
    return single.unionByName(joined.select("*", F.lit("response").alias("record_type"), F.lit(None).cast("bigint").alias("refers_to")))


def archive_pages(pages: DataFrame, min_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new folder under the checkpoint folder and read the archives back."""
    path = scratch_path(pages.sparkSession, "warc")
    write_archives(payload_chunks(pages, min_bytes, chunk_bytes), path)
    return archived_pages(pages.sparkSession, path)


def web_page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table and report each page's record; repeated payloads of any size are stored once."""
    return archive_pages(read_corpus_table(spark, folder, "pages"))
