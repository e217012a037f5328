"""Write web captures to WARC archives, each payload once, and read them back.

The digests of all payloads are shuffled as headers; the capture with the
smallest id of each payload becomes the response, all others revisit records that
refer to it. Archives are text files compressed by Spark's own writer, whose line
end is the last byte of each record, so they can lie in any store it writes to.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwindow.llm.common import shuffle_files_freed, stored
from shopwindow.session import scratch_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = ("record_id string, capture_id bigint, record_type string, target_uri string, payload_digest string, "
           "refers_to string, payload_bytes bigint, payload binary")
_LAST = (1 << 63) - 1


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of bytes in bare upper-case base32, as WARC headers write it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(*parts: Column) -> Column:
    text = F.concat_ws("\n", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(text), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """One header line; nothing if the value is null. Line breaks inside a value would end it early."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", "%0A"),
                               F.lit("\r\n")), F.lit(""))


def write_archives(captures: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write every row of ``captures`` (``capture_id``, ``target_uri``, ``payload``) as one WARC record.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is a response; the others are revisits without a payload.
    Smaller payloads are always responses. A null payload is empty; a null id
    counts as larger than all others; of repeated rows one is the response.
    """
    captures = captures.select(
        F.col("capture_id").cast("bigint"), F.col("target_uri").cast("string"),
        F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload")).withColumns({
            "digest": base32_sha1(F.col("payload")), "rank": F.coalesce("capture_id", F.lit(_LAST))})
    head = F.struct("rank", F.coalesce("target_uri", F.lit("")).alias("uri"))
    headers = captures.where(F.octet_length("payload") >= least_bytes).groupBy("digest", head.alias("head")).agg(
        F.count(F.lit(1)).alias("n"))
    firsts = headers.groupBy("digest").agg(
        F.min(F.struct("head", "n")).alias("first"), F.sum("n").alias("captures")).where("captures > 1")
    firsts = stored(firsts.select("digest", F.col("first.head").alias("first"), F.col("first.n").alias("ties")),
                    "first-captures")
    joined = captures.join(firsts, "digest", "left")
    is_first = F.col("first").isNull() | (F.col("first") == head)
    tied = is_first & (F.coalesce("ties", F.lit(1)) > 1)
    again = F.row_number().over(Window.partitionBy("digest").orderBy("rank")) > 1
    records = joined.where(~tied).withColumn("revisits", ~is_first).union(
        joined.where(tied).withColumn("revisits", again))

    own = _record_id(F.col("rank"), F.coalesce("target_uri", F.lit("")), F.col("digest"))
    first = _record_id(F.col("first.rank"), F.col("first.uri"), F.col("digest"))
    revisits = F.col("revisits")
    only = lambda value: F.when(revisits, value)
    text = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.when(revisits, F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).otherwise(own)),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("target_uri")),
        _header("WARC-Capture-ID", F.col("capture_id")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", only(first)), _header("WARC-Profile", only(F.lit(PROFILE))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", F.when(revisits, 0).otherwise(F.octet_length("payload") + len(HTTP_HEAD))),
        F.lit("\r\n"),
        F.when(revisits, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), F.col("payload").cast("string"))),
        F.lit("\r\n\r"))
    with shuffle_files_freed(captures.sparkSession):
        records.select(text.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def _inflated(data: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    """The content of a gzip file of any number of members, piece by piece."""
    while data:
        member, at = zlib.decompressobj(31), 0
        while at < len(data) and not member.eof:
            yield member.decompress(data[at:at + step])
            at += step
        data = member.unused_data + data[at:]


def parsed_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each WARC record in a stream."""
    buffer = bytearray()
    for piece in pieces:
        buffer += piece
        begin = 0
        while (end := buffer.find(b"\r\n\r\n", begin)) >= 0:
            version, *lines = buffer[begin:end].decode("utf-8", "replace").split("\r\n")
            if not version.startswith("WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
            stop = end + 4 + int(headers["content-length"])
            if len(buffer) < stop + 4:
                break
            yield headers, bytes(buffer[end + 4:stop])
            begin = stop + 4
        del buffer[:begin]
    if buffer:
        raise ValueError("the archive ends inside a record")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives in a folder, payload digests verified."""
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = [{"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[c.split()[1]]
             for c in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for headers, block in parsed_records(_inflated(content.as_py())):
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    payload = None
                    if headers["warc-type"] == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"payload of {headers['warc-record-id']} doesn't match its digest")
                    number = headers.get("warc-capture-id")
                    rows.append((headers["warc-record-id"], number and int(number), headers["warc-type"],
                                 headers.get("warc-target-uri"), digest, headers.get("warc-refers-to"),
                                 None if payload is None else len(payload), payload if payloads else None))
                    held += len(payload or b"") if payloads else 100
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, RECORDS)


def resolved(records: DataFrame) -> DataFrame:
    """``records`` with the size of what revisits stand for, and ``original_id``, the capture they refer to."""
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("capture_id").alias("original_id"),
        F.col("payload_bytes").alias("original_bytes"))
    used = records.where("record_type = 'revisit'").select("refers_to").distinct()
    return records.join(originals.join(used, "refers_to", "left_semi"), "refers_to", "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")


def page_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the HTML of all pages and tell from the archives how each page is kept."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    path = scratch_path(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("capture_id"), F.col("url").alias("target_uri"),
                                F.col("html").alias("payload")), path)
    found = resolved(stored(read_archives(spark, path, payloads=False), "archive-index"))
    return found.select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("original_id").alias("refers_to"), F.col("target_uri").alias("url"))
