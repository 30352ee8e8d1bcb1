"""WARC archives of pages in which a payload is stored once.

Only record headers are shuffled: by payload digest they find the first page with the same payload, and
the others become revisit records that refer to it. Archives are written by Spark's text sink, which
ends each record with the two line breaks that the format asks for.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from millrace.llm.stored import stored
from millrace.sources.tables import read_table
from millrace.workspace import run_dir

_BREAK = "\r\n"
#: A file is read as one value, so it holds few records, and a large payload has a file of its own.
RECORDS_PER_FILE, LARGE_BYTES = 4_000, 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.arrow_udf(StringType())
def payload_digest(html: pa.Array) -> pa.Array:
    """Base32 SHA-1 of the UTF-8 text."""
    return pa.array([_digest(x.encode()) for x in html.to_pylist()], pa.string())


def resolved_revisits(headers: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of headers (page_id, bytes, digest) whose payload an earlier page has."""
    firsts = headers.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")
    )
    met = headers.where(F.col("bytes") >= least_bytes).join(firsts.where("n > 1"), "digest")
    return met.where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def _record() -> Column:
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(_BREAK * 2),
    )
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s+", "%20")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string")),
    ]
    return F.concat(F.concat_ws(_BREAK, *fields), F.lit(_BREAK * 2), http, body)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Writes a record per page (page_id, url, html) to archive files in a new ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more the least page_id gets the response
    record. A null html is an empty payload; a null url leaves its field out. A page without page_id
    always gets a response record. Rows that share a page_id are pages of their own: each different
    payload is stored, and repeated rows give repeated records.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html")).withColumn("bytes", F.octet_length("html"))
    headers = stored(pages.select("page_id", "bytes", payload_digest("html").alias("digest")), "archive-headers")
    # Read back with its true size, so pages are shuffled only if there are many revisits.
    revisits = stored(resolved_revisits(headers, least_bytes), "archive-revisits")
    records = pages.withColumn("digest", payload_digest("html")).join(revisits, ["page_id", "digest"], "left")
    large = F.col("bytes") > LARGE_BYTES
    sizes = [(~large, RECORDS_PER_FILE)] + ([(large, 1)] if headers.where(large).take(1) else [])
    for size, most in sizes:
        some = records.where(size).select(_record().alias("value"))
        some.write.mode("append").option("maxRecordsPerFile", most).text(folder, lineSep=_BREAK * 2)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    for batch in batches:
        for value in batch.column("content"):
            content, at, rows = value.as_buffer().to_pybytes(), 0, []
            while at < len(content):
                end = content.index(b"\r\n\r\n", at)
                lines = content[at:end].decode().split(_BREAK)[1:]
                field = dict(line.split(": ", 1) for line in lines)
                block = content[end + 4 : end + 4 + int(field["Content-Length"])]
                at = end + 8 + len(block)
                http, _, payload = block.partition(b"\r\n\r\n")
                page, first = (
                    int(x) if (x := field.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
                    for name in ("WARC-Record-ID", "WARC-Refers-To")
                )
                revisit = field["WARC-Type"] == "revisit"
                size = int(http.rsplit(b": ", 1)[1]) if revisit else len(payload)
                digest = field["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else _digest(payload)
                rows.append((page, field.get("WARC-Target-URI"), size, digest, field["WARC-Type"], first, None if revisit else payload))
                if len(rows) == 500 or at >= len(content):
                    types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of archive files: page, address, size and digest of the full payload, type and payload.

    Size and digest of a response come from the payload itself, those of a revisit from its headers.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(
        _parsed,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
    )


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archives all ``pages`` in the shared folder and lists the records read back."""
    folder = run_dir(spark, "archives")
    write_archives(read_table(spark, tables, "pages"), folder)
    return read_archives(spark, folder).drop("url", "payload")
