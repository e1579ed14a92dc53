"""WARC archives: write captures, read them back and assemble each transaction.

A capture is three records: the response (or a revisit that points to an equal
earlier payload), the request, and metadata, the last two naming the first as
concurrent. Reading parses every archive on its own and joins the three by that
name into one nested row per capture.

A null page is an empty payload and a null address an empty one. Repeated rows are
captures of their own, of which one has the payload; a missing page id counts as the largest.
A page of any length is archived whole. Archives without request or metadata records give nulls there.
An empty table writes no records and reads back as an empty result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import row_ids, table
from pricewatch.session import fresh_dir

#: A task reads a whole archive, so it holds this many records at most, and a page of over
#: ``LARGE_PAGE`` bytes has an archive to itself.
RECORDS_PER_ARCHIVE = 3_000
LARGE_PAGE = 300_000
#: Bytes of payload that are read from an archive before they are passed on.
READ_BYTES = 16_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "type string, id string, concurrent_to string, refers_to string, uri string, digest string, "
    "payload_bytes long, payload string"
)


def base32_sha1(text: Column) -> Column:
    """Upper-case base-32 SHA-1 of a string's UTF-8 bytes: five hex digits make four signs."""
    digest = F.sha1(text)
    parts = (F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5))
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the final line feed, which the text writer adds."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\n")]
    for name, value in headers:
        lines.append(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")))
    size = F.octet_length(block).cast("string")
    return F.concat(*lines, F.lit("Content-Length: "), size, F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def _name(page_id: str, row: str) -> Column:
    """The identifier of a capture."""
    page = F.coalesce(F.col(page_id).cast("string"), F.lit("none"))
    return F.concat(F.lit("<urn:capture:"), page, F.lit(":"), F.col(row).cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write each row of ``pages(page_id, url, html)`` as a capture into archives under ``folder``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    ``page_id`` is stored and the others revisit it. Only ids and digests are
    compared; the pages go from the table into the archives.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), row_ids(pages.sparkSession).alias("_row"))
    slim = rows.where(F.octet_length("payload") >= least_bytes).select("page_id", "_row", base32_sha1(F.col("payload")).alias("digest"))
    first = slim.groupBy("digest").agg(F.min(F.struct(F.isnull("page_id"), "page_id", "_row")).alias("first"))
    revisits = slim.join(first, "digest").where("_row <> first._row").select("_row", _name("first.page_id", "first._row").alias("earlier"))
    name = _name("page_id", "_row")
    uri = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\x00-\x20]", "%20")
    size = F.octet_length("payload").cast("string")
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    host = F.regexp_extract(uri, r"^[A-Za-z]+://([^/?#]*)", 1)
    path = F.regexp_extract(uri, r"^[A-Za-z]+://[^/?#]*([^#]*)", 1)
    digest = F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", uri)]
    http = ("Content-Type", F.lit("application/http"))
    main = [("WARC-Record-ID", name), *common, ("WARC-Payload-Digest", digest), http]
    beside = lambda part: [("WARC-Record-ID", F.regexp_replace(name, ">$", f":{part}>")), ("WARC-Concurrent-To", name), *common]
    get = F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))
    facts = F.concat(F.lit("pageId: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    revisit = [*main, ("WARC-Refers-To", F.col("earlier")), ("WARC-Profile", F.lit(PROFILE))]
    records = F.array(
        F.when(F.col("earlier").isNull(), _record("response", main, F.concat(answer, F.col("payload"))))
        .otherwise(_record("revisit", revisit, answer)),
        _record("request", [*beside("request"), http], get),
        _record("metadata", [*beside("metadata"), ("Content-Type", F.lit("application/warc-fields"))], facts),
    )
    captured = rows.join(revisits, "_row", "left")
    large = F.octet_length("payload") > LARGE_PAGE
    for some, most in ((~large, RECORDS_PER_ARCHIVE), (large, 3)):
        if most == 3 and rows.where(large).isEmpty():
            continue
        captured.where(some).select(F.explode(records).alias("value")).write.mode("append").option(
            "compression", "gzip").option("maxRecordsPerFile", most).text(folder)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive, in the columns of ``RECORD``, unpacked one after the other."""
    file = io.BytesIO(content)
    data = gzip.GzipFile(fileobj=file) if content[:2] == b"\x1f\x8b" else file
    while line := data.readline():
        if not line.startswith(b"WARC/1."):
            continue
        head = {}
        while (line := data.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.lower()] = value.strip()
        block = data.read(int(head["content-length"]))
        kind, size, payload, digest = head["warc-type"], None, None, head.get("warc-payload-digest")
        if kind in ("response", "revisit"):
            answer, _, body = block.partition(b"\r\n\r\n")
            size = int(answer.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
            if kind == "response":
                size, payload = len(body), body.decode("utf-8", "replace")
                digest = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        elif kind == "metadata":
            payload = block.decode("utf-8", "replace")
        yield (kind, head["warc-record-id"], head.get("warc-concurrent-to"), head.get("warc-refers-to"),
               head.get("warc-target-uri"), digest and digest.removeprefix("sha1:"), size, payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every archive under ``folder``.

    A task holds packed archives of at most one file partition, and few of their records at a time.
    """
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def parse(batches):
        for pdf in batches:
            for content in pdf["content"]:
                held, size = [], 0
                for record in parse_archive(content):
                    held.append(record)
                    size += len(record[-1] or "")
                    if size >= READ_BYTES:
                        yield pd.DataFrame(held, columns=columns)
                        held, size = [], 0
                yield pd.DataFrame(held, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInPandas(parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, its request and its metadata.

    Records are joined by the identifier that the latter two are concurrent to. If
    several of a kind name the same capture, the one with the smallest id is taken.
    """
    main = records.where("type IN ('response', 'revisit')")
    out = main.select("id", F.struct(*main.columns).alias("response"))
    for kind, columns in (("request", ["id", "uri"]), ("metadata", ["id", "payload"])):
        part = records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("id"))
        out = out.join(part.agg(F.min(F.struct(*columns)).alias(kind)), "id", "left")
    return out


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and report how each page is stored."""
    folder = fresh_dir(spark, "archives")
    write_archives(table(spark, root, "pages", "page_id", "url", "html"), folder)
    records = read_archives(spark, folder)
    # The report needs no page bodies, so they are left out before captures are joined.
    facts = F.when(F.col("type") == "metadata", F.col("payload"))
    rows = captures(records.withColumn("payload", facts))
    return rows.select(
        F.regexp_extract("metadata.payload", r"pageId: (-?\d+)", 1).try_cast("long").alias("page_id"),
        "response.payload_bytes", F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.nullif(F.regexp_extract("response.refers_to", r"^<urn:capture:(-?\d+)", 1), F.lit("")).cast("long").alias("refers_to"),
    )
