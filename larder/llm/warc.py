"""WARC archives of web captures, written and read with Spark's text source.

Each page becomes three records: a request, a response (or a revisit, where an equal payload is
stored elsewhere) and metadata; request and metadata name the response as concurrent.  Reading
joins the three through those identifiers into one nested row per capture.

A record ends with two line breaks, which are the writer's separator, and starts with the version
line, which is the reader's.  A payload may contain that line, so the reader puts pieces together
until a record has its stated length.  Files are compressed whole and so are never split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import staged
from larder.session import new_run_dir
from larder.tables import load

VERSION = "WARC/1.1\r\n"
#: Payloads of fewer bytes are always stored.
LEAST_REVISIT = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: Column, record_id: Column, date: str, headers: list[Column], block: Column) -> Column:
    """The text of a record, without the line breaks that end it; null headers are left out."""
    return F.concat_ws("\r\n", F.concat(F.lit(VERSION + "WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
                       F.lit(f"WARC-Date: {date}"), *headers,
                       F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")), F.lit(""), block)


def _urn(kind: str, page: Column) -> Column:
    """A record identifier that follows from the page's id, as ``<urn:uuid:...>``."""
    digest = F.md5(F.concat(F.lit(kind + ":"), F.coalesce(page.cast("string"), F.lit(""))))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def write(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", id_col: str = "page_id",
          url_col: str = "url", html_col: str = "html") -> None:
    """Write every page of ``pages`` to compressed WARC files in the new folder ``path``.

    Of pages with equal payloads of LEAST_REVISIT bytes or more, the one with the largest id is
    the response and the others revisit it.  Null payloads are empty, and null addresses are
    left out.  Ids should be unique: repeated rows become repeated records.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), html.alias("html"))
    digests = staged(rows.select("page", F.octet_length("html").alias("size"), F.sha1(F.col("html").cast("binary")).alias("digest")),
                     "payload-digests").where(F.col("size") >= LEAST_REVISIT)
    shared = digests.groupBy("digest").agg(F.max("page").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(shared, "digest").where("page != original").select("page", "original").distinct()

    response, original = _urn("response", F.col("page")), F.col("original")
    uri = F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", ""))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), response)
    head = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    http = "Content-Type: application/http; msgtype="
    records = F.array(
        _record(F.lit("request"), _urn("request", F.col("page")), date, [uri, concurrent, F.lit(http + "request")],
                F.lit("GET / HTTP/1.1\r\n\r\n")),
        _record(F.when(original.isNull(), "response").otherwise("revisit"), response, date,
                [uri, F.when(original.isNotNull(), F.concat(F.lit("WARC-Refers-To: "), _urn("response", original))),
                 F.when(original.isNotNull(), F.lit(f"WARC-Profile: {_PROFILE}")), F.lit(http + "response")],
                F.concat(head, F.when(original.isNull(), F.col("html")).otherwise(""))),
        _record(F.lit("metadata"), _urn("metadata", F.col("page")), date, [concurrent, F.lit("Content-Type: application/warc-fields")],
                F.concat_ws("", F.lit("page-id: "), F.col("page").cast("string"), F.lit("\r\n"))))
    (rows.join(revisits, "page", "left").select(F.explode(records).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record, from the pieces between version lines.

    A record that its file ends before its stated length is given as far as it goes.
    """
    file, held, left = None, [], 0
    headers: dict[str, str] = {}
    for batch in batches:
        for name, piece in zip(batch.column("file").to_pylist(), batch.column("value").cast(pa.binary()).to_pylist(), strict=True):
            if left > 0 and name == file:
                piece = VERSION.encode() + piece
                held.append(piece[:left])
                left -= len(piece)
            else:
                if left > 0:
                    yield headers, b"".join(held)
                file, left = name, 0
                top, _, block = piece.partition(b"\r\n\r\n")
                if not top:
                    continue
                headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in top.decode().split("\r\n"))}
                size = int(headers.get("content-length", 0))
                held, left = [block[:size]], size - len(block)
            if left <= 0:
                yield headers, b"".join(held)
    if left > 0:
        yield headers, b"".join(held)


_COLUMNS = {"type": "warc-type", "record_id": "warc-record-id", "concurrent_to": "warc-concurrent-to",
            "refers_to": "warc-refers-to", "url": "warc-target-uri", "content_type": "content-type"}


def _read(payloads: bool):
    names = [*_COLUMNS, "payload_bytes", "payload_digest", "payload"]

    def run(batches):
        rows, size = [], 0
        for headers, block in _whole_records(batches):
            payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
            keep = payloads or headers.get("warc-type") == "metadata"
            rows.append([headers.get(h) for h in _COLUMNS.values()]
                        + [len(payload), hashlib.sha1(payload).hexdigest(), payload.decode(errors="replace") if keep else None])
            size += len(payload) if keep else 0
            if len(rows) >= 5000 or size > 16_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names).cast(_ARROW)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names).cast(_ARROW)
    return run


_ARROW = pa.schema([(name, pa.string()) for name in _COLUMNS] + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string())])


def read(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``: its headers, payload, payload size and SHA-1.

    Without ``payloads``, only metadata records keep theirs, which saves moving the pages.
    """
    lines = spark.read.option("lineSep", VERSION).text(path).select("value", F.col("_metadata.file_path").alias("file"))
    schema = ", ".join(f"{name} string" for name in _COLUMNS) + ", payload_bytes long, payload_digest string, payload string"
    return lines.mapInArrow(_read(payloads), schema)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture, with nested ``request``, ``response`` and ``metadata``.

    ``response`` is the response or revisit record; the others join it through their concurrent-to
    identifier and are null where missing.  Repeated records of a kind count once.
    """
    fields = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    answers = records.where(F.col("type").isin("response", "revisit")).select("record_id", fields.alias("response"))

    def beside(kind: str) -> DataFrame:
        return records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("record_id")).agg(F.first(fields).alias(kind))

    return (answers.join(beside("request"), "record_id", "left").join(beside("metadata"), "record_id", "left")
            .select("record_id", "request", "response", "metadata"))


def run_warc_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and describe each capture's full payload."""
    path = new_run_dir(spark, "warc") + "/archives"
    write(load(spark, tables_dir, "pages"), path)
    found = staged(captures(read(spark, path, payloads=False)).select(
        "record_id", F.regexp_extract("metadata.payload", r"page-id: (-?\d+)", 1).try_cast("long").alias("page_id"),
        F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("original"),
        "response.payload_bytes", "response.payload_digest"), "warc-captures")
    stored = found.select(F.col("record_id").alias("original"), F.col("page_id").alias("refers_to"),
                          F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
    revisits = found.where("record_type = 'revisit'").join(stored, "original", "left").select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), F.col("full_digest").alias("payload_digest"), "record_type", "refers_to")
    return found.where("record_type = 'response'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to")).unionByName(revisits)
