"""Web archives without repeated payloads.

Pages are written as WARC records. Where several pages have the same payload, one keeps it as a
response record and the others become revisit records that refer to it. Reading resolves revisits back
to the response they stand for.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.common import shared_side
from odflow.session import RoundTables, fresh_dir
from odflow.sources.tables import read_table

# Smaller payloads are cheaper to repeat than to refer to.
MIN_SHARED_BYTES = 100
RECORDS_PER_FILE = 4096
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"


def _record_id(page_id: Column, digest: Column) -> Column:
    key = F.md5(F.concat_ws(" ", F.coalesce(page_id.cast("string"), F.lit("none")), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_shared_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write every row of ``pages (page_id, url, html)`` as a record of gzipped WARC files in ``path``.

    Of equal payloads of at least ``min_shared_bytes``, the page with the smallest id keeps the
    response. A null html is an empty payload and a null url ``about:blank``; rows without
    page_id are archived without one. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    headers = hashed.where(F.octet_length("html") >= min_shared_bytes).select("page_id", "digest")
    shared = RoundTables(pages.sparkSession, "payloads").keep(
        headers.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null").drop("n")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    http = F.lit(END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=UTF-8", "", ""]))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    address = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    line = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit(END))
    record = F.concat(
        F.lit("WARC/1.1" + END),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", _record_id(F.col("first"), F.col("digest"))))).otherwise(""),
        F.coalesce(line("Page-ID", F.col("page_id").cast("string")), F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END),
        block,
    )
    # A record ends with two line ends, which the text writer puts after each row.
    writer = hashed.join(shared_side(shared, 128), "digest", "left").select(record.alias("value")).write
    writer.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record of an uncompressed WARC stream."""
    while version := archive.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while (header := archive.readline()).strip():
            name, _, value = header.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"]))


def read_archive(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of gzipped WARC files in ``path``, one row each.

    Returns ``(record_id, record_type, page_id, url, refers_to_record, payload_bytes, payload_digest)``, and
    ``payload`` if asked for. Size and digest are taken from the payload read, so those of a revisit are
    those of its own, empty one; :func:`resolved_records` fills them in. A file is one task's work.
    """
    schema = "record_id string, record_type string, page_id long, url string, refers_to_record string, payload_bytes long, payload_digest string"
    names = [c.split()[0] for c in schema.split(", ")] + ["payload"] * payloads

    def rows(content: bytes) -> Iterator[tuple]:
        with gzip.GzipFile(fileobj=io.BytesIO(content)) as archive:
            for headers, block in parse_records(archive):
                payload = block.partition(b"\r\n\r\n")[2]
                page_id = int(headers["page-id"]) if "page-id" in headers else None
                known = headers["warc-record-id"], headers["warc-type"], page_id, headers.get("warc-target-uri"), headers.get("warc-refers-to")
                yield (*known, len(payload), hashlib.sha256(payload).hexdigest(), *[payload] * payloads)

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                held, size = [], 0
                for row in rows(content):
                    held.append(row)
                    size += row[5] if payloads else 1
                    if size > (16 << 20 if payloads else 10_000):
                        yield _frame(held, names)
                        held, size = [], 0
                yield _frame(held, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(parse, schema + ", payload binary" * payloads)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    frame["page_id"] = frame["page_id"].astype("Int64")
    return frame


def resolved_records(records: DataFrame) -> DataFrame:
    """``records`` of :func:`read_archive` with each revisit's payload size and digest taken from its response.

    Adds ``refers_to``, the response's page_id, null for responses. A revisit whose response is missing
    from the records keeps null size and digest.
    """
    responses = (
        records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.first("page_id").alias("refers_to"), F.first("payload_bytes").alias("full_bytes"), F.first("payload_digest").alias("full_digest"))
    )
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(responses, "refers_to_record", "left")
    own = records.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long"))
    return own.unionByName(revisits.withColumnsRenamed({"full_bytes": "payload_bytes", "full_digest": "payload_digest"}))


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages without repeated payloads, then read the archive back."""
    path = fresh_dir(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    records = RoundTables(spark, "records").keep(read_archive(spark, path))
    return resolved_records(records).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
