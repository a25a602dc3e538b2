"""WARC archives of web pages that keep each payload once and refer to it elsewhere."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import new_run_dir, read_table

# Shorter payloads are always stored; a reference would hardly be smaller.
LEAST_SHARED_BYTES = 1000
# Pages per archive file, which bounds what one reading task holds.
FILE_PAGES = 5000
# Bytes of records that a reading task hands on at once.
BATCH_BYTES = 1 << 22
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

READ_BACK = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
             "payload_bytes bigint, payload binary")


def with_record_types(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, payload) with digest, size and the page referred to; other columns are left out.

    Only digests and ids are compared, and payloads then move by page, so that copies of one page don't meet in one task. Of equal payloads of at least
    ``LEAST_SHARED_BYTES`` bytes the largest page id holds the response. Rows that
    repeat this id are responses too, and so are rows without an id.
    """
    hashed = pages.select("page_id", "url", "payload", F.sha1(F.col("payload").cast("binary")).alias("digest"),
                          F.octet_length("payload").cast("bigint").alias("size"))
    headers = hashed.where(f"size >= {LEAST_SHARED_BYTES} and page_id is not null").select("page_id", "digest")
    shared = headers.groupBy("digest").agg(F.min("page_id").alias("least"), F.max("page_id").alias("refers_to")).where("least < refers_to").drop("least")
    revisits = headers.join(shared, "digest").where("page_id < refers_to").distinct()
    return hashed.join(revisits, ["page_id", "digest"], "left")


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def _record(written_at: str) -> Column:
    """A whole WARC record as text, without the two line ends that close it."""
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    # A line end inside a url would start a header of its own.
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))), line("WARC-Date", F.lit(written_at)),
        line("WARC-Target-URI", url), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)), line("WARC-Refers-To", _record_id(F.col("refers_to"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, written_at: str) -> None:
    """Write a gzipped WARC record for each row of ``pages`` (page_id, url, payload) below ``path``.

    A null payload is empty. Records end in two line ends, which is what the
    text writer puts between rows. ``written_at`` is the records' date.
    """
    records = with_record_types(pages.withColumn("payload", F.coalesce("payload", F.lit(""))))
    (records.select(_record(written_at).alias("value")).write.option("lineSep", END)
     .option("compression", "gzip").option("maxRecordsPerFile", FILE_PAGES).text(path))


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a gzipped archive, unpacked piece by piece."""
    unpack, data, at = zlib.decompressobj(31), bytearray(), 0

    def more(least: int) -> bool:
        nonlocal at
        while len(data) < least and at < len(archive):
            data.extend(unpack.decompress(archive[at:at + (1 << 16)]))
            at += 1 << 16
        return len(data) >= least

    while more(1):
        while (end := data.find(b"\r\n\r\n")) < 0:
            if not more(len(data) + 1):
                raise ValueError("an archive ends inside a record's headers")
        headers = dict(line.split(": ", 1) for line in data[:end].decode().split("\r\n")[1:])
        size = end + 4 + int(headers["Content-Length"])
        if not more(size + 4):
            raise ValueError("an archive ends inside a record")
        yield headers, bytes(data[end + 4:size])
        del data[:size + 4]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``; a revisit has no payload of its own."""
    page = lambda record_id: int(re.search(r"-?\d+", record_id)[0]) if record_id else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in READ_BACK.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        rows: list[tuple] = []

        def gathered() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows.clear()
            return batch

        for batch in batches:
            for archive in batch.column(0):
                held = 0
                for headers, block in records_of(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {headers.get('WARC-Record-ID')} doesn't match its digest")
                    rows.append((page(headers.get("WARC-Record-ID")), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                                 page(headers.get("WARC-Refers-To")), digest, int(re.search(rb"Content-Length: (\d+)", http)[1]),
                                 payload if headers["WARC-Type"] == "response" else None))
                    held += len(block)
                    if held > BATCH_BYTES:
                        held = 0
                        yield gathered()
                if rows:
                    yield gathered()

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, READ_BACK)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list the records as read back from the archives."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", F.col("html").alias("payload"))
    path = f"{new_run_dir(spark, 'page_archives')}/warc"
    now = spark.sql("select date_format(now(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    write_archives(pages, path, now)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
