"""Write web pages as WARC archives in which equal payloads are stored once.

The headers alone are shuffled by payload digest. Of each group of equal payloads
the page with the smallest number keeps its response; the others become
revisit records that refer to it. Reading resolves the revisits again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.common import FREE_SHUFFLES, join_frequent, saved
from cabflow.session import session_conf

RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER_BYTES = 600
HEADER = re.compile(rb"([^:\r\n]+): *([^\r\n]*)\r\n")
FIELDS = "page_id long, url string, record_type string, payload_digest string, refers_to long, payload_bytes long, payload binary"


def payload() -> Column:
    return F.coalesce("html", F.lit("")).cast("binary")


def base32_sha1(content: Column) -> Column:
    """The SHA-1 digest as 32 base32 characters: five bits each, fifteen hex digits at a time."""
    digest = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(digest, begin, n), 16, 32), n * 4 // 5, "0") for begin, n in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, smallest_payload: int = 0) -> DataFrame:
    """The headers of a record for each page: page_id, payload_digest, payload_bytes and refers_to (null for responses).

    ``pages`` has page_id and html; a null html is an empty payload. Payloads under ``smallest_payload`` bytes are never
    revisits. Neither are pages without page_id. Only headers are shuffled, and those of a very common payload never meet in one task.
    """
    headers = saved(pages.select("page_id", base32_sha1(payload()).alias("payload_digest"), F.length(payload()).cast("long").alias("payload_bytes")), "headers")
    large = headers.where(F.col("payload_bytes") >= smallest_payload)
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    found = join_frequent(large, first, ["payload_digest"], headers.count())
    resolved = found.select("page_id", "payload_digest", "payload_bytes", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))
    return resolved.unionByName(headers.where(F.col("payload_bytes") < smallest_payload), allowMissingColumns=True)


def write_archives(pages: DataFrame, path: str, smallest_payload: int = 0, date: str = "2013-01-01T00:00:00Z", archive_bytes: int = 64 << 20) -> None:
    """Write a record for each page to a new folder of WARC files.

    ``pages`` has page_id (unique), url and html; other columns are ignored. A null url is an empty one. Repeated rows give repeated records.
    Every record has the given ``date``. The pages are dealt over files of about ``archive_bytes`` by their ids, however many or large they are.
    """
    headers = saved(resolve_revisits(pages, smallest_payload), "resolved")
    stored = headers.agg(F.sum(HEADER_BYTES + F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0))).first()[0] or 0
    revisits = headers.where("refers_to is not null").select("page_id", "payload_digest", "refers_to").distinct()
    bodies = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"), base32_sha1(payload()).alias("payload_digest"))
    rows = bodies.join(revisits.hint("merge"), ["page_id", "payload_digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    uri = lambda key: F.concat(F.lit("<urn:page:"), F.col(key).cast("string"), F.lit(">"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), uri("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uri("refers_to"), F.lit(f"\r\nWARC-Profile: {PROFILE}"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    one_file_per_task = {"spark.sql.shuffle.partitions": str(stored // archive_bytes + 1), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_conf(pages.sparkSession, one_file_per_task | FREE_SHUFFLES):
        rows.select(F.concat(header, F.lit(RECORD_END), block).alias("value")).write.option("lineSep", RECORD_END).text(path)


def records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, found by their lengths, so payloads may hold anything."""
    at = 0
    while at < len(archive):
        begin = archive.index(b"\r\n\r\n", at) + 4
        head = {k.decode(): v.decode() for k, v in HEADER.findall(archive, archive.index(b"\r\n", at) + 2, begin - 2)}
        end = begin + int(head["Content-Length"])
        body = archive[archive.index(b"\r\n\r\n", begin) + 4 : end]
        number = lambda name: int(head[name][len("<urn:page:") : -1]) if name in head else None
        response = head["WARC-Type"] == "response"
        yield number("WARC-Record-ID"), head["WARC-Target-URI"], head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:"), number("WARC-Refers-To"), len(body) if response else None, body if response else None
        at = end + 4


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Every record of a folder of archives, with the payload's length, also for revisits.

    With ``payloads``, revisits get the payload of the response that they refer to as well. Revisits whose
    response isn't in the folder have a null length and payload. A folder of archives without records gives an empty table.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in FIELDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for archive in batch.column(0):
                columns = list(zip(*records(archive.as_py()), strict=True)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c if payloads or n != "payload" else [None] * len(c), t) for c, n, t in zip(columns, names, types, strict=True)], names=names)

    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, FIELDS)
    found = found if payloads else saved(found.drop("payload"), "records")
    own = ["payload_bytes", *["payload"] * payloads]
    keys = ["refers_to", "payload_digest"]
    revisits = found.where("refers_to is not null").drop(*own)
    originals = found.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", *own).dropDuplicates(keys)
    if payloads:  # too large to broadcast
        resolved = revisits.join(originals, keys, "left")
    else:
        resolved = join_frequent(revisits, revisits.groupBy(*keys).agg(F.count("*").alias("n")).join(originals, keys, "left"), keys, found.count())
    return found.where("refers_to is null").unionByName(resolved).select("page_id", "url", "record_type", "payload_digest", "refers_to", *own)
