"""Web archives (WARC 1.1) in which repeated payloads are kept once.

Headers are shuffled by payload digest to find the original response of each
group of equal payloads; every other capture becomes a revisit record that
refers to it.  Records are written with fresh headers as gzip-compressed
archives through Spark's text writer, which reaches any file system Spark
does: a WARC record ends with two line breaks, and that is the writer's
separator.  Reading streams each archive through one small parser, so memory
holds one record at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.session import scratch_path
from streamkit.sources.tables import read_table

END = "\r\n\r\n"
# Below this size a revisit record would take more room than it saves.
LEAST_SHARED_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, record_type string, target_uri string, payload_bytes long, payload_digest string, "
           "refers_to long, payload string")


def record_id(page_id: Column, otherwise: Column) -> Column:
    """A record URI that spells the page id in hexadecimal digits; null ids take digits of ``otherwise``."""
    known = F.lpad(F.hex(page_id.cast("long")), 16, "0")
    digits = F.lower(F.coalesce(known, F.substring(otherwise, 1, 16)))
    kind = F.when(page_id.isNull(), F.lit("-8001-8000-")).otherwise(F.lit("-8000-8000-"))
    return F.concat(F.lit("<urn:uuid:"), F.substring(digits, 1, 8), F.lit("-"), F.substring(digits, 9, 4), kind,
                    F.lit("00000000"), F.substring(digits, 13, 4), F.lit(">"))


def page_of(uri: str | None) -> int | None:
    """The page id that a record URI spells, if it had one."""
    if not uri or "-8000-8000-" not in uri:
        return None
    front, back = uri.removeprefix("<urn:uuid:").rstrip(">").split("-8000-8000-")
    return int.from_bytes(bytes.fromhex(front.replace("-", "") + back[8:]), "big", signed=True)


def resolve_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` to ``page_id, url, html``.

    Of equal payloads of at least ``least_bytes`` the one with the largest
    page id is the response and the others revisit it.  A null page is an
    empty payload.  Rows that repeat the largest id are all responses, as are
    equal payloads of which none has an id.  Only sizes and digests are grouped.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    captured = pages.select(
        "page_id", "url", payload.alias("html"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload.cast("binary")).alias("payload_digest"))
    originals = (
        captured.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return (
        captured.join(originals, "payload_digest", "left")
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisit, F.col("original"))).drop("original")
    )


def write_archives(records: DataFrame, path: str, written_at: datetime | None = None) -> None:
    """Write resolved captures as WARC archives, one gzip file per task."""
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    block = F.concat(http, F.when(F.col("record_type") == "response", F.col("html")).otherwise(""))
    digest = F.col("payload_digest")
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"), digest)),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.when(F.col("record_type") == "revisit", F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(F.col("refers_to").isNotNull(),
               F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("refers_to"), digest))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    )
    (records.withColumn("block", block).select(F.concat(headers, F.lit(END), F.col("block")).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, from an archive's text between double line breaks.

    Line breaks before a header are skipped: an archive whose last page ends in
    one has its last piece cut short, and the separator added to it is left over.
    """
    end, held, size, need, fields = END.encode(), [], 0, 0, None
    for piece in pieces:
        held += (piece, end)
        size += len(piece) + len(end)
        while size and size >= need:
            data = b"".join(held)
            if fields is None:
                data = data.lstrip(b"\r\n")
                at = data.find(end)
                if at < 0:
                    held, size = [data], len(data)
                    break
                fields = _fields(data[:at])
                data = data[at + len(end):]
                need = int(fields["content-length"]) + len(end)
            if len(data) >= need:
                yield fields, data[:need - len(end)]
                data, need, fields = data[need:], 0, None
            held, size = [data], len(data)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the archives back, one row per record.

    Response payloads are measured and hashed anew, and a digest that differs
    from its header stops the read.  Revisit records tell the size and digest
    of the payload they stand for.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for fields, block in parse_records(v.encode() for batch in batches for v in batch["value"]):
            http, _, payload = block.partition(END.encode())
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            revisit = fields["warc-type"] == "revisit"
            if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"damaged record {fields['warc-record-id']}")
            rows.append((
                page_of(fields["warc-record-id"]), fields["warc-type"], fields.get("warc-target-uri"),
                int(_fields(http)["content-length"]) if revisit else len(payload), digest,
                page_of(fields.get("warc-refers-to")), None if revisit or not with_payload else payload.decode()))
            if len(rows) >= 500:
                yield frame(rows)
                rows = []
        if rows:
            yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return spark.read.option("lineSep", END).text(path).mapInPandas(parse, RECORDS)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads kept once, and list the records that the archives hold."""
    path = scratch_path(spark, "archives") + "/warc"
    write_archives(resolve_revisits(read_table(spark, base_dir, "pages")), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
