"""Web archives (WARC 1.1) that hold every payload once.

Pages with equal payloads share one ``response`` record; the others are ``revisit``
records that refer to it. Only headers take part in finding them. The archives are
written and read with Spark's text files: a record ends with two line ends, so these
serve as the separator, and the lengths in the headers put together what they divide
inside a payload.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import corpus_table, small_side, stored
from carelake.sources.storage import shared_folder

END = "\r\n\r\n"
#: Smaller payloads are always stored in full; a reference would save nothing.
LEAST_SHARED = 100
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COLUMNS = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes bigint, payload string"


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field without value is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in fields))


def _name(page: Column) -> Column:
    """The record id of a page."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write one record per row of ``pages`` into gzipped archives in a new ``folder``.

    Of the rows with equal payloads of ``LEAST_SHARED`` bytes or more, the one with the
    smallest id holds the payload. Rows that repeat this id hold it too. A null payload
    is empty; a null id gives a record without a usable name, which is never referred to.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload"))
    shared = pages.where(f"bytes >= {LEAST_SHARED}").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages"))
    shared = small_side(stored(shared.where("pages > 1 and first is not null").select("digest", "first"), "shared_payloads"))

    records = pages.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.col("first").isNotNull())
    response = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes"))), F.lit("\r\n"))
    block = F.concat(response, F.when(revisit, "").otherwise(F.col("payload")))
    head = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _name(F.col("id"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisit, _name(F.col("first")))),
        ("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block)),
    )
    records.select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), block)).write.option("lineSep", END).option("compression", "gzip").text(folder)


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of archives that were split at ``END``."""
    end, waiting, headers = END.encode(), bytearray(), None
    for piece in pieces:
        waiting += piece + end
        while True:
            if headers is None:
                while waiting[:2] == b"\r\n":
                    del waiting[:2]
                size = waiting.find(end)
                if size < 0:
                    break
                lines = waiting[:size].decode().split("\r\n")[1:]
                headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
                del waiting[: size + len(end)]
            size = int(headers["content-length"])
            if len(waiting) < size + len(end):
                break
            yield headers, bytes(waiting[:size])
            del waiting[: size + len(end)]
            headers = None


def _page(name: str | None) -> str | None:
    return name.removeprefix("<urn:page:").removesuffix(">") or None if name else None


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record in the archives of a folder.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of a
    revisit; ``payload`` is null for revisits. A damaged payload is an error.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for headers, block in parse_records(piece.as_buffer().to_pybytes() for batch in batches for piece in batch.column(0)):
            response, _, payload = block.partition(END.encode())
            digest, kind = headers["warc-payload-digest"].removeprefix("sha256:"), headers["warc-type"]
            if kind == "response" and sha256(payload).hexdigest() != digest:
                raise ValueError(f"the payload of {headers['warc-record-id']} does not match its digest")
            length = int(response.decode().lower().rpartition("content-length: ")[2].partition("\r\n")[0])
            text = payload.decode() if with_payload and kind == "response" else None
            rows.append((_page(headers["warc-record-id"]), kind, _page(headers.get("warc-refers-to")), headers.get("warc-target-uri"), digest, length, text))
            size += len(payload) if with_payload else 0
            if len(rows) >= 10_000 or size > 16 << 20:
                yield _records(rows)
                rows, size = [], 0
        if rows:
            yield _records(rows)

    return spark.read.option("lineSep", END).text(folder).mapInArrow(parse, _COLUMNS)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.string()]
    names = [field.split()[0] for field in _COLUMNS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into archives and describe the records read back from them."""
    pages = corpus_table(spark, root, "pages")
    folder = shared_folder(spark, "llm/archives")
    write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, folder, with_payload=False).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
