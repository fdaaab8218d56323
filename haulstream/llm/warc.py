"""Web archives (WARC 1.1) written and read as chunked record tables.

A payload longer than a chunk becomes a first record and continuation records, so neither side ever
builds a record around a whole long payload. Reading gives one row per chunk with the payload's
length and SHA-256 so far, carried from chunk to chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.llm.tables import read_corpus
from haulstream.session import new_work_dir

#: Ends a header and a record; the text files use it as their line end.
BREAK = "\r\n\r\n"
_END = BREAK.encode()
SCHEMA = ("page_id long, url string, record_type string, refers_to long, chunk int, chunk_bytes long, "
          "payload_bytes long, payload_digest string, last boolean, intact boolean")


def archive_records(pages: DataFrame, smallest_shared: int = 100) -> DataFrame:
    """Payload, digest and record type of every page (page_id, url, html).

    Of pages with equal payloads of at least ``smallest_shared`` bytes, that with the smallest page_id
    is the response and the others revisit it; rows that repeat that page_id are responses too.
    Shorter payloads are always responses. Null html is an empty payload. Pages without a page_id
    come last; if a payload has no other, all its pages are responses.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("payload_digest"))
    first = pages.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"))
    pages = pages.join(first, "payload_digest").withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    revisit = (F.col("payload_bytes") >= smallest_shared) & F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return pages.withColumns({"record_type": F.when(revisit, "revisit").otherwise("response"),
                              "refers_to": F.when(revisit, F.col("first_id"))}).drop("first_id")


def write_archives(records: DataFrame, path: str, chunk_chars: int = 65_536, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``records`` as gzipped WARC files into the new folder ``path``; a payload's chunks stay together, in order."""
    payload = F.col("payload")
    pieces = F.when(F.col("record_type") == "revisit", F.array(F.lit(""))).when(
        F.length(payload) <= chunk_chars, F.array(payload)).otherwise(
        F.regexp_extract_all(payload, F.lit(f"(?s).{{1,{chunk_chars}}}+"), F.lit(0)))  # one pass over a long payload, at constant depth
    records = records.withColumn("pieces", pieces).drop("payload").withColumn("chunks", F.size("pieces"))
    chunk = records.select("*", F.posexplode("pieces").alias("place", "text")).withColumn("chunk", F.col("place") + 1)
    http = F.when(F.col("chunk") == 1, F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit(BREAK)))
    chunk = chunk.withColumn("block", F.concat(F.coalesce(http, F.lit("")), "text"))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    field = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))
    first: Column = F.col("chunk") == 1
    header = F.concat_ws(
        "", F.lit("WARC/1.1"),
        field("WARC-Type", F.when(first, F.col("record_type")).otherwise("continuation")),
        field("WARC-Record-ID", F.when(first, page(F.col("page_id"))).otherwise(F.concat(F.lit("<urn:chunk:"), F.uuid(), F.lit(">")))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        field("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), "payload_digest"))),
        field("WARC-Payload-Length", F.when(first, F.col("payload_bytes"))),
        F.when(F.col("refers_to").isNotNull(), F.concat(
            field("WARC-Refers-To", page(F.col("refers_to"))),
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))),
        F.when(F.col("chunks") > 1, field("WARC-Segment-Number", F.col("chunk"))),
        F.when(~first, field("WARC-Segment-Origin-ID", page(F.col("page_id")))),
        F.when((F.col("chunks") > 1) & (F.col("chunk") == F.col("chunks")), field("WARC-Segment-Total-Length", F.col("payload_bytes"))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("block")))
    chunk.select(F.concat(header, F.lit(BREAK), "block").alias("value")).write.option("lineSep", BREAK).option(
        "compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per chunk of every record in the archives under ``path`` (see SCHEMA).

    ``payload_bytes`` and ``payload_digest`` cover the payload up to that chunk; in the row marked
    ``last`` they cover all of it and ``intact`` tells whether they equal the header's. A revisit has
    one chunk of 0 bytes and the length and digest of the payload it stands for.
    """
    return spark.read.option("lineSep", BREAK).text(path).mapInArrow(_chunk_rows, SCHEMA)


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A gzipped file is read as one ordered stream, so records can be cut by their stated lengths."""
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "int": pa.int32(), "boolean": pa.bool_()}[part.split()[1]]
             for part in SCHEMA.split(", ")]
    stream = _Records()
    for batch in batches:
        rows = [row for piece in batch.column(0) for row in stream.feed(piece.as_py().encode())]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows, strict=True) if rows else [[]] * len(kinds), kinds, strict=True)], names)
    if stream.unfinished():
        raise ValueError("an archive ends within a record")


class _Records:
    """Cuts a stream of archive text into records, holding one chunk at a time."""

    def __init__(self) -> None:
        self._text = bytearray()
        self._header: dict[str, str] | None = None
        self._page: dict[str, str] = {}
        self._digest, self._bytes, self._chunk = hashlib.sha256(), 0, 0

    def unfinished(self) -> bool:
        return self._header is not None or bool(self._text.strip())

    def feed(self, piece: bytes) -> Iterator[tuple]:
        self._text += piece + _END
        while True:
            if self._header is None:
                end = self._text.find(_END)
                if end < 0:
                    return
                lines = self._text[:end].decode().split("\r\n")
                if lines[0] != "WARC/1.1":
                    raise ValueError(f"not a record: {lines[0][:80]!r}")
                self._header = dict(line.split(": ", 1) for line in lines[1:])
                del self._text[: end + len(_END)]
            size = int(self._header["Content-Length"])
            if len(self._text) < size + len(_END):
                return
            block = bytes(self._text[:size])
            del self._text[: size + len(_END)]
            yield self._row(self._header, block)
            self._header = None

    def _row(self, header: dict[str, str], block: bytes) -> tuple:
        if header["WARC-Type"] != "continuation":
            self._page, self._digest, self._bytes, self._chunk = header, hashlib.sha256(), 0, 0
            block = block.partition(_END)[2]  # after the HTTP header
        self._digest.update(block)
        self._bytes += len(block)
        self._chunk += 1
        page, revisit = self._page, self._page["WARC-Type"] == "revisit"
        stated = int(page["WARC-Payload-Length"]), page["WARC-Payload-Digest"].removeprefix("sha256:")
        found = stated if revisit else (self._bytes, self._digest.hexdigest())
        last = revisit or self._bytes == stated[0]
        number = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
        return (number(page["WARC-Record-ID"]), page.get("WARC-Target-URI"), page["WARC-Type"], number(page.get("WARC-Refers-To")),
                self._chunk, len(block), *found, last, found == stated if last else None)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored page, read the archives back and return what they say of each page."""
    path = new_work_dir(spark, "warc")
    write_archives(archive_records(read_corpus(spark, tables_dir, "pages")), path)
    return read_archives(spark, path).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")
