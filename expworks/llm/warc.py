"""WARC archives compressed record by record with a shared Zstandard dictionary.

Every file begins with a skippable frame that holds the dictionary, built from a sample of
the records; each record follows as a Zstandard frame of its own, so one record can be read
without the others. Spark's text writer puts the frames into files, which gives the archive
atomic commits and any file system that Spark can write to. The writer's line separator is
a skippable frame with random letters, new for every archive: readers of the format pass over
it, Spark's text reader splits large archives at it, and no page can hold it, not even a page
that holds another archive. It stands behind the dictionary of every file, where the reader
finds it.

A payload of at least ``smallest`` bytes is stored once, in the response with the smallest
page id; other records with the same payload become revisits that name it. Only the digests
are grouped, and only pages with repeated payloads take part in a join.

Defined results: a null payload is empty; a page without URL is archived under its record
id; rows that repeat the smallest page id of a payload are all responses.
"""

from __future__ import annotations

import re
import secrets
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.llm.tables import written
from expworks.session import fresh_dir
from expworks.sources.tables import load

DICTIONARY_FRAME = struct.pack("<I", 0x184D2A5D)
SEPARATOR_LETTERS = 16
SEPARATOR_START = struct.pack("<II", 0x184D2A50, SEPARATOR_LETTERS)  # ASCII bytes, so it can begin a line separator
DICTIONARY_BYTES = 64 * 1024
SAMPLE_RECORDS, SAMPLE_LENGTH = 500, 32 * 1024  # bounds of the records the dictionary is built from
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, record_type string, refers_to long, url string, payload_digest string, payload_bytes long, payload binary"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response."""
    name = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or f"urn:page:{name}")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
        payload = b""
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of RECORD from one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = {k: re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To")}
    number = {k: int(m[1]) if m else None for k, m in page.items()}
    whole = fields["WARC-Type"] == "response"
    url = fields["WARC-Target-URI"]
    return {"page_id": number["WARC-Record-ID"], "record_type": fields["WARC-Type"], "refers_to": number["WARC-Refers-To"],
            "url": None if url.startswith("urn:page:") else url, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if whole else None}


def with_references(pages: DataFrame, smallest: int) -> DataFrame:
    """pages(page_id, url, payload) with payload_digest and refers_to, null for responses."""
    told = pages.withColumn("payload_digest", F.sha2("payload", 256))
    large = told.filter(F.octet_length("payload") >= smallest).groupBy("payload_digest")
    repeated = large.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = written(repeated.select(F.col("payload_digest").alias("_digest"), "first"), "repeated-payloads")
    later = F.when(F.col("first") != F.coalesce("page_id", F.lit(-1)), F.col("first"))
    return told.join(repeated, F.col("payload_digest") == F.col("_digest"), "left").withColumn("refers_to", later).drop("_digest", "first")


def write_archive(pages: DataFrame, path: str, smallest: int = 100) -> None:
    """Archive pages(page_id, url, html) into a new folder of dictionary-compressed WARC files."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id")).limit(SAMPLE_RECORDS)
    sample = rows.join(F.broadcast(chosen), "page_id").select("page_id", "url", F.substring("payload", 1, SAMPLE_LENGTH).alias("payload"))
    date = pages.sparkSession.range(1).select(F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    samples = [record(r.page_id, r.url, bytes(r.payload), "0" * 64, None, date) for r in sample.limit(2 * SAMPLE_RECORDS).collect()]
    dictionary = build_dictionary(samples)
    separator = SEPARATOR_START.decode() + secrets.token_hex(SEPARATOR_LETTERS // 2)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        first = [DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary]
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                packed = [compressor.compress(record(*row, date)) for row in zip(*(c.to_pylist() for c in part.columns))]
                yield pa.RecordBatch.from_arrays([pa.array(first + packed, pa.binary())], ["frame"])
                first = []

    ready = with_references(rows, smallest).select("page_id", "url", "payload", "payload_digest", "refers_to")
    ready.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.option(
        "lineSep", separator).text(path)


def leading_frames(spark: SparkSession, path: str) -> tuple[bytes, str] | None:
    """The dictionary and the separator that every file of an archive begins with; None for an empty archive."""
    file = spark.read.format("binaryFile").load(path).filter("length > 0").select("path").first()
    if file is None:
        return None
    place = spark._jvm.org.apache.hadoop.fs.Path(file.path)
    stream = place.getFileSystem(spark._jsc.hadoopConfiguration()).open(place)
    try:
        size = struct.unpack("<I", bytes(stream.readNBytes(8))[4:])[0]
        dictionary = bytes(stream.readNBytes(size))
        return dictionary, bytes(stream.readNBytes(len(SEPARATOR_START) + SEPARATOR_LETTERS)).decode()
    finally:
        stream.close()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive folder, see RECORD; revisits have no payload of their own."""
    found = leading_frames(spark, path)
    if found is None:
        return spark.createDataFrame([], RECORD)
    dictionary, separator = found
    rows = spark.read.option("lineSep", separator).text(path).select(F.col("value").cast("binary").alias("frame"))
    leading = F.substring("frame", 1, 4) == F.lit(bytearray(DICTIONARY_FRAME))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                yield pa.RecordBatch.from_pylist([parse(reader.decompress(f)) for f in part.column(0).to_pylist()], schema=fields)

    fields = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    return rows.filter(~leading).mapInArrow(records, RECORD)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and tell what each record holds."""
    path = fresh_dir(spark, "warc")
    write_archive(load(spark, data_dir, "pages"), path)
    own = F.col("payload").isNotNull()
    return read_archive(spark, path).select(
        "page_id", F.when(own, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(own, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")
