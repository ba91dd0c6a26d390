"""Web archives (WARC) with dictionary-compressed Zstandard records.

Each task writes one archive.  It trains a Zstandard dictionary on the first
records it gets (``SAMPLE_BYTES`` of them), puts the dictionary into a leading
skippable frame, and compresses every record as a frame of its own, so a
record can be read alone.  Too few or too uniform records give no dictionary;
the frame is then empty.

Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with
the largest id is archived as a response and the others as revisits of it,
without a body.  Tasks write to names of their own, and only archives listed
in the manifest are read: a repeated task leaves an unlisted file behind and
nothing else.

Defined results for odd rows: a null html is an empty payload; a null id or
url is left out of the record and read back as null; repeated rows are
archived each; an empty table gives no archives.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.shared_files import create, locate, new_file, new_folder
from forgepulse.session import table_path

MIN_REVISIT_BYTES = 1000
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
#: Skippable frame that holds the dictionary of the frames after it.
DICTIONARY_MAGIC = 0x184D2A5D

RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: the whole response, or only its header for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for records like these; empty if they are too few or too uniform."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(out, records: Iterator[bytes]) -> int:
    """Write the dictionary frame and one frame for each record; their number."""
    sample, size = [], 0
    for r in records:
        sample.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    dictionary = train_dictionary(sample)
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
    packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    for r in sample:
        out.write(packer.compress(r))
    n = len(sample)
    sample.clear()
    for n, r in enumerate(records, n + 1):
        out.write(packer.compress(r))
    return n


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {k.decode().lower(): v.strip().decode() for k, _, v in (x.partition(b":") for x in lines)}


def read_archive(source) -> Iterator[tuple]:
    """Rows of ``RECORD_SCHEMA`` from an archive; a wrong payload digest is an error."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary frame")
    dictionary = source.read(size)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    stream = io.BufferedReader(unpacker.stream_reader(source, read_across_frames=True), 1 << 18)

    def head() -> list[bytes]:
        return list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))

    page = lambda uri: int(uri[10:-1]) if uri and len(uri) > 11 else None
    while lines := head():
        warc = _fields(lines[1:])
        block = stream.read(int(warc["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = warc["warc-payload-digest"].removeprefix("sha1:")
        whole = warc["warc-type"] == "response"
        if whole and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"payload of {warc['warc-record-id']} doesn't match its digest")
        yield (page(warc["warc-record-id"]), warc.get("warc-target-uri"), int(_fields(http.split(b"\r\n")[1:])["content-length"]),
               digest, warc["warc-type"], page(warc.get("warc-refers-to")), payload if whole else None)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``, the page that holds an equal payload."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1(F.col("html").cast("binary"))))
    large = rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = large.join(kept, "digest").where("page_id <> refers_to").distinct()
    return rows.join(revisits, ["page_id", "digest"], "left").drop("digest")


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` below ``folder``; the manifest (path, records), stored beside the archives."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record(page, url, html.encode(), refers_to) for b in batches
                for page, url, html, refers_to in zip(*(b.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))))
        first = next(rows, None)
        if first is None:
            return
        path = new_file(folder, ".warc.zst")
        with create(path) as out:
            n = write_archive(out, (r for part in ([first], rows) for r in part))
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    with_revisits(pages).mapInArrow(write, "path string, records long").write.parquet(f"{folder}/manifest")
    return spark.read.schema("path string, records long").parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of the listed archives, one task for each archive."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            system, local = locate(path)
            with system.open_input_stream(local) as source:
                rows, size = [], 0
                for row in read_archive(source):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if size > SAMPLE_BYTES or len(rows) >= 10_000:
                        yield pack(rows)
                        rows, size = [], 0
                if rows:
                    yield pack(rows)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and report each record."""
    manifest = write_archives(spark, spark.read.parquet(table_path(root, "pages")), new_folder(spark, "archives"))
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
