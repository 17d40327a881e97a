"""Web archives as Zstandard files: one frame per WARC record, behind a shared dictionary.

An archive begins with a skippable frame that holds the dictionary all later
frames need. Pages with equal content are stored once; the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwright.session import ship_package, workspace

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
SAMPLE_PAGES = 200
SAMPLE_CHARACTERS = 1 << 14
ARCHIVE_BYTES = 1 << 25
CHUNK = 1 << 16
NUMBERED = 1 << 64
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, record_type string, url string, payload_bytes long, payload_digest string, "
                 "refers_to long, payload binary, problem string")


def train_dictionary(samples: list[bytes]) -> bytes:
    """Zstandard dictionary for pages like these; too few of them serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(samples) + b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n")[-DICTIONARY_BYTES:]


def _urn(number: int) -> str:
    return f"<{uuid.UUID(int=number).urn}>"


def format_record(number: int, url: str | None, payload: bytes | None, size: int, digest: str,
                  refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its page but no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _urn(number),
              "WARC-Date": date, "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~|"),
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if refers_to is None:
        block += payload or b""
    else:
        fields |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _number(urn: str | None) -> int | None:
    try:
        value = uuid.UUID((urn or "").strip("<>")).int
    except ValueError:
        return None
    return None if value >= NUMBERED else value - (NUMBERED if value >> 63 else 0)


def parse_record(record: bytes) -> dict:
    """The row of a record; ``problem`` says what is wrong with it, if anything."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    row = dict.fromkeys(("page_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to", "payload", "problem"))
    row |= {"page_id": _number(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"), "refers_to": _number(fields.get("warc-refers-to"))}
    length = fields.get("content-length", "")
    if not head.startswith(b"WARC/1."):
        return row | {"problem": "no WARC header"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"problem": "wrong record length"}
    if row["record_type"] not in ("response", "revisit"):
        return row
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _fields(http).get("content-length", "")
    try:
        digest = base64.b32decode(fields.get("warc-payload-digest", "").removeprefix("sha1:")).hex()
    except ValueError:
        return row | {"problem": "malformed payload digest"}
    if row["record_type"] == "response":
        if size != str(len(payload)):
            return row | {"problem": "wrong payload length"}
        if hashlib.sha1(payload).hexdigest() != digest:
            return row | {"problem": "wrong payload digest"}
        row["payload"] = payload
    return row | {"payload_bytes": int(size) if size.isdecimal() else None, "payload_digest": digest}


def read_archive(source) -> Iterator[dict]:
    """Rows of an archive's records, frame by frame from a binary stream.

    What cannot be decoded ends the archive with one row that names the problem.
    """
    lead = source.read(8)
    magic, size = struct.unpack("<II", lead) if len(lead) == 8 else (0, 0)
    dictionary = source.read(size) if magic == DICTIONARY_MAGIC else b""
    if magic != DICTIONARY_MAGIC or len(dictionary) != size:
        yield parse_record(b"") | {"problem": "no dictionary frame"}
        return
    if dictionary[:4] == zstandard.FRAME_HEADER:
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary, max_output_size=1 << 27)
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    data = source.read(CHUNK)
    while data:
        frame, record = decoder.decompressobj(), []
        while data and not frame.eof:
            try:
                record.append(frame.decompress(data))
            except zstandard.ZstdError as error:
                yield parse_record(b"") | {"problem": f"damaged frame: {error}"}
                return
            data = frame.unused_data if frame.eof else source.read(CHUNK)
        if not frame.eof:
            yield parse_record(b"") | {"problem": "cut-off frame"}
            return
        yield parse_record(b"".join(record))
        data = data or source.read(CHUNK)


def write_archives(pages: DataFrame, folder: str, min_shared_bytes: int = 1000) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives under ``folder``; returns their list (``path, records``).

    Null html is an empty payload. Of pages with equal payloads of at least
    ``min_shared_bytes`` the one with the largest id is stored as a response
    and the others as revisits to it; pages without an id are always responses.
    The list holds only archives of tasks that succeeded, so what a lost
    executor leaves behind is never read.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
            .withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")}))
    origins = (rows.where(F.col("size") >= min_shared_bytes).groupBy("digest", "size")
               .agg(F.max("page_id").alias("origin")))
    refers = F.when(F.col("page_id") != F.col("origin"), F.col("origin"))
    records = (rows.join(origins, ["digest", "size"], "left").withColumn("refers_to", refers)
               .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))))
    sample = (pages.where("html != ''").select(F.substring("html", 1, SAMPLE_CHARACTERS).alias("html"))
              .limit(SAMPLE_PAGES).collect())
    dictionary = train_dictionary([row["html"].encode("utf-8", "replace") for row in sample])
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        encoder = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        path, out, written, count = "", None, 0, 0

        def closed():
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], names=["path", "records"])

        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "size", "digest", "refers_to"))):
                page, url, payload, size, digest, origin = (cell.as_py() for cell in row)
                if out is None:
                    path, written, count = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = store.open_output_stream(f"{base}/{path.rpartition('/')[2]}", compression=None)
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                number = NUMBERED + count if page is None else page % NUMBERED
                record = format_record(number, url, payload, size, digest,
                                       None if origin is None else origin % NUMBERED, date)
                out.write(encoder.compress(record))
                written, count = written + len(record), count + 1
                if written >= ARCHIVE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    listing = workspace(spark, "archives")
    records.mapInArrow(write, "path string, records long").write.parquet(listing)
    return spark.read.parquet(listing)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives listed in ``path``, checked, one row each.

    Columns: ``page_id``, ``record_type``, ``url``, ``payload_bytes``,
    ``payload_digest`` (hex SHA-1), ``refers_to``, ``payload`` (null for
    revisits) and ``problem`` (null for sound records).
    """
    ship_package(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                           ("payload", pa.binary()), ("problem", pa.string())])
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as source:
                    for row in read_archive(source):
                        rows.append(row)
                        held += len(row["payload"] or b"")
                        if held > 1 << 23 or len(rows) == 4096:
                            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    slots = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("path").repartition(max(slots, archives.count()), "path").mapInArrow(read, RECORD_SCHEMA)
