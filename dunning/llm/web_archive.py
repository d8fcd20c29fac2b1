"""Web archives (WARC) whose records are compressed one by one with a dictionary of their own.

Each ``.warc.zst`` file begins with a skippable Zstandard frame that holds the
dictionary, trained on records of that file. Every record is a frame of its
own, so it can be read alone. A page whose payload another page already has is
a revisit record that refers to it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.files import create_file, open_file
from dunning.llm.tables import read_table
from dunning.llm.words import pieces
from dunning.operators.scan import stable, temporary_path

#: Magic of the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
#: Records held back to train a file's dictionary, in bytes; then they are written like the rest.
TRAINING_BYTES = 6 << 20
#: Uncompressed bytes after which a file is closed and the next one begun.
FILE_BYTES = 64 << 20
LEVEL = 3
#: Shorter payloads are never replaced by a reference.
LEAST_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page: dict) -> bytes:
    """A page as one WARC record; ``refers_to`` makes it a revisit without a payload."""
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    # A line break would end the header early; a URL writes it as an escape.
    url = (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page['page_id'])}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha256:{page['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_record_id(page['refers_to'])}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The headers of a record, its payload, and the length and digest of the full payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    full = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "payload_bytes": int(full["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields.get("WARC-Refers-To", "<urn:page:>")),
        "url": fields["WARC-Target-URI"],
        "payload": payload,
    }


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from records spread over the given ones; empty where there is too little to learn from."""
    if len(records) < 16 or sum(map(len, records)) < 8 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, [r[: 1 << 15] for r in records], k=256, d=8).as_bytes()


class ArchiveWriter:
    """Writes records to files of one folder, each with a dictionary from its own first records."""

    def __init__(self, folder: str):
        self.folder, self.held, self.size, self.out = folder, [], 0, None

    def write(self, data: bytes) -> str | None:
        """Take a record; returns the file's URI when that completes one."""
        self.size += len(data)
        if self.out is None:
            self.held.append(data)
            if self.size >= TRAINING_BYTES:
                self._begin()
        else:
            self.out.write(self.compressor.compress(data))
        return self.close() if self.size >= FILE_BYTES else None

    def _begin(self) -> None:
        trained = train_dictionary(self.held)
        self.uri, self.out = create_file(self.folder, ".warc.zst")
        self.out.write(struct.pack("<II", DICTIONARY_MAGIC, len(trained)) + trained)
        self.compressor = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None
        )
        for data in self.held:
            self.out.write(self.compressor.compress(data))
        self.held = []

    def close(self) -> str | None:
        if self.held:
            self._begin()
        if self.out is None:
            return None
        self.out.close()
        self.out, self.size = None, 0
        return self.uri


def read_archive(uri: str) -> Iterator[bytes]:
    """The records of one archive, one at a time."""
    with open_file(uri) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{uri} does not begin with a dictionary")
        trained = file.read(size)
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        one, parts = reader.decompressobj(), []
        while data := file.read(1 << 20):
            while data:
                parts.append(one.decompress(data))
                data = b""
                if one.eof:
                    yield b"".join(parts)
                    data, one, parts = one.unused_data, reader.decompressobj(), []


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ArchiveWriter(folder)
        for batch in batches:
            for piece in pieces(batch, "payload"):
                for page in piece.to_pylist():
                    if done := writer.write(record(page)):
                        yield pa.record_batch({"uri": [done]})
        if done := writer.close():
            yield pa.record_batch({"uri": [done]})

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``.

    The payload is the html in UTF-8, empty for NULL. Of equal payloads of at
    least ``LEAST_REVISIT_BYTES``, the page with the smallest id is the response
    and the others revisit it. A row without an id is archived but never
    referred to. Other columns are not looked at, and an empty table gives no
    file. Returns the archives' ``uri``; files that failed tasks leave in the
    folder are not among them.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    pages = pages.withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
    first = (
        pages.where((F.col("payload_bytes") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers = F.when(F.coalesce(F.col("page_id") != F.col("first_page"), F.lit(True)), F.col("first_page"))
    records = pages.join(first, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", "payload_bytes", refers.alias("refers_to")
    )
    return stable(records.mapInArrow(_write(folder), "uri string"), "archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("url", pa.string()),
            ("payload", pa.binary()),
        ]
    )
    for batch in batches:
        for uri in batch.column("uri").to_pylist():
            rows, size = [], 0
            for data in read_archive(uri):
                rows.append(parse_record(data))
                size += len(data)
                if size >= 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of archives (column ``uri``) back as rows; revisits have an empty ``payload``."""
    return archives.select("uri").repartition(max(1, archives.count())).mapInArrow(
        _read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and report each record as read back from the archives."""
    archives = write_archives(read_table(spark, folder, "pages"), temporary_path(spark, "archives"))
    return read_archives(archives).drop("url", "payload")
