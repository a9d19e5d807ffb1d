"""Web archives as seekable Zstandard bundles.

Pages become WARC records.  Successive records are grouped into frames that
decompress on their own; a bundle ends with a skippable frame that lists their
sizes, so ordinary Zstandard tools read the whole file and a reader that seeks
needs one frame for one record.  An index table maps every record to its
bundle, frame and offset inside the frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.scratch import saved

# Payloads at least this long are stored once and revisited by their copies.
LEAST_REVISITED_BYTES = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# Frames that one task reads back in a large archive.
FRAMES_AT_ONCE = 256
CAPTURED_AT = "1970-01-01T00:00:00Z"

INDEX = ("page_id long, bundle string, frame int, frame_start long, frame_bytes long, record_start long, "
         "record_bytes long")
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _urn(page_id: int | None) -> str:
    return "urn:page:" + ("unknown" if page_id is None else str(page_id))


def _page_of(urn: str) -> int | None:
    page = urn.strip("<>").removeprefix("urn:page:")
    return None if page == "unknown" else int(page)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that only has the payload's headers."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_urn(page_id)}>",
        f"WARC-Date: {CAPTURED_AT}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~-._') if url else _urn(page_id)}",
        f"WARC-Payload-Digest: {digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <{_urn(refers_to)}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that ends a seekable Zstandard file: compressed and full size of each frame."""
    entries = b"".join(struct.pack("<II", packed, full) for packed, full in frames)
    footer = struct.pack("<IBI", len(frames), 0, 0x8F92EAB1)
    return struct.pack("<II", 0x184D2A5E, len(entries) + len(footer)) + entries + footer


def read_seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """Compressed and full size of each frame, from the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != 0x8F92EAB1:
        raise ValueError("not a seekable Zstandard bundle")
    return list(struct.iter_unpack("<II", bundle[-9 - 8 * count:-9]))


def parse_record(frame: bytes, start: int = 0) -> tuple[dict, int]:
    """The record that begins at ``start`` of a full frame, and where the next one begins."""
    head_end = frame.index(b"\r\n\r\n", start)
    fields = dict(line.split(": ", 1) for line in frame[start:head_end].decode().split("\r\n")[1:])
    block = frame[head_end + 4: head_end + 4 + int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    if revisit:
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    record = {
        "page_id": _page_of(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": _page_of(fields["WARC-Refers-To"]) if revisit else None,
        "payload": None if revisit else payload,
    }
    return record, head_end + 8 + len(block)


class BundleWriter:
    """Writes records to seekable bundles in one folder and remembers where each record went."""

    def __init__(self, folder: str):
        self.files, self.folder = FileSystem.from_uri(folder)
        self.stream, self.index, self.packer = None, [], zstandard.ZstdCompressor(level=3)
        self.waiting, self.waiting_bytes = [], 0

    def add(self, page_id: int | None, record: bytes) -> None:
        if self.stream is None:
            # A name of its own for every attempt: a task that runs twice leaves one set of files that no index names.
            self.name, self.frames, self.written = f"{uuid.uuid4().hex}.warc.zst", [], 0
            self.stream = self.files.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        self.waiting.append((page_id, record))
        self.waiting_bytes += len(record)
        if self.waiting_bytes >= FRAME_BYTES:
            self.end_frame()
        if self.written >= BUNDLE_BYTES:
            self.end_bundle()

    def end_frame(self) -> None:
        if not self.waiting:
            return
        packed = self.packer.compress(b"".join(record for _, record in self.waiting))
        start = 0
        for page_id, record in self.waiting:
            self.index.append((page_id, self.name, len(self.frames), self.written, len(packed), start, len(record)))
            start += len(record)
        self.stream.write(packed)
        self.frames.append((len(packed), start))
        self.written += len(packed)
        self.waiting, self.waiting_bytes = [], 0

    def end_bundle(self) -> None:
        if self.stream is not None:
            self.end_frame()
            self.stream.write(seek_table(self.frames))
            self.stream.close()
            self.stream = None

    def take_index(self) -> pd.DataFrame:
        columns = [column.split()[0] for column in INDEX.split(", ")]
        rows, self.index = pd.DataFrame(self.index, columns=columns), []
        return rows.astype({"page_id": "Int64"})


def revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, payload and refers_to.

    Of pages with equal payloads of at least 1000 bytes, the largest page_id
    keeps the payload and the others refer to it.  Pages that share that
    largest page_id all keep theirs.  A NULL html is an empty payload.
    """
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    every = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    copies = saved(
        every.where(F.length("payload") >= LEAST_REVISITED_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "last"),
        "page-copies",
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    return every.join(copies, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as bundles into ``folder``, an existing folder all executors reach; return the record index.

    One record per row, repeated rows included.  Only bundles that the index
    names belong to the archive; a lost task leaves others behind.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = BundleWriter(folder)
        for rows in batches:
            rows = rows.astype({"page_id": "Int64", "refers_to": "Int64"}).astype(object).where(lambda x: x.notna(), None)
            for page_id, url, payload, refers_to in rows.itertuples(index=False):
                writer.add(page_id, record_bytes(page_id, url, bytes(payload), refers_to))
        writer.end_bundle()
        yield writer.take_index()

    return saved(revisits(pages).mapInPandas(write, INDEX), "archive-index")


def read_archive(folder: str, index: DataFrame) -> DataFrame:
    """Every record of an archive: page_id, payload_bytes, payload_digest, record_type, refers_to and payload.

    Each task seeks to its frames and reads nothing else.  Revisits have no
    payload of their own; their size and digest are those of the full payload.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = FileSystem.from_uri(folder)
        unpacker = zstandard.ZstdDecompressor()
        for rows in batches:
            for bundle, start, size in rows.itertuples(index=False):
                with files.open_input_file(f"{base}/{bundle}") as stream:
                    stream.seek(start)
                    frame = unpacker.decompress(stream.read(size))
                records, at = [], 0
                while at < len(frame):
                    record, at = parse_record(frame, at)
                    records.append(record)
                yield pd.DataFrame(records).astype({"page_id": "Int64", "refers_to": "Int64"})

    frames = index.select("bundle", "frame_start", "frame_bytes").distinct()
    # The index is small and would be read by one task, but the frames that it names are the whole archive.
    tasks = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), frames.count() // FRAMES_AT_ONCE)
    return frames.repartition(tasks, "bundle", "frame_start").mapInPandas(read, RECORD)


def read_page(folder: str, entry: dict) -> dict:
    """One record by its index entry, from its frame alone."""
    files, base = FileSystem.from_uri(folder)
    with files.open_input_file(f"{base}/{entry['bundle']}") as stream:
        stream.seek(entry["frame_start"])
        frame = zstandard.ZstdDecompressor().decompress(stream.read(entry["frame_bytes"]))
    return parse_record(frame, entry["record_start"])[0]
