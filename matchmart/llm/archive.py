"""Web archives as seekable Zstandard bundles.

WARC records are grouped into frames that decompress on their own. A table of the frames'
sizes closes each bundle, and an index maps each record to its frame and its place there, so
one record can be read without the rest of the bundle.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.common import stored
from matchmart.session import fresh_dir

#: Zstandard's skippable frame that holds a seek table, and the number that ends it.
SEEK_FRAME, SEEK_END = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, bundle string, frame_start long, frame_size long, record_start long, record_size long"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer for frames given as (compressed size, size)."""
    entries = b"".join(struct.pack("<II", *frame) for frame in frames)
    body = entries + struct.pack("<IBI", len(frames), 0, SEEK_END)
    return struct.pack("<II", SEEK_FRAME, len(body)) + body


def read_seek_table(tail: bytes) -> list[tuple[int, int]]:
    """Frames as (start, compressed size) from the end of a bundle."""
    count, _, end = struct.unpack("<IBI", tail[-9:])
    if end != SEEK_END:
        raise ValueError("the bundle does not end with a seek table")
    sizes = struct.iter_unpack("<II", tail[-9 - 8 * count : -9])
    frames, start = [], 0
    for packed, _ in sizes:
        frames.append((start, packed))
        start += packed
    return frames


def warc_record(page: dict, date: str) -> bytes:
    """A response record, or a revisit record when the page refers to another."""
    revisit = page["refers_to"] is not None
    block = _HTTP if revisit else _HTTP + (page["payload"] or b"")
    name = lambda page_id: f"<urn:page:{'' if page_id is None else page_id}>"
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Payload-Length": page["payload_bytes"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": name(page["refers_to"])}
    lines = "".join(f"{key}: {value}\r\n" for key, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def with_references(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add payload, its size and digest, and the page that a repeated payload refers to.

    Of pages with equal payloads of at least ``least_bytes`` bytes, all but the one with the
    smallest id refer to it. The first page of each repeated payload is found by an aggregate,
    so a payload that many pages share is not gathered in one task.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    full = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)}
    )
    large = full.where(F.col("payload_bytes") >= least_bytes)
    firsts = large.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    repeats = (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    return full.join(firsts.drop("copies"), "payload_digest", "left").withColumn("refers_to", F.when(repeats, F.col("first")))


def _open(folder: str) -> tuple[FileSystem, str]:
    scheme, colon, rest = folder.partition(":")
    uri = f"{scheme}://{rest}" if colon and not rest.startswith("//") else folder
    return FileSystem.from_uri(uri)


def write_bundles(
    spark: SparkSession,
    pages: DataFrame,
    folder: str,
    date: str,
    least_bytes: int = 100,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder`` and return the index.

    ``folder`` is shared storage that every executor reaches through pyarrow. A frame closes
    after ``frame_bytes`` bytes of records, a bundle after ``bundle_bytes``. A bundle that a
    lost task left behind is in no index row and so is never read. ``date`` is the capture
    time, as in ``2024-01-31T00:00:00Z``. NULL html is an empty payload; a repeated row gives
    a record for each copy; no pages give no bundles.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        storage, root = _open(folder)
        storage.create_dir(root, recursive=True)
        records = (warc_record(page, date) for batch in batches for page in batch.to_pylist())
        record = next(records, None)
        while record is not None:
            name, frames, position, index = f"{uuid.uuid4().hex}.warc.zst", [], 0, []
            with storage.open_output_stream(f"{root}/{name}", compression=None) as out:
                while record is not None and position < bundle_bytes:
                    frame, rows = bytearray(), []
                    while record is not None and len(frame) < frame_bytes:
                        headers, _ = parse_record(record[: record.index(b"\r\n\r\n") + 4])
                        rows.append((_page(headers["WARC-Record-ID"]), len(frame), len(record)))
                        frame += record
                        record = next(records, None)
                    packed = compressor.compress(bytes(frame))
                    out.write(packed)
                    index += [(page_id, name, position, len(packed), start, size) for page_id, start, size in rows]
                    frames.append((len(packed), len(frame)))
                    position += len(packed)
                out.write(seek_table(frames))
            types = [pa.int64(), pa.string(), *[pa.int64()] * 4]
            names = [field.split()[0] for field in _INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), types)], names)

    columns = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to"]
    return stored(spark, with_references(pages, least_bytes).select(*columns).mapInArrow(write, _INDEX), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names: one row each, in the form the archive holds.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload`` (NULL for revisits), and
    the full payload's ``payload_bytes`` and ``payload_digest``, taken from the payload
    itself for responses. Each frame is fetched once, whatever else the bundle holds.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _open(folder)
        decompressor, at, frame = zstandard.ZstdDecompressor(), None, b""
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                for entry in batch.slice(start, 500).to_pylist():
                    if at != (entry["bundle"], entry["frame_start"]):
                        at = entry["bundle"], entry["frame_start"]
                        with storage.open_input_file(f"{root}/{at[0]}") as bundle:
                            frame = decompressor.decompress(bundle.read_at(entry["frame_size"], at[1]))
                    headers, payload = parse_record(frame[entry["record_start"] : entry["record_start"] + entry["record_size"]])
                    revisit = headers["WARC-Type"] == "revisit"
                    rows.append(
                        {
                            "page_id": _page(headers["WARC-Record-ID"]),
                            "record_type": headers["WARC-Type"],
                            "refers_to": _page(headers["WARC-Refers-To"]) if revisit else None,
                            "payload": None if revisit else payload,
                            "payload_bytes": int(headers["WARC-Payload-Length"]) if revisit else len(payload),
                            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:")
                            if revisit
                            else hashlib.sha256(payload).hexdigest(),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload", pa.binary()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
        ]
    )
    frames = index.repartition("bundle", "frame_start").sortWithinPartitions("bundle", "frame_start", "record_start")
    return frames.mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
    )


def archive_folder(spark: SparkSession) -> str:
    """A new folder for bundles in the session's shared checkpoint folder."""
    return fresh_dir(spark, "archive")
