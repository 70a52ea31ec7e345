"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A table at the end of each
file lists the frames' sizes, in the seekable Zstandard format, and an index maps every
record to its file, its frame and its offset in the frame.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator
from hashlib import sha1
from itertools import accumulate
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.llm.tables import spool

#: Uncompressed bytes after which a frame is closed.
FRAME_BYTES = 1 << 20
#: Bytes of records that a task reads back.
TASK_BYTES = 1 << 25
#: Magic numbers of the seekable format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id string, file string, frame int, offset long, length long"
RECORDS = "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system that every task reaches, and the folder's path on it."""
    if "://" in uri and not uri.startswith("file:"):
        return FileSystem.from_uri(uri)
    return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, revisit: bool, date: str) -> bytes:
    """A WARC/1.1 record: an HTTP response, or a revisit of an equal one without its body."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """The row of one record; a revisit's size and digest are those of the full payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base64.b32encode(sha1(payload).digest()).decode()
    name = lambda field: fields.get(field, "")[len("<urn:page:") : -1] or None
    return name("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], size, digest, name("WARC-Refers-To"), None if revisit else payload


def write_files(folder: str, date: str):
    """For mapInPandas over (page_id, url, html, refers_to, revisit): one archive for each
    task.  A repeated task writes a new file; only the successful one's is in the index."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, sizes, frame, frame_bytes, rows = None, [], [], 0, []
        name = f"pages-{uuid.uuid4().hex}.warc.zst"

        def close() -> None:
            packed = zstandard.compress(b"".join(frame))
            target.write(packed)
            sizes.append((len(packed), frame_bytes))
            frame.clear()

        for batch in batches:
            for page_id, url, html, refers_to, revisit in zip(*[batch[c] for c in ("page_id", "url", "html", "refers_to", "revisit")]):
                if target is None:
                    files, path = open_folder(folder)
                    files.create_dir(path)
                    target = files.open_output_stream(f"{path}/{name}", compression=None)
                data = record(page_id, url, (html or "").encode("utf-8", "replace"), refers_to, revisit, date)
                rows.append((page_id, name, len(sizes), frame_bytes, len(data)))
                frame.append(data)
                frame_bytes += len(data)
                if frame_bytes >= FRAME_BYTES:
                    close()
                    frame_bytes = 0
            yield pd.DataFrame(rows, columns=["page_id", "file", "frame", "offset", "length"])
            rows = []
        if target is not None:
            if frame:
                close()
            table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
            target.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            target.close()

    return write


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder`` and return their
    index: ``page_id`` (as text), ``file``, ``frame``, ``offset``, ``length``.

    Of pages with equal html the one with the smallest id is stored in full and the others
    as revisits of it; rows that repeat that id are stored in full too.  Null html is
    empty.  Pages without an id never stand for others unless all equal ones lack it.
    ``date`` is the capture time.  Other columns are ignored.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")
    hashed = pages.select("page_id", "url", "html", digest)
    firsts = hashed.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull())
    marked = hashed.join(firsts, "digest").select(
        F.col("page_id").cast("string"), "url", "html", F.col("first").cast("string").alias("refers_to"), revisit.alias("revisit")
    )
    return spool(marked.mapInPandas(write_files(folder, date), INDEX), "archive-index")


def read_frames(folder: str):
    """For mapInPandas over the index, sorted by file and frame: each frame is sought,
    read and decompressed once."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_folder(folder)
        source, opened, sizes, starts, current, data = None, None, [], [], None, b""
        for batch in batches:
            out = []
            for name, frame, offset, length in zip(batch["file"], batch["frame"], batch["offset"], batch["length"]):
                if name != opened:
                    source, opened, current = files.open_input_file(f"{path}/{name}"), name, None
                    size = source.size()
                    n, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
                    if magic != SEEKABLE:
                        raise ValueError(f"{name} has no table of frames")
                    sizes = [packed for packed, _ in struct.iter_unpack("<II", source.read_at(8 * n, size - 9 - 8 * n))]
                    starts = [0, *accumulate(sizes)]
                if frame != current:
                    current, data = frame, zstandard.decompress(source.read_at(sizes[frame], starts[frame]))
                out.append(parse(data[offset : offset + length]))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RECORDS.split(", ")])

    return read


def read_archives(index: DataFrame, folder: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The records that ``index`` names, from the archives in ``folder``: ``page_id`` (as
    text), ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``refers_to`` and ``payload`` (null for revisits).

    Frames are dealt out by the size of their records, about ``task_bytes`` to a task: the
    index itself is so small that Spark would give it to a single one."""
    size = index.agg(F.sum("length")).first()[0] or 0
    in_order = index.repartition(1 + size // task_bytes, "file", "frame").sortWithinPartitions("file", "frame", "offset")
    return in_order.mapInPandas(read_frames(folder), RECORDS)
