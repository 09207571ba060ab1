"""WARC archives compressed record by record with Zstandard.

An archive starts with a skippable frame that holds a dictionary, followed by
one frame per record. Reading loads the dictionary, decodes frame after frame
and checks headers, lengths and digests. Writing stores each payload once: of
records with the same payload, the first is a response and the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.text import whole_text

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 16 * 1024
#: Payload bytes from which a task closes an archive and starts the next one.
ARCHIVE_BYTES = 64 << 20
#: Records from which a dictionary is trained, and the most bytes taken from each.
DICTIONARY_RECORDS, DICTIONARY_RECORD_BYTES = 500, 4096
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, "
          "payload binary")


def payload_digest(payload: bytes) -> str:
    """Base-32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _clean(value: str) -> str:
    """A header value on one line."""
    return " ".join(value.split())


def encode_record(page_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC/1.1 record. A revisit keeps the HTTP header with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {_clean(url or '')}",
               f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join([*headers, "", ""]).encode() + block + b"\r\n\r\n"


def decode_record(record: bytes) -> tuple:
    """The fields of :data:`RECORD`. Raises ValueError where header, lengths or digest are wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    length = int(headers.get("content-length", -1))
    if not found or not lines[0].startswith("WARC/") or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"damaged WARC record {headers.get('warc-record-id')}: its header or length is wrong")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
    if kind == "response" and (payload_digest(payload) != digest or sizes != [len(payload)]):
        raise ValueError(f"damaged WARC record {headers.get('warc-record-id')}: its payload is not the one stored")
    page, first = (headers.get(name, "").rpartition(":")[2].rstrip(">") for name in ("warc-record-id", "warc-refers-to"))
    return (int(page) if page else None, headers["warc-target-uri"] or None, kind, digest, sizes[0],
            int(first) if first else None, payload if kind == "response" else None)


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The decoded frames of an archive, one record each."""
    view, at, dictionary = memoryview(archive), 0, None
    if len(view) >= 8 and struct.unpack_from("<I", view)[0] == DICTIONARY_MAGIC:
        size = struct.unpack_from("<I", view, 4)[0]
        stored = bytes(view[8:8 + size])
        if len(stored) != size:
            raise ValueError("the archive ends inside its dictionary")
        if stored[:4] == FRAME_MAGIC:  # the dictionary may itself be compressed
            stored = zstandard.ZstdDecompressor().decompressobj().decompress(stored)
        dictionary, at = zstandard.ZstdCompressionDict(stored), 8 + size
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while at < len(view):
        frame, parts, step = reader.decompressobj(), [], 4096
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            given = view[at:at + step]
            parts.append(frame.decompress(given))
            at += len(given) - len(frame.unused_data)
            step = min(4 * step, 1 << 20)
        yield b"".join(parts)


def write_frames(records: list[bytes]) -> bytes:
    """An archive of the records, with a dictionary trained from the first of them where they are enough."""
    samples = [r[:DICTIONARY_RECORD_BYTES] for r in records[:DICTIONARY_RECORDS]]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too uniform samples
        dictionary = None
    if dictionary is None:
        compressor, frames = zstandard.ZstdCompressor(level=3), []
    else:
        stored = dictionary.as_bytes()
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(stored)) + stored]
    return b"".join(frames + [compressor.compress(record) for record in records])


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload, null where the page itself is stored in full.

    Payloads under ``min_bytes`` are always stored. The search moves digests
    only, so a payload that a third of all pages share costs no more than others.
    """
    payload = F.encode(whole_text("html"), "UTF-8")
    prints = pages.where(F.length(payload) >= min_bytes).select("page_id", F.sha1(payload).alias("digest"))
    first = prints.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = prints.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()
    return pages.join(again, "page_id", "left")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write (page_id, url, html) rows as ``*.warc.zst`` files in a new folder, any that Arrow's file systems reach.

    A null html is an empty payload; a page without an id is stored without one. A task names its archives by its partition
    and moves them into place when complete, so a repeated task replaces its own.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import uuid

        from pyarrow import fs
        from pyspark import TaskContext

        system, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        partition, files, records, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> None:
            name = f"{root}/part-{partition:05d}-{files:05d}.warc.zst"
            hidden = f"{root}/_{uuid.uuid4().hex}"
            with system.open_output_stream(hidden) as out:
                out.write(write_frames(records))
            system.move(hidden, name)

        system.create_dir(root, recursive=True)
        for batch in batches:
            for key, url, html, again in batch[["page_id", "url", "html", "refers_to"]].itertuples(index=False):
                records.append(encode_record(key or "", url, (html or "").encode(), again))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    close()
                    files, records, size = files + 1, [], 0
        if records:
            close()
            files += 1
        yield pd.DataFrame({"files": [files]})

    # Ids travel as text: a column with nulls would reach pandas as floating point.
    ids = {name: F.col(name).cast("string") for name in ("page_id", "refers_to")}
    with_revisits(pages.select("page_id", "url", "html"), min_bytes).withColumns(ids).mapInPandas(write, "files long").agg(
        F.sum("files")).collect()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records (:data:`RECORD`) of every ``*.warc.zst`` file in a folder; revisits have no payload of their own."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in read_frames(archive):
                    rows.append(decode_record(record))
                    size += len(record)
                    if size >= 16 << 20:
                        yield _records(rows, columns)
                        rows, size = [], 0
                yield _records(rows, columns)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("content"))
    return files.mapInPandas(read, RECORD)


def _records(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})
