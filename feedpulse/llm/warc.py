"""WARC archives: writing, normalising whole-file gzip streams, and reading by an offset index.

A page set is written as archives that are each one gzip stream. The normaliser inflates
such a stream once, from start to end, and writes every record as a gzip member of its
own with a sidecar index of offsets, so that single records can be read later.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.tables import keep

NAMES = re.compile(r"[^/]+$")
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_URN = "urn:page:"
INDEX = "archive string, offset bigint, length bigint, record_id bigint, record_type string, refers_to bigint"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file named by a URI or an absolute path."""
    return fs.FileSystem.from_uri(path)


class whole_file:
    """A new file that appears under its name only when it is complete, so that a retried task does no harm."""

    def __init__(self, path: str):
        self.system, self.path = opened(path)
        self.part = f"{self.path}.{uuid.uuid4().hex}.part"

    def __enter__(self):
        self.stream = self.system.open_output_stream(self.part, compression=None)
        return self.stream

    def __exit__(self, failed, *_):
        self.stream.close()
        if failed:
            self.system.delete_file(self.part)
        else:
            self.system.move(self.part, self.path)


def record(page_id: int, url: str | None, payload: bytes | None, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names an earlier response."""
    block = HTTP + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_URN}{page_id}>",
        f"WARC-Target-URI: {re.sub(r'\s', '%20', url or '')}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_URN}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(stream) -> tuple[dict[str, str], bytes] | None:
    """Headers and block of the next record; null at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    headers = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip()
    return headers, stream.read(int(headers["content-length"]))


def page_of(urn: str | None) -> int | None:
    return int(urn.strip("<>").removeprefix(RECORD_URN)) if urn else None


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Pages (page_id, url, html) with ``payload``, ``digest`` and ``refers_to``.

    Of equal payloads of at least ``least_bytes`` that with the smallest page_id is the
    response, and the others refer to it. A null html is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.dropna(subset=["page_id"]).select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= least_bytes
    # Stored first: the join below then has plain shuffles on both sides, and a digest that
    # very many pages share is split among tasks.
    firsts = pages.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = keep(firsts.where("n > 1").select("digest", "first"), "warc-firsts")
    marked = pages.join(firsts, "digest", "left")
    return marked.select("page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def write_archives(records: DataFrame, folder: str, max_mb: int = 64) -> DataFrame:
    """Write marked pages to ``folder`` as archives of one gzip stream each; returns their paths.

    A new archive begins after ``max_mb`` of records.
    """
    system, path = opened(folder)
    system.create_dir(path)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["task"], batch["page_id"], batch["url"], batch["payload"], batch["digest"], batch["refers_to"].astype("Int64")))
        first, number = next(rows, None), 0
        while first:
            archive, size = f"{folder}/pages-{first[0]:05d}-{number:05d}.warc.gz", 0
            with whole_file(archive) as file, gzip.GzipFile(fileobj=file, mode="wb", compresslevel=3, mtime=0) as stream:
                while first and size < max_mb << 20:
                    _, page_id, url, payload, digest, refers_to = first
                    size += stream.write(record(page_id, url, payload, digest, None if pd.isna(refers_to) else int(refers_to)))
                    first = next(rows, None)
            number += 1
            yield pd.DataFrame({"archive": [archive]})

    return records.withColumn("task", F.spark_partition_id()).mapInPandas(write, "archive string")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (column ``archive``) into ``folder`` with one gzip member per record.

    Returns the offset index, which also lies beside each new archive as ``.idx`` with one
    JSON object per line. A stream is inflated once and never held whole.
    """
    system, path = opened(folder)
    system.create_dir(path)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archive in (a for batch in batches for a in batch["archive"]):
            source, name = opened(archive)
            target, offset, index = f"{folder}/{NAMES.search(archive)[0]}", 0, []
            with source.open_input_stream(name, compression=None) as file, gzip.GzipFile(fileobj=io.BufferedReader(file)) as stream, whole_file(target) as out:
                while found := read_record(stream):
                    headers, block = found
                    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items())
                    member = gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", 3, mtime=0)
                    out.write(member)
                    index.append((target, offset, len(member), page_of(headers["warc-record-id"]), headers["warc-type"], page_of(headers.get("warc-refers-to"))))
                    offset += len(member)
            frame = pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")]).astype({"refers_to": "Int64"})
            with whole_file(f"{target}.idx") as out:
                out.write(frame.to_json(orient="records", lines=True).encode())
            yield frame

    return archives.mapInPandas(rewrite, INDEX)


def read_payloads(index: DataFrame) -> DataFrame:
    """Read the records named by an offset index, each from its own place, and describe their payloads."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for archive, rows in batch.groupby("archive"):
                system, name = opened(archive)
                with system.open_input_file(name) as file:
                    for offset, length in zip(rows["offset"], rows["length"]):
                        file.seek(offset)
                        headers, block = read_record(io.BytesIO(gzip.decompress(file.read(length))))
                        payload = block.partition(b"\r\n\r\n")[2]
                        found.append((page_of(headers["warc-record-id"]), headers["warc-type"], page_of(headers.get("warc-refers-to")), len(payload), hashlib.sha256(payload).hexdigest()))
            yield pd.DataFrame(found, columns=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]).astype({"refers_to": "Int64"})

    return index.mapInPandas(read, "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string")


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) below ``folder`` and read every page back from there.

    A revisit has the size and digest of the response it refers to. Pages without an id
    cannot be named in an archive and are left out.
    """
    written = keep(write_archives(mark_revisits(pages), f"{folder}/streams"), "warc-streams")
    index = keep(normalise_archives(written.repartition(max(1, written.count())), f"{folder}/archives"), "warc-index")
    read = keep(read_payloads(index), "warc-payloads")
    responses = read.where("record_type = 'response'")
    full = responses.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
    revisits = read.where("record_type = 'revisit'").join(full, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(*columns).unionByName(
        revisits.select("page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
    )
