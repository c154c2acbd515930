"""Web pages in WARC files, with segmented and revisited records.

Payloads are sent in HTTP's chunked framing. A record that is longer than a
segment is split: its first part carries segment number 1, the rest follows in
``continuation`` records that name the first one as their origin, and the last
of them states the length of all parts together. Readers may meet the parts
in any order and in different files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.tables import saved
from storylens.llm.words import slices

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
#: Largest table of revisits that is sent to every task (about 50 MB).
BROADCAST_REVISITS = 1_000_000
PAGE = "urn:page:"

RECORDS = ("id string, type string, url string, refers_to string, digest string, origin string, "
           "number int, total long, block binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    parts = []
    for i in range(0, len(payload), CHUNK_BYTES):
        part = payload[i:i + CHUNK_BYTES]
        parts += (b"%x\r\n" % len(part), part, b"\r\n")
    return b"".join([*parts, b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def payload_of(block: bytes) -> bytes:
    """The decoded body of an HTTP message."""
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunked(body) if b"\r\ntransfer-encoding: chunked" in head.lower() else body


def record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    plain = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, wbits=31)          # a gzip member for each record
    return packer.compress(plain) + packer.flush()


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> Iterator[bytes]:
    name = f"<{PAGE}{page_id if page_id is not None else 'none-' + uuid.uuid4().hex}>"
    url = "".join(url.split()) if url else None
    common = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url or None,
              "WARC-Payload-Digest": "sha1:" + digest(payload), "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        yield record({"WARC-Type": "revisit", **common, "WARC-Refers-To": f"<{PAGE}{refers_to}>",
                      "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, head + b"\r\n")
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    yield record({"WARC-Type": "response", **common, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                      "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
                      "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id, url, html`` as gzipped WARC files; returns their names.

    Among pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id is stored and the others become revisits of it. Null
    html is an empty payload; white space is taken out of URLs, and null or
    blank ones are left out. A page without an id is always stored. Page ids
    name the records and must be distinct; of repeated ones, each row gives a
    record of its own, but long payloads are only put together once.

    ``folder`` is a new, shared folder. A task that is tried again writes
    under a new name, and only the names of finished files are returned.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    keys = pages.where("page_id is not null").where(F.octet_length("html") >= least_bytes).select(
        "page_id", F.unhex(F.sha1(F.col("html").cast("binary"))).alias("key"))
    keys = saved(keys, "payloads")
    stored = keys.groupBy("key").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = saved(keys.join(stored, "key").where("page_id < refers_to").select("page_id", "refers_to").distinct(), "revisits")
    few = revisits.count() <= BROADCAST_REVISITS
    pages = pages.join(F.broadcast(revisits) if few else revisits, "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = slices(batches, text="html")
        first = next(parts, None)
        if first is None:
            return
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            out.write(record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                              "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
            for part in chain([first], parts):
                for row in part.to_pylist():
                    for piece in page_records(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date):
                        out.write(piece)
                        n += 1
        yield pa.RecordBatch.from_pylist([{"name": name, "n_records": n}])

    return saved(pages.mapInArrow(write, "name string, n_records long"), "archives")


def parse_warc(file: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one file, in order."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not the start of a WARC record")
        fields = {}
        while (line := file.readline().strip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        total = fields.get("warc-segment-total-length")
        yield {"id": fields["warc-record-id"], "type": fields["warc-type"], "url": fields.get("warc-target-uri"),
               "refers_to": fields.get("warc-refers-to"), "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
               "origin": fields.get("warc-segment-origin-id"), "number": int(fields.get("warc-segment-number", 0)),
               "total": int(total) if total else None, "block": block}


def read_warc(archives: DataFrame, folder: str) -> DataFrame:
    """``id, type, url, refers_to, payload, digest`` of all pages in the files.

    Segments are grouped by their origin, ordered by number, checked against
    the stated total length and joined before the framing is decoded; only
    segmented records are shuffled. ``digest`` is computed from the payload,
    and a record whose parts are missing, or whose payload does not have the
    digest that it states, ends the job with an error. A revisit has no
    payload of its own and keeps the digest that it states.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("id", pa.string()), ("type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
                            ("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as file:
                    held, size = [], 0
                    for row in parse_warc(file):
                        if row["type"] in ("response", "revisit", "continuation"):
                            held.append(row)
                            size += len(row["block"])
                            if size > 4 << 20:
                                yield pa.RecordBatch.from_pylist(held, schema)
                                held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, digests = [], []
            for kind, stated, block in zip(batch.column("type").to_pylist(), batch.column("digest").to_pylist(), batch.column("block").to_pylist()):
                payload = payload_of(block) if kind == "response" else None
                found = digest(payload) if payload is not None else stated
                if stated and found != stated:
                    raise ValueError("a payload does not have the digest that its record states")
                payloads.append(payload)
                digests.append(found)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(payloads, pa.binary()), pa.array(digests, pa.string())],
                                             ["id", "type", "url", "refers_to", "payload", "digest"])

    records = archives.select("name").repartition(max(1, archives.count()), "name").mapInArrow(read, RECORDS)
    # one scan of the files: whole records pass, segments meet under their origin
    whole = F.col("number") == 0
    segments = (records.where(~whole).withColumn("origin", F.coalesce("origin", "id"))
                .groupBy("origin").agg(
                    F.max(F.when(F.col("number") == 1, F.struct("id", "type", "url", "refers_to", "digest"))).alias("first"),
                    F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total")))
    block = F.aggregate("parts.block", F.lit(b""), lambda joined, part: F.concat(joined, part))
    segments = segments.select("first.*", block.alias("block"), "total", F.size("parts").alias("n"), F.element_at("parts.number", -1).alias("last"))
    sound = (F.octet_length("block") == F.col("total")) & (F.col("n") == F.col("last"))
    segments = segments.withColumn("block", F.when(sound, F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("segments are missing: "), F.coalesce("id", F.lit("no first one"))))))
    columns = ["id", "type", "url", "refers_to", "digest", "block"]
    found = records.where(whole).select(columns).unionByName(segments.select(columns))
    return found.select("id", "type", "url", "refers_to", "digest", "block").mapInArrow(
        lambda batches: decode(b.select(["id", "type", "url", "refers_to", "digest", "block"]) for b in batches),
        "id string, type string, url string, refers_to string, payload binary, digest string")
