"""Web archives: a sharded WARC writer that gives the same files on every run, and a reader.

Records are sorted by key and dealt to shards by their place in that order, for which their ids and digests are
sorted first, so pages move once, straight to their shard. A task
writes a shard as a series of files, each closed once it reaches a compressed size. Every
record is a gzip member of its own, with new headers and digests. Files are written under
temporary names and renamed when complete; only those in the manifest count, so what a
lost task leaves behind is never read, and its repetition writes the same names and bytes.
A payload that occurs again is stored once; the other records refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.storage import ranked
from areastat.llm.words import text_bytes
from areastat.sources.storage import new_work_dir, qualified
from areastat.sources.tables import read_table

DATE = "2026-01-01T00:00:00Z"
_BLOCK = 4 << 20        # compressed bytes that one reading task takes at least
_END = b"\r\n\r\n"


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives and read the archives back."""
    manifest = write_archives(read_table(spark, data_dir, "pages"), new_work_dir(spark, "archives"))
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def write_archives(pages: DataFrame, folder: str, shard_records: int = 20_000, file_bytes: int = 256 << 20,
                   least_shared: int = 0, date: str = DATE) -> DataFrame:
    """Write ``(page_id, url, html)`` below ``folder``; returns the manifest, also saved there.

    The manifest lists blocks of records: ``file, start, length, records``. Null html is an empty payload. Of equal payloads of
    ``least_shared`` bytes or more, the first by ``page_id`` is stored and the others are revisits; rows without an id
    come last. Other columns are ignored.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    # Text that sorts like the id, nulls last, and then the digest.
    number = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-2 ** 63))), 16, "0")
    place = F.concat(F.coalesce(number, F.lit("null")), F.sha1(html.cast("binary")))
    keys = ranked(pages.select(place.alias("place"), "page_id", F.octet_length(html).alias("bytes")), "order", "place")
    bounds = [r["place"] for r in keys.where((F.col("rank") > 0) & (F.col("rank") % shard_records == 0))
              .select("place").orderBy("place").collect()]
    digest = F.right("place", F.lit(40)).alias("digest")
    equal = keys.where(F.col("bytes") >= least_shared).groupBy(digest).agg(
        F.min(F.struct("place", "page_id")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    notes = keys.select("place", digest).distinct().join(equal, "digest").select("place", "first")
    pages = pages.select(place.alias("place"), "page_id", "url", html.alias("html"))
    shard = F.pandas_udf(lambda places: places.map(lambda p: bisect_right(bounds, p)).astype("int64"), "long")
    # A note on its payload goes before the page itself.
    records = pages.unionByName(notes, allowMissingColumns=True).withColumn("shard", shard("place"))
    folder = qualified(spark, folder)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), len(bounds) + 1)
    written = (records.repartition(tasks, "shard").sortWithinPartitions("shard", "place", F.col("first").isNull(), "url")
               .select("shard", "place", "first", "page_id", "url", "html")
               .mapInArrow(lambda batches: _written(batches, folder, file_bytes, date),
                           "file string, start long, length long, records long"))
    written.write.parquet(f"{folder}/manifest")
    return spark.read.schema(written.schema).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, html``.

    Digests are checked against the payloads; ``html`` is null for revisits.
    """
    tasks = 4 * manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.select("file", "start", "length").repartition(tasks, "file", "start").mapInArrow(
        _read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, html string")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record(page_id, url, payload: bytes, digest: bytes, again: bool, refers_to, date: str) -> bytes:
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload)) + _END
    block = http if again else http + payload
    name = "null" if page_id is None else page_id
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
            f"WARC-Target-URI: {quote(url or '', safe=_URL)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{_base32(digest)}",
            f"WARC-Block-Digest: sha1:{_base32(hashlib.sha1(block).digest())}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if again:
        head += [f"WARC-Refers-To: <urn:page:{'null' if refers_to is None else refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + _END + block + _END


_URL = "".join(chr(c) for c in range(33, 127))      # what needs no escape in a header


class _File:
    """An archive file under a temporary name, and the blocks written so far."""

    def __init__(self, folder: str, name: str):
        self.store, base = fs.FileSystem.from_uri(folder)
        self.store.create_dir(base)
        self.name, self.path = name, f"{base}/{name}"
        self.part = f"{base}/.{name}.{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.part, compression=None)
        self.size, self.blocks = 0, [[0, 0, 0]]     # start, length, records

    def add(self, member: bytes) -> None:
        if self.blocks[-1][1] >= _BLOCK:
            self.blocks.append([self.size, 0, 0])
        self.out.write(member)
        self.size += len(member)
        self.blocks[-1][1] += len(member)
        self.blocks[-1][2] += 1

    def close(self) -> None:
        self.out.close()
        self.store.move(self.part, self.path)


def _written(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    file, shard, number = None, None, 0

    def closed() -> pa.RecordBatch:
        file.close()
        start, length, records = zip(*file.blocks)
        return pa.RecordBatch.from_pydict({"file": [f"{folder}/{file.name}"] * len(start), "start": start,
                                           "length": length, "records": records})

    noted, first, met = None, None, False       # the last note: for which place, the first page with that payload, and if it was used
    for batch in batches:
        data, bounds = text_bytes(batch.column("html"))
        rows = zip(*(batch.column(c).to_pylist() for c in ("shard", "place", "first", "page_id", "url")))
        for i, (own, place, note, page_id, url) in enumerate(rows):
            if note:
                noted, first, met = place, note, False
                continue
            again = place == noted and (met or first["place"] != place)
            met = True
            if file and (own != shard or file.size >= file_bytes):
                yield closed()
                file = None
            if not file:
                number = number + 1 if own == shard else 0
                file, shard = _File(folder, f"pages-{own:07d}-{number:04d}.warc.gz"), own
            record = _record(page_id, url, data[bounds[i]:bounds[i + 1]].tobytes(), bytes.fromhex(place[-40:]), again,
                             first["page_id"] if again else None, date)
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            file.add(packer.compress(record) + packer.flush())
    if file:
        yield closed()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(block["file"])
            with store.open_input_file(path) as file:
                file.seek(block["start"])
                data = file.read(block["length"])
            rows = []
            while data:
                member = zlib.decompressobj(31)
                record, data = member.decompress(data), member.unused_data
                rows.append(_parsed(record))
            yield pa.RecordBatch.from_pylist(rows, _ROW)


_ROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                  ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                  ("html", pa.string())])


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(_END)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    again = fields["WARC-Type"] == "revisit"
    if not again and _base32(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    number = lambda name: int(x[1]) if (x := re.search(r"urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": int(http.rpartition(b" ")[2]),
            "payload_digest": digest, "html": None if again else payload.decode()}
