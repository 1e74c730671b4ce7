"""Write web pages as WARC archives and read them back.

Records are sorted by page id and payload digest over ranges, each range written
by one task as a series of files that roll at a compressed size.  Every record is
its own gzip member, with headers and digests made anew from the payload, and no
clock or random value enters, so a repeated task or run writes the same bytes.  A
task writes under temporary names and returns manifest rows; only files in the
finished manifest get their final names.  Equal payloads are stored once: the page with
the largest id holds the payload, the others are revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.session import run_folder

FILE_BYTES = 16 << 20
SHARD_BYTES, MOST_SHARDS = 16 << 20, 1 << 16  # payload of one task; beyond that many tasks each gets more
MANIFEST = "part int, roll int, temporary string, final string, n_records long, n_bytes long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit record if it refers to another page."""
    revisit = refers_to is not None
    body = HTTP_HEAD % len(payload) + (b"" if revisit else payload)
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_name(page_id)}",
        f"WARC-Date: {date}", *([] if url is None else [f"WARC-Target-URI: {' '.join(url.splitlines())}"]),
        "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(body)}",
        *([f"WARC-Refers-To: {record_name(refers_to)}",
           "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def read_records(data: bytes) -> Iterator[dict]:
    """Records of one archive file; a wrong digest is an error."""
    while data:
        member = zlib.decompressobj(31)
        raw = member.decompress(data)
        data = member.unused_data
        head, _, rest = raw.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        body = rest[:int(fields["Content-Length"])]
        http, _, payload = body.partition(b"\r\n\r\n")
        named = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if digest(body) != fields["WARC-Block-Digest"].removeprefix("sha1:") or fields["WARC-Type"] == "response" and digest(payload) != named:
            raise ValueError(f"wrong digest in record {fields['WARC-Record-ID']}")
        yield {"page_id": page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
               "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": named, "record_type": fields["WARC-Type"],
               "refers_to": page_of(fields.get("WARC-Refers-To", record_name(None))),
               "payload": payload if fields["WARC-Type"] == "response" else None}


def place() -> Column:
    """Text that sorts by page_id, pages without id first, and then by the digest `sha` of the payload."""
    number = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-1 << 63))), 16, "0")
    return F.concat(F.coalesce(F.concat(F.lit("+"), number), F.lit("")), F.lower(F.hex("sha")))


def shard_bounds(keys: DataFrame, shard_bytes: int) -> np.ndarray:
    """Places that cut all pages into shards of about equal bytes.

    They come from the pages whose hash falls below a threshold, about sixteen a shard, so they are
    the same in every run.  A larger page is taken more often, and counts as several if it has more than its share.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    step = max(shard_bytes, total // MOST_SHARDS) / 16
    chance = F.shiftrightunsigned(F.xxhash64("page_id", "sha"), 32) / 2 ** 32
    taken = keys.where(chance * step < F.col("size")).select(place().alias("place"), F.ceil(F.col("size") / step).alias("n")).distinct()
    rows = sorted((r["place"], r["n"]) for r in taken.collect())
    places = np.array([r[0] for r in rows], object)
    before = np.cumsum([0, *(r[1] for r in rows)])[:-1] // 16
    return places[np.flatnonzero(np.diff(before, prepend=0))] if rows else places


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, revisit_bytes: int = 0,
                   date: str = "2000-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write page_id, url and html into `folder` and return the manifest.

    Payloads of at least `revisit_bytes` bytes are stored once.  A null html is an
    empty payload, a null url leaves out the target.  Rows that repeat the id that
    holds a payload hold it too.  Pages without id come first, hold their own
    payloads and are never referred to.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keys = rows.select("page_id", F.unhex(F.sha1("payload")).alias("sha"), F.octet_length("payload").alias("size"))
    keys.write.parquet(f"{folder}/keys")
    keys = spark.read.schema(keys.schema).parquet(f"{folder}/keys")
    bounds = shard_bounds(keys, shard_bytes)

    large = keys.where(F.col("size") >= revisit_bytes)
    last = large.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(last, "sha").where("page_id <> refers_to").select("page_id", "sha", "refers_to").distinct()

    # The short row that names the page to refer to stands before the pages with its id and payload.
    both = revisits.unionByName(rows.withColumn("sha", F.unhex(F.sha1("payload"))), allowMissingColumns=True).withColumn("place", place())

    @F.pandas_udf("int")
    def shard(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, places.to_numpy(object), side="right").astype(np.int32))

    linked = (both.withColumn("shard", shard("place")).repartitionById(len(bounds) + 1, "shard")
              .sortWithinPartitions("shard", "place", F.col("refers_to").desc_nulls_last(), "url")
              .select("shard", "place", "page_id", "url", "payload", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/temporary", recursive=True)
        part, roll, held, count, known = -1, 0, io.BytesIO(), 0, (None, None)

        def finish():
            temporary = f"temporary/{uuid.uuid4().hex}"
            with store.open_output_stream(f"{root}/{temporary}") as f:
                f.write(held.getvalue())
            return pa.RecordBatch.from_pylist([{"part": part, "roll": roll, "temporary": temporary, "final": f"pages-{part:06d}-{roll:06d}.warc.gz",
                                                "n_records": count, "n_bytes": held.tell()}],
                                              schema=pa.schema([("part", pa.int32()), ("roll", pa.int32()), ("temporary", pa.string()),
                                                                ("final", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64())]))

        for batch in batches:
            for shard, place, page_id, url, payload, refers_to in ((x.as_py() for x in row) for row in zip(*batch.columns, strict=True)):
                if refers_to is not None:
                    known = place, refers_to
                    continue
                data = record(page_id, url, payload, known[1] if known[0] == place else None, date)
                if count and (shard != part or held.tell() + len(data) > file_bytes):
                    yield finish()
                    roll, held, count = roll + 1, io.BytesIO(), 0
                if shard != part:
                    part, roll = shard, 0
                held.write(data)
                count += 1
        if count:
            yield finish()

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated task finds the file under its final name already.
                if store.get_file_info(f"{root}/{row['final']}").type == pyarrow.fs.FileType.NotFound:
                    store.move(f"{root}/{row['temporary']}", f"{root}/{row['final']}")
            yield batch

    linked.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    manifest.mapInArrow(commit, MANIFEST).write.parquet(f"{folder}/committed")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/committed")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for row in read_records(data.as_py()):
                    rows.append(row)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema=types)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=types)

    return files.mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Write every page to archives in a new folder and return what reading them gives."""
    folder = folder or run_folder(spark, "archives")
    if "://" not in folder and folder.startswith("file:"):
        folder = "file://" + folder.removeprefix("file:")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).drop("payload")
