"""WARC archives: a deterministic sharded writer and a reader.

Records are sorted by key and cut into shards of about equal size.  Each shard
is written by one task, which starts a new file when the compressed size passes
a limit.  Headers, lengths and digests are made anew from the payload, and the
gzip members carry no time, so equal input always gives equal bytes.

A task writes under temporary names and reports each finished file in a
manifest.  Only files of the manifest get their final names, so what a lost or
repeated task leaves behind never becomes part of the archive.

Of records with equal payloads, the one with the largest key holds the payload;
the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from warta.llm.common import checkpointed
from warta.shipping import ship_package

#: Shards are cut at the borders of so many equal ranges of keys.
KEY_RANGES = 4096
READ_BYTES = 1 << 20

MANIFEST_SCHEMA = pa.schema({"shard": pa.int32(), "file": pa.string(), "temporary": pa.string(),
                             "bytes": pa.int64(), "records": pa.int64()})
RECORDS_SCHEMA = pa.schema({
    "key": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()})
MANIFEST, RECORDS = from_arrow_schema(MANIFEST_SCHEMA), from_arrow_schema(RECORDS_SCHEMA)
#: Decompressed payload bytes that the reader hands over at once.
BATCH_BYTES = 16 << 20


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(key: int | None, place: str = "") -> str:
    """A page without a key is named by its place in the archive."""
    return f"<urn:page:{f'at-{place}' if key is None else key}>"


def _key(record_id: str | None) -> int | None:
    name = (record_id or "").removeprefix("<urn:page:").rstrip(">")
    return int(name) if name and not name.startswith("at-") else None


def format_record(key: int | None, url: str | None, payload: bytes | None, payload_bytes: int,
                  payload_digest: str, refers_to: int | None, date: str,
                  place: str = "") -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which needs no payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {payload_bytes}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(key, place),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block))}
    if refers_to is not None:
        headers["WARC-Refers-To"] = _record_id(refers_to)
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


def _members(source) -> Iterator[bytes]:
    """The decompressed gzip members of an open file, one at a time."""
    member, parts, data = zlib.decompressobj(31), [], source.read(READ_BYTES)
    while data:
        parts.append(member.decompress(data))
        data = member.unused_data or source.read(READ_BYTES)
        if member.eof:
            yield b"".join(parts)
            member, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("an archive ends inside a record")


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORDS_SCHEMA``; the digests must agree with the content."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if (_digest(block) != headers["WARC-Block-Digest"].removeprefix("sha1:")
            or not revisit and _digest(payload) != digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return (_key(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
            _key(headers.get("WARC-Refers-To")), length, digest, None if revisit else payload)


def revisits(pages: DataFrame) -> DataFrame:
    """(key, digest, refers_to) of the pages whose payload (by ``digest``) a larger key has too.

    Digests are counted before they are joined, and payloads take no part.
    """
    holders = (pages.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n"))
               .where("n > 1").select("digest", "refers_to"))
    return (pages.select("key", "digest").join(holders, "digest")
            .where("refers_to is not null and not key <=> refers_to")
            .select("key", "digest", "refers_to").distinct())


def shard_borders(pages: DataFrame, n_shards: int) -> tuple[DataFrame, int, int]:
    """Ranges of keys with their shard, the lowest key and the width of a range.

    Shards follow the order of the keys and get about equal payload bytes.
    """
    low, high = pages.agg(F.coalesce(F.min("key"), F.lit(0)),
                          F.coalesce(F.max("key"), F.lit(0))).first()
    width = (high - low) // KEY_RANGES + 1
    sizes = (pages.groupBy(_range(low, width).alias("range"))
             .agg(F.sum(F.octet_length("payload") + F.lit(500)).alias("size")))
    # These windows are over 2 * KEY_RANGES rows at most.
    middle = F.sum("size").over(Window.orderBy("range")) - F.col("size") / 2
    share = middle / F.sum("size").over(Window.partitionBy())
    return sizes.select("range", F.floor(share * n_shards).cast("int").alias("shard")), low, width


def _range(low: int, width: int):
    # Pages without a key have ranges of their own, below the others.
    return F.coalesce(F.floor((F.col("key") - F.lit(low)) / F.lit(width)),
                      (-1 - F.pmod(F.hash("digest"), F.lit(KEY_RANGES))).cast("long"))


def write(pages: DataFrame, folder: str, file_bytes: int = 1 << 30, n_shards: int | None = None,
          date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (key long, url, payload string or binary) and return the manifest.

    ``folder`` must be new, and every executor must reach it.  ``n_shards`` is by
    default the session's number of shuffle partitions.  A null payload or url
    is empty.  Rows without a key and rows that repeat one are all written.
    No rows give an empty manifest.  Other columns of ``pages`` are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.select("key", "url", F.coalesce(F.col("payload").cast("binary"),
                                                  F.lit(b"")).alias("payload"))
    pages = pages.withColumns({"digest": F.sha1("payload"),
                               "payload_bytes": F.octet_length("payload").cast("long")})
    borders, low, width = shard_borders(pages, n_shards)
    # References travel as rows of their own, each just before its page, so the
    # payloads are shuffled once only.
    records = (pages.unionByName(revisits(pages), allowMissingColumns=True)
               .withColumn("range", _range(low, width))
               .join(F.broadcast(borders), "range").drop("range")
               .repartitionById(n_shards, "shard")
               .sortWithinPartitions("shard", "key", "digest", F.col("refers_to").desc_nulls_last(),
                                     "url"))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(f"{root}/_temporary", recursive=True)
        shard, number, out, done = None, 0, None, []
        reference = None

        def close() -> None:
            if out:
                out.close()
                done[-1] |= {"bytes": size, "records": n}

        for batch in batches:
            for row in batch.to_pylist():
                if row["refers_to"] is not None:
                    reference = row
                    continue
                own = reference and (reference["key"], reference["digest"]) == (
                    row["key"], row["digest"])
                refers_to = reference["refers_to"] if own else None
                if row["shard"] != shard or size >= file_bytes:
                    close()
                    number = number + 1 if row["shard"] == shard else 0
                    shard, size, n = row["shard"], 0, 0
                    name = f"part-{shard:06d}-{number:04d}.warc.gz"
                    temporary = f"_temporary/{name}.{uuid.uuid4().hex}"
                    out = system.open_output_stream(f"{root}/{temporary}", compression=None)
                    done.append({"shard": shard, "file": name, "temporary": temporary})
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                member = format_record(row["key"], row["url"], row["payload"],
                                       row["payload_bytes"], digest, refers_to, date,
                                       f"{shard}-{number}-{n}")
                out.write(member)
                size, n = size + len(member), n + 1
        close()
        yield from _batches(done, MANIFEST_SCHEMA)

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated task finds the file in its place already.
                if system.get_file_info(f"{root}/{row['temporary']}").type != fs.FileType.NotFound:
                    system.move(f"{root}/{row['temporary']}", f"{root}/{row['file']}")
            yield batch.select(["shard", "file", "bytes", "records"])

    written = checkpointed(records.mapInArrow(write_shards, MANIFEST))
    (written.mapInArrow(commit, "shard int, file string, bytes long, records long")
     .write.parquet(f"{folder}/manifest"))
    system, root = _file_system(folder)
    if system.get_file_info(f"{root}/_temporary").type != fs.FileType.NotFound:
        system.delete_dir(f"{root}/_temporary")
    return spark.read.parquet(f"{folder}/manifest")


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of an archive, one row each; see ``RECORDS_SCHEMA``.

    Only files of the manifest are read.  A revisit has no payload, and without
    ``payloads`` no row has one.  A damaged record raises an error.
    """
    ship_package(spark)
    files = spark.read.parquet(f"{folder}/manifest")
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, size = [], 0
            with system.open_input_stream(f"{root}/{name}", compression=None) as source:
                for record in _members(source):
                    rows.append(parse_record(record))
                    size += len(record)
                    if not payloads:
                        rows[-1] = (*rows[-1][:-1], None)
                    if size >= BATCH_BYTES:
                        yield from _batches(rows, RECORDS_SCHEMA)
                        rows, size = [], 0
            yield from _batches(rows, RECORDS_SCHEMA)

    return files.select("file").repartition(n_tasks).mapInArrow(parse, RECORDS)


def _batches(rows: list, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        if not isinstance(rows[0], dict):
            rows = [dict(zip(schema.names, row)) for row in rows]
        yield pa.RecordBatch.from_pylist(rows, schema)
