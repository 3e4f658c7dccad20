"""Web archives: a deterministic sharded writer and its reader.

Records are dealt over shards by ranges of their key and sorted within; the shards'
bounds come from a sample chosen by the keys' hashes, so the same rows always give the
same files.  A shard's task writes its records one gzip member each, starts a new
file when one has reached ``file_bytes`` compressed, and computes every header and digest
from the payload.

Files are first written under names that only the task attempt knows.  Spark then commits the list
of the files of successful attempts; a second job gives these their final names; the
manifest is written last.  A reader sees only what the manifest names, so a lost executor,
a repeated or a speculative task never shows.

Paths may be on any file system that pyarrow opens: local or mounted folders, HDFS, S3, GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from itertools import batched
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.session import stored_df

FILE_BYTES = 128 << 20
#: Payload bytes of one shard, about.
SHARD_BYTES = 64 << 20
#: Payloads shorter than this are always stored.
REVISIT_BYTES = 1000
#: Keys that the shards' bounds are taken from, about.
SAMPLE_KEYS = 20_000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "shard int, file string, records long, bytes long, sha256 string, written string"
RECORD = "key long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _open(path: str) -> tuple[FileSystem, str]:
    local = path.removeprefix("file:")
    return FileSystem.from_uri(path if "://" in path else f"file://{local}")


def _record_id(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def warc_record(key: int | None, uri: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One record as a gzip member.  With ``refers_to`` it is a revisit without the payload."""
    digest = hashlib.sha1(payload).hexdigest()
    revisit = refers_to is not None
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(key)),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join((uri or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Payload-Length", str(len(payload))),
    ]
    if revisit:
        headers += [("WARC-Refers-To", _record_id(refers_to)), ("WARC-Profile", _PROFILE)]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    headers += [
        ("WARC-Block-Digest", f"sha1:{hashlib.sha1(block).hexdigest()}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


class _Files:
    """The files of one shard, each under a temporary name."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.fs, self.folder = _open(folder)
        self.shard, self.limit, self.number, self.out = shard, limit, 0, None

    def add(self, record: bytes) -> Iterator[tuple]:
        if self.out is not None and self.bytes + len(record) > self.limit:
            yield self.close()
        if self.out is None:
            self.name = f"{uuid4().hex}.warc.gz"
            self.out = self.fs.open_output_stream(f"{self.folder}/{self.name}", compression=None)
            self.bytes, self.records, self.digest = 0, 0, hashlib.sha256()
        self.out.write(record)
        self.bytes += len(record)
        self.records += 1
        self.digest.update(record)

    def close(self) -> tuple:
        self.out.close()
        self.out = None
        self.number += 1
        file = f"part-{self.shard:06d}-{self.number:04d}.warc.gz"
        return self.shard, file, self.records, self.bytes, self.digest.hexdigest(), self.name


def _writer(folder: str, limit: int, date: str):
    schema = _arrow_schema(_MANIFEST)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by shard and key; a record's revisit marks come before it."""
        files, key, marks, done = None, None, {}, []
        for batch in batches:
            for row in zip(*[batch.column(i) for i in range(batch.num_columns)], strict=True):
                shard, row_key, digest, leader, uri, html = (v.as_py() for v in row)
                if row_key != key:
                    key, marks = row_key, {}
                if digest is not None:
                    marks[digest] = leader
                    continue
                payload = (html or "").encode()
                refers_to = marks.get(hashlib.sha1(payload).hexdigest()) if marks else None
                if files is None or files.shard != shard:
                    done += [files.close()] if files else []
                    files = _Files(folder, shard, limit)
                done += files.add(warc_record(key, uri, payload, date, refers_to))
        done += [files.close()] if files else []
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d, strict=True)) for d in done], schema)

    return write


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")])


def _bounds(keys: DataFrame, shards: int) -> np.ndarray:
    """Upper bounds of all shards but the last, from keys chosen by their hash."""
    every = max(1, keys.count() // SAMPLE_KEYS)
    sample = keys.filter(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).filter("key is not null")
    found = np.sort(np.array([r.key for r in sample.collect()], np.int64))
    return found[np.arange(1, shards) * len(found) // shards] if len(found) else found


def _shard_udf(bounds: np.ndarray):
    @F.arrow_udf("int")
    def shard(key: pa.Array) -> pa.Array:
        known = key.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, known, "right").astype(np.int32))

    return shard


def _revisits(rows: DataFrame) -> DataFrame:
    """``(key, digest, leader)`` of the payloads that a record with a larger key holds."""
    held = rows.filter(F.octet_length("html") >= REVISIT_BYTES).select("key", F.sha1(F.col("html").cast("binary")).alias("digest"))
    # Stored, so that Spark can split the join for a payload that very many pages have.
    leaders = stored_df(
        held.groupBy("digest").agg(F.max("key").alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n"), "payload_leaders"
    )
    return held.join(leaders, "digest").filter("key < leader").select("key", "digest", "leader")


def write_warc(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write a record per row of ``pages`` below ``folder``, a new folder; returns the manifest.

    Of records with equal payloads of ``REVISIT_BYTES`` or more, the one with the largest key
    is a response and the others are revisits of it; rows that share that key are all
    responses, and so are shorter payloads and rows without a key.  A null ``html`` is an
    empty payload.  ``date`` is the capture time that all records carry.  No rows give an
    empty manifest.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), F.col(html).alias("html"))
    size = rows.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    shard = _shard_udf(_bounds(rows.select("key"), shards))("key") if shards > 1 else F.lit(0)
    marks = _revisits(rows).select("key", "digest", "leader", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    records = rows.select(
        "key", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("leader"), "url", "html"
    )
    temporary = f"{folder}/_written-{uuid4().hex}"
    fs, path = _open(temporary)
    fs.create_dir(path, recursive=True)
    (
        marks.unionByName(records)
        .select(shard.alias("shard"), "*")
        .repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "key", F.col("digest").isNull(), "url", "html")
        .mapInArrow(_writer(temporary, file_bytes, date), _MANIFEST)
        .write.parquet(f"{folder}/_files")
    )
    written = spark.read.schema(_MANIFEST).parquet(f"{folder}/_files")
    written.mapInArrow(_renamer(temporary, folder), _MANIFEST).drop("written").write.parquet(f"{folder}/manifest")
    fs.delete_dir(path)  # what lost attempts left
    return spark.read.parquet(f"{folder}/manifest")


def _renamer(temporary: str, folder: str):
    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, source), (_, target) = _open(temporary), _open(folder)
        for batch in batches:
            for name, file in zip(batch["written"].to_pylist(), batch["file"].to_pylist(), strict=True):
                if fs.get_file_info(f"{source}/{name}").type != FileType.NotFound:  # else an earlier attempt did it
                    fs.move(f"{source}/{name}", f"{target}/{file}")
            yield batch

    return rename


def _members(stream: io.RawIOBase) -> Iterator[bytes]:
    """The uncompressed gzip members of a file, one at a time."""
    data, unzip, parts = b"", zlib.decompressobj(31), []
    while data := data or stream.read(1 << 20):
        parts.append(unzip.decompress(data))
        data = unzip.unused_data
        if unzip.eof:
            yield b"".join(parts)
            unzip, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def parse_record(record: bytes) -> tuple:
    """``RECORD``'s values, after checking the lengths and digests of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Block-Digest"] != f"sha1:{hashlib.sha1(block).hexdigest()}" or rest[len(block) :] != b"\r\n\r\n":
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    size = int(headers["WARC-Payload-Length"])
    if headers["WARC-Type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    key, refers_to = (headers.get(name, "")[len("<urn:page:") : -1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return (
        int(key) if key else None,
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        int(refers_to) if refers_to else None,
        size,
        digest,
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive written by ``write_warc``, checked against their digests; see ``RECORD``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow_schema(RECORD)
        fs, path = _open(folder)
        for batch in batches:
            for file in batch["file"].to_pylist():
                with fs.open_input_stream(f"{path}/{file}", compression=None) as stream:
                    for rows in batched(map(parse_record, _members(stream)), 10_000):
                        columns = zip(*rows, strict=True)
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORD)
