"""File contents stored as chunks that are cut by content, so that versions share what they have in common."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.columns import blob_object_id
from treeline.operators.graph import materialize
from treeline.session import run_folder
from treeline.sources.store import write_version
from treeline.sources.tables import Tables

#: A chunk ends where the CRC-32 of the last ``RUN`` bytes is divisible by ``MEAN``, its mean length.
RUN, MEAN = 32, 128


def _checksum_parts() -> np.ndarray:
    """What each byte at each place of a run adds to its checksum, as a remainder of ``MEAN``.

    A CRC is linear: that of a run is the exclusive or of those of its bytes, each with zeros around it.
    """
    zeros = zlib.crc32(bytes(RUN))
    one = lambda k, b: zlib.crc32(bytes(k) + bytes([b]) + bytes(RUN - 1 - k)) ^ zeros
    return np.array([[one(k, b) % MEAN for b in range(256)] for k in range(RUN)], np.uint8)


_PARTS = _checksum_parts()


def cut(content: bytes) -> list[bytes]:
    """The chunks of a content, in order; none for an empty one."""
    data = np.frombuffer(content, np.uint8)
    n = len(data) - RUN + 1
    if n < 1:
        return [content] if content else []
    sums = np.full(n, zlib.crc32(bytes(RUN)) % MEAN, np.uint8)
    for k in range(RUN):
        sums ^= _PARTS[k][data[k : k + n]]
    ends = [0, *(np.flatnonzero(sums == 0) + RUN).tolist(), len(data)]
    return [content[a:b] for a, b in zip(ends, ends[1:]) if a < b]


_CHUNK = pa.struct([("chunk_id", pa.string()), ("n_bytes", pa.int64()), ("bytes", pa.binary())])


def _cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = [[{"chunk_id": hashlib.sha256(c).hexdigest(), "n_bytes": len(c), "bytes": c} for c in cut(x.as_buffer().to_pybytes())] for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chunks, pa.list_(_CHUNK))], names=["blob_id", "chunks"])


def rebuilt(lists: DataFrame, chunks: DataFrame) -> DataFrame:
    """Contents put together again from their lists of chunks: blob_id, content (binary). Empty ones are left out."""
    parts = lists.select("blob_id", F.posexplode("chunk_ids").alias("no", "chunk_id")).join(chunks, "chunk_id")
    return parts.groupBy("blob_id").agg(F.expr("listagg(bytes, X'') WITHIN GROUP (ORDER BY no)").alias("content"))


def chunk_dedup_savings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bytes that each repository's text contents take as they are and as chunks kept once.

    ``own_bytes`` are those of chunks that no other repository has: what deleting the
    repository would free. The chunks and each content's list of them are written as
    tables, and every content is rebuilt from them and checked against its id.
    """
    t = Tables(spark, root)
    sound = t.blobs.filter(~F.col("is_binary") & (F.col("blob_id") == blob_object_id("content")))
    holders = materialize(sound.select("repo_id", "blob_id", F.octet_length("content").cast("long").alias("n_bytes")).distinct())
    contents = sound.select("blob_id", F.encode("content", "UTF-8").alias("content")).dropDuplicates(["blob_id"])
    pieces = materialize(contents.mapInArrow(_cut_all, "blob_id string, chunks array<struct<chunk_id:string,n_bytes:long,bytes:binary>>"))

    folder = out or run_folder(spark, "chunk_dedup_savings")
    each = pieces.select(F.explode("chunks").alias("chunk")).select("chunk.chunk_id", "chunk.bytes")
    chunks = spark.read.parquet(write_version(each.dropDuplicates(["chunk_id"]), f"{folder}/chunks"))
    lists = spark.read.parquet(write_version(pieces.select("blob_id", F.col("chunks.chunk_id").alias("chunk_ids")), f"{folder}/contents"))
    header = F.encode(F.concat(F.lit("blob "), F.length("content").cast("string"), F.lit("\u0000")), "UTF-8")
    right = rebuilt(lists, chunks).filter(F.sha1(F.concat(header, "content")) == F.col("blob_id")).count()
    if right != lists.filter(F.size("chunk_ids") > 0).count():
        raise RuntimeError(f"contents in {folder} can't be rebuilt from their chunks")

    sizes = pieces.select("blob_id", F.explode("chunks").alias("chunk")).select("blob_id", "chunk.chunk_id", "chunk.n_bytes").distinct()
    held = materialize(holders.select("repo_id", "blob_id").join(sizes, "blob_id").select("repo_id", "chunk_id", "n_bytes").distinct())
    single = held.groupBy("chunk_id", "n_bytes").agg(F.min("repo_id").alias("repo_id"), F.max("repo_id").alias("last_id")).filter("repo_id = last_id")
    own = single.groupBy("repo_id").agg(F.sum("n_bytes").alias("own_bytes"))
    kept = held.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_chunks"), F.sum("n_bytes").alias("chunk_bytes"))
    whole = holders.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_contents"), F.sum("n_bytes").alias("content_bytes"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return whole.join(kept, "repo_id", "left").join(own, "repo_id", "left").select(
        "repo_id", *map(number, ("n_contents", "content_bytes", "n_chunks", "chunk_bytes", "own_bytes"))
    )
