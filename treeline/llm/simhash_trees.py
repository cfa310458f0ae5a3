"""Near-duplicate documents: SimHash fingerprints compared through vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.steps import StepTables
from treeline.operators.graph import connected_components

SEED = 42
BITS = 64
#: A tree node with at most this many fingerprints is compared directly.
LEAF_ROWS = 64
#: Fingerprints in one shard, on average.
SHARD_ROWS = 20_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: each bit is the majority of that bit over the hashes of its shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = ends - [len(w) for w in words]
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[at : at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The fingerprint of every whole text (null: empty, fingerprint zero). Result: doc_id, fingerprint (signed long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"]
            )

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _flood(points: np.ndarray, distance: int) -> np.ndarray:
    """Label each point with the first point it is linked to through steps of at most ``distance`` bits."""
    label = np.full(len(points), -1)
    free = np.arange(len(points))
    while len(free):
        root, front, free = free[0], free[:1], free[1:]
        label[root] = root
        while len(front) and len(free):
            now, front = front[:LEAF_ROWS], front[LEAF_ROWS:]
            near = (np.bitwise_count(points[free][:, None] ^ points[now][None, :]) <= distance).any(axis=1)
            label[free[near]] = root
            front, free = np.concatenate([front, free[near]]), free[~near]
    return label


def tree_links(points: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect exactly the points that steps of at most ``distance`` bits connect.

    A vantage point splits the others by their Hamming distance from it. Two
    points within ``distance`` of each other differ by no more than that in their
    distance from the vantage point, so the far shard takes in the points just
    inside the border and no pair is lost. The border is put where the fewest
    points lie beside it, which separates groups of near copies from the rest. A
    node that no border divides well is compared directly. Each shard gives at
    most one link per point, never all pairs.
    """
    links, todo = [], [points]
    while todo:
        p = todo.pop()
        if len(p) > LEAF_ROWS:
            away = np.bitwise_count(p ^ p[0]).astype(np.int64)
            upto = np.cumsum(np.bincount(away, minlength=BITS + 1))
            near = upto[:-1]
            far = len(p) - np.concatenate([np.zeros(distance, np.int64), upto])[: BITS]
            cost = np.where((near < len(p)) & (far < len(p)), near**2 + far**2, len(p) ** 2 + 1)
            border = int(cost.argmin())
            if cost[border] <= 0.8 * len(p) ** 2:
                todo += [p[away <= border], p[away > border - distance]]
                continue
        label = _flood(p, distance)
        linked = np.flatnonzero(label != np.arange(len(p)))
        links += zip(p[linked].tolist(), p[label[linked]].tolist())
    return links


def band_masks(distance: int, rows: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` bits agree on one of them.

    The bits are cut into more bands than ``distance``; differing bits spoil at
    most ``distance`` bands, so the others agree. More bands give longer masks,
    and the number is chosen so that a mask has more values than there are rows
    to tell apart, up to about a hundred rows each.
    """
    from itertools import combinations

    for bands in range(distance + 1, BITS // 2):
        edges = [BITS * i // bands for i in range(bands + 1)]
        masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
        agree = bands - distance
        if agree * (BITS // bands) >= BITS or rows <= 100 * 2 ** (agree * (BITS // bands)):
            break
    return [sum(chosen) for chosen in combinations(masks, agree)]


def fingerprint_components(prints: DataFrame, distance: int) -> DataFrame:
    """Connected components of the distinct fingerprints of ``prints`` (column fingerprint).

    Shards hold the fingerprints that agree on one mask; a vantage-point tree
    finds the links inside each. Result: v (a fingerprint that has a link),
    component (the smallest fingerprint of its component).
    """
    rows = prints.count()
    masks = [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in band_masks(distance, rows)]
    shards = max(1, len(masks) * rows // SHARD_ROWS)

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["fingerprint"].to_numpy().view(np.uint64)
        keys = points & np.array(masks, np.int64).view(np.uint64)[shard["mask"].to_numpy()]
        order = np.lexsort((points, keys, shard["mask"].to_numpy()))
        points, keys, mask = points[order], keys[order], shard["mask"].to_numpy()[order]
        cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (mask[1:] != mask[:-1])) + 1
        found = [x for part in np.split(points, cuts) if len(part) > 1 for x in tree_links(part, distance)]
        return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["u", "v"])

    by_mask = prints.select(
        "fingerprint",
        F.explode(
            F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)))
        ).alias("at"),
    ).select("fingerprint", "at.mask", F.pmod(F.xxhash64("at.mask", "at.key"), F.lit(shards)).alias("shard"))
    edges = by_mask.groupBy("shard").applyInPandas(links, "u long, v long").distinct()
    steps = StepTables(prints.sparkSession, "simhash-links")
    edges = steps.write(edges, "edges")
    return connected_components(edges.select("u").union(edges.select("v")).toDF("v"), edges)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``distance`` bits.

    Texts are compared in lower case (A-Z only), word by word; a text with fewer
    words than a shingle is one shingle. ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored. Null and wordless texts have fingerprint zero and
    are linked like any other. A null ``doc_id`` never names a component unless
    no member has an id. Repeated rows each get a result row. An empty table gives
    an empty result.

    Rows with equal fingerprints are one point, so a group of copies of any size
    costs no more than one document after the first count.

    Result, one row per input row: doc_id, fingerprint (16 hexadecimal digits),
    component_id (the smallest doc_id of the component).
    """
    steps = StepTables(docs.sparkSession, "simhash")
    prints = steps.write(fingerprints(docs, shingle_words), "fingerprints")
    points = steps.write(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")), "points"
    )
    component = fingerprint_components(points.select("fingerprint"), distance).toDF("fingerprint", "component")
    named = points.join(component, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum("n").alias("size"))
    grouped = named.join(ids.filter("size > 1"), "component").select("fingerprint", "component_id")
    return prints.join(steps.write(grouped, "grouped"), "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
