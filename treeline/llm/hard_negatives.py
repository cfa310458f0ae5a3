"""Hard negatives: rows that lie close to an anchor, but not as close as its positives.

Every row keeps its angles to a few reference directions. By the triangle
inequality these confine the angle between any two rows, and with it their inner
product. Rows are compared in windows of neighbours, and a window whose bounds
can't hold a wanted score is passed over without scoring its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeline.llm.steps import StepTables

#: Rows that serve as reference directions.
REFERENCES = 16
#: Neighbouring rows that are bounded and scored together.
WINDOW_ROWS = 1024
#: Anchors that are compared with a window at once.
ANCHOR_ROWS = 2048
#: Rows that one task holds, about. Every task meets all anchors.
GROUP_ROWS = 200_000
#: Integer vectors of this length and more give scores that doubles can't hold exactly.
LONGEST = 2.0**26
LEAST, MOST = -(2**62), 2**62


def integer_vectors(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """Replace each embedding by its components times ``scale``, rounded down, as 32-bit integers."""
    for batch in batches:
        vectors = []
        for x in batch.column("embedding"):
            v = np.floor(np.asarray(x.values, np.float64) * scale)
            vectors.append(v.astype("<i4").tobytes() if np.sqrt(v @ v) < LONGEST else None)
        kept = [batch.column(c) for c in ("vec_id", "label", "is_anchor")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(vectors, pa.binary())], names=["vec_id", "label", "is_anchor", "vector"])


def matrix(vectors: list[bytes]) -> np.ndarray:
    """The vectors as rows of one matrix; shorter ones end in zeros."""
    width = max(map(len, vectors), default=0)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in vectors), "<i4").reshape(len(vectors), width // 4).astype(float)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices over their shared width."""
    shared = min(a.shape[1], b.shape[1])
    return a[:, :shared] @ b[:, :shared].T


def angles(rows: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between rows and reference directions; a right angle for a row of zeros."""
    lengths = np.linalg.norm(rows, axis=1)[:, None] * np.linalg.norm(references, axis=1)[None, :]
    return np.arccos(np.clip(products(rows, references) / np.where(lengths > 0, lengths, 1), -1, 1))


class Rows:
    """Rows in memory with their stored angles."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, away: np.ndarray):
        self.ids, self.labels, self.vectors, self.away = ids, labels, vectors, away
        self.lengths = np.linalg.norm(vectors, axis=1)

    def take(self, at) -> Rows:
        return Rows(self.ids[at], self.labels[at], self.vectors[at], self.away[at])

    def windows(self) -> list[Rows]:
        """The rows cut into windows of neighbours: by label, nearest reference and angle to it."""
        near = self.away.argmin(axis=1) if self.away.shape[1] else np.zeros(len(self.ids), int)
        angle = self.away.min(axis=1, initial=np.pi)
        order = np.lexsort((self.ids, angle, near, self.labels))
        # Inside a window rows are in order of id, which settles ties.
        parts = np.split(order, range(WINDOW_ROWS, len(order), WINDOW_ROWS))
        return [self.take(part[self.ids[part].argsort()]) for part in parts]


def score_bounds(anchors: Rows, window: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each anchor can have with any row of the window."""
    low, high = window.away.min(axis=0), window.away.max(axis=0)
    apart = np.maximum(low - anchors.away, anchors.away - high).max(axis=1, initial=0)
    reach = np.minimum(anchors.away + high, 2 * np.pi - anchors.away - low).min(axis=1, initial=np.pi)
    short, long = window.lengths.min(), window.lengths.max()
    # Angles are rounded, so the bounds give way a little.
    slack = 1 + 1e-6 * anchors.lengths * long
    bound = lambda cosine, up: anchors.lengths * cosine * np.where((cosine > 0) == up, long, short)
    return bound(np.cos(reach), False) - slack, bound(np.cos(apart), True) + slack


def search(anchors: Rows, windows: list[Rows], same_label: bool, low: np.ndarray, high: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``most`` rows for each anchor and each of its score ranges.

    ``low`` and ``high`` have a row per anchor and a column per range. Higher scores
    come first, then smaller ids. Results: scores and ids, indexed by anchor, range
    and place; a score of ``LEAST`` marks an empty place.
    """
    shape = (*low.shape, most)
    scores, ids = np.full(shape, LEAST), np.full(shape, MOST)
    bounds = [score_bounds(anchors, w) for w in windows]
    for i in sorted(range(len(windows)), key=lambda i: -bounds[i][1].mean()):
        window, (least, greatest) = windows[i], bounds[i]
        floor = np.maximum(low, scores[:, :, -1])
        open_ = (greatest[:, None] >= floor) & (least[:, None] <= high)
        if window.labels.min() == window.labels.max():
            open_ &= ((anchors.labels == window.labels[0]) == same_label)[:, None]
        rows = np.flatnonzero(open_.any(axis=1))
        if not len(rows):
            continue
        a, b = anchors.vectors[rows], window.vectors
        if anchors.lengths[rows].max() * window.lengths.max() < 2**24:
            a, b = a.astype(np.float32), b.astype(np.float32)
        got = products(a, b).astype(np.int64)
        fits = (anchors.labels[rows][:, None] == window.labels[None, :]) == same_label
        fits &= anchors.ids[rows][:, None] != window.ids[None, :]
        for j in range(low.shape[1]):
            found = fits & (got >= floor[rows, j][:, None]) & (got <= high[rows, j][:, None])
            some = np.flatnonzero(found.any(axis=1))
            if not len(some):
                continue
            # Scores and places in one number, so that equal scores keep the order of ids.
            keys = np.where(found[some], got[some] * WINDOW_ROWS + np.arange(len(window.ids))[::-1], LEAST)
            top = np.argpartition(keys, -most, axis=1)[:, -most:] if keys.shape[1] > most else np.tile(np.arange(keys.shape[1]), (len(some), 1))
            real = np.take_along_axis(found[some], top, axis=1)
            at = rows[some]
            both = np.concatenate([scores[at, j], np.where(real, np.take_along_axis(got[some], top, axis=1), LEAST)], axis=1)
            named = np.concatenate([ids[at, j], np.where(real, window.ids[top], MOST)], axis=1)
            order = np.lexsort((named, -both), axis=-1)[:, :most]
            scores[at, j], ids[at, j] = np.take_along_axis(both, order, axis=1), np.take_along_axis(named, order, axis=1)
    return scores, ids


def _rows(batch: pa.RecordBatch, references: np.ndarray) -> Rows:
    vectors = matrix(batch.column("vector").to_pylist())
    return Rows(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), vectors, angles(vectors, references))


def compare(points: DataFrame, anchors: DataFrame, groups: int, references: np.ndarray, same_label: bool, percent: tuple[int, int] | None, most: int) -> DataFrame:
    """Search all points for the best partners of every anchor, a group of points in each task.

    ``anchors`` has the columns of ``points`` and ``marks``, the positives of an anchor
    (id, score). With ``percent`` a partner's score lies between these shares of a
    positive's score; without it any score will do.
    Result: anchor_id, positive_id, positive_score (null without ``percent``),
    partner_id, score; up to ``most`` partners from every group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, windows = None, [], None
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch.column("part").to_numpy(), prepend=-1))
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                piece = batch.slice(start, end - start)
                now, is_anchors = divmod(piece.column("part")[0].as_py(), 2)
                if now != group:
                    group, parts, windows = now, [], None
                if not is_anchors:
                    parts.append(piece)
                    continue
                if windows is None:
                    held = pa.Table.from_batches(parts).combine_chunks().to_batches() if parts else []
                    windows, parts = [w for b in held for w in _rows(b, references).windows()], []
                for at in range(0, piece.num_rows if windows else 0, ANCHOR_ROWS):
                    yield from found(piece.slice(at, ANCHOR_ROWS), windows)

    def found(block: pa.RecordBatch, windows: list[Rows]) -> Iterator[pa.RecordBatch]:
        anchors = _rows(block, references)
        marks = [x or [] for x in block.column("marks").to_pylist()]
        width = max(map(len, marks)) if percent else 1
        low, high = np.full((len(marks), width), LEAST), np.full((len(marks), width), MOST)
        if percent:
            score = np.array([[m["score"] for m in x] + [-1] * (width - len(x)) for x in marks], np.int64).reshape(len(marks), width)
            low, high = -(-percent[0] * score // 100), percent[1] * score // 100
        scores, ids = search(anchors, windows, same_label, low, high, most)
        a, j, k = np.nonzero(scores > LEAST)
        mark = [marks[x][y] if percent else {"id": None, "score": None} for x, y in zip(a.tolist(), j.tolist())]
        columns = [anchors.ids[a], [m["id"] for m in mark], [m["score"] for m in mark], ids[a, j, k], scores[a, j, k]]
        names = ["anchor_id", "positive_id", "positive_score", "partner_id", "score"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    # A task reads the points of a group first and then the anchors, which it needn't hold.
    own = F.pmod(F.xxhash64("vec_id"), F.lit(groups)) * 2
    mine = points.select(own.alias("part"), "vec_id", "label", "vector", F.lit(None).cast("array<struct<id:long,score:long>>").alias("marks"))
    every = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(2 * groups - 1).cast("long"), F.lit(2).cast("long")))
    theirs = anchors.select(every.alias("part"), "vec_id", "label", "vector", "marks")
    dealt = mine.unionByName(theirs).withColumn("group", F.floor(F.col("part") / 2)).repartition(groups, "group")
    return dealt.sortWithinPartitions("part").drop("group").mapInArrow(
        run, "anchor_id long, positive_id long, positive_score long, partner_id long, score long"
    )


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: float = 256,
) -> DataFrame:
    """The hardest negatives of every anchor for each of its positives.

    ``rows`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. ``anchors`` is a condition on them that picks the anchors. Components
    times ``scale``, rounded down, are compared by inner product; higher scores come
    first, then smaller ids. An anchor's positives are its first rows of the same
    label, and a positive's negatives the first rows of other labels that score
    between ``percent`` of what the positive does.

    Rows with a null id or label, with a null vector, or with a null or non-finite
    component take no part, nor do vectors longer than 2^26 after scaling, whose
    scores would not be exact. A shorter vector counts as ending in zeros. Of rows
    that share an id the one with the smallest label (then vector) counts. Anchors
    without positives or negatives, and an empty table, give no rows.

    Result: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    steps = StepTables(rows.sparkSession, "hard-negatives")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    whole = usable.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    ).mapInArrow(lambda batches: integer_vectors(batches, scale), "vec_id long, label long, is_anchor boolean, vector binary")
    first = F.min(F.struct("label", "vector", "is_anchor")).alias("row")
    points = steps.write(whole.filter("vector is not null").groupBy("vec_id").agg(first).select("vec_id", "row.*"), "points")
    n = points.count()
    groups = max(1, min(32, n // WINDOW_ROWS), n // GROUP_ROWS)
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).collect()
    references = matrix([bytes(r["vector"]) for r in sample])
    references = references[references.any(axis=1)] if references.size else references

    nothing = F.lit(None).cast("array<struct<id:long,score:long>>")
    asked = points.filter("is_anchor")
    near = compare(points, asked.withColumn("marks", nothing), groups, references, True, None, positives)
    near = steps.write(_first(near, ["anchor_id"], positives), "positives")
    marks = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(F.col("partner_id").alias("id"), "score"))).alias("marks"))
    marked = asked.join(marks.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    far = compare(points, marked, groups, references, False, percent, negatives)
    return _first(far, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("partner_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _first(found: DataFrame, key: list[str], most: int) -> DataFrame:
    """The first ``most`` partners of each key over all groups, ranked."""
    best = Window.partitionBy(*key).orderBy(F.desc("score"), "partner_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
