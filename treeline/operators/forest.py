"""Files of any commit, from ranges of positions in the first-parent forest.

First parents link commits to trees of history. Every commit gets a position in its
tree, counted depth first, so that a commit and all that descend from it along first
parents are one range of positions. A change of a path holds for such a range, less
the ranges of later changes of that path. What is left are ranges that don't overlap:
the changes of a history are read once, however many commits are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeline.functions.columns import first_parent
from treeline.operators.graph import materialize


#: Commits that one task numbers by itself.
STRETCH = 200_000


def _summed_up(above: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The topmost row over each row, and the sum of ``value`` from the row up to there; ``above`` is -1 at the top."""
    top = np.where(above < 0, np.arange(len(above)), above)
    value = np.where(above < 0, 0, value)
    while ((onward := top[top]) != top).any():
        value, top = value + value[top], onward
    return top, value


def _joined_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to the commits of one stretch the topmost one that each descends from inside it, and there the number of these."""
    if parts := list(batches):
        part = pd.concat(parts, ignore_index=True)
        above = pd.Index(part["commit_id"]).get_indexer(part["above"])
        top, _ = _summed_up(above, above)
        part["top"], part["n"] = part["commit_id"].to_numpy()[top], np.bincount(top, minlength=len(top))
        yield part


def _numbered(part: pd.DataFrame) -> pd.DataFrame:
    """Number the commits of one stretch from its topmost ones on.

    Rows with a ``size`` stand for that many commits of other stretches. What hangs on
    those may lie in this stretch again, but is numbered as a piece of its own.
    """
    part = part.sort_values("size", na_position="first", ignore_index=True)
    above = pd.Index(part["commit_id"][part["size"].isna()]).get_indexer(part["above"])
    top, depth = _summed_up(above, np.ones(len(part), "int64"))
    size = part["size"].fillna(1).astype("int64").tolist()
    parents = above.tolist()
    for row in np.argsort(-depth, kind="stable").tolist():
        if parents[row] >= 0:
            size[parents[row]] += size[row]
    # A commit comes right after its parent and the siblings with fewer descendants, together with
    # these. So a side branch lies next to where it began, not behind the line that went on from there.
    siblings = pd.DataFrame({"above": above, "size": size, "commit_id": part["commit_id"]}).sort_values(["above", "size", "commit_id"])
    offset = (siblings.groupby("above")["size"].cumsum() - siblings["size"] + 1).sort_index().to_numpy()
    _, first = _summed_up(above, offset)
    ids = part["commit_id"].to_numpy()
    return pd.DataFrame({"commit_id": ids, "top": ids[top], "offset": first, "depth": depth, "size": size, "elsewhere": part["size"].notna()})


def numbered_positions(commits: DataFrame) -> DataFrame:
    """``forest_positions`` with ``tree_no``: a number for each root, which takes less room than its id but may differ from run to run."""
    order = [c for c in ("repo_id", "committed_at") if c in commits.columns]
    rows = materialize(commits.select("commit_id", first_parent().alias("above"), *order))
    dealt = rows.repartitionByRange(max(1, -(-rows.count() // STRETCH)), *order, "commit_id")
    dealt = dealt.select("commit_id", "above", F.spark_partition_id().alias("stretch"))
    near = materialize(dealt.mapInPandas(_joined_up, "commit_id string, above string, stretch int, top string, n long"))

    # A piece is all that descends from one topmost commit inside a stretch; it hangs on a commit of another piece.
    pieces = near.filter("commit_id = top")
    holders = near.select(F.col("commit_id").alias("held_by"), F.col("stretch").alias("held_in"), F.col("top").alias("next"))
    hung = pieces.filter("above is not null").select("commit_id", F.col("above").alias("held_by")).join(holders, "held_by")
    links = materialize(pieces.select("commit_id", "n").join(hung, "commit_id", "left").withColumnRenamed("next", "above"))

    # Pieces that have reached their root meet themselves, so that they don't gather on a null key.
    met = F.coalesce("above", "commit_id")
    moving = F.col("above").isNotNull()
    sizes, steps = links.select("commit_id", "above", F.col("n").alias("size")), 0
    while not sizes.filter(moving).isEmpty():
        gained = sizes.filter(moving).groupBy(F.col("above").alias("commit_id")).agg(F.sum("size").alias("gained"))
        onward = sizes.select(F.col("commit_id").alias("met"), F.col("above").alias("next"))
        sizes = materialize(
            sizes.withColumn("met", met).join(onward, "met").join(gained, "commit_id", "left").select(
                "commit_id", F.when(moving, F.col("next")).alias("above"), (F.col("size") + F.coalesce("gained", F.lit(0))).alias("size")
            )
        )
        steps += 1

    elsewhere = links.filter(moving).join(sizes.select("commit_id", "size"), "commit_id").select(
        "commit_id", F.col("held_by").alias("above"), F.col("held_in").alias("stretch"), "size"
    )
    numbered = near.select("commit_id", "above", "stretch").unionByName(elsewhere, allowMissingColumns=True).groupBy("stretch").applyInPandas(
        _numbered, "commit_id string, top string, offset long, depth long, size long, elsewhere boolean"
    )
    numbered = materialize(numbered)

    zero = F.lit(0).cast("long")
    roots = links.filter(~moving).select("commit_id", "above", zero.alias("offset"), zero.alias("depth"))
    below = numbered.filter("elsewhere").select("commit_id", F.col("top").alias("above"), "offset", "depth")
    walk = materialize(below.unionByName(roots).withColumns({"root_id": F.col("commit_id"), "tree_no": F.monotonically_increasing_id()}))
    for _ in range(steps):
        onward = walk.select(F.col("commit_id").alias("met"), F.struct("above", "offset", "depth", "root_id", "tree_no").alias("next"))
        walk = materialize(
            walk.withColumn("met", met).join(onward, "met").select(
                "commit_id",
                F.when(moving, F.col("next.above")).alias("above"),
                *((F.col(c) + F.when(moving, F.col(f"next.{c}")).otherwise(0)).alias(c) for c in ("offset", "depth")),
                *(F.when(moving, F.col(f"next.{c}")).otherwise(F.col(c)).alias(c) for c in ("root_id", "tree_no")),
            )
        )
    tops = walk.select(F.col("commit_id").alias("top"), "root_id", "tree_no", F.col("offset").alias("before"), F.col("depth").alias("above"))
    first = F.col("before") + F.col("offset")
    return materialize(
        numbered.filter("not elsewhere").join(tops, "top").select(
            "commit_id", "root_id", (F.col("above") + F.col("depth")).alias("depth"), first.alias("first"), (first + F.col("size") - 1).alias("last"), "tree_no"
        )
    )


def forest_positions(commits: DataFrame) -> DataFrame:
    """Position of every commit in its first-parent tree.

    ``commits`` holds one row per commit_id with ``parent_ids``. A commit whose first
    parent has no row is the root of a tree. Result: commit_id, root_id, depth (first
    parents up to the root), first, last (the positions of the commit and its
    descendants; ``first`` is its own).

    Commits are dealt into stretches, in order of ``repo_id`` and ``committed_at`` where
    these columns are given, so that most lie in one stretch with their parents. Each is
    numbered in one task. Only where a line of history passes from one stretch to another
    are the pieces put together in steps, which double the distance covered.
    """
    return numbered_positions(commits).drop("tree_no")


_BLOCK_BITS = 16


def ranges_over(positions: DataFrame, ranges: DataFrame) -> DataFrame:
    """How many of ``ranges`` (tree_no, first, last) hold at each commit: commit_id, n.

    A running sum over positions counts a range where it begins and takes it back after
    its end. Sums run inside blocks of positions, and only one row per block
    crosses their borders, so a long history is spread over many tasks.
    """
    step = lambda at, n: F.struct(at.alias("at"), F.lit(n).cast("long").alias("step"))
    ends = F.explode(F.array(step(F.col("first"), 1), step(F.col("last") + 1, -1))).alias("end")
    steps = ranges.select("tree_no", ends).groupBy("tree_no", "end.at").agg(F.sum("end.step").alias("step"))
    commits = positions.select("tree_no", F.col("first").alias("at"), F.lit(0).cast("long").alias("step"), "commit_id")
    rows = materialize(steps.unionByName(commits, allowMissingColumns=True).withColumn("block", F.shiftright("at", _BLOCK_BITS)))

    earlier = Window.partitionBy("tree_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("tree_no", "block").agg(F.sum("step").alias("total"))
    blocks = blocks.select("tree_no", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    upto = Window.partitionBy("tree_no", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.withColumn("n", F.sum("step").over(upto)).filter("commit_id is not null").join(blocks, ["tree_no", "block"])
    return counted.select("commit_id", (F.col("n") + F.col("carried")).alias("n"))


def with_descendants(commits: DataFrame, positions: DataFrame, starts: DataFrame) -> DataFrame:
    """The commits in ``starts`` and all that descend from them through any parent: commit_id.

    Descendants along first parents are ranges of positions, so a round is needed only
    for each further merge that a line of descent enters through another parent.
    """
    merged = commits.select("commit_id", F.posexplode("parent_ids").alias("no", "parent_id")).filter("no > 0").drop("no")
    tops = starts.select("commit_id")
    while True:
        below = ranges_over(positions, positions.join(tops, "commit_id", "left_semi"))
        reached = materialize(below.filter("n > 0").select("commit_id"))
        parents = reached.withColumnRenamed("commit_id", "parent_id")
        entered = merged.join(parents, "parent_id", "left_semi").select("commit_id").distinct()
        entered = materialize(entered.join(reached, "commit_id", "left_anti"))
        if entered.isEmpty():
            return reached
        tops = materialize(tops.unionByName(entered))


RANGES = "tree_no long, path string, first long, last long, set_by string, blob_id string, mode string"
_RANGES = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in RANGES.split(", ")])


def _uncovered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the range of every change where later changes of its path begin.

    Changes come by path and first position; ranges either lie inside each other or
    apart, so the changes that hold at a position are a stack.
    """
    key, stack, at, out = None, [], 0, []

    def leave(upto: float) -> None:
        """Write what holds from ``at`` up to a position, and leave the ranges that end before it."""
        nonlocal at
        while stack and at < upto:
            last, is_set, value = stack[-1]
            end = min(last, upto - 1)
            if is_set and at <= end:
                out.append((*key, at, end, *value))
            at = max(at, end + 1)
            if last < upto:
                stack.pop()

    def written() -> Iterator[pa.RecordBatch]:
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _RANGES)], schema=_RANGES)
            out.clear()

    for batch in batches:
        for root, path, first, last, is_set, *value in zip(*(c.to_pylist() for c in batch.columns)):
            if (root, path) != key:
                leave(float("inf"))
                key, at = (root, path), first
                stack.clear()
            leave(first)
            at = first
            stack.append((last, is_set, value))
        yield from written()
    leave(float("inf"))
    yield from written()


def _nodes_of_range(first: Column, last: Column, levels: int) -> Column:
    """Blocks of aligned positions, each of a power of two, that make up a range.

    At most two of each size are needed: one on either side.
    """
    def at_level(k: Column) -> Column:
        size = F.pow(F.lit(2.0), k).cast("long")
        low, high = F.ceil(first / size).cast("long"), F.floor((last + 1) / size).cast("long")
        left = F.when((low < high) & (low % 2 == 1), low)
        right = F.when((low + low % 2 < high) & (high % 2 == 1), high - 1)
        return F.array(F.struct(k.alias("level"), left.alias("block")), F.struct(k.alias("level"), right.alias("block")))

    every = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at_level))
    return F.filter(every, lambda n: n["block"].isNotNull())


class CommitFiles:
    """The files of commits: of some paths at many commits, or whole trees.

    ``commits`` holds one row per commit_id with ``parent_ids``, as ``forest_positions``
    takes them; ``touches`` what commits do to paths (commit_id, path, is_set, blob_id, mode), where a set beats a
    removal of the same path. A commit without a row has no files. ``positions`` may be
    passed on from other files of the same commits; touches may then bring the tree_no, first and last of their commit.
    """

    def __init__(self, commits: DataFrame, touches: DataFrame, positions: DataFrame | None = None):
        self.commits = commits.select("commit_id", "parent_ids")
        self._dealt = commits
        self.touches = touches
        self._positions = positions

    @cached_property
    def positions(self) -> DataFrame:
        return numbered_positions(self._dealt) if self._positions is None else self._positions

    @cached_property
    def ranges(self) -> DataFrame:
        """Where each state of each path holds: tree_no, path, first, last, set_by (the commit), blob_id, mode."""
        place = ["tree_no", "first", "last"]
        placed = set(place) <= set(self.touches.columns)
        touched = self.touches if placed else self.touches.join(self.positions.select("commit_id", *place), "commit_id")
        rows = touched.select("tree_no", "path", "first", "last", "is_set", "commit_id", "blob_id", "mode")
        # Of several touches of a path by one commit, the last in this order covers the others.
        by_path = rows.repartition("tree_no", "path").sortWithinPartitions("tree_no", "path", "first", "is_set", "blob_id", "mode")
        return materialize(by_path.mapInArrow(_uncovered, RANGES))

    def states(self, points: DataFrame, commit: str = "commit_id", path: str = "path", prefix: str = "") -> DataFrame:
        """Add to each point the file that its commit has at its path.

        New columns, with ``prefix``: set_by (the commit that last set the path), blob_id
        and mode; all null if there is no such file.
        """
        # Columns of their own, not a struct, so that those nobody reads aren't shuffled.
        kept = {c: f"point_{i}" for i, c in enumerate(points.columns) if c != path}
        placed = points.filter(F.col(commit).isNotNull() & F.col(path).isNotNull()).select(
            *(F.col(c).alias(name) for c, name in kept.items()), F.col(commit).alias("commit_id"), F.col(path).alias("path")
        )
        placed = placed.join(self.positions, "commit_id").select("tree_no", "path", "first", *kept.values())
        states = self.ranges.select("tree_no", "path", "first", "set_by", F.struct("last", "blob_id", "mode").alias("state"))
        both = placed.unionByName(states, allowMissingColumns=True)
        before = Window.partitionBy("tree_no", "path").orderBy("first", F.col("state").isNull()).rowsBetween(Window.unboundedPreceding, 0)
        held = {"held": F.last("state", ignorenulls=True).over(before), "set_by": F.last("set_by", ignorenulls=True).over(before)}
        found = both.withColumns(held).filter("state is null and held.last >= first")
        own = (F.col(kept.get(c, "path")).alias(c) for c in points.columns)
        return found.select(*own, F.col("set_by").alias(f"{prefix}set_by"), *(F.col(f"held.{c}").alias(f"{prefix}{c}") for c in ("blob_id", "mode")))

    @cached_property
    def _levels(self) -> int:
        """Sizes of aligned blocks: the largest holds every position."""
        return int(self.positions.agg(F.max("last")).first()[0] or 0).bit_length()

    def _files_at(self, points: DataFrame) -> DataFrame:
        """The files that hold at each point, from the blocks that make up their ranges.

        ``points`` has tree_no, first and ``levels``: how many sizes of blocks around the
        position to look at. Ranges and positions meet in those blocks, so every pair
        that the join forms is a file of the result. Adds path, blob_id, mode and set_by.
        """
        ranges = self.ranges.join(points.select("tree_no").distinct(), "tree_no", "left_semi")
        node = F.explode(_nodes_of_range(F.col("first"), F.col("last"), self._levels)).alias("node")
        blocks = ranges.select("tree_no", "path", "blob_id", "mode", "set_by", node).select("tree_no", "node.*", "path", "blob_id", "mode", "set_by")
        around = points.filter("levels > 0").withColumn("level", F.explode(F.sequence(F.lit(0), F.col("levels") - 1)))
        around = around.withColumn("block", F.floor(F.col("first") / F.pow(F.lit(2.0), "level")).cast("long"))
        return around.join(blocks, ["tree_no", "level", "block"]).drop("tree_no", "first", "levels", "level", "block")

    def trees(self, targets: DataFrame) -> DataFrame:
        """All files of the commits in ``targets`` (column commit_id): tree_commit_id, path, blob_id, mode, set_by."""
        return self.trees_of(targets.select("commit_id").distinct()).withColumnRenamed("commit_id", "tree_commit_id")

    def trees_of(self, heads: DataFrame) -> DataFrame:
        """Each row of ``heads`` with every file of its commit_id: the columns of ``heads``, path, blob_id, mode, set_by.

        The rows take part in the join that finds the files, so whole trees aren't shuffled to meet them.
        """
        points = heads.join(self.positions.select("commit_id", "tree_no", "first"), "commit_id")
        return self._files_at(materialize(points.withColumn("levels", F.lit(self._levels + 1))))

    def differences(self, pairs: DataFrame, key: Sequence[str]) -> DataFrame:
        """Paths whose file differs between two commits: key..., path, old, new.

        ``pairs`` has the ``key`` columns, which are never null and name a pair, and
        old_id and new_id. ``old`` and ``new`` are structs of blob_id and mode, null where
        the commit has no such file; a null or unknown commit has none. Blocks that hold
        both positions hold files that both commits share, so they aren't read.
        """
        key = list(key)
        place = lambda side: self.positions.select(
            F.col("commit_id").alias(f"{side}_id"), F.struct("tree_no", "first").alias(side)
        )
        placed = pairs.select(*key, "old_id", "new_id").join(place("old"), "old_id", "left").join(place("new"), "new_id", "left")
        apart = F.col("old.first").bitwiseXOR(F.col("new.first"))
        levels = F.when(F.col("old.tree_no") == F.col("new.tree_no"), F.when(apart == 0, 0).otherwise(F.length(F.bin(apart))))
        placed = placed.withColumn("levels", F.coalesce(levels, F.lit(self._levels + 1)))
        side = lambda is_new, c: F.struct(F.lit(is_new).alias("is_new"), F.col(f"{c}.tree_no").alias("tree_no"), F.col(f"{c}.first").alias("first"))
        points = placed.select(*key, "levels", F.explode(F.array(side(False, "old"), side(True, "new"))).alias("side"))
        found = self._files_at(materialize(points.select(*key, "levels", "side.*").filter("tree_no is not null")))
        value = F.struct("blob_id", "mode")
        both = found.groupBy(*key, "path").agg(
            F.max(F.when(~F.col("is_new"), value)).alias("old"), F.max(F.when(F.col("is_new"), value)).alias("new")
        )
        return both.filter(~F.col("old").eqNullSafe(F.col("new")))
