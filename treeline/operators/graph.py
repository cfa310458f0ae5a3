"""Commit graphs on Spark: ancestry, first-parent chains and graph labels.

Histories are deep (a monorepo's default branch may be millions of commits
long), so nothing here walks the graph one step per Spark job. The first
parents of a history form a forest; the graph keeps *jump tables* for it, in
which level ``k`` maps a commit to its ancestor ``2**k`` first-parent steps
back. With them

* a first-parent chain of any length is enumerated in ``log2(length)`` joins,
  each doubling the covered distance;
* ancestry through all parents runs in rounds: each round enumerates the
  first-parent chains of the commits found so far and stops at commits
  already visited, and the next round starts from the other parents of the
  merges it found. Rounds follow merge nesting, not history length.

Every loop writes its state as a table in the session's shared checkpoint
folder and reads it back, which cuts the lineage and survives lost executors.

A graph is *scoped*: with ``scope=("repo_id",)`` each repository's commits
form their own graph (a parent without a row in that repository is a leaf);
with ``scope=()`` commits are matched by id alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.session import checkpoint_root


def empty_like(df: DataFrame) -> DataFrame:
    """A DataFrame with the schema of ``df`` and no rows."""
    return df.sparkSession.createDataFrame([], df.schema)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and continue from it.

    Reading the written table back cuts the lineage of iterative jobs, so a
    lost executor recomputes at most one step, and each step is computed once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/steps/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


class CommitGraph:
    """Parent links of commits within a scope.

    ``nodes`` holds one row per (scope..., commit_id) with ``parent_ids``.
    """

    def __init__(self, nodes: DataFrame, scope: Sequence[str] = ()):
        self.scope = list(scope)
        self.key = [*self.scope, "commit_id"]
        self.nodes = nodes.select(*self.key, "parent_ids")
        self._links: DataFrame | None = None
        self._jumps: list[DataFrame] = []
        self._jumps_done = False

    # ------------------------------------------------------------------ links
    @property
    def links(self) -> DataFrame:
        """Parent links: key, ``pos`` (0 = first parent), ``parent_id``, ``known``.

        ``known`` is true when the parent has a row in the same scope.
        """
        if self._links is None:
            exploded = self.nodes.select(*self.key, F.posexplode("parent_ids").alias("pos", "parent_id"))
            known = self.nodes.select(*self.scope, F.col("commit_id").alias("parent_id"), F.lit(True).alias("known"))
            links = exploded.join(known, [*self.scope, "parent_id"], "left").fillna(False, subset=["known"])
            self._links = materialize(links)
        return self._links

    def jump(self, level: int) -> DataFrame | None:
        """Level ``level`` of the jump tables: key, ``anc`` = the commit ``2**level`` first parents back.

        Only commits with rows appear on either side. Returns None past the
        deepest chain.
        """
        while len(self._jumps) <= level and not self._jumps_done:
            if not self._jumps:
                nxt = self.links.filter((F.col("pos") == 0) & F.col("known")).select(
                    *self.key, F.col("parent_id").alias("anc")
                )
            else:
                prev = self._jumps[-1]
                step = prev.select(*self.scope, F.col("commit_id").alias("anc"), F.col("anc").alias("anc2"))
                nxt = prev.join(step, [*self.scope, "anc"]).select(*self.key, F.col("anc2").alias("anc"))
            nxt = materialize(nxt)
            if nxt.isEmpty():
                self._jumps_done = True
                break
            self._jumps.append(nxt)
        return self._jumps[level] if level < len(self._jumps) else None

    # ---------------------------------------------------------- chains
    def first_parent_chains(self, starts: DataFrame, qid: Sequence[str]) -> DataFrame:
        """First-parent chain of each start, with its distance from the start.

        ``starts`` has the ``qid`` columns (one start per qid), the scope
        columns and ``commit_id``. The chain of a start holds the start itself
        (distance 0, even without a row) and its first-parent ancestors that
        have rows, stopping before the first parent without one.
        Result: qid..., scope..., commit_id, dist.
        """
        qid = list(qid)
        cur = materialize(starts.select(*qid, *self.key).withColumn("dist", F.lit(0).cast("long")))
        result = cur
        level = 0
        while True:
            jt = self.jump(level)
            if jt is None:
                break
            # Every entry covers a distance below 2**level, so jumping all of
            # them by 2**level covers the next window exactly once.
            nxt = result.join(jt, self.key).select(
                *qid, *self.scope, F.col("anc").alias("commit_id"), (F.col("dist") + F.lit(1 << level)).alias("dist")
            )
            nxt = materialize(nxt)
            if nxt.isEmpty():
                break
            result = materialize(result.unionByName(nxt))
            level += 1
        return result

    def _chain_closure(self, starts: DataFrame, visited: DataFrame, qid: list[str]) -> DataFrame:
        """Commits with rows on the first-parent chains of ``starts`` not in ``visited``.

        ``visited`` must be closed under first-parent ancestry per qid; the
        enumeration then stops where a chain enters it.
        """
        ids = [*qid, *self.key]
        found = starts.select(*ids)
        level = 0
        while True:
            jt = self.jump(level)
            if jt is None:
                break
            nxt = (
                found.join(jt, self.key)
                .select(*qid, *self.scope, F.col("anc").alias("commit_id"))
                .distinct()
                .join(visited, ids, "left_anti")
                .join(found, ids, "left_anti")
            )
            nxt = materialize(nxt)
            if nxt.isEmpty():
                # Nothing new within reach of a jump: the covered windows
                # already meet the visited part (or the chain ends).
                break
            found = materialize(found.unionByName(nxt))
            level += 1
        return found

    def ancestors(self, starts: DataFrame, qid: Sequence[str]) -> DataFrame:
        """Union of ancestries (through all parents) of the starts of each qid.

        ``starts``: qid..., scope..., commit_id; several starts may share a
        qid. A commit belongs to its own ancestry. A parent id without a row
        in the scope is a member with no parents of its own.
        Result: qid..., scope..., commit_id, one row per member.
        """
        qid = list(qid)
        ids = [*qid, *self.key]
        starts = starts.select(*ids).distinct()
        known_nodes = self.nodes.select(*self.key)
        frontier = materialize(starts.join(known_nodes, self.key, "left_semi"))
        unknown_starts = starts.join(known_nodes, self.key, "left_anti")
        visited = empty_like(frontier)
        while not frontier.isEmpty():
            found = self._chain_closure(frontier, visited, qid)
            visited = materialize(visited.unionByName(found))
            # The other parents of merges found in this round start the next one.
            merges = self.links.filter((F.col("pos") >= 1) & F.col("known"))
            frontier = materialize(
                found.join(merges, self.key)
                .select(*qid, *self.scope, F.col("parent_id").alias("commit_id"))
                .distinct()
                .join(visited, ids, "left_anti")
            )
        leaves = (
            visited.join(self.links.filter(~F.col("known")), self.key)
            .select(*qid, *self.scope, F.col("parent_id").alias("commit_id"))
        )
        return visited.unionByName(leaves).unionByName(unknown_starts).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has column ``v``; ``edges`` columns ``u`` and ``v`` (long ids).
    Uses the alternating large-star / small-star contraction, which converges
    in a logarithmic number of rounds and never builds all pairs of a
    component. Result: v, component.
    """
    e = materialize(
        edges.filter(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    while True:
        # Large star: connect every larger neighbour of u to u's smallest neighbour.
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.join(low, "u")
            .filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least(F.col("m"), F.col("u")).alias("v"))
        )
        large = materialize(
            large.filter(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .distinct()
        )
        # Small star: connect u and its smaller neighbours to the smallest of them.
        low2 = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low2, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            low2.select("u", F.col("m").alias("v"))
        )
        nxt = materialize(
            small.filter(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .distinct()
        )
        if nxt.exceptAll(e).isEmpty() and e.exceptAll(nxt).isEmpty():
            break
        e = nxt
    label = e.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.select("v").distinct().join(label.withColumnRenamed("u", "v"), "v", "left").select(
        "v", F.coalesce(F.col("component"), F.col("v")).alias("component")
    )


def resolve_pointer_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``next`` pointers from every node to the end of its chain.

    ``nodes`` has ``v`` and ``next`` (null at a chain end; a ``next`` that
    names no node also ends the chain at ``v``). Pointer doubling takes
    ``log2(length)`` rounds. Nodes on or leading into a cycle get null
    ``root`` and ``depth``. Result: v, root, depth.
    """
    present = nodes.select(F.col("v").alias("next")).withColumn("ok", F.lit(True))
    base = nodes.join(present, "next", "left").select(
        "v",
        F.when(F.col("ok"), F.col("next")).alias("next"),
    )
    # State: ptr = current jump target (null once at the root), root candidate, steps taken.
    state = materialize(
        base.select(
            "v",
            F.col("next").alias("ptr"),
            F.when(F.col("next").isNull(), F.col("v")).alias("root"),
            F.when(F.col("next").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("depth"),
        )
    )
    n = state.count()
    rounds = 0
    while rounds <= max(1, n).bit_length() + 1:
        pending = state.filter(F.col("ptr").isNotNull())
        if pending.isEmpty():
            break
        target = state.select(
            F.col("v").alias("ptr"), F.col("ptr").alias("t_ptr"), F.col("root").alias("t_root"), F.col("depth").alias("t_depth")
        )
        state = materialize(
            state.join(target, "ptr", "left").select(
                "v",
                F.when(F.col("ptr").isNull(), F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
                F.when(F.col("ptr").isNull(), F.col("root")).otherwise(F.col("t_root")).alias("root"),
                F.when(F.col("ptr").isNull(), F.col("depth")).otherwise(F.col("depth") + F.col("t_depth")).alias("depth"),
            )
        )
        rounds += 1
    return state.select(
        "v",
        F.when(F.col("ptr").isNull(), F.col("root")).alias("root"),
        F.when(F.col("ptr").isNull(), F.col("depth")).alias("depth"),
    )
