"""Removing oversized files from the whole history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.columns import MODE_SUBMODULE, first_parent
from treeline.operators.forest import CommitFiles, ranges_over, with_descendants
from treeline.operators.graph import materialize
from treeline.operators.refs import live_refs
from treeline.plans.trees import commit_files
from treeline.session import run_folder
from treeline.sources.store import write_version
from treeline.sources.tables import SCHEMAS, Tables

_REQUEST_COMMITS = ["source_commit_id", "target_commit_id", "merge_commit_id"]


def _is_file(mode: str) -> Column:
    """Whether an entry names a stored content, not a commit of another repository."""
    return ~F.col(mode).eqNullSafe(MODE_SUBMODULE)


def _ids_in_use(t: Tables) -> DataFrame:
    """Every commit id that some table names: used."""
    ids = t.commits.select(F.explode(F.concat(F.array("commit_id"), "parent_ids")).alias("used"))
    ids = ids.unionByName(t.file_changes.select(F.col("commit_id").alias("used")))
    ids = ids.unionByName(t.ref_updates.select(F.explode(F.array("old_commit_id", "new_commit_id")).alias("used")))
    return ids.unionByName(t.merge_requests.select(F.explode(F.array(*_REQUEST_COMMITS)).alias("used")))


def new_commit_ids(commits: DataFrame, used: DataFrame, purpose: str) -> DataFrame:
    """An id that isn't in use for every commit: commit_id, new_commit_id.

    Ids are hashes of the old id, so they are the same on every run. One that is taken,
    as after an earlier run whose result was put back, is replaced by the next in line.
    """
    named, attempt = None, 0
    while True:
        hashed = F.sha1(F.concat(F.lit(f"{purpose} {attempt} "), "commit_id").cast("binary"))
        tried = materialize(commits.select("commit_id", hashed.alias("new_commit_id")))
        taken = materialize(tried.join(used, tried["new_commit_id"] == used["used"], "left_semi"))
        free = tried.join(taken, "commit_id", "left_anti")
        named = free if named is None else named.unionByName(free)
        if taken.isEmpty():
            return materialize(named)
        commits, attempt = taken, attempt + 1


def without_copies(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row for each ``key``, which is never null. Only rows that have copies are shuffled, not all contents."""
    repeated = materialize(rows.groupBy(*key).count().filter("count > 1").select(*key))
    return rows.join(repeated, key, "left_anti").unionByName(rows.join(repeated, key, "left_semi").dropDuplicates(key))


def purged_changes(files: CommitFiles, changes: DataFrame, oversized: DataFrame) -> DataFrame:
    """File changes that build the trees without ``oversized`` contents (blob_id).

    ``changes`` holds one row per (commit_id, path). A row stays as it is unless the
    file it sets, the one it replaces or the one it renames is oversized. Such a row is stated
    anew against what is left of the first parent's tree, without line counts.
    """
    key = ["commit_id", "path"]
    # Most paths never held an oversized file, so their rows pass without a look at any tree.
    paths = files.touches.filter("is_set").filter(_is_file("mode")).join(oversized, "blob_id", "left_semi").select(F.col("path").alias("at")).distinct()
    paths = materialize(paths)  # A table of known size: few paths go to the changes, not the changes to them.
    source = F.when(F.col("change_type") == "R", F.col("old_path"))
    places = F.array_compact(F.array(F.struct(F.lit(False).alias("is_source"), F.col("path").alias("at")), F.when(source.isNotNull(), F.struct(F.lit(True).alias("is_source"), source.alias("at")))))
    looked_at = changes.select(*key, F.explode(places).alias("place")).select(*key, "place.*")
    concerned = materialize(looked_at.join(paths, "at", "left_semi").select(*key).distinct())
    rows = materialize(changes.join(concerned, key, "left_semi"))

    # What the first parent has at the path of each row and at the one it renames.
    parents = files.commits.select("commit_id", first_parent().alias("parent_id"))
    points = rows.select(*key, F.explode(places).alias("place")).select(*key, "place.*").join(parents, "commit_id")
    big = oversized.select("blob_id", F.lit(True).alias("big"))
    before = files.states(points, "parent_id", "at").join(big, "blob_id", "left")
    before = before.withColumn("was", F.struct("blob_id", "mode", (F.col("big").isNotNull() & _is_file("mode")).alias("gone")))
    before = before.groupBy(*key).agg(F.max(F.when(~F.col("is_source"), F.col("was"))).alias("own"), F.max(F.when(F.col("is_source"), F.col("was"))).alias("source"))
    new = big.select(F.col("blob_id").alias("new_blob_id"), "big")
    rows = rows.join(before, key, "left").join(new, "new_blob_id", "left")
    gone = lambda c: F.coalesce(F.col(f"{c}.gone"), F.lit(False))
    dropped = F.col("big").isNotNull() & _is_file("new_mode")
    rows = materialize(rows.withColumn("dropped", dropped).withColumn("restated", dropped | gone("own") | gone("source")))

    restated = rows.filter("restated")
    has = lambda c: F.col(f"{c}.blob_id").isNotNull() & ~gone(c)
    left = lambda c, field: F.when(has(c), F.col(f"{c}.{field}"))
    none = F.lit(None)
    retyped = F.substring("own.mode", 1, 3) != F.substring("new_mode", 1, 3)
    sets = restated.filter("change_type != 'D' and not dropped").withColumns({
        "change_type": F.when(~has("own"), "A").when(retyped, "T").otherwise("M"),
        "old_blob_id": left("own", "blob_id"), "old_mode": left("own", "mode"),
    })
    removals = restated.filter("change_type != 'D' and dropped").filter(has("own")).withColumns({
        "old_blob_id": F.col("own.blob_id"), "old_mode": F.col("own.mode"),
    })
    # A renamed file that is left without its new name goes, unless another row says what comes in its place.
    sources = restated.filter("change_type = 'R'").filter(has("source")).withColumns({
        "path": F.col("old_path"), "old_blob_id": F.col("source.blob_id"), "old_mode": F.col("source.mode"),
    })
    sources = sources.dropDuplicates(key).join(changes.select(*key), key, "left_anti")
    deleted = {"change_type": F.lit("D"), "new_blob_id": none.cast("string"), "new_mode": none.cast("string")}
    anew = sets.unionByName(removals.withColumns(deleted)).unionByName(sources.withColumns(deleted)).withColumns({
        "old_path": none.cast("string"), "lines_added": none.cast("int"), "lines_deleted": none.cast("int"),
    })
    columns = changes.columns
    kept = changes.join(concerned, key, "left_anti").unionByName(rows.filter("not restated").select(*columns))
    return kept.unionByName(anew.select(*columns))


def purge_history(spark: SparkSession, root: str, max_bytes: int = 1 << 20, out: str | None = None) -> DataFrame:
    """Remove files of more than ``max_bytes`` from all history and rewrite the commits that this touches.

    A commit is rewritten if its tree or that of any ancestor has such a file. One row
    per commit: the files that its tree loses, and its new id and parents. Written as tables
    with the columns of their sources, whole repositories and not only what is new:
    commits, file_changes, blobs and merge_requests; also heads of live branches and tags.
    """
    t = Tables(spark, root)
    files = commit_files(t)
    oversized = materialize(t.blobs.filter(F.col("byte_size") > max_bytes).select("blob_id").distinct())
    held = files.ranges.filter(_is_file("mode")).join(oversized, "blob_id", "left_semi")
    removed = materialize(ranges_over(files.positions, held).filter("n > 0"))
    touched = with_descendants(files.commits, files.positions, removed)
    ids = new_commit_ids(touched, _ids_in_use(t), f"purge {max_bytes}")

    # Whatever descends from a rewritten commit is rewritten, so other commits keep their parents.
    parents = files.commits.join(ids, "commit_id", "left_semi").select("commit_id", F.posexplode("parent_ids").alias("no", "parent_id"))
    parents = parents.join(ids.withColumnsRenamed({"commit_id": "parent_id", "new_commit_id": "renamed"}), "parent_id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("no", F.coalesce("renamed", "parent_id").alias("id"))))
    parents = parents.groupBy("commit_id").agg(F.transform(ordered, lambda p: p["id"]).alias("new_parent_ids"))
    result = files.commits.join(removed, "commit_id", "left").join(ids, "commit_id", "left").join(parents, "commit_id", "left").select(
        "commit_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_removed"),
        F.col("new_commit_id").isNotNull().alias("rewritten"),
        F.coalesce("new_commit_id", "commit_id").alias("new_commit_id"),
        F.coalesce("new_parent_ids", "parent_ids").alias("new_parent_ids"),
    )

    folder = out or run_folder(spark, "purge_history")
    rewritten = spark.read.parquet(write_version(result, f"{folder}/rewritten"))

    def renamed(df: DataFrame, *columns: str) -> DataFrame:
        for c in columns:
            new = ids.select(F.col("commit_id").alias(c), F.col("new_commit_id").alias("renamed"))
            # Rows without an id would all meet in one task.
            named = df.filter(F.col(c).isNotNull()).join(new, c, "left").withColumn(c, F.coalesce("renamed", c)).drop("renamed")
            df = named.unionByName(df.filter(F.col(c).isNull()))
        return df

    def write(df: DataFrame, table: str) -> None:
        write_version(df.select(*SCHEMAS[table].fieldNames()), f"{folder}/{table}")

    # Copies are dropped where new ids are looked up, so that rows are dealt out only once for both.
    new = rewritten.select("commit_id", "new_commit_id", "new_parent_ids")
    commits = t.commits.join(new, "commit_id").dropDuplicates(["repo_id", "commit_id"])
    write(commits.withColumns({"commit_id": F.col("new_commit_id"), "parent_ids": F.col("new_parent_ids")}), "commits")
    changes = materialize(t.file_changes.join(new.drop("new_parent_ids"), "commit_id", "left").dropDuplicates(["commit_id", "path"]))
    write(purged_changes(files, changes, oversized).withColumn("commit_id", F.coalesce("new_commit_id", "commit_id")), "file_changes")
    write(without_copies(t.blobs.join(oversized, "blob_id", "left_anti"), ["repo_id", "blob_id"]), "blobs")
    write(renamed(t.merge_requests, *_REQUEST_COMMITS), "merge_requests")
    heads = live_refs(t.distinct_events()).select("repo_id", "ref_name", "head_commit_id")
    write_version(renamed(heads, "head_commit_id"), f"{folder}/heads")
    return rewritten
