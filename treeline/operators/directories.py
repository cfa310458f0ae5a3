"""Content-addressed ids of the directories of file trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.operators.graph import materialize

DIRECTORY_MODE = "40000"


def _entry(mode: Column, name: Column, object_id: Column, is_directory: bool) -> Column:
    """One directory entry: its place in the order, and its record as hexadecimal text (null if mode or id is)."""
    order = F.concat(F.hex(name), F.lit("2F" if is_directory else ""))
    record = F.concat(F.hex(mode), F.lit("20"), F.hex(name), F.lit("00"), object_id)
    return F.struct(order.alias("place"), record.alias("record"))


def _name(path: str) -> Column:
    return F.substring_index(path, "/", -1)


def _parent(path: str) -> Column:
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def directory_ids(trees: DataFrame, key: Sequence[str]) -> DataFrame:
    """The id of every non-empty directory of each tree.

    ``trees`` has the ``key`` columns, which name a tree, and ``path``,
    ``blob_id`` and ``mode``, one row per file. A directory's id is the SHA-1
    of its entries in byte order of their names, so equal directories have
    equal ids wherever they lie. It needs the ids of the directories inside,
    so levels are worked off from the deepest up: as many steps as the
    deepest path has folders, whatever the number of files.

    Result: key..., directory ('' is the root), tree_id (null where an entry
    lacks its mode or id), n_entries.
    """
    key = list(key)
    files = materialize(
        trees.select(
            *key,
            _parent("path").alias("directory"),
            (F.size(F.split("path", "/", -1)) - 1).alias("depth"),
            _entry(F.col("mode"), _name("path"), F.col("blob_id"), False).alias("entry"),
        )
    )
    deepest = files.agg(F.max("depth")).first()[0] or 0
    found = inner = None
    for depth in range(deepest, -1, -1):
        entries = files.filter(F.col("depth") == depth).drop("depth")
        if inner is not None:
            entries = entries.unionByName(inner)
        listed = entries.groupBy(*key, "directory").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list("entry")), lambda e: e["record"]), "").alias("records"),
            F.count("entry.record").alias("complete"),
            F.count(F.lit(1)).alias("n_entries"),
        )
        header = F.concat(F.lit("tree "), (F.length("records") / 2).cast("long").cast("string"), F.lit("\u0000"))
        tree_id = F.sha1(F.unhex(F.concat(F.hex(header), "records")))
        level = materialize(
            listed.select(*key, "directory", F.when(F.col("complete") == F.col("n_entries"), tree_id).alias("tree_id"), "n_entries")
        )
        found = level if found is None else found.unionByName(level)
        inner = level.select(
            *key,
            _parent("directory").alias("directory"),
            _entry(F.lit(DIRECTORY_MODE), _name("directory"), F.col("tree_id"), True).alias("entry"),
        )
    return found
