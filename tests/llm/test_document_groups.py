"""Exact and near duplicates against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import near_copies
from treeline.llm.exact_dedup import exact_duplicates
from treeline.llm.simhash_trees import band_masks, fingerprint, near_duplicates, tree_links

# Clashing extra columns, nulls, empty texts, ties in white space and repeated rows.
ODD = "doc_id long, text string, keep_id string, size int"
ODD_ROWS = [
    (5, "a  b", "x", 1), (3, "a\tb", "x", 1), (4, "a b ", None, 1), (1, None, None, None), (2, "", "x", 2),
    (None, "a b", "x", 1), (7, "w " * 30_000, "x", 1), (7, "w " * 30_000, "x", 1),
]


def test_exact_duplicates_of_odd_rows(spark):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(spark.createDataFrame(ODD_ROWS, ODD)).collect()}
    assert got == {
        (5, 3, 3, False), (3, 3, 3, True), (None, 3, 3, False), (4, 4, 1, True), (1, 1, 2, True), (2, 1, 2, False), (7, 7, 2, True),
    }
    assert exact_duplicates(spark.createDataFrame([], ODD)).count() == 0


def test_colliding_hashes_keep_texts_apart(spark):
    docs = spark.createDataFrame([(i, f"text {i % 5}") for i in range(20)], "doc_id long, text string")
    same = lambda h: {tuple(r) for r in exact_duplicates(docs, h).collect()}
    assert same(lambda text: F.lit("one hash for all")) == same(F.md5)


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The Quick brown fox jumps over the lazy dog again and again".encode()
    words = text.decode().lower().split()
    hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), seed=42).intdigest() for i in range(len(words) - 3)]
    assert fingerprint(text, 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(b" \n", 4) == 0
    assert fingerprint(b"One two", 4) == xxhash.xxh64(b"one two", seed=42).intdigest()


def _components(points, links):
    root = {p: p for p in points}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    groups = {}
    for p in points:
        groups.setdefault(find(p), set()).add(p)
    return {frozenset(g) for g in groups.values()}


def test_tree_links_connect_what_all_pairs_connect():
    rng = random.Random(3)
    points = set()
    for _ in range(12):  # groups of near copies among unrelated points
        centre = rng.getrandbits(64)
        points |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(60)}
    points |= {rng.getrandbits(64) for _ in range(300)}
    points = sorted(points)
    pairs = [(a, b) for i, a in enumerate(points) for b in points[:i] if (a ^ b).bit_count() <= 4]
    links = tree_links(np.array(points, np.uint64), 4)
    assert all((a ^ b).bit_count() <= 64 for a, b in links)
    assert _components(points, links) == _components(points, pairs)


def test_masks_cover_every_pair_within_the_distance():
    rng = random.Random(5)
    for rows in (10, 10**6, 10**9):
        masks = band_masks(4, rows)
        for _ in range(300):
            differing = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(differing & m == 0 for m in masks)


def test_near_duplicates_of_odd_rows(spark):
    got = {(r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(ODD_ROWS, ODD)).collect()}
    assert got == {(5, 3), (3, 3), (4, 3), (None, 3), (1, 1), (2, 1), (7, 7)}
    assert near_duplicates(spark.createDataFrame([], ODD)).count() == 0


def test_documents_with_null_or_shared_ids_are_kept_apart(spark):
    a, b, c, d = (" ".join(f"{x}{i * i}" for i in range(80)) for x in "abcd")
    rows = [(None, a), (None, b), (1, c), (1, d), (1, d), (2, c), (None, c)]
    kept = near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (1, c), (1, d)], key=str)
