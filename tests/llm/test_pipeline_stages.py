"""Pipeline stages on small rows made up for the tests: null, shared and repeated ids, odd texts, empty tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from corpus_pipeline import benchmark_free, mixed, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(words))


@pytest.fixture
def root(spark, tmp_path):
    """A folder with the labels and benchmark that the stages read."""
    labels = [(i, int(i % 3 > 0), int(i % 5 == 0)) for i in range(600)] + [(0, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(99, 40)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def document(i, doc_id, good=True, toxic=False, source="a"):
    text = prose(i, 60) + (" insultword" if toxic else "")  # made up
    text = text if good else text.upper().replace(" ", "!! ")
    return doc_id, text, "en", source, len(text)


def kept(stage, spark, rows, root):
    out = stage(spark, spark.createDataFrame(rows, SCHEMA), root)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return Counter(map(tuple, out.collect()))


def test_quality_judges_documents_that_share_an_id_one_by_one(spark, root):
    labelled = [document(i, i, good=i % 3 > 0, toxic=i % 5 == 0) for i in range(600)]
    good = [document(1000 + i, [None, 7000][i % 2]) for i in range(10)]
    poor = [document(2000 + i, [None, 7000][i % 2], good=False) for i in range(10)]
    found = kept(quality, spark, [*labelled, *good, *good, *poor], root)
    assert all(found[r] == 2 for r in good) and not any(found[r] for r in poor)
    assert kept(quality, spark, [], root) == Counter()


def test_only_documents_with_benchmark_passages_go(spark, root):
    quoting = (None, f"{prose(1, 50)} {prose(99, 40)} {prose(2, 50)}", "en", None, 1)
    clean = [document(i, [None, 5][i % 2]) for i in range(10)] + [(None, None, None, None, None), (5, "", None, None, None)]
    assert kept(benchmark_free, spark, [quoting, *clean, clean[0]], root) == Counter([*clean, clean[0]])
    assert kept(benchmark_free, spark, [], root) == Counter()


def test_mix_takes_documents_without_an_id_like_others(spark, root):
    rows = [document(i, None, source="ab"[i % 10 == 0]) for i in range(400)]
    found = kept(mixed, spark, [*rows, (None, None, None, None, None), rows[0]], root)
    assert set(found) <= set(rows) and max(found.values()) <= 4
    # The smaller source is taken twice over and the larger one makes up the rest, so all are used.
    assert len(found) == len(rows)
    assert kept(mixed, spark, [], root) == Counter()
