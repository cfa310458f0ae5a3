"""Benchmark passages in training documents: rare seeds, then local alignment.

Word sequences of a benchmark item that would hardly ever arise by chance are its
seeds. Wherever a document holds a seed, the item is aligned with the words around
it by the Smith-Waterman algorithm, which finds copies with changed, missing or
added words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lengths of seeds in words; a place gets the shortest that is rare enough.
SEED_WORDS = range(3, 9)
#: A seed is rare if words drawn at random make it at fewer places than this share.
RARE = 1e-8
#: A quote of so many words counts whatever share of its item it is, if its score is this share of an exact quote's.
QUOTE_WORDS, QUOTE_SIMILARITY = 50, 0.9
#: Benchmark text that is searched for at a time, in bytes.
BLOCK_BYTES = 4_000_000
#: Points of the alignment for an equal word, a changed word, and a missing or added word.
SAME, CHANGED, GAP = 2, -1, -1

_PUNCTUATION = string.punctuation.encode()


def word_keys(text: bytes) -> np.ndarray:
    """64-bit keys of the words of a text, without ASCII punctuation and with A-Z in lower case."""
    words = text.lower().translate(None, _PUNCTUATION).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _runs(keys: np.ndarray, length: int) -> np.ndarray:
    """Keys of all runs of ``length`` words."""
    out = np.zeros(max(0, len(keys) - length + 1), np.uint64)
    for i in range(length):
        out = (out ^ keys[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Seeds(NamedTuple):
    """Seeds of one length, ordered by key."""

    length: int
    key: np.ndarray
    item: np.ndarray
    place: np.ndarray


def choose_seeds(items: list[np.ndarray], share: dict[int, float]) -> list[Seeds]:
    """Seeds of all items. ``share`` is each word's part of all words of the documents."""
    found: dict[int, list[tuple[int, int, int]]] = {n: [] for n in SEED_WORDS}
    for item, keys in enumerate(items):
        rarity = np.cumsum([0.0, *(np.log(share.get(int(k), 0) + 1e-12) for k in keys)])
        runs = {n: _runs(keys, n) for n in SEED_WORDS}
        for place in range(len(keys)):
            for n in SEED_WORDS:
                if place + n <= len(keys) and (rarity[place + n] - rarity[place] < np.log(RARE) or n == SEED_WORDS[-1]):
                    found[n].append((int(runs[n][place]), item, place))
                    break
    out = []
    for n, seeds in found.items():
        if seeds:
            key, item, place = zip(*sorted(seeds))
            out.append(Seeds(n, np.array(key, np.uint64), np.array(item), np.array(place)))
    return out


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of ``item`` with ``words``: score, first word, end word (exclusive)."""

    def best(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
        step = -GAP * np.arange(len(b) + 1)
        row, top, end = np.zeros(len(b) + 1, np.int64), 0, 0
        for key in a:
            new = np.maximum(row + GAP, 0)
            new[1:] = np.maximum(new[1:], row[:-1] + np.where(b == key, SAME, CHANGED))
            row = np.maximum.accumulate(new + step) - step
            at = int(row.argmax())
            if row[at] > top:
                top, end = int(row[at]), at
        return top, end

    score, end = best(item, words)
    _, length = best(item[::-1], words[:end][::-1])
    return score, end - length, end


def passages(words: np.ndarray, items: list[np.ndarray], seeds: list[Seeds], least: float) -> Iterator[tuple]:
    """Copies of ``items`` in a document: item, first word, end word, similarity."""
    places: list[np.ndarray] = []
    for s in seeds:
        runs = _runs(words, s.length)
        low, high = np.searchsorted(s.key, runs, "left"), np.searchsorted(s.key, runs, "right")
        at = np.flatnonzero(high > low)
        n = (high - low)[at]
        seed = np.repeat(low[at], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        # The word at which the item would begin.
        places.append(np.stack([s.item[seed], np.repeat(at, n) - s.place[seed]], axis=1))
    hits = np.unique(np.concatenate(places), axis=0) if places else np.zeros((0, 2), np.int64)
    last, done = -1, 0
    for item, start in hits.tolist():
        length = len(items[item])
        if item != last:
            last, done = item, 0
        begin, stop = max(done, start - length // 2), start + length + length // 2
        if start + length // 2 < done:
            continue  # lies in a copy that was found already
        score, first, end = align(items[item], words[begin:stop])
        quoted = end - first >= QUOTE_WORDS and score >= QUOTE_SIMILARITY * SAME * (end - first)
        if quoted or score >= least * SAME * length:
            yield item, begin + first, begin + end, score / (SAME * length)
            done = begin + end


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.6) -> DataFrame:
    """Copies of benchmark items in whole documents, edited ones included.

    The similarity is the alignment's score as a share of the score of an exact
    copy. Long quotes that are nearly free of edits are found too, however small
    their share of the item. Case and ASCII punctuation don't count.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Null texts count as empty. Items with
    fewer words than the shortest seed match nothing. Repeated documents or items
    each give their own rows. Empty tables give an empty result.

    The benchmark is a query set: it is taken in blocks of bounded size, and every
    block is looked up in every document where the document lies, without a
    shuffle. How rare a word is follows from its count over all documents.

    Result: doc_id, item_id, first_word, end_word (exclusive), similarity.
    """
    spark = docs.sparkSession
    kind = {f: t.schema[f].dataType.simpleString() for t, f in ((docs, "doc_id"), (benchmark, "item_id"))}
    schema = f"doc_id {kind['doc_id']}, item_id {kind['item_id']}, first_word int, end_word int, similarity double"
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.filter(F.col("block") == block).collect()
        keys = [word_keys(bytes(r["text"])) for r in rows]
        if any(len(k) >= SEED_WORDS[0] for k in keys):
            seeds = choose_seeds(keys, _word_shares(docs, np.unique(np.concatenate(keys))))
            found = found.union(_search(docs, [r["item_id"] for r in rows], keys, seeds, similarity, schema))
    return found


def _word_shares(docs: DataFrame, wanted: np.ndarray) -> dict[int, float]:
    """The part of all words of ``docs`` that each wanted word makes up."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(wanted) + 1, np.int64)
        for frame in frames:
            for text in frame["text"]:
                keys = word_keys(text)
                at = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
                counts += np.bincount(np.where(wanted[at] == keys, at, len(wanted)), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"word": seen, "n": counts[seen]})

    totals = docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    return {int(wanted[w]): n / totals["n"].sum() for w, n in zip(totals["word"], totals["n"]) if w < len(wanted)}


def _search(docs: DataFrame, ids: list, keys: list, seeds: list[Seeds], least: float, schema: str) -> DataFrame:
    block = docs.sparkSession.sparkContext.broadcast((ids, keys, seeds))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, keys, seeds = block.value
        for frame in frames:
            rows = [
                (doc_id, ids[item], first, end, similarity)
                for doc_id, text in zip(frame["doc_id"], frame["text"])
                for item, first, end, similarity in passages(word_keys(text), keys, seeds, least)
            ]
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "end_word", "similarity"])

    return docs.mapInPandas(search, schema)


def benchmark_passages_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where ``documents`` hold passages of ``benchmark``."""
    return find_benchmark_passages(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
