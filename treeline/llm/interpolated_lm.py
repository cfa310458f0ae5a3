"""A word-pair language model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: its share among
the words seen after that word, its share among all words, and one over the size
of the vocabulary. How much each counts depends on how often the earlier word was
seen. Those weights are learned by expectation-maximisation on documents that are
held out of the counts they are tried on.

Counts of every word and pair in the corpus take part, without a limit. Texts are
read once: each task packs its documents into blocks of word numbers and sends,
per slice of the key space, the block's distinct keys with their counts. The
task that owns a slice adds them up and answers each block with the totals of the
keys that it asked about.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.steps import StepTables

#: Words in one block, about; a block is what a task holds in memory.
BLOCK_WORDS = 1_500_000
#: Bytes of text whose distinct keys make up one slice, about.
SLICE_BYTES = 16_000_000
#: The key of the end of a document, which is also what stands before its first word.
END = np.uint64(0x9E3779B97F4A7C15)
#: Steps per power of ten in which ratios of estimates are counted for learning the weights.
GRID = 8
EM_ROUNDS = 100
RESULT = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)

TRAIN, TUNE, TEST = 0, 1, 2


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """56-bit keys of word pairs from the keys of their words; the low byte is zero, which packs well."""
    x = (before * np.uint64(0xBF58476D1CE4E5B9)) ^ (words + np.uint64(0x94D049BB133111EB))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) & np.uint64(0xFFFFFFFFFFFFFF00)


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers, byte place by byte place."""
    width = next(w for w in (1, 2, 4, 8) if w == 8 or not len(numbers) or int(numbers.max()) < 1 << 8 * w)
    planes = numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zlib.compress(planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    width = data[0]
    planes = np.frombuffer(zlib.decompress(data[1:]), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.uint64)


def _block_rows(name: str, role: int, ids: list, texts: list[np.ndarray], slices: int) -> list[tuple]:
    """One block: a row with its documents as word numbers, then its distinct keys and counts by slice."""
    stream = np.concatenate(texts)
    words, number = np.unique(stream, return_inverse=True)
    sizes = np.array([len(t) for t in texts])
    rows = [("docs", name, role, -1, ids, pack(sizes), pack(number), pack(np.diff(words, prepend=np.uint64(0))))]
    before = np.concatenate([[END], stream[:-1]])
    for kind, x in enumerate((stream, pair_keys(before, stream))):
        keys, counts = np.unique(x, return_counts=True)
        owner = (keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
        cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            gaps = np.diff(keys[a:b], prepend=np.uint64(0))
            rows.append(("keys", name, role, 2 * int(owner[a]) + kind, None, pack(gaps), pack(counts[a:b]), None))
    return rows


def _pack_blocks(docs: DataFrame, slices: int) -> DataFrame:
    """Pack documents (doc_id, role, text as bytes) into blocks that hold one role each."""
    columns = ["part", "block", "role", "slice", "ids", "a", "b", "c"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made = TaskContext.get().partitionId(), 0
        ids: dict[int, list] = {r: [] for r in (TRAIN, TUNE, TEST)}
        texts: dict[int, list[np.ndarray]] = {r: [] for r in ids}
        words = dict.fromkeys(ids, 0)

        def flush(role: int) -> pd.DataFrame:
            rows = _block_rows(f"{part}-{made}", role, ids[role], texts[role], slices)
            ids[role], texts[role], words[role] = [], [], 0
            return pd.DataFrame(rows, columns=columns)

        for frame in frames:
            for doc_id, role, text in zip(frame["doc_id"], frame["role"], frame["text"]):
                keys = np.array([*map(xxhash.xxh64_intdigest, text.lower().split()), int(END)], np.uint64)
                ids[role].append(None if pd.isna(doc_id) else int(doc_id))
                texts[role].append(keys)
                words[role] += len(keys)
                if words[role] >= BLOCK_WORDS:
                    yield flush(role)
                    made += 1
        for role in ids:
            if ids[role]:
                yield flush(role)
                made += 1

    return docs.mapInPandas(
        run, "part string, block string, role int, slice long, ids array<long>, a binary, b binary, c binary"
    )


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Total the counts of one slice and answer every block with the totals of its keys, in its order."""
    keys = [np.cumsum(unpack(x)) for x in rows["a"]]
    counts = np.concatenate([unpack(x) for x in rows["b"]]).astype(np.float64)
    role = np.repeat(rows["role"].to_numpy(), [len(k) for k in keys])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    kept = np.bincount(at, counts * (role == TRAIN), len(distinct)).astype(np.uint64)
    every = np.bincount(at, counts * (role != TEST), len(distinct)).astype(np.uint64)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    words = rows["slice"].iloc[0] % 2 == 0
    out = pd.DataFrame({"block": rows["block"], "role": rows["role"], "slice": rows["slice"]})
    out["a"] = [pack(kept[i]) if r == TUNE else None for i, r in zip(np.split(at, cuts), rows["role"])]
    out["b"] = [pack(every[i]) for i in np.split(at, cuts)]
    first = np.arange(len(rows)) == 0
    for name, x in (("kept", kept), ("every", every)):
        out[f"{name}_tokens"] = np.where(first & words, int(x.sum()), 0)
        out[f"{name}_words"] = np.where(first & words, int((x > 0).sum()), 0)
    return out


class _Estimates:
    """The three estimates for every token of one block."""

    def __init__(self, rows: pd.DataFrame, column: str, tokens: int, words: int):
        docs = rows[rows["slice"] == -1].iloc[0]
        totals = rows[rows["slice"] >= 0].sort_values("slice")
        of = lambda kind: np.concatenate([unpack(x) for x in totals.loc[totals["slice"] % 2 == kind, column]])
        self.ids, self.sizes = docs["ids"], unpack(docs["a"]).astype(np.int64)
        number = unpack(docs["b"]).astype(np.int64)
        stream = np.cumsum(unpack(docs["c"]))[number]
        before = np.concatenate([[END], stream[:-1]])
        _, pair = np.unique(pair_keys(before, stream), return_inverse=True)
        self.count = of(0)[number].astype(np.float64)
        # A document's last token is the end mark, which stands before the next one's first word.
        end = self.count[self.sizes[0] - 1]
        context = np.concatenate([[end], self.count[:-1]])
        self.bucket = np.frexp(context)[1]
        self.pair = of(1)[pair] / np.maximum(context, 1)
        self.word = self.count / max(tokens, 1)
        self.floor = 1 / (words + 1)


def learn_weights(grid: pd.DataFrame) -> np.ndarray:
    """Mixture weights per context-frequency bucket by expectation-maximisation.

    ``grid`` counts held-out tokens by bucket and by how much larger than the
    uniform estimate the pair and word estimates are (in grid steps, null for an
    estimate of zero). Buckets that no held-out token fell into get the weights
    of all tokens together. Result: one row (pair, word, uniform) per bucket.
    """
    ratio = lambda x: np.where(x.isna(), 0, 10 ** (x.fillna(0).to_numpy(np.float64) / GRID))
    estimates = np.stack([ratio(grid["pair"]), ratio(grid["word"]), np.ones(len(grid))], axis=1)
    n, size = grid["n"].to_numpy(np.float64), 65

    def fit(bucket: np.ndarray, prior: np.ndarray) -> np.ndarray:
        weights = np.tile(prior, (size, 1))
        for _ in range(EM_ROUNDS):
            share = weights[bucket] * estimates
            share *= (n / share.sum(axis=1))[:, None]
            found = np.stack([np.bincount(bucket, s, size) for s in share.T], axis=1) + prior
            weights = found / found.sum(axis=1, keepdims=True)
        return weights

    overall = fit(np.zeros(len(grid), np.int64), np.full(3, 1 / 3))[0]
    return fit(grid["bucket"].to_numpy(np.int64), overall)


def interpolated_scores(docs: DataFrame, held_out: Column, tuning: Column) -> DataFrame:
    """Learn the model from ``docs`` and score every document with it.

    ``held_out`` marks documents that are scored but not learned from. ``tuning``
    marks documents whose tokens choose the mixture weights against the counts of
    the others; afterwards they are counted too. Words are split at ASCII white
    space, with A-Z in lower case; each document ends with an end token, which
    counts as a token.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. A null text counts as empty and has only its end token. Repeated rows
    are separate documents. With nothing to learn from, every token gets the
    uniform estimate. An empty table gives an empty result.

    Result: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under single words with half a
    count added) and score (under this model).
    """
    spark = docs.sparkSession
    steps = StepTables(spark, "language-model")
    role = F.when(held_out, TEST).when(tuning, TUNE).otherwise(TRAIN)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), role.alias("role"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    _pack_blocks(rows, 1 + size // SLICE_BYTES).write.partitionBy("part").parquet(steps.path("blocks"))
    schema = "block string, role int, slice long, ids array<long>, a binary, b binary, c binary"
    read = lambda part: spark.read.schema(schema).parquet(steps.path(f"blocks/part={part}"))
    if not size and docs.isEmpty():
        return spark.createDataFrame([], RESULT)
    totals = steps.write(
        read("keys").select("block", "role", "slice", "a", "b").groupBy("slice").applyInPandas(
            _add_up,
            "block string, role int, slice long, a binary, b binary, "
            "kept_tokens long, kept_words long, every_tokens long, every_words long",
        ),
        "totals",
    )
    steps.drop("blocks/part=keys")
    kept_tokens, kept_words, tokens, words = (
        totals.agg(*(F.sum(c) for c in ("kept_tokens", "kept_words", "every_tokens", "every_words"))).first()
    )
    blocks = read("docs").unionByName(totals.select("block", "role", "slice", "a", "b"), allowMissingColumns=True)

    def ratios(rows: pd.DataFrame) -> pd.DataFrame:
        e = _Estimates(rows, "a", kept_tokens, kept_words)
        with np.errstate(divide="ignore"):
            steps_above = {k: np.round(GRID * np.log10(x / e.floor)) for k, x in (("pair", e.pair), ("word", e.word))}
        grid = pd.DataFrame({"bucket": e.bucket} | steps_above).replace(-np.inf, np.nan)
        return grid.groupby(["bucket", "pair", "word"], dropna=False).size().rename("n").reset_index()

    grid = (
        blocks.filter(F.col("role") == TUNE)
        .groupBy("block")
        .applyInPandas(ratios, "bucket int, pair double, word double, n long")
        .groupBy("bucket", "pair", "word")
        .agg(F.sum("n").alias("n"))
    )
    weights = learn_weights(grid.toPandas())

    def scores(rows: pd.DataFrame) -> pd.DataFrame:
        e = _Estimates(rows, "b", tokens, words)
        w = weights[e.bucket]
        starts = np.cumsum(e.sizes) - e.sizes
        total = lambda x: np.add.reduceat(x, starts)
        return pd.DataFrame(
            {
                "doc_id": pd.array(e.ids, "Int64"),
                "held_out": rows["role"].iloc[0] == TEST,
                "n_tokens": e.sizes,
                "n_known": total((e.count > 0).astype(np.int64)),
                "train_tokens": tokens,
                "base_score": total(np.log10((e.count + 0.5) / (tokens + 0.5 * (words + 1)))),
                "score": total(np.log10(w[:, 0] * e.pair + w[:, 1] * e.word + w[:, 2] * e.floor)),
            }
        )

    return blocks.groupBy("block").applyInPandas(scores, RESULT)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents``. One in five is held out, and one in five chooses the mixture weights."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    return interpolated_scores(docs, held_out=fold == 1, tuning=fold == 2)
