"""Mixing documents of several sources to target weights by a low-discrepancy schedule.

Every source is a shuffled, endless stream of words cut into blocks of equal
length. Slot number t of the schedule goes to the source whose share of the
cumulative weights holds the t-th point of the golden-ratio sequence. Those
points spread so evenly that any stretch of the mix has nearly the target shares.
The k-th slot of a source takes its k-th block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.llm.steps import StepTables

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (5**0.5 - 1) / 2
#: Slots that one task ranks together.
CHUNK = 1 << 16
#: Documents of one source that are put in order together, about.
ORDERED_ROWS = 10_000


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Divide ``total`` by weight so that nobody gets over ``most`` times its size.

    What a full source can't take is divided among the others by weight, again
    and again until no source is above its limit.
    """
    targets = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    while free:
        level = max(0.0, total - sum(most * sizes[i] for i in range(len(sizes)) if i not in free)) / sum(weights[i] for i in free)
        full = {i for i in free if level * weights[i] >= most * sizes[i]}
        for i in free:
            targets[i] = most * sizes[i] if i in full else level * weights[i]
        if not full:
            break
        free -= full
    return [float(x) for x in targets]


def golden_points(t: np.ndarray) -> np.ndarray:
    """The points t x golden ratio modulo 1, exact to nine digits for any t below 2^40."""
    high, low = np.divmod(t, 1 << 20)
    return (high * ((GOLDEN * (1 << 20)) % 1) + low * GOLDEN) % 1


def turns_needed(size: int, target: float, block_words: int) -> int:
    """Slots in which a source of ``size`` words reaches its target, the last block of each round being shorter."""
    if not size:
        return 0
    rounds, rest = divmod(target, size)
    return int(rounds) * -(-size // block_words) + math.ceil(rest / block_words)


def schedule(spark: SparkSession, turns: Sequence[int]) -> DataFrame:
    """Slots of the mix: slot, source_no, turn (how many slots the source had before).

    There are as many slots as all sources need. The sequence gives each source its
    number of turns but for a few; a source that got fewer has the rest at the end.
    """
    slots = sum(turns)
    shares = np.cumsum(np.array(turns) / slots)

    def deal(frames):
        for frame in frames:
            for chunk in frame["id"]:
                t = np.arange(chunk * CHUNK, min((chunk + 1) * CHUNK, slots))
                source = np.minimum(np.searchsorted(shares, golden_points(t), side="right"), len(shares) - 1)
                rows = pd.DataFrame({"chunk": chunk, "slot": t, "source_no": source})
                yield rows.assign(turn=rows.groupby("source_no").cumcount())

    chunks = -(-slots // CHUNK)
    dealt = spark.range(0, chunks, 1, min(chunks, 1 << 12)).mapInPandas(
        deal, "chunk long, slot long, source_no int, turn long"
    )
    counts = dealt.groupBy("source_no", "chunk").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("source_no").orderBy("chunk")) - F.col("n")
    dealt = dealt.join(counts.select("source_no", "chunk", earlier.alias("earlier")), ["source_no", "chunk"]).select(
        "slot", "source_no", (F.col("earlier") + F.col("turn")).alias("turn")
    )
    needed = spark.createDataFrame([(i, n) for i, n in enumerate(turns) if n], "source_no int, needed long")
    had = counts.groupBy("source_no").agg(F.sum("n").alias("n"))
    late = needed.join(had, "source_no", "left").withColumn("n", F.coalesce("n", F.lit(0))).filter("n < needed")
    late = late.select("source_no", F.explode(F.sequence("n", F.col("needed") - 1)).alias("turn"))
    return dealt.unionByName(late.withColumn("slot", slots + F.col("turn") * len(turns) + F.col("source_no")))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    volume: float = 1.5,
    most: float = 2.0,
    block_words: int = 1000,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Mix the documents of all sources to target weights.

    Sources in code-point order (null last, as a source of its own) get the
    ``weights`` in turn, over and over. They share ``volume`` times all words; no
    source is used more than ``most`` times over (a whole number of times, so no
    document is either). A document's size is its number of words between ASCII
    white space, null: 0.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Repeated rows are separate documents. Documents without words belong to no
    block. An empty table gives empty results. Totals of the sources pass through
    the driver, a row for each; documents are put in order in groups of bounded
    size, so a source may hold any share of them. The same rows give the same mix.

    Results: documents (doc_no, doc_id, size, source_size, target) and the mix in
    pieces (slot, doc_no, first_word, end_word: the words of that document that
    the slot takes, end exclusive), joined by ``doc_no``.
    """
    spark = docs.sparkSession
    steps = StepTables(spark, "source-mix")
    sized = steps.write(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sized",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], volume * sum(sizes), most)
    sources = spark.createDataFrame(
        [(r["source"], i, r["size"], t, 1 + r["rows"] // ORDERED_ROWS) for i, (r, t) in enumerate(zip(totals, targets))],
        "source string, source_no int, source_size long, target double, buckets long",
    )

    shuffled = F.xxhash64("doc_id", F.lit(seed))
    bucket = F.floor((shuffled / F.lit(2.0**64) + 0.5) * F.col("buckets")).cast("long")
    placed = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_no", "source_size", "target", shuffled.alias("place"), bucket.alias("bucket")
    )
    inside = Window.partitionBy("source_no", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumns({"inside": F.sum("size").over(inside) - F.col("size"), "row": F.count(F.lit(1)).over(inside)})
    totals_by_bucket = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source_no").orderBy("bucket")) - F.col("words")
    documents = steps.write(
        placed.join(totals_by_bucket.select("source_no", "bucket", before.alias("before")), ["source_no", "bucket"]).select(
            F.struct("source_no", "bucket", "row").alias("doc_no"),
            "doc_id",
            "size",
            "source_no",
            "source_size",
            "target",
            (F.col("before") + F.col("inside")).alias("start"),
        ),
        "documents",
    )
    if not sum(sizes):
        nothing = documents.select(F.lit(0).cast("long").alias("slot"), "doc_no", *(F.col("size").alias(c) for c in ("first_word", "end_word")))
        return documents, nothing.limit(0)
    turns = [turns_needed(size, target, block_words) for size, target in zip(sizes, targets)]
    return documents, _pieces(documents, schedule(spark, turns), sources, block_words)


def _pieces(documents: DataFrame, slots: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """Join the schedule with the blocks that its slots take, document by document."""
    blocks = F.ceil(F.col("source_size") / block_words)
    block_at = F.col("block") * block_words
    # Words of the source's endless stream that earlier turns have taken.
    taken = F.floor(F.col("turn") / blocks) * F.col("source_size") + block_at
    turns = (
        slots.join(sources.filter("source_size > 0").select("source_no", "source_size", "target"), "source_no")
        .withColumn("block", F.pmod("turn", blocks))
        .withColumn("block_end", F.least(block_at + block_words, F.col("source_size"), block_at + F.floor("target") - taken))
        .filter(F.col("block_end") > block_at)
        .select("slot", "source_no", "block", block_at.alias("block_start"), "block_end")
    )
    end = F.col("start") + F.col("size")
    in_blocks = documents.filter("size > 0").select(
        "doc_no",
        "source_no",
        "start",
        end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"),
    )
    return (
        in_blocks.join(turns, ["source_no", "block"])
        .select(
            "slot",
            "doc_no",
            (F.greatest("start", "block_start") - F.col("start")).alias("first_word"),
            (F.least("end", "block_end") - F.col("start")).alias("end_word"),
        )
        .filter("end_word > first_word")
    )


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """Each document of a mix with ``taken``, the number of its words in the mix, repeats counted."""
    taken = pieces.groupBy("doc_no").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return documents.join(taken, "doc_no", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every row of ``documents`` the mix takes, beside its source's size and target."""
    mix = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return words_taken(*mix).select("doc_id", "size", "source_size", "target", "taken")
