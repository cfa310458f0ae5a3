"""Token-id tables: documents encoded by a tokenizer and stored as ORC.

Each row holds one document's ids. ORC stores them with integer run-length
encoding in stripes that tasks read in parallel. Rows are in ``doc_id`` order, so
the row indexes have narrow ranges, and a Bloom filter on ``doc_id`` lets a
lookup skip stripes and row groups without reading them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.llm.steps import StepTables

#: Words whose ids a Python worker remembers before it starts afresh. Each takes some 250 bytes, and every core of an executor has a worker.
WORD_MEMORY = 500_000

#: A place where a byte-level pre-tokenizer always cuts: one space between two other characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACES = re.compile(r" \s|\s ")


class WordEncoder:
    """Encodes texts through a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer starts a new piece at every single space between two other
    characters, so the ids of a text are those of its words in a row.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        [self.line_break] = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.marks = dict(zip(".,", self._encode([".", ","])))
        #: Ids of words at the start of a text or line, and after a space; and those learned before the last fresh start.
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}
        self.older: dict[str, dict[str, bytes]] = {"": {}, " ": {}}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, known: dict[str, bytes], lead: str, words: set[str]) -> None:
        """Encode new words in one call, a line each: a line break between other characters is one id.

        A point or comma after a letter is a piece of its own, so such a word shares the ids of the word without it.
        So is a line break between other characters, and what follows it starts like a text.
        """
        old, new = self.older[lead], words.difference(known)
        if old:
            known.update([(w, old[w]) for w in new if w in old])
            new = new.difference(old)
        marked = [w for w in new if w[-1:] in self.marks and w[-2:-1].isalpha() and "\n" not in w]
        broken = {w: w.split("\n") for w in new if "\n" in w}
        broken = {w: parts for w, parts in broken.items() if all(x and not x[0].isspace() and not x[-1].isspace() for x in parts)}
        if marked or broken:
            self._learn(known, lead, {w[:-1] for w in marked}.union(x[0] for x in broken.values()))
            self._learn(self.first, "", {x for parts in broken.values() for x in parts[1:]})
            known.update([(w, known[w[:-1]] + self.marks[w[-1]]) for w in marked])
            line_break = self.line_break.to_bytes(4, "little")
            known.update([(w, line_break.join([known[x[0]], *(self.first[y] for y in x[1:])])) for w, x in broken.items()])
            new = new.difference(known)
        lines = [w for w in new if w and not w[0].isspace() and "\n" not in w]
        if lines:
            ids = np.array(self.tokenizer.encode_batch_fast(["\n".join([lead + w for w in lines])], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(ids == self.line_break)
            data, ends = ids.tobytes(), [*(4 * cuts).tolist(), 4 * len(ids)]
            known.update(zip(lines, [data[a:b] for a, b in zip([0, *(4 * cuts + 4).tolist()], ends)], strict=True))
        rest = [w for w in new if w not in known]
        known.update(zip(rest, self._encode([lead + w for w in rest]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.first) + len(self.later) > WORD_MEMORY / 2:
            # Words in use are taken over from the older ones as they come up again.
            self.older = {"": self.first, " ": self.later}
            self.first, self.later = {}, {}
        split = [
            None if any(s in t for s in self.special) else (_CUT.split(t) if _OTHER_SPACES.search(t) else t.split(" "))
            for t in texts
        ]
        self._learn(self.first, "", {w[0] for w in split if w})
        self._learn(self.later, " ", set().union(*(w[1:] for w in split if w)))
        ids = self.later.__getitem__
        return [
            self._encode([t])[0] if w is None else self.first[w[0]] + b"".join(map(ids, w[1:]))
            for t, w in zip(texts, split, strict=True)
        ]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    return WordEncoder(tokenizer_json)


def write_token_table(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text and write the ids to ``path`` in ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is stored as the end id alone. Null ids come first. Rows with one
    ``doc_id`` are all stored, ordered by text. An empty table gives a table
    without rows.

    Columns written: part and seq (the order of the rows), doc_id, n_tokens, ids.
    The file is read on the driver and sent to the tasks; a tokenizer file is a
    few megabytes.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seq = _encoder(tokenizer.value), 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                encoded = [x + end for x in encoder.encode(rows.column(2).to_pylist())]
                counts = [len(x) // 4 for x in encoded]
                offsets = np.cumsum([0, *counts])
                values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(encoded))])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(range(seq, seq + len(rows)), pa.int64()),
                        rows.column(1),
                        pa.array(counts, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
                    ],
                    names=["part", "seq", "doc_id", "n_tokens", "ids"],
                )
                seq += len(rows)

    (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(encode, "part int, seq long, doc_id long, n_tokens long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.row.index.stride", "1000")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents. Filters on ``doc_id`` reach the ORC row indexes and Bloom filters."""
    return spark.read.schema("part int, seq long, doc_id long, n_tokens long, ids array<int>").orc(path)


def token_index(table: DataFrame) -> DataFrame:
    """Where each stored document begins in the stream of all ids, and a checksum of its ids.

    The position is summed inside each part of the table and over the totals of
    the parts before it, so no task sees more than one part.

    Result: doc_id, start, n_tokens, ids_crc32.
    """

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(4)
            data = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<i4").tobytes())
            ends = [0, *(4 * batch.column(3).to_numpy()).cumsum().tolist()]
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(4)), pa.array(sums, pa.int64())],
                names=["part", "seq", "doc_id", "n_tokens", "ids_crc32"],
            )

    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = parts.select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before")
    )
    rows = table.mapInArrow(checksum, "part int, seq long, doc_id long, n_tokens long, ids_crc32 long")
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("seq")) - F.col("n_tokens")
    return (
        rows.withColumn("inside", inside)
        .join(before, "part")
        .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )


def token_table_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode ``documents`` to a token table and report each document as read back from it."""
    return encode_documents(spark, spark.read.parquet(f"{root}/documents.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as a token table of this run, with end id 2, and index what was written.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = StepTables(spark, "token-table").path("tokens")
    write_token_table(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_index(read_token_table(spark, path))
