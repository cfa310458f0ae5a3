"""Quality classification by co-training.

Two classifiers judge a document from separate views: the words and symbols it
holds, and its metadata (source, language, declared length and the measured shape
of the page). Over several rounds each labels the unlabelled documents that it is
sure of for the other to learn from. A last fit on labelled documents that neither
has seen combines the two into one calibrated probability.
"""

from __future__ import annotations

import pickle
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents to fit on, about, and as many unlabelled ones for the rounds.
FIT_ROWS = 20_000
ROUNDS = 3
#: Labels that a view passes on are at least this probable.
SURE = 0.98
#: Slots that words are hashed to.
SLOTS = 1 << 20

_LETTERS = string.ascii_letters.encode() + string.digits.encode() + bytes(range(128, 256))
_UPPER = string.ascii_uppercase.encode()
_ALL = bytes(range(256))
_SPLIT = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def content_view(text: bytes) -> np.ndarray:
    """Slots of the distinct words of a text and of its distinct runs of symbols."""
    found = set(text.lower().translate(_SPLIT).split())
    found.update(text.translate(None, _LETTERS).split())
    return np.unique(np.array([xxhash.xxh32_intdigest(w) % SLOTS for w in found], np.int32))


def metadata_view(text: bytes, source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    """Declared and measured properties of a document, each about between 0 and 1."""
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    symbols = len(text.translate(None, _LETTERS + string.whitespace.encode()))
    upper = size - len(text.translate(None, _UPPER)) if text else 0
    known = n_chars is not None and n_chars == n_chars
    shape = [
        min(1, upper / size * 2),
        min(1, symbols / size * 3),
        min(1, size / n / 20),
        len(set(words)) / n,
        np.log1p(n) / 12,
        min(1, text.count(b"\n") / n * 5),
        np.log1p(max(0, n_chars)) / 14 if known else 0,
        float(known),
    ]
    named = np.zeros(40)
    named[xxhash.xxh32_intdigest(f"source {source}") % 32] = 1
    named[32 + xxhash.xxh32_intdigest(f"language {lang}") % 8] = 1
    return np.concatenate([shape, np.square(shape), named])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Linear:
    """Logistic regression by Newton's method, with a small penalty on large weights."""

    def __init__(self, x: np.ndarray, y: np.ndarray, penalty: float = 1.0):
        x = np.column_stack([x, np.ones(len(x))])
        self.w = np.zeros(x.shape[1])
        for _ in range(25):
            p = _logistic(x @ self.w)
            slope = x.T @ (y - p) - penalty * self.w
            step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(self.w)), slope)
            self.w += step
            if np.abs(step).max() < 1e-6:
                break

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.ones(len(x))]) @ self.w


class Content:
    """The content classifier: the evidence of each word, and how strong evidence adds up."""

    def __init__(self, docs: Sequence[np.ndarray], y: np.ndarray):
        # Evidence is tried on documents that it does not come from.
        half = np.arange(len(docs)) % 2 == 0
        parts = []
        for fold in (half, ~half):
            evidence = self._evidence([docs[i] for i in np.flatnonzero(~fold)], y[~fold])
            parts.append((np.array([self._sum_up(evidence[docs[i]]) for i in np.flatnonzero(fold)]).reshape(-1, 8), y[fold]))
        self.top = Linear(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
        self.evidence = self._evidence(docs, y)

    @staticmethod
    def _evidence(docs: Sequence[np.ndarray], y: np.ndarray) -> np.ndarray:
        """How much a word raises the log odds of its documents, drawn to none for rare words."""
        yes, every = np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32)
        for doc, label in zip(docs, y):
            every[doc] += 1
            yes[doc] += label
        share = min(max(y.mean() if len(y) else 0.5, 0.01), 0.99)
        prior = 3.0
        return (np.log((yes + prior * share) / (every - yes + prior * (1 - share))) - np.log(share / (1 - share))).astype(np.float32)

    @staticmethod
    def _sum_up(evidence: np.ndarray) -> np.ndarray:
        top = np.zeros(4)
        if not len(evidence):
            return np.zeros(8)
        strong = np.sort(evidence)[::-1]
        top[: min(4, len(strong))] = strong[:4]
        return np.array([*top, strong[-1], strong.mean(), (strong > 2).mean(), strong[:20].sum() / 20])

    def log_odds(self, docs: Sequence[np.ndarray]) -> np.ndarray:
        return self.top.log_odds(np.array([self._sum_up(self.evidence[d]) for d in docs]).reshape(-1, 8))


class CoTrained:
    """Probability of one label from both views."""

    def __init__(self, content: list[np.ndarray], metadata: np.ndarray, label: np.ndarray):
        """``label`` is 0, 1, or NaN for unlabelled documents, of which the two views teach each other."""
        known = np.flatnonzero(~np.isnan(label))
        self.constant = None if len(set(label[known])) == 2 else 0.0
        if self.constant is not None:
            return
        free = np.flatnonzero(np.isnan(label))
        apart, learn = known[::4], np.setdiff1d(known, known[::4])
        if len(set(label[learn])) < 2 or len(set(label[apart])) < 2:
            apart = learn = known
        pick = lambda rows: [content[i] for i in rows]
        taught = {"content": (free[:0], label[:0]), "metadata": (free[:0], label[:0])}
        for _ in range(ROUNDS):
            rows = np.concatenate([learn, taught["content"][0]])
            self.content = Content(pick(rows), np.concatenate([label[learn], taught["content"][1]]))
            rows = np.concatenate([learn, taught["metadata"][0]])
            self.metadata = Linear(metadata[rows], np.concatenate([label[learn], taught["metadata"][1]]))
            for pupil, odds in (
                ("metadata", self.content.log_odds(pick(free))),
                ("content", self.metadata.log_odds(metadata[free])),
            ):
                p = _logistic(odds)
                sure = np.maximum(p, 1 - p) >= SURE
                taught[pupil] = (free[sure], (p[sure] > 0.5).astype(float))
        self.both = Linear(self._views(pick(apart), metadata[apart]), label[apart])

    def _views(self, content: Sequence[np.ndarray], metadata: np.ndarray) -> np.ndarray:
        odds = np.column_stack([self.content.log_odds(content), self.metadata.log_odds(metadata)])
        return np.clip(odds, -12, 12)

    def probability(self, content: Sequence[np.ndarray], metadata: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(content), self.constant)
        return _logistic(self.both.log_odds(self._views(content, metadata)))


def _views(frame: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    rows = list(zip(frame["text"], frame["source"], frame["lang"], frame["n_chars"]))
    return [content_view(r[0]) for r in rows], np.array([metadata_view(*r) for r in rows]).reshape(-1, 56)


def _prepared(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.col("source").cast("string").alias("source"),
        F.col("lang").cast("string").alias("lang"),
        F.col("n_chars").cast("double").alias("n_chars"),
    )


def fit_sample(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Views and labels of about ``rows`` labelled documents and as many unlabelled ones, chosen by a hash of the id."""
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    labels = labels.select("doc_id", "quality", "toxic", F.lit(True).alias("labelled"))
    of_labels, of_docs = rows / max(1, labels.count()), rows / max(1, docs.count())

    def views(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            content, metadata = _views(frame)
            yield pd.DataFrame(
                {"doc_id": frame["doc_id"], "content": content, "metadata": list(metadata), "quality": frame["quality"], "toxic": frame["toxic"]}
            )

    chosen = (
        _prepared(docs)
        .filter(draw < max(of_labels, of_docs))
        .join(labels.filter(draw < of_labels).dropDuplicates(["doc_id"]), "doc_id", "left")
        .filter(F.col("labelled") | (draw < of_docs))
        .select("doc_id", "text", "source", "lang", "n_chars", F.col("quality").cast("double"), F.col("toxic").cast("double"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return chosen.mapInPandas(
        views, f"doc_id {kind}, content array<int>, metadata array<double>, quality double, toxic double"
    )


def fit_models(sample: pd.DataFrame) -> tuple[CoTrained, CoTrained]:
    """Classifiers of poor and of toxic documents from the rows of ``fit_sample``."""
    sample = sample.sort_values("doc_id", ignore_index=True)
    content, metadata = list(sample["content"]), np.array(sample["metadata"].tolist()).reshape(-1, 56)
    poor, toxic = 1 - sample["quality"].to_numpy(float), sample["toxic"].to_numpy(float)
    return CoTrained(content, metadata, poor), CoTrained(content, metadata, toxic)


def classify_documents(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score every whole document for quality and toxicity, and decide which stay.

    ``docs`` needs doc_id, text, source, lang and n_chars; ``labels`` needs doc_id,
    quality and toxic (0, 1 or null). Other columns are ignored. Both classifiers
    are fitted on about ``fit_rows`` labelled documents and as many unlabelled
    ones; all documents are scored. Null texts count as empty, null metadata as a
    value of its own. Repeated rows get equal results; of repeated labels any one
    counts. Without documents of both labels nothing is rejected for that label.
    An empty table gives an empty result.

    Result: doc_id, quality and toxicity (probabilities), kept.
    """
    # The sample has a bounded size, so one task can fit on it; only the models come back.
    fit = lambda sample: pd.DataFrame({"models": [pickle.dumps(fit_models(sample))]})
    fitted = fit_sample(docs, labels, fit_rows).groupBy().applyInPandas(fit, "models binary").first()
    unfitted = (CoTrained([], np.zeros((0, 56)), np.zeros(0)),) * 2
    models = docs.sparkSession.sparkContext.broadcast(bytes(fitted["models"]) if fitted else pickle.dumps(unfitted))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        poor, toxic = pickle.loads(models.value)
        for frame in frames:
            views = _views(frame)
            out = pd.DataFrame({"doc_id": frame["doc_id"], "quality": 1 - poor.probability(*views), "toxicity": toxic.probability(*views)})
            yield out.assign(kept=(out["quality"] >= 0.5) & (out["toxicity"] < 0.5))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _prepared(docs).mapInPandas(score, f"doc_id {kind}, quality double, toxicity double, kept boolean")


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality and toxicity of every row of ``documents``, learned from ``labels``."""
    return classify_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
