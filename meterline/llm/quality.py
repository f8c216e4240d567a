"""Text quality by a regularised quadratic discriminant.

Each text is described by a few statistics, transformed so that they spread
evenly.  Good and poor texts are each modelled as a normal distribution.  The
covariances are shrunk toward the pooled one and its diagonal, which keeps
them sound where a class has few examples or hardly varies.  The score comes
from the difference of the two log densities, whose Mahalanobis distances
use Cholesky factors computed once.
"""

from __future__ import annotations

import zlib
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.batches import map_texts
from meterline.llm.calibration import fit_logistic, sigmoid
from meterline.llm.tables import documents, held_out, labelled_sample
from meterline.sources.readers import load

#: Labelled documents to learn from, at most.
SAMPLE = 20_000
GOOD_FROM = 0.7
#: Share of the pooled covariance in each class's own, and of its diagonal.
TOWARD_POOLED = 0.2
TOWARD_DIAGONAL = 0.05

_BYTES = np.arange(256)
_UPPER, _LOWER, _DIGIT = (np.isin(_BYTES, list(s)) for s in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"))
_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_STOP = np.isin(_BYTES, list(b".,;:?'\"-()"))
_SIGN = (_BYTES < 128) & ~(_UPPER | _LOWER | _DIGIT | _SPACE | _STOP)


def statistics(text: str) -> list[float]:
    """The statistics of a whole text; the empty one has the lowest."""
    octets = text.encode()
    size = len(octets) or 1
    counts = np.bincount(np.frombuffer(octets, dtype=np.uint8), minlength=256)
    upper, lower, digit, sign, stop = (int(counts[kind].sum()) for kind in (_UPPER, _LOWER, _DIGIT, _SIGN, _STOP))
    words = text.split()
    total = len(words) or 1
    lines = [line for line in text.split("\n") if line]
    root = np.sqrt
    return [
        np.log1p(len(words)),
        np.log1p(len(text) / total),
        root(upper / (upper + lower or 1)),
        root(digit / size),
        root(sign / size),
        root(stop / size),
        root(sum(map(eq, words, words[1:])) / total),
        np.log(len(set(words)) / total) if words else 0.0,
        root(1 - len(set(lines)) / len(lines)) if lines else 0.0,
        np.log(len(zlib.compress(octets, 1)) / size) if octets else 0.0,
    ]


class Discriminant:
    """Two normal distributions and the scale that turns the difference of
    their log densities into a probability."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.centre, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        rows = (rows - self.centre) / self.scale
        groups = [rows[labels == c] for c in (0, 1)]
        self.prior = (labels.sum() + 1) / (len(labels) + 2)
        self.classes = []
        if min(map(len, groups)) < 2:
            return  # one class only: its share is all there is to say
        own = [np.cov(g.T, bias=True) for g in groups]
        pooled = sum(len(g) * c for g, c in zip(groups, own)) / len(rows)
        for group, covariance in zip(groups, own):
            shrunk = (1 - TOWARD_POOLED) * covariance + TOWARD_POOLED * pooled
            shrunk = (1 - TOWARD_DIAGONAL) * shrunk + TOWARD_DIAGONAL * np.diag(np.diag(pooled) + 1e-3)
            factor = np.linalg.cholesky(shrunk)
            self.classes.append((group.mean(axis=0), np.linalg.inv(factor), np.log(np.diag(factor)).sum()))
        self.weights = fit_logistic(self.difference(rows)[:, None], labels)

    def difference(self, rows: np.ndarray) -> np.ndarray:
        """Log density as a good text less that as a poor one, damped so that
        far-out texts do not outweigh all others in the calibration."""
        density = [-0.5 * np.square((rows - mean) @ inverse.T).sum(axis=1) - log_det for mean, inverse, log_det in self.classes]
        gap = density[1] - density[0]
        return np.sign(gap) * np.log1p(np.abs(gap))

    def score(self, rows: np.ndarray) -> np.ndarray:
        if not self.classes:
            return np.full(len(rows), self.prior)
        return sigmoid(self.weights[0] + self.weights[1] * self.difference((rows - self.centre) / self.scale))


def learn(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Discriminant:
    """Fits the discriminant to labelled documents outside the held-out fold."""
    schema = T.StructType([T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    sample = map_texts(labelled_sample(docs, labels, "quality", most), ["label"], "text", schema,
                       lambda: lambda texts: [[statistics(t) for t in texts]]).toPandas()
    if sample.empty:
        return Discriminant(np.array([statistics("")] * 2), np.array([0, 1]))
    return Discriminant(np.stack(sample["statistics"]), sample["label"].to_numpy())


def _scored(docs: DataFrame, model: Discriminant, keep: list[str], text: str, name: str, keep_text: bool = False) -> DataFrame:
    schema = T.StructType([T.StructField(name, T.DoubleType())])

    def start():
        return lambda texts: [model.score(np.array([statistics(t) for t in texts]))]

    return map_texts(docs, keep, text, schema, start, keep_text=keep_text)


def quality_scores(docs: DataFrame, model: Discriminant, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the id, ``score`` (near 1: a good text) and
    ``predicted``.  A null text is scored as an empty one."""
    return _scored(docs, model, [id], text, "score").withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keeps the documents that are predicted to be good, with their columns
    unchanged.  Each row is judged by its text alone, so repeated rows and rows
    without an id stay or go like others; a null text is judged as empty."""
    others = [c for c in docs.columns if c != "text"]
    scored = _scored(docs, learn(docs, labels), others, "text", "__score", keep_text=True)
    return scored.where(F.col("__score") >= GOOD_FROM).select(docs.columns)


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole documents table, learned from ``labels``."""
    docs = documents(spark, data_dir)
    scores = quality_scores(docs, learn(docs, load(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
