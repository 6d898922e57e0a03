"""Toxicity scores from subword embeddings under a linear softmax.

A word's vector is the mean of the embeddings of its character n-grams and of
the word itself, so an unseen misspelling shares most of its vector with the
words it was bent from. A passage's vector is the mean over its words, and a
linear softmax turns it into the probability that it is toxic. Embeddings and
softmax are trained together in numpy.

A label marks a whole document, of which often one sentence gives the reason.
Training and scoring therefore both look at the document's worst passage of
``PASSAGE`` words; every passage of the whole text is scored.

Texts without a word (null, empty, only spaces) get the score of a neutral passage.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.hashing import pieces

BUCKET_BITS = 16
PASSAGE = 12
# Labelled documents used for training, a third of them toxic where there are enough.
TRAINING_DOCUMENTS = 4500

# Letters, digits and all bytes of non-ASCII characters make up words; the rest separates them.
LETTERS = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint32)
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def subwords(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of 3 to 5 of each word, edges included, and where each word's begin."""
    codes = LETTERS[np.frombuffer(b"\0" + data + b"\0\0\0\0", np.uint8)]
    n, solid = len(data), codes != 0
    kept, buckets = np.zeros((n, 3), bool), np.zeros((n, 3), np.uint16)
    inner, total = np.ones(n, bool), codes[:n] * FACTORS[0] + codes[1:n + 1] * FACTORS[1]
    for k in range(3):
        inner = inner & solid[k + 1:k + 1 + n]
        total = total + codes[k + 2:k + 2 + n] * FACTORS[k + 2]
        mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        kept[:, k], buckets[:, k] = inner, mixed >> np.uint32(32 - BUCKET_BITS)
    begins = solid[1:n + 1] & ~solid[:n]
    before = np.concatenate(([0], np.cumsum(kept.sum(1))))
    return buckets[kept], before[:-1][begins]


class SubwordClassifier:
    """After training, a linear softmax over means needs one number per subword bucket and a bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def word_scores(self, data: bytes) -> np.ndarray:
        buckets, starts = subwords(data)
        return word_means(self.weights[buckets], starts)

    def score(self, text: str | None) -> float:
        words = np.concatenate([self.word_scores(p) for p in pieces((text or "").lower().encode())])
        worst = worst_passage(words)[1] if len(words) else 0.0
        return float(1 / (1 + np.exp(-np.clip(worst + self.bias, -50, 50))))


def word_means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean of each word's values; a word right after itself counts as neutral, so repeating it changes nothing."""
    if not len(starts):
        return np.zeros(0)
    means = np.add.reduceat(values, starts) / np.diff(np.append(starts, len(values)))
    return np.where(np.append(True, means[1:] != means[:-1]), means, 0)


def worst_passage(scores: np.ndarray) -> tuple[int, float]:
    """Start and mean score of the passage with the highest mean; a shorter text is filled up with neutral words."""
    width = min(PASSAGE, len(scores))
    total = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    means = (total[width:] - total[:-width]) / PASSAGE
    start = int(means.argmax())
    return start, float(means[start])


def train(texts: Sequence[str | None], labels: Sequence[int], dim: int = 8, epochs: int = 24,
          rate: float = 0.2, seed: int = 7) -> SubwordClassifier:
    """Learns subword embeddings and the softmax jointly, by Adagrad on the worst passage of each text.

    Without texts of both labels nothing sets toxic ones apart, and all texts score 0.
    """
    rng = np.random.default_rng(seed)
    docs = [subwords((t or "").lower().encode()) for t in texts]
    y = np.array([label for label, d in zip(labels, docs) if len(d[1])], np.int64)
    docs = [d for d in docs if len(d[1])]
    if len(np.unique(y)) < 2:
        return SubwordClassifier(np.zeros(1 << BUCKET_BITS, np.float32), -np.inf)
    vectors = rng.normal(0, 0.01, (1 << BUCKET_BITS, dim)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen = [np.full(x.shape, 1e-4, np.float32) for x in (vectors, softmax, bias)]

    def step(k: int, weights: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        seen[k][rows] += gradient ** 2
        weights[rows] -= rate * gradient / np.sqrt(seen[k][rows])

    for epoch in range(epochs):
        by_bucket = vectors @ (softmax[:, 1] - softmax[:, 0])
        for batch in np.array_split(rng.permutation(len(docs)), max(1, len(docs) // 64)):
            features, owner, share = [], [], []
            for i, d in enumerate(batch):
                buckets, starts = docs[d]
                # The first passages are drawn at random: there is no worst one to know yet.
                at = (int(rng.integers(0, max(1, len(starts) - PASSAGE + 1))) if epoch < 2
                      else worst_passage(word_means(by_bucket[buckets], starts))[0])
                ends = np.append(starts, len(buckets))[at:at + PASSAGE + 1]
                sizes = np.diff(ends)
                features.append(buckets[ends[0]:ends[-1]])
                owner.append(np.full(ends[-1] - ends[0], i))
                share.append(np.repeat(1 / (sizes * PASSAGE), sizes))
            features, owner = np.concatenate(features), np.concatenate(owner)
            share = np.concatenate(share).astype(np.float32)
            first = np.searchsorted(owner, np.arange(len(batch)))
            mean = np.add.reduceat(vectors[features] * share[:, None], first)
            logits = mean @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(batch)), y[batch]] -= 1
            touched, where = np.unique(features, return_inverse=True)
            back = error @ softmax.T
            gradient = np.stack([np.bincount(where, back[owner, k] * share, len(touched)) for k in range(dim)], 1)
            step(0, vectors, gradient.astype(np.float32), touched)
            step(1, softmax, mean.T @ error)
            step(2, bias, error.sum(0))
    return SubwordClassifier((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train_on(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> SubwordClassifier:
    """Trains on at most ``limit`` labelled documents, drawn by a hash of the id so that reruns agree.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1; others are left out).
    """
    chosen = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(share) for label, share in ((0, limit - limit // 3), (1, limit // 3))]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.text or ""))
    return train([r.text for r in rows], [r.toxic for r in rows])


def toxicity(text: Column | str, model: SubwordClassifier) -> Column:
    """Probability between 0 and 1 that a text column is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def _fold(doc_id: Column | str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores every document; a fifth of the ids is held out of training to measure accuracy on."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(_fold("doc_id") != 0)
    model = train_on(docs, labels)
    scored = docs.select("doc_id", F.coalesce(_fold("doc_id") == 0, F.lit(False)).alias("held_out"),
                         toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
