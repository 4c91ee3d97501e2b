"""Quality scores of documents from word vectors and a small network.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and its context vector sums those of its neighbours in a bounded
sample of labelled documents. A document is the mean of its words' vectors.
A network with one hidden layer, trained with numpy on the same sample, turns
that into a score; a temperature fitted on a part of the sample that the
network has not seen makes the score a probability. Scoring then runs over
all documents in parallel with the finished model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.llm.words import slices, word_hashes

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 4000
#: Words share this many vectors; the first is that of a word repeated at once.
VECTORS = 1 << 15
DIMENSIONS = 64
SPARSITY = 8
NEIGHBOURS = 2
HIDDEN = 32
#: Text that is turned into vectors at once, which bounds memory.
TEXT_BYTES = 1 << 18
STEPS = 600
#: A document is good if its score reaches this.
THRESHOLD = 0.3

#: White space separates words; letters and digits, and other marks, form words of their own.
KINDS = np.ones(256, np.uint8)
KINDS[list(b" \t\n\x0b\x0c\r")] = 0
KINDS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2


@dataclass
class Model:
    """Word vectors, feature scale, network weights and temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(_network(self.weights, (features - self.mean) / self.scale)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _network(weights: tuple, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2


def _numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vector number of each word, and where each text's words start."""
    words, at = word_hashes(texts, KINDS)
    numbers = (words % np.uint64(VECTORS - 1)).astype(np.int64) + 1
    for back in (1, 2):  # a word said again at once, or after a mark
        numbers[back:][words[back:] == words[:-back]] = 0
    return numbers, at


def _pooled(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean word vector of each text; zeros for a text without words."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first, last in slices(texts, TEXT_BYTES):
        numbers, at = _numbers(texts.slice(first, last - first))
        counts = np.diff(at)
        full = np.flatnonzero(counts)
        if len(full):
            out[first + full] = np.add.reduceat(vectors[numbers], at[full], axis=0) / counts[full, None]
    return out


def word_vectors(texts: pa.Array) -> np.ndarray:
    """Context vector of each word number, plus the word's own random vector."""
    random = np.random.default_rng(1)
    own = np.zeros((VECTORS, DIMENSIONS), np.float32)
    for _ in range(SPARSITY):
        own[np.arange(VECTORS), random.integers(DIMENSIONS, size=VECTORS)] += random.choice([-1, 1], VECTORS)
    contexts = np.zeros_like(own)
    for first, last in slices(texts, TEXT_BYTES):
        numbers, at = _numbers(texts.slice(first, last - first))
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        for away in range(1, NEIGHBOURS + 1):
            near = text[away:] == text[:-away]
            for word, neighbour in ((numbers[away:][near], numbers[:-away][near]),
                                    (numbers[:-away][near], numbers[away:][near])):
                if len(word):
                    order = np.argsort(word, kind="stable")
                    word = word[order]
                    starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
                    contexts[word[starts]] += np.add.reduceat(own[neighbour[order]], starts, axis=0)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-6)
    return (unit(own) + unit(contexts)).astype(np.float32)


def fit(texts: pa.Array, labels: np.ndarray) -> Model:
    """Model of labels 0 and 1. Without texts it gives every document the score 0.5."""
    random = np.random.default_rng(2)
    vectors = word_vectors(texts)
    x = _pooled(vectors, texts)
    mean = x.mean(0) if len(x) else np.zeros(DIMENSIONS)
    scale = x.std(0) + 1e-3 if len(x) else np.ones(DIMENSIONS)
    weights = [random.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
               np.zeros(HIDDEN), np.zeros(1)]
    model = Model(vectors, mean, scale, tuple(weights))
    if not len(x):
        return model
    x, y = (x - mean) / scale, labels.astype(float)
    kept_back = random.random(len(x)) < 0.2
    seen, seen_y = x[~kept_back], y[~kept_back]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, STEPS + 1 if len(seen) else 1):
        hidden, out = _network(tuple(weights), seen)
        error = (_sigmoid(out) - seen_y) / len(seen)
        back = np.outer(error, weights[2]) * (1 - hidden ** 2)
        slopes = [seen.T @ back, back.sum(0), hidden.T @ error, np.array([error.sum()])]
        for k, slope in enumerate(slopes):
            slope = slope + 1e-4 * weights[k]
            first, second = moments[k]
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
            moments[k] = first, second
            weights[k] = weights[k] - 0.01 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    model.weights = tuple(weights)
    if kept_back.any():
        out = _network(model.weights, x[kept_back])[1]
        loss = lambda t: -np.log(np.maximum(np.where(y[kept_back] > 0, _sigmoid(out / t), _sigmoid(-out / t)), 1e-12)).mean()
        model.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return model


def fit_on(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> Model:
    """Model fitted on at most ``rows`` labelled documents, picked by a hash of their ids.

    ``labels`` has doc_id and the 0/1 column ``label``; rows without either
    are left out, as are documents without text.
    """
    picked = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where("doc_id is not null and label in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
    sample = texts.orderBy("doc_id", "text", "label").select("text", "label").toArrow().combine_chunks()
    text = sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string())
    return fit(text, sample["label"].to_numpy())


def with_scores(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a column ``score_col``: how likely each document is good, from 0 to 1.

    Null and empty texts have the score of a text without words. An existing
    column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(_pooled(shared.value.vectors, texts)), pa.float64())

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))
