"""Scoring the quality of texts with random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector.  A word's learned vector is the sum
of the random vectors around it, so words that are used alike have like vectors.
The same is done for the shapes of words (``Text1,`` is a capital, small letters,
a digit and a comma), which also say whether a word repeats the one before; they
speak for words that were never seen.  The mean vector of a document feeds a
two-layer network, whose probabilities are calibrated by a temperature on texts
that it was not trained on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.samples import bounded_sample
from courtline.llm.shingles import BLANK, mix, pieces, text_bytes, word_hashes

DIMS, NONZERO, WINDOW = 64, 4, 2

# Letters, capitals and digits count as one character each, and all blanks as a space; other ASCII characters stay.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
SHAPES[ord("A") : ord("Z") + 1] = 1
SHAPES[ord("0") : ord("9") + 1] = ord("0")
SHAPES[BLANK] = ord(" ")


def word_shapes(texts: pa.Array) -> np.ndarray:
    """A hash of each word's shape: its kinds of characters in order, repeats of a kind left out."""
    data, ends = text_bytes(texts)
    kinds = SHAPES[data]
    kept = np.ones(len(kinds) + 1, bool)
    kept[1:-1] = kinds[1:] != kinds[:-1]
    kept[ends] = True
    places = np.concatenate([[0], np.cumsum(kept[:-1])])[ends].astype(np.int32)
    short = pa.StringArray.from_buffers(len(texts), pa.py_buffer(places), pa.py_buffer(kinds[kept[:-1]]))
    return word_hashes(short)[0]


def token_streams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """The texts' words and their shapes as two rows of hashes, and the text that each word belongs to."""
    words, begins = word_hashes(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(begins))
    repeats = np.zeros(len(words), np.uint64)
    repeats[1:] = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
    return [words, mix(word_shapes(texts) + repeats)], text_of


def find_rows(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The place of each token in the sorted ``keys``, or their number if it is not there."""
    if not len(keys):
        return np.zeros(len(tokens), np.int64)
    rows = np.minimum(np.searchsorted(keys, tokens), len(keys) - 1)
    rows[keys[rows] != tokens] = len(keys)
    return rows


@dataclass
class WordVectors:
    """The vectors of known tokens; ``keys`` are their sorted hashes, and the last vector, of zeros, is for all others."""

    keys: np.ndarray
    vectors: np.ndarray

    @classmethod
    def learn(cls, read: Callable[[], Iterator[tuple[np.ndarray, np.ndarray]]], most: int) -> WordVectors:
        """Vectors for the ``most`` most frequent tokens.

        ``read`` gives the tokens piece by piece, with the text that each belongs
        to, as often as it is called; so only one piece is held at a time.
        """
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for tokens, _ in read():
            new, more = np.unique(tokens, return_counts=True)
            keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, more]), len(keys)).astype(np.int64)
        keys = np.sort(keys[np.lexsort((keys, -counts))[:most]])
        size = (len(keys) + 1) * DIMS
        sums = np.zeros(size)
        for near, owner in read():
            row = find_rows(keys, near)
            for part in range(NONZERO):
                drawn = mix(near + np.uint64(part + 1))
                place, sign = (drawn % np.uint64(DIMS)).astype(np.int64), 1.0 - 2.0 * (drawn >> np.uint64(63))
                for step in range(WINDOW + 1):
                    here, there = slice(None, len(near) - step), slice(step, None)
                    same = owner[here] == owner[there]
                    for own, other in ((here, there), (there, here))[: 1 + (step > 0)]:
                        sums += np.bincount(row[own] * DIMS + place[other], sign[other] * same, size)
        vectors = sums.reshape(-1, DIMS)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        vectors[-1] = 0
        return cls(keys, vectors.astype(np.float32))

    def pool(self, tokens: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
        """The mean vector of each text; zeros for texts without words."""
        sums = np.zeros((texts, DIMS), np.float32)
        for start in range(0, len(tokens), 1 << 16):
            part, owner = tokens[start : start + (1 << 16)], text_of[start : start + (1 << 16)]
            rows = find_rows(self.keys, part)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sums[owner[first]] += np.add.reduceat(self.vectors[rows], first)
        return sums / np.maximum(np.bincount(text_of, minlength=texts), 1)[:, None]


@dataclass
class Network:
    """One hidden layer of tanh units and a logistic output, on standardised inputs."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.weights[0] + self.weights[1])

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._hidden((inputs - self.centre) / self.scale) @ self.weights[2] + self.weights[3]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -50, 50)))

    @classmethod
    def train(cls, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60) -> Network:
        """Train by Adam on four fifths of the rows, and set the temperature on the rest."""
        rng = np.random.default_rng(0)
        shapes = [(inputs.shape[1], hidden), (hidden,), (hidden,), ()]
        weights = [rng.normal(0, max(shape[:1], default=1) ** -0.5, shape) for shape in shapes]
        net = cls(inputs.mean(0), inputs.std(0) + 1e-3, weights)
        order = rng.permutation(len(inputs))
        rest, used = order[: len(order) // 5], order[len(order) // 5 :]
        x, y = (inputs[used] - net.centre) / net.scale, labels[used]
        first, second = ([np.zeros(s) for s in shapes] for _ in range(2))
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                h = net._hidden(x[rows])
                error = (1 / (1 + np.exp(-(h @ weights[2] + weights[3]))) - y[rows]) / len(rows)
                back = error[:, None] * weights[2] * (1 - h * h)
                slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(0), h.T @ error + 1e-4 * weights[2], error.sum()]
                step += 1
                for i, slope in enumerate(slopes):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope * slope
                    fair = (first[i] / (1 - 0.9**step), second[i] / (1 - 0.999**step))
                    weights[i] = weights[i] - 0.003 * fair[0] / (np.sqrt(fair[1]) + 1e-8)
        if len(rest):
            z, sign = net.logits(inputs[rest]), 2 * labels[rest] - 1
            choices = np.geomspace(0.25, 8, 41)
            net.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -sign * z / t).sum()))
        return net


@dataclass
class QualityModel:
    """Word vectors, shape vectors and the network on top."""

    vectors: list[WordVectors]
    network: Network

    def inputs(self, texts: pa.Array) -> np.ndarray:
        streams, text_of = token_streams(texts)
        sizes = np.log1p(np.bincount(text_of, minlength=len(texts)))
        pooled = [known.pool(tokens, text_of, len(texts)) for known, tokens in zip(self.vectors, streams)]
        return np.column_stack([*pooled, sizes])

    @classmethod
    def learn(cls, texts: pa.RecordBatch, most_words: int) -> QualityModel:
        """``texts`` has text and quality."""
        parts = [piece.column("text") for piece in pieces(texts)]

        def stream(kind: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for part in parts:
                streams, text_of = token_streams(part)
                yield streams[kind], text_of

        model = cls([WordVectors.learn(partial(stream, kind), most_words) for kind in range(2)], None)
        inputs = np.concatenate([model.inputs(part) for part in parts])
        model.network = Network.train(inputs, texts.column("quality").to_numpy().astype(float))
        return model


def learn_quality(docs: DataFrame, labels: DataFrame, most_docs: int, max_chars: int, most_words: int) -> QualityModel | None:
    """A model learned from the labelled texts; None if there are fewer than ten or all have the same label."""
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= max_chars)
    # The sample's size is bounded, so sending it to all executors is safe.
    sample = texts.join(F.broadcast(bounded_sample(marks, most_docs)), "doc_id").limit(2 * most_docs)
    rows = sample.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    marks = rows["quality"].to_numpy()
    if len(marks) < 10 or marks.min() == marks.max():
        return None
    return QualityModel.learn(rows.combine_chunks().to_batches()[0], most_words)


def score_quality(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    most_docs: int = 8000,
    max_chars: int = 20_000,
    most_words: int = 16384,
) -> DataFrame:
    """Adds quality_score to ``docs``: the probability that a text is good.

    ``docs`` has doc_id and text and keeps all its columns; one that is named
    quality_score is replaced.  ``labels`` has doc_id and quality (1 good, 0
    bad).  The model is fitted on at most about ``most_docs`` labelled texts of
    up to ``max_chars`` characters; every whole text is scored.  Null and empty
    texts are scored as texts without words.  If an id has several labels, the
    lowest counts.  Too few labels, or labels of one kind only, give 0.5
    throughout.  An empty table gives an empty result.
    """
    docs = docs.drop("quality_score")
    model = learn_quality(docs, labels, most_docs, max_chars, most_words)
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = shared.value.network.probabilities(shared.value.inputs(piece.column("text")))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(found)], [*piece.schema.names, "quality_score"])

    return docs.mapInArrow(score, docs.withColumn("quality_score", F.lit(0.0)).schema)
