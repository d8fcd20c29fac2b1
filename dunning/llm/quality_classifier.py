"""Text quality from random-indexing word vectors and a two-layer network.

Each word has a random index vector of a few +1 and -1. A word's own vector is
the sum of the index vectors of its neighbours in the training texts, so words
used alike get similar vectors. A text is the mean of its words' vectors. Since
many words are met only once, each word also counts as its form: capitals, last
character, length, and whether it repeats the word before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.tables import read_table
from dunning.llm.training import Adam, bounded_sample, fold
from dunning.llm.words import Words, find_words, mix, pieces

#: Rows of the vector table (words share rows by hash), and numbers in a vector.
ROWS, SIZE = 1 << 13, 32
#: Labelled documents that are learned from, at most.
TRAINING_DOCUMENTS = 20_000
HIDDEN = 32
#: Documents with at least this chance of being good are accepted.
ACCEPT_FROM = 0.3

_UPPER = np.zeros(256, np.int64)
_UPPER[ord("A") : ord("Z") + 1] = 1


def word_rows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row of the vector table for each word as such, and for each word's form."""
    upper = np.concatenate([[0], np.cumsum(_UPPER[words.data])])
    capitals = np.minimum(upper[words.end] - upper[words.start], 2)
    length = np.minimum((words.end - words.start) // 4, 4)
    again = np.zeros(len(words.hash), np.int64)
    again[1:] = words.hash[1:] == words.hash[:-1]
    form = ((words.data[words.end - 1].astype(np.int64) * 3 + capitals) * 5 + length) * 2 + again
    half = np.uint64(ROWS // 2)
    return (words.hash % half).astype(np.int64), (mix(form.astype(np.uint64) + np.uint64(1)) % half + half).astype(np.int64)


def index_vectors() -> np.ndarray:
    """Random sparse vectors, one a row: a quarter of the numbers are +1 or -1."""
    return np.random.default_rng(7).choice([-1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0], (ROWS, SIZE)).astype(np.float32)


def add_contexts(vectors: np.ndarray, words: Words, index: np.ndarray) -> None:
    """Add to each word's and form's vector the index vectors of the word's neighbours."""
    word, form = word_rows(words)
    own = index[word] + index[form]
    near = np.zeros_like(own)
    near[1:] += own[:-1]
    near[:-1] += own[1:]
    for rows in (word, form):
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.diff(rows[order], prepend=-1))
        if len(first):
            vectors[rows[order][first]] += np.add.reduceat(near[order], first)


def pool(words: Words, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text's words, then that of their forms; zeros where there are none."""
    out = np.zeros((len(words.counts), 2 * SIZE), np.float32)
    some = np.flatnonzero(words.counts)
    if len(some):
        for part, rows in enumerate(word_rows(words)):
            total = np.add.reduceat(vectors[rows], words.first[some])
            out[some, part * SIZE : (part + 1) * SIZE] = total / words.counts[some, None]
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    weights: dict[str, np.ndarray]
    temperature: float = 1.0

    def margins(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.maximum((pooled - self.weights["mean"]) / self.weights["scale"] @ self.weights["w1"] + self.weights["b1"], 0)
        return (hidden @ self.weights["w2"])[:, 0] + self.weights["b2"][0]

    def scores(self, words: Words) -> np.ndarray:
        return _chance(self.margins(pool(words, self.vectors)) / self.temperature).astype(float)


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def fit_network(vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray, epochs: int = 30) -> QualityModel:
    """Train the network on four fifths of the rows and its temperature on the rest.

    With no rows, or labels of one kind, every text gets the share of 1s (one half without rows).
    """
    rng = np.random.default_rng(11)
    width = pooled.shape[1]
    weights = {
        "w1": rng.normal(0, (2 / width) ** 0.5, (width, HIDDEN)).astype(np.float32),
        "b1": np.zeros(HIDDEN, np.float32),
        "w2": np.zeros((HIDDEN, 1), np.float32),
        "b2": np.zeros(1, np.float32),
    }
    scale = {"mean": np.zeros(width, np.float32), "scale": np.ones(width, np.float32)}
    share = float(labels.mean()) if len(labels) else 0.5
    weights["b2"][0] = np.log(max(share, 1e-4) / max(1 - share, 1e-4))
    model = QualityModel(vectors, weights | scale)
    if share in (0.0, 1.0) or len(labels) < 10:
        return model
    scale["mean"], scale["scale"] = pooled.mean(axis=0), pooled.std(axis=0) + 1e-3
    model.weights = weights | scale
    order = rng.permutation(len(labels))
    held, used = order[::5], np.setdiff1d(order, order[::5])
    x, y = (pooled - scale["mean"]) / scale["scale"], labels.astype(np.float32)
    adam = Adam(weights, 0.003)
    for _ in range(epochs):
        rng.shuffle(used)
        for at in range(0, len(used), 128):
            rows = used[at : at + 128]
            hidden = np.maximum(x[rows] @ weights["w1"] + weights["b1"], 0)
            error = (_chance((hidden @ weights["w2"])[:, 0] + weights["b2"][0]) - y[rows])[:, None] / len(rows)
            back = error @ weights["w2"].T * (hidden > 0)
            adam.update({"w1": x[rows].T @ back + 1e-4 * weights["w1"], "b1": back.sum(0), "w2": hidden.T @ error, "b2": error.sum(0)})
    margins = model.margins(pooled[held])
    tried = np.geomspace(0.25, 8, 60)
    chances = np.clip(_chance(margins[None, :] / tried[:, None]), 1e-6, 1 - 1e-6)
    fit = np.where(y[held] == 1, np.log(chances), np.log(1 - chances)).mean(axis=1)
    model.temperature = float(tried[fit.argmax()])
    return model


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors, index = np.zeros((ROWS, SIZE), np.float32), index_vectors()
    for batch in batches:
        for piece in pieces(batch):
            add_contexts(vectors, find_words(piece.column("text")), index)
    yield pa.record_batch({"vectors": [vectors.tobytes()]})


def _pooled(vectors: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                pooled = pool(find_words(piece.column("text")), vectors)
                yield pa.record_batch({"pooled": [x.tobytes() for x in pooled], "label": piece.column("label")})

    return run


def train_quality_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``label`` 0 or 1) marks, ``most`` at most."""
    sample = bounded_sample(labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int")), "doc_id", most)
    # The sample's size is bounded, so it can go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label").repartition(6).persist()
    vectors = np.zeros((ROWS, SIZE), np.float32)
    for (part,) in texts.select("text").mapInArrow(_contexts, "vectors binary").toLocalIterator():
        vectors += np.frombuffer(part, np.float32).reshape(ROWS, SIZE)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    rows = texts.mapInArrow(_pooled(vectors), "pooled binary, label int").collect()
    texts.unpersist()
    pooled = np.frombuffer(b"".join(r[0] for r in rows), np.float32).reshape(-1, 2 * SIZE)
    return fit_network(vectors, pooled, np.array([r[1] for r in rows], int))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Chance, 0 to 1, that each whole text is good; NULL counts as the empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(find_words(p.column("text"))) for p in pieces(pa.record_batch({"text": texts}))]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learned from the labels outside fold 0 of five."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    model = train_quality_model(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", quality_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted")
    )
