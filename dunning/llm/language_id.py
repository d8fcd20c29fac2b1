"""Language of whole texts by a convolutional network over bytes, in NumPy.

A text is cut into windows of a fixed number of bytes. Filters of several
widths run over each window, every filter keeps its strongest response, and a
softmax over those gives the languages' chances. A text's chances are the mean
over its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.tables import read_table
from dunning.llm.training import Adam, bounded_sample, fold
from dunning.llm.words import pieces, text_buffer

WINDOW = 256
WIDTHS, FILTERS, BYTE_SIZE = (2, 3, 4), 16, 8
#: Labelled documents that are learned from, at most, and windows of each of them.
TRAINING_DOCUMENTS, TRAINING_WINDOWS = 4000, 6
UNKNOWN = "und"
_BATCH = 64

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1, which UTF-8 writes with the lead byte C3."""
    out = _FOLDED[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[accented] += 32
    return out


def windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, padded with zeros; the text and the length of each."""
    data, start = text_buffer(column)
    data, size = fold_case(data), np.diff(start)
    count = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), count)
    within = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    length = np.minimum(size[text] - within, WINDOW)
    out = np.zeros((len(text), WINDOW), np.uint8)
    there = np.arange(WINDOW) < length[:, None]
    out[there] = data  # windows follow one another as the bytes do
    return out, text, length


@dataclass
class LanguageModel:
    languages: list[str]
    weights: dict[str, np.ndarray]

    def filters(self) -> np.ndarray:
        """All filters as one matrix over the widest window; narrower ones are zero at the end."""
        return self.weights["filters"] * _filter_mask()

    def responses(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte vectors under each place of the widest filter, and every filter's response there."""
        vectors = self.weights["bytes"][np.pad(batch, ((0, 0), (0, max(WIDTHS) - 1)))]
        under = np.concatenate([vectors[:, k : k + WINDOW] for k in range(max(WIDTHS))], axis=2)
        return under, under @ self.filters()

    def chances(self, batch: np.ndarray) -> np.ndarray:
        strongest = np.maximum(self.responses(batch)[1].max(axis=1) + self.weights["filter_bias"], 0)
        return softmax(strongest @ self.weights["out"] + self.weights["out_bias"])

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language and its chance."""
        cut, text, length = windows(column)
        total = np.zeros((len(column), len(self.languages)))
        for at in range(0, len(cut), _BATCH):
            part = slice(at, at + _BATCH)
            np.add.at(total, text[part], self.chances(cut[part]) * length[part, None])
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        return total.argmax(axis=1), total.max(axis=1)


def _filter_mask() -> np.ndarray:
    mask = np.zeros((max(WIDTHS) * BYTE_SIZE, len(WIDTHS) * FILTERS), np.float32)
    for i, width in enumerate(WIDTHS):
        mask[: width * BYTE_SIZE, i * FILTERS : (i + 1) * FILTERS] = 1
    return mask


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language_model(cut: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 4) -> LanguageModel:
    """Train on windows and their language numbers."""
    rng = np.random.default_rng(5)
    n = len(WIDTHS) * FILTERS
    weights = {
        "bytes": rng.normal(0, 0.5, (256, BYTE_SIZE)),
        "filters": rng.normal(0, 0.3, (max(WIDTHS) * BYTE_SIZE, n)),
        "filter_bias": np.zeros(n),
        "out": rng.normal(0, 0.1, (n, len(languages))),
        "out_bias": np.zeros(len(languages)),
    }
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    model, adam, mask = LanguageModel(languages, weights), Adam(weights, 0.004), _filter_mask()
    for _ in range(epochs if len(cut) else 0):
        order = rng.permutation(len(cut))
        for at in range(0, len(order), _BATCH):
            batch, known = cut[order[at : at + _BATCH]], labels[order[at : at + _BATCH]]
            under, response = model.responses(batch)
            place = response.argmax(axis=1)
            row = np.arange(len(batch))[:, None]
            strongest = np.maximum(response[row, place, np.arange(n)] + weights["filter_bias"], 0)
            error = softmax(strongest @ weights["out"] + weights["out_bias"])
            error[np.arange(len(batch)), known] -= 1
            error /= len(batch)
            back = error @ weights["out"].T * (strongest > 0)
            seen = under[row, place]  # what lay under each filter at its strongest place
            to_bytes = (back[:, :, None] * model.filters().T).reshape(len(batch), n, max(WIDTHS), BYTE_SIZE)
            padded = np.pad(batch, ((0, 0), (0, max(WIDTHS) - 1)))
            used = padded[row[:, :, None], place[:, :, None] + np.arange(max(WIDTHS))]
            byte_step = np.zeros_like(weights["bytes"])
            np.add.at(byte_step, used.ravel(), to_bytes.reshape(-1, BYTE_SIZE))
            adam.update(
                {
                    "out": strongest.T @ error,
                    "out_bias": error.sum(axis=0),
                    "filter_bias": back.sum(axis=0),
                    "filters": np.einsum("bn,bnk->kn", back, seen) * mask,
                    "bytes": byte_step,
                }
            )
    return model


def train_language_model(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``, ``most`` rows at most; rows without either are left out."""
    labelled = docs.where("lang is not null and text is not null and text <> ''")
    sample = bounded_sample(labelled.select("doc_id", "lang"), "doc_id", most).select("doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found, text, _ = windows(piece.column("text"))
                first = np.searchsorted(text, np.arange(piece.num_rows + 1))
                # Windows spread evenly over each text.
                chosen = np.concatenate(
                    [np.unique(np.linspace(a, b - 1, TRAINING_WINDOWS).astype(int)) for a, b in zip(first[:-1], first[1:], strict=True)]
                )
                yield pa.record_batch(
                    {"window": [x.tobytes() for x in found[chosen]], "lang": piece.column("lang").take(pa.array(text[chosen]))}
                )

    rows = (
        labelled.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id").mapInArrow(cut, "window binary, lang string").collect()
    )
    languages = sorted({r[1] for r in rows}) or [UNKNOWN]
    number = {name: i for i, name in enumerate(languages)}
    found = np.frombuffer(b"".join(r[0] for r in rows), np.uint8).reshape(-1, WINDOW)
    return fit_language_model(found, np.array([number[r[1]] for r in rows], int), languages)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    A text that is NULL or has no letter is ``und`` with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                best, chance = model.predict(piece.column("text"))
                letters = [any(map(str.isalpha, t or "")) for t in piece.column("text").to_pylist()]
                names = [model.languages[i] if known else UNKNOWN for i, known in zip(best, letters, strict=True)]
                yield pa.record_batch(
                    {"doc_id": piece.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": np.where(letters, chance, 0.0)}
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all ``documents``, learned from those outside fold 2 of four."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(fold(F.col("doc_id"), 4) != 2))
    return identify_language(docs, model).select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
