"""Text quality by the votes of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.batches import by_text_size
from adlake.llm.toxicity import labelled_sample

SAMPLE_PER_CLASS = 2000
TERMS = 512
DIMENSIONS = 24
NEIGHBOURS = 25
THRESHOLD = 0.3
_BLOCK_ROWS = 2000
_CACHED_WORDS = 300_000


def word_shape(word: str) -> str:
    """How a word is written: letter cases, digits and marks, without repeats, and a short word itself."""
    kinds = ["A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word[:40]]
    runs = [k for k, before in zip(kinds, [""] + kinds, strict=False) if k != before]
    return "".join(runs[:6]) + str(min(len(word) // 8, 3))


class _Terms(dict):
    """The term number of each word, emptied when full. Terms 0 and 1 are kept for repeated and all words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = term = 2 + zlib.crc32(word_shape(word).encode()) % (TERMS - 2)
        return term


def term_shares(texts: list[str | None], terms: _Terms) -> np.ndarray:
    """A row per text: the root of each term's share of its words, and how much it repeats itself."""
    split = [(t or "").split() for t in texts]
    lengths = np.array([len(w) for w in split], int)
    flat = np.fromiter(map(terms.__getitem__, chain.from_iterable(split)), int, lengths.sum())
    owner = np.repeat(np.arange(len(split)), lengths)
    counts = np.bincount(owner * TERMS + flat, minlength=len(split) * TERMS).reshape(-1, TERMS).astype(float)
    counts[:, 0] = [sum(map(eq, w, w[1:])) for w in split]
    shares = np.sqrt(counts / np.maximum(lengths, 1)[:, None])
    shares[:, 1] = 0.1  # keeps a text without words off the origin
    return shares


@dataclass(frozen=True)
class NeighbourVotes:
    """Labelled vectors and the projection that makes them; size is bounded by the sample."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, shares: np.ndarray) -> np.ndarray:
        x = (shares * self.weights) @ self.axes
        return (x / np.maximum(np.linalg.norm(x, axis=1), 1e-12)[:, None]).astype(np.float32)

    def score(self, shares: np.ndarray) -> np.ndarray:
        """For each text, the similarity-weighted share of its neighbours that have label 1."""
        out = np.full(len(shares), 0.5)
        k = min(self.neighbours, len(self.labels))
        for at in range(0, len(shares) if k else 0, _BLOCK_ROWS):
            cosine = self.project(shares[at : at + _BLOCK_ROWS]) @ self.vectors.T
            near = np.argpartition(cosine, -k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6).astype(float) ** 8
            out[at : at + _BLOCK_ROWS] = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return out


def fit_votes(docs: DataFrame, labels: DataFrame, label_col: str = "quality", per_class: int = SAMPLE_PER_CLASS, neighbours: int = NEIGHBOURS, id_col: str = "doc_id", text_col: str = "text") -> NeighbourVotes:
    """Vectors of at most ``per_class`` labelled documents of each class, their whole texts.

    Terms are word shapes rather than words, since quality shows in how a text is
    written; they are weighted by how few texts have them before the decomposition.
    """
    sample = labelled_sample(docs, labels, label_col, per_class, id_col, text_col)
    shares = term_shares([t for t, _ in sample], _Terms())
    weights = np.log((1 + len(sample)) / (1 + (shares > 0).sum(0))) + 1
    axes = np.linalg.eigh((shares * weights).T @ (shares * weights))[1][:, ::-1][:, :DIMENSIONS]
    model = NeighbourVotes(weights, axes, np.zeros((0, DIMENSIONS), np.float32), np.array([y for _, y in sample], float), neighbours)
    return NeighbourVotes(weights, axes, model.project(shares), model.labels, neighbours)


def _vote(model: NeighbourVotes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms()
        for batch in by_text_size(batches):
            scores = model.score(term_shares(batch["text"].to_pylist(), terms))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(scores)], ["key", "score"])

    return run


def quality_scores(docs: DataFrame, model: NeighbourVotes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id and ``score``, 0 (poor) to 1 (good).

    The labelled vectors go to every task; each document's cosine with all of them is
    exact, in blocks of rows. Null texts count as empty and are scored by the labelled
    texts closest to an empty one; without any labelled text, every score is 0.5.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_vote(model), "key long, score double").withColumnRenamed("key", id_col)
