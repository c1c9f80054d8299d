"""Toxic spans by a linear-chain conditional random field, and document scores from them."""

from __future__ import annotations

import sys
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.batches import by_text_size

SAMPLE_PER_CLASS = 2000
THRESHOLD = 0.7
_WINDOW = 64
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_PREFIXES = (4, 5)
_SUPPORTS = (4, 5, 6, 8, 10, 12, 16)
_PARTS = 3
_CLEAN_COST = 10  # of a clean text's share, if rejected, against a toxic text's, if found
_CACHED_WORDS = 300_000


def word_features(word: str) -> tuple[str, ...]:
    """What the model sees of a word: the word without case and outer marks, and its beginnings."""
    word = word.lower().strip(_MARKS)
    return (word, *(f"{word[:n]}*" for n in _PREFIXES if len(word) > n))


@dataclass(frozen=True)
class SpanTagger:
    """Label 1 marks toxic words. ``weights`` and ``bias`` score it against label 0."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray  # log scores of label pairs in sequence

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))


def _messages(odds: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of label 1 for every word of several texts in a row.

    Runs over all texts at once, one position per step, longest text first, so the texts
    that a step concerns are a slice. The product of both is the odds given the whole text.
    """
    order = np.argsort(-lengths, kind="stable")
    start = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    (a, b), (c, d) = np.exp(moves)
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")
    forward, after = np.empty_like(odds), np.ones_like(odds)
    state = None
    for t in range(steps):
        at = start[: active[t]] + t
        state = odds[at] if state is None else odds[at] * (b + state[: len(at)] * d) / (a + state[: len(at)] * c)
        forward[at] = state
    state = np.ones(len(sizes))
    for t in range(steps - 1, 0, -1):
        n = active[t]
        at = start[:n] + t
        seen = odds[at] * state[:n]
        state[:n] = (c + d * seen) / (a + b * seen)
        after[at - 1] = state[:n]
    return forward, after


def feature_support(texts: list[list[str]], toxic: list[int]) -> dict[str, int]:
    """How many different words the features of toxic words follow in the toxic texts.

    A feature that follows more than a twentieth as many in other texts has none. A
    beginning has no more than twice as much as there are words that have it. Copies of a
    text repeat the word before as well, so they add nothing.
    """
    spoken = [words for words, label in zip(texts, toxic, strict=True) if label]
    counts = Counter(f for words in spoken for word in words for f in word_features(word))
    before: dict[str, set[str]] = {f: set() for f, n in counts.items() if n >= min(_SUPPORTS)}
    starts: dict[str, set[str]] = defaultdict(set)
    clean: dict[str, set[str]] = {f: set() for f in before}
    for words, label in zip(texts, toxic, strict=True):
        followed = before if label else clean
        for previous, word in zip(["", *words], words, strict=False):
            whole, *beginnings = word_features(word)
            for feature in (whole, *beginnings):
                if feature in followed:
                    followed[feature].add(previous)
            if label:
                for feature in beginnings:
                    if feature in before:
                        starts[feature].add(whole)
    return {f: min(len(x), 2 * len(starts[f])) if f in starts else len(x) for f, x in before.items() if len(x) > 20 * len(clean[f])}


def choose_support(texts: list[list[str]], toxic: list[int]) -> int:
    """The support that tells the labelled texts apart best when each part of them is judged by the others.

    More labelled texts allow more support, which spares clean texts; with few of them,
    rare toxic words, such as those of a rare language, need less.
    """
    gain = dict.fromkeys(_SUPPORTS, 0.0)
    toxic_share, clean_share = 1 / max(sum(toxic), 1), -_CLEAN_COST / max(len(toxic) - sum(toxic), 1)
    for part in range(_PARTS):
        others = [k for k in range(len(texts)) if k % _PARTS != part]
        known = feature_support([texts[k] for k in others], [toxic[k] for k in others])
        for k in range(part, len(texts), _PARTS):
            most = max((known.get(f, 0) for word in set(texts[k]) for f in word_features(word)), default=0)
            for support in _SUPPORTS:
                if most >= support:
                    gain[support] += toxic_share if toxic[k] else clean_share
    return max(_SUPPORTS, key=lambda support: (round(gain[support], 9), support))


def token_labels(texts: list[list[str]], toxic: list[int]) -> tuple[list[np.ndarray], set[str]]:
    """Labels of words from labels of texts: a word of a toxic text is toxic if one of its features is marked."""
    support = choose_support(texts, toxic)
    marked = {f for f, n in feature_support(texts, toxic).items() if n >= support}
    return [np.array([label and not marked.isdisjoint(word_features(w)) for w in words], float) for words, label in zip(texts, toxic, strict=True)], marked


def train(texts: list[list[str]], toxic: list[int], rounds: int = 60) -> SpanTagger:
    """Fit the field to windows of the labelled texts by its likelihood (Adagrad, small L2)."""
    labels, _ = token_labels(texts, toxic)
    alike = {f for words, y in zip(texts, labels, strict=True) for i in np.flatnonzero(y) for f in word_features(words[i])}
    windows, targets = [], []
    for words, y in zip(texts, labels, strict=True):
        # Clean words that look like toxic ones teach more than others.
        telling = y if y.any() else np.array([not alike.isdisjoint(word_features(w)) for w in words])
        starts = [s for s in range(0, len(words), _WINDOW) if telling[s : s + _WINDOW].any()] or [0]
        for s in starts:
            if words[s : s + _WINDOW]:
                windows.append(words[s : s + _WINDOW])
                targets.append(y[s : s + _WINDOW])
    if not windows:
        return SpanTagger({}, -8.0, np.zeros((2, 2)))
    counts = Counter(f for w in windows for word in w for f in word_features(word))
    index = {f: i for i, (f, n) in enumerate(counts.most_common()) if n > 1}
    flat, feature, lengths = array("q"), array("q"), np.array([len(w) for w in windows])
    at = 0
    for window in windows:
        for word in window:
            ids = [index[f] for f in word_features(word) if f in index]
            flat.extend([at] * len(ids))
            feature.extend(ids)
            at += 1
    flat, feature, y = np.array(flat, int), np.array(feature, int), np.concatenate(targets)
    first = np.zeros(at, bool)
    first[np.cumsum(lengths) - lengths] = True
    pair = np.flatnonzero(~first)
    theta, speed = np.zeros(len(index) + 5), np.full(len(index) + 5, 1e-6)
    theta[len(index)] = -4.0
    observed = np.array([[((1 - y[pair - 1]) * (1 - y[pair])).sum(), ((1 - y[pair - 1]) * y[pair]).sum()], [(y[pair - 1] * (1 - y[pair])).sum(), (y[pair - 1] * y[pair]).sum()]])
    for _ in range(rounds):
        moves = theta[-4:].reshape(2, 2)
        scores = theta[len(index)] + np.bincount(flat, theta[feature], at)
        odds = np.exp(np.clip(scores, -30, 30))
        forward, after = _messages(odds, lengths, moves)
        p = forward * after / (1 + forward * after)
        up = np.exp(moves[:, 1])[:, None] * (odds * after)[pair]
        rise = up / (np.exp(moves[:, 0])[:, None] + up)
        # The chance of each second label given the first, times that of the first.
        q = np.stack([1 - p[pair - 1], p[pair - 1]])
        expected = np.stack([(q * (1 - rise)).sum(1), (q * rise).sum(1)], axis=1)
        gap = y - p
        gradient = np.concatenate([np.bincount(feature, gap[flat], len(index)), [gap.sum()], (observed - expected).ravel()]) - 0.01 * theta
        speed += gradient**2
        theta += 0.5 * gradient / np.sqrt(speed)
    return SpanTagger({f: float(theta[i]) for f, i in index.items() if abs(theta[i]) > 1e-3}, float(theta[len(index)]), theta[-4:].reshape(2, 2))


class _Emissions(dict):
    """Odds of label 1 of each word by itself, emptied when full."""

    def __init__(self, tagger: SpanTagger):
        self.tagger = tagger

    def __missing__(self, word: str) -> float:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = value = float(np.exp(np.clip(self.tagger.emission(word), -30, 30)))
        return value


def tag_texts(tagger: SpanTagger, emissions: _Emissions, texts: list[str | None]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Scores and toxic spans of several texts."""
    split = [(t or "").split() for t in texts]
    lengths = np.array([len(t) for t in split], int)
    odds = np.fromiter(map(emissions.__getitem__, chain.from_iterable(split)), float, lengths.sum())
    forward, after = _messages(odds, lengths, tagger.moves)
    chance = forward * after / (1 + forward * after)
    clean = np.concatenate([[0.0], np.cumsum(np.where(chance >= 0.5, np.log1p(-np.minimum(chance, 1 - 1e-12)), 0.0))])
    ends = np.cumsum(lengths)
    score = -np.expm1(clean[ends] - clean[ends - lengths])
    some = lengths > 0
    if some.any():
        score[some] = np.maximum(score[some], np.maximum.reduceat(chance, (ends - lengths)[some]))
    score = np.clip(score, 0, 1)
    found = np.flatnonzero(chance >= 0.5)
    owner = np.searchsorted(ends, found, side="right")
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for text, word in zip(owner.tolist(), (found - (ends - lengths)[owner]).tolist(), strict=True):
        first = spans[text].pop()[0] if spans[text] and spans[text][-1][1] == word else word
        spans[text].append((first, word + 1))
    return score, spans


def _tag(tagger: SpanTagger) -> Callable:
    kinds = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emissions = _Emissions(tagger)
        for batch in by_text_size(batches):
            score, spans = tag_texts(tagger, emissions, batch["text"].to_pylist())
            rows = [[{"first": a, "end": b} for a, b in x] for x in spans]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(score), pa.array(rows, kinds)], ["key", "score", "spans"])

    return run


def drop_toxic(docs: DataFrame, tagger: SpanTagger, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged; nothing is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emissions = _Emissions(tagger)
        for batch in by_text_size(batches, text_col):
            score, _ = tag_texts(tagger, emissions, batch[text_col].to_pylist())
            yield batch.filter(pa.array(score < threshold))

    return docs.mapInArrow(run, docs.schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, int]]:
    """Texts and labels of at most ``per_class`` labelled documents of each class, spread by a hash of the id."""
    known = labels.select(F.col(id_col).alias("k"), F.col(label_col).cast("int").alias("y")).filter("k is not null")
    chosen = None
    for y in (0, 1):
        part = known.filter(F.col("y") == y).orderBy(F.xxhash64("k"), "k").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("k"))
    return [(r.text or "", r.y) for r in rows.orderBy("id", "text").select("text", "y").toLocalIterator()]


def fit_tagger(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS, id_col: str = "doc_id", text_col: str = "text") -> SpanTagger:
    """Train on the whole texts of at most ``per_class`` labelled documents of each class."""
    sample = [([*map(sys.intern, text.split())], y) for text, y in labelled_sample(docs, labels, label_col, per_class, id_col, text_col)]
    return train([words for words, _ in sample], [y for _, y in sample])


def toxic_spans(docs: DataFrame, tagger: SpanTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, ``score`` (0 to 1) and ``spans`` of toxic words.

    A document's score is the chance that any word of its spans is toxic, from the
    marginals of the field over the whole text; without spans, it is the largest marginal,
    so the tiny chances of thousands of clean words don't add up. Spans are runs of words whose marginal is a half or
    more, as positions among the words between white space, end exclusive. Texts that are
    null or hold no words score 0. Repeated rows and rows without an id are scored each.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(_tag(tagger), "key long, score double, spans array<struct<first int, end int>>")
    return scored.withColumnRenamed("key", id_col)
