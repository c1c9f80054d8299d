"""Importance resampling of documents towards the texts of a target distribution.

A text's features are its runs of one to three words, hashed to buckets. A bucket's gain is
the log ratio of its shares in the target texts and in all documents, and a document's
weight is the sum of the gains of its features. Weights are summed bit by bit: the counts
of a document's buckets are cut into bit planes, one bit per bucket, as are the gains; two
planes have as many buckets in common as their AND has bits, and each pair of planes counts
as a power of two. So weights are whole numbers without rounding.

Documents are drawn without replacement by adding Gumbel noise from a hash of the id.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.llm.batches import by_text_size

BUCKETS = 10_000
GAIN_SCALE = 1000
PERCENT = 5
MIN_WORDS = 20
_SLICE_BYTES = 2_000_000
_SLICE_TEXTS = 128
_CACHED_WORDS = 300_000
_CRC_POLYNOMIAL = 0xEDB88320  # of CRC-32, reflected
_LONGEST_TABLE = 255

# A-Z are lower-cased; every other ASCII character but letters and digits ends a word.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _crc_shifts() -> np.ndarray:
    """What each byte of a CRC-32 turns into when 0 to ``_LONGEST_TABLE`` zero bytes follow, by length and place of the byte."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(_CRC_POLYNOMIAL), step >> 1)
    shifts = np.zeros((_LONGEST_TABLE + 1, 4, 256), np.uint32)
    shifts[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(_LONGEST_TABLE):
        shifts[n + 1] = shifts[n] >> 8 ^ step[shifts[n] & 255]
    return shifts


_SHIFTS = _crc_shifts()


def joined_crc(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of two byte strings in a row, from those of both and the lengths of the second ones."""
    first, left = first.copy(), lengths
    while True:
        n = np.minimum(left, _LONGEST_TABLE)
        first = _SHIFTS[n, 0, first & 255] ^ _SHIFTS[n, 1, first >> 8 & 255] ^ _SHIFTS[n, 2, first >> 16 & 255] ^ _SHIFTS[n, 3, first >> 24]
        left = left - n
        if not left.any():
            return first ^ second


class _Words(dict):
    """CRC-32 and length in bytes (in the upper bits) of each word, emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = packed = zlib.crc32(word) | len(word) << 32
        return packed


def feature_buckets(texts: list[str | None], words: _Words, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of some texts, the text that it is of, and each text's number of words."""
    split = [(t or "").encode().translate(_FOLD).split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    packed = np.fromiter(map(words.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
    crc, lengths = (packed & 0xFFFFFFFF).astype(np.uint32), packed >> 32
    owner = np.repeat(np.arange(len(texts)), counts)
    features, owners = [crc], [owner]
    blank = np.uint32(zlib.crc32(b" "))
    run = crc
    for more in (1, 2):
        spaced = joined_crc(run[:-1], blank, np.ones(max(len(run) - 1, 0), np.int64))
        run = joined_crc(spaced, crc[more:], lengths[more:])
        inside = owner[more:] == owner[: len(run)]
        features.append(run[inside])
        owners.append(owner[more:][inside])
    return np.concatenate(features) % np.uint32(buckets), np.concatenate(owners), counts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches, limit=_SLICE_BYTES):
        for at in range(0, len(batch), _SLICE_TEXTS):
            yield batch.slice(at, _SLICE_TEXTS)


def _totals(buckets: int) -> Callable:
    """The task's sum of features by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = _Words(), np.zeros(buckets, np.int64)
        for batch in _slices(batches):
            total += np.bincount(feature_buckets(batch["text"].to_pylist(), words, buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    return run


def bucket_totals(texts: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many features of all ``texts`` (a column ``text``) fall into each bucket."""
    totals = [0] * buckets
    for r in texts.mapInArrow(_totals(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row per bucket
        totals[r.bucket] = r.n
    return totals


def bucket_gains(target: list[int], corpus: list[int]) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    all_target, all_corpus = sum(target) + len(target), sum(corpus) + len(corpus)
    return np.array([math.floor(GAIN_SCALE * math.log(((t + 1) * all_corpus) / ((s + 1) * all_target))) for t, s in zip(target, corpus, strict=True)], np.int64)


def bit_planes(values: np.ndarray) -> list[np.ndarray]:
    """For each bit of the values (>= 0), one row per row of them with that bit of every value, 64 to a word."""
    padded = np.zeros((len(values), -(-values.shape[1] // 64) * 64), values.dtype)
    padded[:, : values.shape[1]] = values
    top = int(values.max(initial=0)).bit_length()
    return [np.packbits((padded >> bit & 1).astype(np.uint8), axis=1).view(np.uint64) for bit in range(top)]


@dataclass(frozen=True)
class GainPlanes:
    """Bit planes of the gains above and below zero."""

    above: list[np.ndarray]
    below: list[np.ndarray]

    @classmethod
    def of(cls, gains: np.ndarray) -> GainPlanes:
        return cls(bit_planes(np.maximum(gains, 0)[None]), bit_planes(np.maximum(-gains, 0)[None]))

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        """For each row of ``counts`` the sum of counts times gains."""
        weights = np.zeros(len(counts), np.int64)
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))  # mostly bytes
        for bit, plane in enumerate(bit_planes(counts)):
            for sign, gains in ((1, self.above), (-1, self.below)):
                for power, gain in enumerate(gains):
                    weights += sign * (np.bitwise_count(plane & gain).sum(1, dtype=np.int64) << (bit + power))
        return weights


def _weigh(planes: GainPlanes, buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in _slices(batches):
            bucket, owner, n_words = feature_buckets(batch["text"].to_pylist(), words, buckets)
            counts = np.bincount(owner * buckets + bucket, minlength=len(batch) * buckets).reshape(-1, buckets)
            columns = [batch["id"], pa.array(n_words), pa.array(counts.sum(1)), pa.array(planes.weigh(counts))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    return run


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, ... for the best ``percent`` of the rows that may be drawn.

    Rows are range-partitioned by score, and the sizes of the partitions give the rank at
    which each of them starts, so no task sorts them all.
    """
    drawable = F.col("drawable")
    order = [drawable.desc(), F.col("score").desc(), F.col("id").asc()]
    # The upper bits of this id are the partition, the lower 33 the place in it.
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if(drawable).alias("drawable"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    drawn = (sizes.agg(F.sum("drawable")).first()[0] or 0) * percent // 100
    rank = F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), part == F.col("part")).withColumn("rank", F.when(drawable & (rank <= drawn), rank))


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    buckets: int = BUCKETS,
) -> DataFrame:
    """For every row of ``docs``: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``score`` is the weight plus Gumbel noise, both in thousandths. ``percent`` of the
    documents with at least ``min_words`` words are drawn, highest scores first and smaller
    ids before larger ones; ``rank`` is a drawn document's place in that order and null for
    the others. Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    A null text has no words and weight 0. A row without an id has a weight, but no score,
    and is not drawn; rows that repeat are drawn each. An empty table gives an empty result,
    and without any target text the gains are those of equal shares.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_totals(target.select(F.col(target_col).alias("text")), buckets), bucket_totals(rows.select("text"), buckets))
    weighed = rows.mapInArrow(_weigh(GainPlanes.of(gains), buckets), "id long, n_words long, n_features long, weight long")
    part = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-GAIN_SCALE * F.log(-F.log((part + 0.5) / 2**32)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("drawable", (F.col("n_words") >= min_words) & F.col("id").isNotNull()).checkpoint()
    return _ranked(scored, percent).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
