"""SimHash near-duplicates, found by decoding fingerprint segments with a Golay code.

A fingerprint has three segments of 21, 21 and 22 bits. Each is read as a word of the
perfect binary Golay code of length 23, whose every word lies within three bits of
exactly one codeword. A segment's keys are the codewords that it and its neighbours one
bit away decode to, one or six of them; two segments that differ in at most two bits
always share a key. Two fingerprints that differ in at most four bits either

- agree in one segment and differ in at most two bits in another, or
- differ in one or two bits in every segment.

So they share either an exact segment with a key of another one, or a key of each
segment. These combinations are long enough (33 and 36 bits) to keep buckets small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.components import connected_components, local_roots

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
_BUFFERED_LINKS = 1_000_000

_GENERATOR = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_STARTS, _WIDTHS = (0, 21, 42), (21, 21, 22)
_ORDERED = tuple(permutations(range(3), 2))


def _syndromes(words: np.ndarray) -> np.ndarray:
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= (words >> bit & 1) * (_GENERATOR << (bit - 11))
    return words


def _key_table() -> tuple[np.ndarray, np.ndarray]:
    """For every syndrome, what turns a word's 12 message bits into those of its keys, and how many there are."""
    single = _syndromes(1 << np.arange(23))
    leader = np.zeros(2048, np.int64)
    for weight in range(4):
        for bits in combinations(range(23), weight):
            leader[np.bitwise_xor.reduce(single[list(bits)])] = sum(1 << b for b in bits)
    near = leader[np.arange(2048)[:, None] ^ single] ^ (1 << np.arange(23))
    table, count = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for s in range(2048):
        errors = np.unique(np.append(near[s], leader[s]))
        table[s, : len(errors)], count[s] = errors >> 11, len(errors)
    return table, count


_TABLE, _COUNT = _key_table()


def _segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    bits = fingerprints.view(np.uint64)
    return [(bits >> np.uint64(s) & np.uint64((1 << w) - 1)).astype(np.int64) for s, w in zip(_STARTS, _WIDTHS, strict=True)]


def _codewords(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's keys, padded to six, and which of them count."""
    syndrome = _syndromes(segment)
    return (segment >> 11)[:, None] ^ _TABLE[syndrome], np.arange(6) < _COUNT[syndrome][:, None]


def _exact_and_near(case: int, exact: np.ndarray, near: np.ndarray) -> np.ndarray:
    return case << 40 | exact << 12 | near


def _all_near(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return 6 << 40 | a << 24 | b << 12 | c


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each fingerprint: positions in ``fingerprints``, and keys."""
    segments = _segments(fingerprints)
    words = [_codewords(s) for s in segments]
    keys, valid = [], []
    for case, (exact, near) in enumerate(_ORDERED):
        keys.append(_exact_and_near(case, segments[exact][:, None], words[near][0]))
        valid.append(words[near][1])
    (a, in_a), (b, in_b), (c, in_c) = words
    keys.append(_all_near(a[:, :, None, None], b[:, None, :, None], c[:, None, None, :]).reshape(-1, 216))
    valid.append((in_a[:, :, None, None] & in_b[:, None, :, None] & in_c[:, None, None, :]).reshape(-1, 216))
    keep = np.concatenate(valid, axis=1)
    return np.nonzero(keep)[0], np.concatenate(keys, axis=1)[keep]


def first_shared_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One bucket that both fingerprints of each close pair are in, the same in every task."""
    a, b = _segments(left), _segments(right)
    none = 1 << 12
    shared = []
    for x, y in zip(a, b, strict=True):
        (kx, vx), (ky, vy) = _codewords(x), _codewords(y)
        same = (kx[:, :, None] == ky[:, None, :]) & vx[:, :, None] & vy[:, None, :]
        shared.append(np.where(same.any(2), kx, none).min(1))
    key = _all_near(*shared)
    for case, (exact, near) in reversed(list(enumerate(_ORDERED))):
        here = (a[exact] == b[exact]) & (shared[near] < none)
        key = np.where(here, _exact_and_near(case, a[exact], shared[near]), key)
    return key


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    spans = zip(*(tokens[i:] for i in range(words)), strict=False) if len(tokens) >= words else [tokens]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, spans)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t, words) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], prints], ["id", "fp"])

    return run


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["fp"].to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 2000):
            part = prints[at : at + 2000]
            row, key = bucket_keys(part)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row])], ["key", "fp"])


def _close_pairs(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs within runs of equal keys, each only in its first shared bucket."""
    left, right, gap = [], [], 1
    at = np.arange(len(key) - 1)
    while len(at := at[at + gap < len(key)]) and len(at := at[key[at] == key[at + gap]]):
        close = at[np.bitwise_count((prints[at] ^ prints[at + gap]).view(np.uint64)) <= max_bits]
        close = close[first_shared_key(prints[close], prints[close + gap]) == key[close]]
        left.append(prints[close])
        right.append(prints[close + gap])
        gap += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (prints[:0], prints[:0])


def _links(max_bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = prints = np.zeros(0, np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def forest() -> pa.RecordBatch:
            node, root = local_roots(*(np.concatenate(side) for side in zip(*found, strict=True)))
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], ["node", "root"])

        for batch in batches:
            key = np.concatenate([key, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["fp"].to_numpy()])
            cut = np.searchsorted(key, key[-1]) if len(key) else 0  # the last bucket may go on
            found.append(_close_pairs(key[:cut], prints[:cut], max_bits))
            key, prints = key[cut:], prints[cut:]
            if sum(len(x[0]) for x in found) > _BUFFERED_LINKS:
                yield forest()
        found.append(_close_pairs(key, prints, max_bits))
        yield forest()

    return run


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are lower-cased (A-Z), split at ASCII white space and cut into shingles of
    ``words`` words; a shorter text is one shingle, and a text without words, or a null
    one, has fingerprint zero. Fingerprints that differ in at most ``max_bits`` (0 to 4)
    bits are linked, and ``component_id`` is the smallest id reachable by links. Equal
    fingerprints are one node, so copies never meet in pairs; links leave a task as a
    spanning forest. Ids that are null never name a component unless no other id can. An
    empty table gives an empty result.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = rows.mapInArrow(_fingerprints(words), "id long, fp long").checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    buckets = nodes.select("fp").mapInArrow(_buckets, "key long, fp long")
    links = buckets.repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits), "node long, root long")
    linked = connected_components(links, "node", "root")
    named = nodes.join(linked, nodes.fp == linked.node, "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    names = named.groupBy(F.col("component").alias("c")).agg(F.min("first").alias("component_id"))
    label = named.join(names, F.col("component") == F.col("c")).select(F.col("fp").alias("label_fp"), "component_id")
    return prints.join(label, F.col("fp") == F.col("label_fp")).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id names their component, unchanged: one id of each group.

    Rows without an id can't be told apart: all stay if any of them is in no group with an id.
    """
    found = near_duplicates(docs, words, max_bits, id_col, text_col)
    kept = found.filter(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept"))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept"]), "left_semi")
