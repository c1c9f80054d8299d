"""Removal of passages that an earlier document has, by sharded full-text indexes.

A window of ``span`` words is removed if its words also start in a document with a
smaller id. Every window has an anchor, the smallest hash of the short word runs in it,
so equal windows have equal anchors. Windows whose anchor occurs in one document only
can't repeat and are left out at once. The others are cut into segments, one for each
stretch of windows with the same anchor, and grouped by anchor into shards; each shard
builds an FM-index of its distinct segments and searches all their windows in it. A task
sends the words of equal segments once, however many documents have them.

A short run that many documents have in different surroundings gives a distinct segment
for each of them. Shards that this fills beyond twice their planned size are not indexed:
their windows are compared one by one, by a hash of all their words, across all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.batches import by_text_size
from adlake.llm.fm_index import FMIndex
from adlake.session import new_run_folder

SPAN_WORDS = 13
ANCHOR_WORDS = 5
SHARD_SEGMENTS = 4000
_KNOWN_SEGMENTS = 500_000
# Of each word's hash, so many bytes are sent. Words that share them would have to stand in otherwise equal windows to be confused.
_SENT_BYTES = 6
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def anchors(words: np.ndarray, span: int) -> np.ndarray:
    """For each window of ``span`` word hashes, the smallest hash of the runs of ``ANCHOR_WORDS`` in it."""
    if len(words) < span:
        return np.zeros(0, np.uint64)
    short = min(ANCHOR_WORDS, span)
    run = np.zeros(len(words) - short + 1, np.uint64)
    for k in range(short):
        run = (run ^ words[k : k + len(run)]) * _FACTOR
        run ^= run >> np.uint64(29)
    best, width, target = run, 1, span - short + 1
    while width < target:
        step = min(width, target - width)
        best = np.minimum(best[: len(best) - step], best[step:])
        width += step
    return best


def _hashed(texts: list[str | None]) -> list[np.ndarray]:
    split = [_words(t) for t in texts]
    flat = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)), np.uint64, sum(map(len, split)))
    return np.split(flat, np.cumsum([len(w) for w in split])[:-1])


def _document_anchors(span: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            if len(batch):
                found = [np.unique(anchors(w, span)) for w in _hashed(batch["text"].to_pylist())]
                ids = np.repeat(batch["id"].to_numpy(), [len(a) for a in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(ids)], ["anchor", "id"])

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor and id, those whose anchor has more than one id.

    Only one row waits for its successor, so a run of any length passes through.
    """
    anchor = ids = np.zeros(0, np.int64)
    told = False  # whether the waiting row's anchor has an earlier id
    for batch in chain(batches, [None]):
        if batch is not None:
            anchor, ids = np.append(anchor, batch["anchor"].to_numpy()), np.append(ids, batch["id"].to_numpy())
        if not len(anchor):
            continue
        same = anchor[1:] == anchor[:-1]
        keep = np.append(same, False) | np.append(told, same)
        done = len(anchor) if batch is None else len(anchor) - 1
        yield pa.RecordBatch.from_arrays([pa.array(anchor[:done][keep[:done]]), pa.array(ids[:done][keep[:done]])], ["anchor", "id"])
        told = bool(same[-1]) if len(same) else told
        anchor, ids = anchor[done:], ids[done:]


_SEGMENT = "anchor long, segment long, id long, first int, words binary"
_SEGMENT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]


def _segment_key(words: bytes) -> int:
    return xxhash.xxh3_64_intdigest(words) - (1 << 63)


def _unpacked(words: bytes) -> np.ndarray:
    """Word hashes from the bytes that were sent of them."""
    out = np.zeros((len(words) // _SENT_BYTES, 8), np.uint8)
    out[:, :_SENT_BYTES] = np.frombuffer(words, np.uint8).reshape(-1, _SENT_BYTES)
    return out.view(np.uint64).ravel()


def _segments(span: int) -> Callable:
    """Segments of repeated anchors, with the hashes of their words where the task has not sent those yet.

    They are sent again for a smaller id, so that the smallest of all ids arrives with them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[tuple[int, int], int] = {}
        for batch in by_text_size(batches):
            rows: list[tuple[int, int, int, int, bytes | None]] = []
            texts = _hashed(batch["text"].to_pylist()) if len(batch) else []
            if len(sent) > _KNOWN_SEGMENTS:
                sent.clear()
            for key, words, repeated in zip(batch["id"].to_pylist(), texts, batch["anchors"], strict=True):
                own = anchors(words, span).view(np.int64)
                starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                ends = np.append(starts[1:], len(own)) + span - 1
                chosen = np.isin(own[starts], repeated.values.to_numpy())
                data = words.view(np.uint8).reshape(-1, 8)[:, :_SENT_BYTES].tobytes()
                for anchor, first, end in zip(own[starts[chosen]].tolist(), starts[chosen].tolist(), ends[chosen].tolist(), strict=True):
                    part = data[_SENT_BYTES * first : _SENT_BYTES * end]
                    segment = _segment_key(part)
                    new = sent.get((anchor, segment), key + 1) > key
                    if new:
                        sent[anchor, segment] = key
                    rows.append((anchor, segment, key, first, part if new else None))
            columns = list(zip(*rows, strict=True)) or [()] * len(_SEGMENT_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SEGMENT_TYPES, strict=True)], ["anchor", "segment", "id", "first", "words"])

    return run


def first_documents(segments: list[np.ndarray], ids: np.ndarray, span: int) -> list[np.ndarray]:
    """For every window of every segment, the smallest id of the segments that its words occur in."""
    lengths = np.array([len(s) for s in segments])
    at = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(int((lengths + 1).sum()), np.int64)  # a 0 ends each segment
    inside = np.ones(len(text), bool)
    inside[at + lengths] = False
    text[inside] = np.unique(np.concatenate(segments), return_inverse=True)[1] + 1
    index = FMIndex(text, span)
    windows = lengths - span + 1
    ends = np.concatenate([np.arange(a + span, a + n + 1) for a, n in zip(at, lengths, strict=True)])
    low, high = index.search(ends, span)
    owner = np.repeat(ids, lengths + 1)[index.suffixes]
    starts, which = np.unique(low, return_inverse=True)
    stops = np.zeros(len(starts), np.int64)
    stops[which] = high
    bounds = np.stack([starts, stops], axis=1).ravel()
    least = np.minimum.reduceat(np.append(owner, np.iinfo(np.int64).max), bounds)[::2]
    return np.split(least[which], np.cumsum(windows)[:-1])


_FOUND = "anchor long, segment long, runs array<struct<at int, n int, least long>>"
_RUNS = pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32()), ("least", pa.int64())]))


def _search(span: int) -> Callable:
    """For each distinct segment of a shard, runs of windows that start in the same first document."""

    def run(table: pa.Table) -> pa.Table:
        table = table.append_column("segment", pa.array(map(_segment_key, table["words"].to_pylist()), pa.int64()))
        table = table.sort_by([("anchor", "ascending"), ("segment", "ascending"), ("id", "ascending")]).combine_chunks()
        anchor, segment = table["anchor"].to_numpy(), table["segment"].to_numpy()
        table = table.take(np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (segment[1:] != segment[:-1]))))
        segments = [_unpacked(w) for w in table["words"].to_pylist()]
        least = np.concatenate(first_documents(segments, table["id"].to_numpy(), span))
        sizes = np.array([len(s) - span + 1 for s in segments])
        begins = np.cumsum(sizes) - sizes
        change = np.append(True, least[1:] != least[:-1])
        change[begins] = True
        at = np.flatnonzero(change)
        owner = np.searchsorted(begins, at, side="right") - 1
        runs = pa.StructArray.from_arrays([pa.array(x, f.type) for x, f in zip((at - begins[owner], np.diff(np.append(at, len(least))), least[at]), _RUNS.value_type, strict=True)], fields=list(_RUNS.value_type))
        offsets = pa.array(np.append(np.searchsorted(at, begins), len(at)), pa.int32())
        return pa.table({"anchor": table["anchor"], "segment": table["segment"], "runs": pa.ListArray.from_arrays(offsets, runs, type=_RUNS)})

    return run


_WINDOW = "anchor long, segment long, at int, window long, id long"
_WINDOW_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]


def _windows(span: int) -> Callable:
    """Every window of each segment, with a hash of its words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, int, int]]:
        for batch in batches:
            for anchor, segment, key, words in zip(*[batch[c].to_pylist() for c in ("anchor", "segment", "id", "words")], strict=True):
                for at in range(len(words) // _SENT_BYTES - span + 1):
                    yield anchor, segment, at, _segment_key(words[_SENT_BYTES * at : _SENT_BYTES * (at + span)]), key

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(cut(batches), 50_000):
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _WINDOW_TYPES, strict=True)], ["anchor", "segment", "at", "window", "id"])

    return run


def _compare(segments: DataFrame, span: int) -> DataFrame:
    """What ``_search`` gives, for any number of segments of one anchor: no task has to hold them together."""
    windows = segments.mapInArrow(_windows(span), _WINDOW).groupBy("anchor", "segment", "at", "window").agg(F.min("id").alias("id")).checkpoint()
    # Stored, so that the join deals both sides out anew and can split a window that most segments have.
    least = windows.groupBy(F.col("anchor").alias("a"), F.col("window").alias("w")).agg(F.min("id").alias("least")).checkpoint()
    run = F.struct("at", F.lit(1).alias("n"), "least")
    return windows.join(least, (F.col("anchor") == F.col("a")) & (F.col("window") == F.col("w"))).groupBy("anchor", "segment").agg(F.collect_list(run).alias("runs"))


def _strip(span: int) -> Callable:
    """Cuts hold the first window to remove in their upper 32 bits and the number of windows in the lower ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            total, removed, kept = [], [], []
            for text, cuts in zip(batch["text"].to_pylist(), batch["cuts"], strict=True):
                words = _words(text)
                total.append(len(words))
                if cuts.is_valid:
                    cut = np.sort(cuts.values.to_numpy())
                    starts = cut >> 32
                    ends = np.maximum.accumulate(starts + (cut & 0xFFFFFFFF) + span - 1)
                    gaps = zip([0, *ends.tolist()], [*starts.tolist(), len(words)], strict=True)
                    words = list(chain.from_iterable(words[a:b] for a, b in gaps if a < b))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, span: int = SPAN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its id, ``n_words``, ``n_removed`` and ``kept_text`` (kept words, one blank between).

    Words stand between ASCII white space. A word is removed if a window of ``span``
    words that covers it starts in a document with a smaller id as well; windows are
    judged on the input. Null texts have no words. Rows without an id are left as they
    are and don't count as documents; rows that repeat an id are one document. Texts of
    equal segments are indexed once, so a passage with a third of all rows is one entry.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = rows.filter("id is not null")
    anchor_rows = known.mapInArrow(_document_anchors(span), "anchor long, id long")
    repeated = anchor_rows.repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(_repeated, "anchor long, id long")
    wanted = repeated.groupBy(F.col("id").alias("wanted")).agg(F.collect_set("anchor").alias("anchors"))
    table = new_run_folder(docs.sparkSession, "segments")
    known.join(wanted, F.col("id") == F.col("wanted")).select("id", "text", "anchors").mapInArrow(_segments(span), _SEGMENT).write.parquet(f"{table}/segments")
    segments = docs.sparkSession.read.schema(_SEGMENT).parquet(f"{table}/segments")
    sent = segments.filter("words is not null")
    shard = F.pmod(F.xxhash64("anchor"), F.lit(max(64, sent.count() // SHARD_SEGMENTS)))
    full = F.broadcast(sent.groupBy(shard.alias("full")).count().filter(F.col("count") > 2 * SHARD_SEGMENTS).select("full").checkpoint())
    indexed = sent.select("anchor", "id", "words").join(full, shard == F.col("full"), "left_anti")
    found = indexed.groupBy(shard.alias("shard")).applyInArrow(_search(span), _FOUND)
    found = found.unionByName(_compare(sent.join(full, shard == F.col("full"), "left_semi"), span))
    places = segments.select(F.col("anchor").alias("a"), F.col("segment").alias("s"), "id", "first")
    earlier = F.filter("runs", lambda r: r["least"] < F.col("id"))
    cuts = F.transform(earlier, lambda r: F.shiftleft((F.col("first") + r["at"]).cast("long"), 32) + r["n"])
    removed = (
        places.join(found, (F.col("a") == F.col("anchor")) & (F.col("s") == F.col("segment")))
        .select("id", cuts.alias("cuts"))
        .filter(F.size("cuts") > 0)
        .groupBy(F.col("id").alias("cut"))
        .agg(F.flatten(F.collect_list("cuts")).alias("cuts"))
    )
    result = rows.join(removed, F.col("id") == F.col("cut"), "left").select("id", "text", "cuts").mapInArrow(_strip(span), "id long, n_words long, n_removed long, kept_text string")
    return result.withColumnRenamed("id", id_col)
