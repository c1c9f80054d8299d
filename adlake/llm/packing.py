"""Packing of token sequences into rows of fixed length by their length histogram."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.llm.tokens import encoder

MAX_TOKENS = 2048
RANK_BUCKET_ROWS = 20_000
_PIECE = "id long, order double, start long, length long, ids_crc32 long, doc_tokens long"


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that share a sequence, and how many sequences follow each.

    Lengths are placed longest first, all sequences of one length at once, each onto the
    shortest packs that they fit; what finds no pack opens new ones. Work and result
    depend on the number of distinct lengths, not on how many sequences there are.
    """
    packs: dict[int, list[tuple[list[int], int]]] = {}  # by tokens used
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        moved: list[tuple[int, list[int], int]] = []
        for used in sorted(u for u in packs if u + length <= size):
            while left and packs[used]:
                pattern, count = packs[used].pop()
                fit = (size - used) // length  # copies of this length that each pack can take
                copies = min(fit, max(1, left // count))
                taken = min(count, left // copies)
                moved.append((used + copies * length, pattern + [length] * copies, taken))
                if taken < count:
                    packs[used].append((pattern, count - taken))
                left -= taken * copies
        while left:
            copies = min(size // length, left)
            moved.append((copies * length, [length] * copies, left // copies))
            left -= copies * (left // copies)
        for used, pattern, count in moved:
            packs.setdefault(used, []).append((pattern, count))
    return [x for group in packs.values() for x in group]


def _slots(patterns: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in a pattern: length, first and last rank + 1 that it takes, first sequence, offset."""
    ranks: dict[int, int] = {}
    slots, sequence = [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rank = ranks.get(length, 0)
            slots.append((length, rank, rank + count, sequence, offset))
            ranks[length] = rank + count
            offset += length
        sequence += count
    return slots


def _pieces(tokenizer: str, end_id: int, size: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, struct.pack("<I", end_id)
        for batch in batches:
            rows = []
            for key, order, text in zip(*[batch[c].to_pylist() for c in ("id", "order", "text")], strict=True):
                ids = encode(text) + end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    rows.append((key, order, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            if rows:
                names = [c.split()[0] for c in _PIECE.split(", ")]
                types = [pa.float64() if n == "order" else pa.int64() for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return cut


def length_histogram(pieces: DataFrame) -> dict[int, int]:
    """How many pieces have each ``length``: at most one entry per length that fits a sequence."""
    return {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}


def place_pieces(pieces: DataFrame, patterns: list[tuple[list[int], int]], most: int, order_col: str | None = None) -> DataFrame:
    """``pieces`` (``id``, ``start``, ``length``, ...) with ``sequence_id`` and ``offset``.

    A piece takes the place that ``patterns`` give to its rank among the pieces of its
    length. Ranks are counted in buckets, so a length that a third of all pieces share
    (``most`` is the size of the commonest) is spread out. ``order_col`` holds numbers
    from 0 to 1 that pieces of one length are ranked by; without it any order will do.
    """
    places = pieces.sparkSession.createDataFrame(_slots(patterns), "slot_length long, first long, last long, sequence long, slot_offset long")
    buckets = max(64, most // RANK_BUCKET_ROWS)
    bucket = F.least(F.floor(F.col(order_col) * buckets), F.lit(buckets - 1)) if order_col else F.pmod(F.xxhash64("id", "start"), F.lit(buckets))
    dealt = pieces.withColumn("bucket", bucket.cast("int"))
    counts = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select(F.col("length").alias("l"), F.col("bucket").alias("b"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "bucket").orderBy(*([order_col] if order_col else []), "id", "start")
    ranked = (
        dealt.withColumn("row", F.row_number().over(within))
        .join(base, (F.col("length") == F.col("l")) & (F.col("bucket") == F.col("b")))
        .withColumn("rank", F.col("base") + F.col("row") - 1)
    )
    here = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    sequence = F.col("sequence") + F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(places), here).select(*pieces.columns, sequence.alias("sequence_id"), F.col("slot_offset").alias("offset"))


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = MAX_TOKENS, id_col: str = "doc_id", text_col: str = "text", order_col: str | None = None
) -> DataFrame:
    """Place every token of every document in sequences of at most ``size`` tokens.

    A document is its text's ids and ``end_id``, cut into full sequences and a rest. The
    histogram of piece lengths, at most ``size`` rows, gives the packing patterns; each
    piece then finds its place by its rank among the pieces of its length.
    Pieces of one length are ranked by ``order_col``, numbers spread evenly from 0 to 1
    (a null counts as 0), if it is given.
    Columns: id, ``start`` (the document's ids before the piece), ``length``,
    ``ids_crc32`` (of the piece's ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.
    A null text is a document of ``end_id`` alone, rows that repeat are packed each, rows
    without an id are packed with a null id, and an empty table gives an empty result.
    """
    order = F.coalesce(F.col(order_col).cast("double"), F.lit(0.0)) if order_col else F.lit(None).cast("double")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), order.alias("order"), F.col(text_col).alias("text"))
    pieces = rows.mapInArrow(_pieces(tokenizer, end_id, size), _PIECE).checkpoint()
    histogram = length_histogram(pieces)
    placed = place_pieces(pieces, packing_patterns(histogram, size), max(histogram.values(), default=0), "order" if order_col else None)
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
