"""Best-fit packing of whole documents into sequences of fixed length.

Of documents longer than a third of a sequence, no more than two share one. Those are
paired first, which settles how many sequences they need; the smaller documents then fill
what is left of them, each where it leaves the smallest gap. Both steps work on the
histogram of lengths, so their cost depends on the length of a sequence and not on how
many documents there are.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.packing import MAX_TOKENS, length_histogram, place_pieces
from adlake.llm.tokens import encoder

_PIECE = "id long, piece int, start long, length long, ids_crc32 long"
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

Patterns = list[tuple[list[int], int]]


def match_large(histogram: dict[int, int], size: int) -> Patterns:
    """Sequences for all lengths above a third of ``size``: pairs where possible, else single ones.

    The longest is paired with the longest that fits beside it. No other choice gives more
    pairs: whatever else that partner could join can join a shorter one as well.
    """
    left = {n: count for n, count in histogram.items() if 3 * n > size}
    lengths = sorted(left, reverse=True)
    sequences: Patterns = []
    for long in lengths:
        for partner in (n for n in lengths if n <= min(long, size - long)):
            pairs = left[long] // 2 if partner == long else min(left[long], left[partner])
            if pairs:
                sequences.append(([long, partner], pairs))
                left[long] -= pairs
                left[partner] -= pairs
            if not left[long]:
                break
        if left[long]:
            sequences.append(([long], left[long]))
            left[long] = 0
    return sequences


def _fill(pattern: list[int], count: int, gap: int, length: int, left: int) -> tuple[Patterns, int, int]:
    """Puts up to ``left`` pieces of one length into ``count`` like sequences with ``gap`` tokens free, one after the other.

    Returns the sequences that took some, how many took none, and how many pieces are left.
    """
    copies = gap // length
    full = min(count, left // copies)
    rest = left - full * copies if full < count else 0
    taken = [(pattern + [length] * n, times) for n, times in ((copies, full), (rest, 1)) if n and times]
    return taken, count - full - bool(rest), left - full * copies - rest


def fill_gaps(sequences: Patterns, histogram: dict[int, int], size: int) -> Patterns:
    """``sequences`` with all lengths up to a third of ``size``, longest first, each in the smallest gap that takes it."""
    gaps: dict[int, Patterns] = {}
    for pattern, count in sequences:
        gaps.setdefault(size - sum(pattern), []).append((pattern, count))
    for length in sorted((n for n in histogram if 3 * n <= size), reverse=True):
        left = histogram[length]
        filled: Patterns = []
        for gap in sorted(g for g in gaps if g >= length):
            kinds, gaps[gap] = gaps[gap], []
            for pattern, count in kinds:
                taken, untouched, left = _fill(pattern, count, gap, length, left)
                filled += taken
                if untouched:
                    gaps[gap].append((pattern, untouched))
            if not left:
                break
        filled += _fill([], left, size, length, left)[0]  # what fits nowhere opens new sequences
        for pattern, count in filled:
            gaps.setdefault(size - sum(pattern), []).append((pattern, count))
    return [sequence for kinds in gaps.values() for sequence in kinds]


def _pieces(tokenizer: str, end_id: int, size: int) -> Callable:
    """Whole documents; longer ones as full sequences behind a first piece that takes the rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, struct.pack("<I", end_id)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encode(text) + end
                first = len(ids) % (4 * size)
                cuts = [0, *range(first or 4 * size, len(ids) + 1, 4 * size)]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((key, number, a // 4, (b - a) // 4, zlib.crc32(ids[a:b])))
            columns = zip(*rows, strict=True) if rows else [()] * len(_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], [c.split()[0] for c in _PIECE.split(", ")])

    return cut


def pack_whole_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = MAX_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document, uncut if it fits, in as few sequences of at most ``size`` tokens as best fit finds.

    A document is its text's ids and ``end_id``. Only one that is longer than a sequence is
    cut: into full sequences, behind a first piece that may be shorter.
    Columns: id, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``sequence_id`` and
    ``offset`` in the sequence.
    A null text is a document of ``end_id`` alone, rows that repeat are packed each, rows
    without an id are packed with a null id, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = rows.mapInArrow(_pieces(tokenizer, end_id, size), _PIECE).checkpoint()
    histogram = length_histogram(pieces)
    patterns = fill_gaps(match_large(histogram, size), histogram, size)
    return place_pieces(pieces, patterns, max(histogram.values(), default=0)).withColumnRenamed("id", id_col)
