import random
import zlib
from collections import Counter, defaultdict

import helpers
import pytest

from adlake.llm.best_fit_packing import fill_gaps, match_large, pack_whole_documents

SIZE = 30


def bins_of(lengths, size=SIZE):
    histogram = dict(Counter(lengths))
    patterns = fill_gaps(match_large(histogram, size), histogram, size)
    placed = Counter()
    for pattern, count in patterns:
        assert sum(pattern) <= size and count > 0
        for length in pattern:
            placed[length] += count
    assert placed == Counter(lengths)
    return patterns


def most_pairs(lengths, size):
    """The largest number of pairs that fit, by trying every partner of the first length."""
    if len(lengths) < 2:
        return 0
    first, *rest = lengths
    paired = [1 + most_pairs(rest[:k] + rest[k + 1 :], size) for k, n in enumerate(rest) if first + n <= size]
    return max([most_pairs(rest, size), *paired])


@pytest.mark.parametrize("seed", range(20))
def test_large_lengths_pair_as_often_as_possible(seed):
    draw = random.Random(seed)
    lengths = [draw.randint(SIZE // 3 + 1, SIZE) for _ in range(9)]
    sequences = sum(count for _, count in match_large(dict(Counter(lengths)), SIZE))
    assert sequences == len(lengths) - most_pairs(lengths, SIZE)


def one_by_one(patterns, lengths, size):
    """Free tokens after putting each length, longest first, where it leaves the smallest gap."""
    gaps = sorted(size - sum(p) for p, count in patterns for _ in range(count))
    for length in sorted(lengths, reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is not None:
            gaps.remove(gap)
        gaps.append((size if gap is None else gap) - length)
    return sorted(gaps)


@pytest.mark.parametrize("seed", range(20))
def test_small_lengths_go_where_they_fit_best(seed):
    draw = random.Random(seed)
    lengths = [draw.choice([2, 3, 3, 5, 7, 9, 10, 11, 14, 17, 22, 29, 30]) for _ in range(draw.randint(0, 300))]
    large = match_large(dict(Counter(lengths)), SIZE)
    expected = one_by_one(large, [n for n in lengths if 3 * n <= SIZE], SIZE)
    assert sorted(SIZE - sum(p) for p, count in bins_of(lengths) for _ in range(count)) == expected


def test_documents_stay_whole_unless_longer_than_a_sequence(spark):
    size, end = 64, 0
    texts = ["", None, "one", "one", "a b c d e f g h " * 40, "word " * 63, "word " * 64, *[f"text {n} " * (n % 23) for n in range(200)]]
    rows = pack_whole_documents(helpers.documents(spark, texts), helpers.TOKENIZER, end, size).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for key, found in pieces.items():
        ids = helpers.token_ids(texts[key]) + [end]
        found.sort(key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(-(-len(ids) // size)))
        assert all(r.length == size for r in found[1:])
        assert [r.start for r in found] == [sum(r.length for r in found[:k]) for k in range(len(found))]
        assert sum(r.length for r in found) == len(ids)
        assert [r.ids_crc32 for r in found] == [zlib.crc32(helpers.as_bytes(ids[r.start : r.start + r.length])) for r in found]
    for places in sequences.values():
        end_of_last = 0
        for offset, length in sorted(places):
            assert offset == end_of_last
            end_of_last += length
        assert end_of_last <= size


def test_odd_tables(spark):
    docs = helpers.documents(spark, ["same"] * 3, ids=[7, 7, None]).selectExpr("*", "1 as piece", "'x' as start", "2 as length")
    rows = pack_whole_documents(docs, helpers.TOKENIZER, 0, 8).collect()
    assert sorted((r.doc_id is None, r.start, r.piece) for r in rows) == [(False, 0, 0), (False, 0, 0), (True, 0, 0)]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3
    assert pack_whole_documents(helpers.documents(spark, []), helpers.TOKENIZER, 0).count() == 0
