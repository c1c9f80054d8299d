import random
import zlib
from collections import defaultdict

from adlake.llm.packing import pack_documents, packing_patterns
from helpers import TOKENIZER, as_bytes, documents, token_ids


def check(rows, texts_by_id, size, end_id):
    ids = {i: token_ids(t) + [end_id] for i, t in texts_by_id.items()}
    covered, placed = defaultdict(list), defaultdict(list)
    for r in rows:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert len(piece) == r.length > 0 and r.ids_crc32 == zlib.crc32(as_bytes(piece)) and r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id].append((r.start, r.length))
        placed[r.sequence_id].append((r.offset, r.length))
    for spans, total in [(covered[i], len(x)) for i, x in ids.items()] + [(s, None) for s in placed.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == total if total else at <= size
    return placed


def test_every_token_has_one_place(spark):
    rng = random.Random(1)
    texts = [None, "", "word " * 5000, "  odd \n\n white  space "] + [" ".join(rng.choices(["alpha", "Beta,", "γάμμα", "x9"], k=rng.randrange(200))) for _ in range(200)]
    texts += ["same text here"] * 150
    rows = pack_documents(documents(spark, texts), TOKENIZER, end_id=1, size=64).collect()
    placed = check(rows, dict(enumerate(texts)), 64, 1)
    assert sum(sum(n for _, n in s) for s in placed.values()) > 0.97 * 64 * len(placed)


def test_pieces_of_one_length_follow_the_given_order(spark):
    order = {i: (i * 37 % 500) / 499 for i in range(500)}
    docs = spark.createDataFrame([(i, "same text here", o) for i, o in order.items()], "doc_id long, text string, place double").repartition(3)
    rows = pack_documents(docs, TOKENIZER, end_id=1, size=4, order_col="place").collect()
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.sequence_id)] == sorted(order, key=order.get)


def test_patterns_place_each_length_exactly():
    rng = random.Random(2)
    for _ in range(200):
        size = rng.randrange(1, 40)
        histogram = {rng.randrange(1, size + 1): rng.randrange(1, 10**rng.randrange(1, 9)) for _ in range(rng.randrange(1, 20))}
        placed = defaultdict(int)
        for pattern, count in packing_patterns(histogram, size):
            assert sum(pattern) <= size and count > 0
            for length in pattern:
                placed[length] += count
        assert placed == histogram


def test_missing_and_repeated_ids(spark):
    rows = pack_documents(documents(spark, ["a b", "a b", None], [7, 7, None]), TOKENIZER, end_id=1).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 1), (7, 3), (7, 3)]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3
    assert pack_documents(documents(spark, []), TOKENIZER, end_id=1).count() == 0
