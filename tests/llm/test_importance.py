import hashlib
import math
import random
import re
import zlib
from collections import Counter

import helpers
import numpy as np
import pytest

from adlake.llm.importance import GainPlanes, importance_sample, joined_crc


def features(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return words, Counter(zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1))


def by_hand(texts, target, percent, min_words, seed=42):
    """Every document's features, weight, score and rank, by the definition."""
    docs = {key: features(t) for key, t in texts.items()}
    s, t = (sum((f for _, f in map(features, x)), Counter()) for x in (texts.values(), target))
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    out = {}
    for key, (_, found) in docs.items():
        weight = sum(n * gain(b) for b, n in found.items())
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long_enough = [k for k, (words, _) in docs.items() if len(words) >= min_words]
    for rank, key in enumerate(sorted(long_enough, key=lambda k: (-out[k][2], k))[: percent * len(long_enough) // 100], 1):
        out[key][3] = rank
    return out


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["alpha", "Beta", "GAMMA7", "Ünder", "x", "don't", "mid-word", "日本", "é" * 200, "z" * 700, "\x00", "_"]
    made = ["".join(draw.choice(words) + draw.choice([" ", "\n", "  ", ", ", " "]) for _ in range(draw.randint(0, 60))) for _ in range(150)]
    return dict(enumerate([*made, "", None, "one", "one two", "word " * 5000]))


def test_equals_the_definition(spark, texts):
    target = ["alpha beta gamma7 alpha beta", "beta x x x", None]
    docs = helpers.documents(spark, texts.values())
    found = importance_sample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20, min_words=5).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == by_hand(texts, target, 20, 5)


def test_planes_sum_exactly():
    draw = np.random.default_rng(0)
    counts, gains = draw.integers(0, 70_000, (5, 300)), draw.integers(-20_000, 20_000, 300)
    assert (GainPlanes.of(gains).weigh(counts) == counts @ gains).all()
    assert (GainPlanes.of(gains * 0).weigh(counts) == 0).all()


def test_checksums_of_joined_strings():
    pairs = [(b"", b""), (b"ab", b""), (b"ab", b"c"), (b"x" * 9, b"y" * 255), (b"x", b"y" * 256), (b"x", b"yz" * 5000)]
    first, second = (np.array([zlib.crc32(p[k]) for p in pairs], np.uint32) for k in (0, 1))
    joined = joined_crc(first, second, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_odd_tables(spark):
    target = spark.createDataFrame([], "text string")
    docs = helpers.documents(spark, ["a b c", "a b c", "a b c", None], ids=[5, 5, None, 6]).selectExpr("*", "1 as score", "2 as rank", "'x' as id")
    rows = importance_sample(docs, target, percent=100, min_words=3).collect()
    assert sorted((r.doc_id or 0, r.n_features, r["rank"] or 0) for r in rows) == [(0, 6, 0), (5, 6, 1), (5, 6, 2), (6, 0, 0)]
    assert [r.score for r in rows if r.doc_id is None] == [None]
    assert importance_sample(helpers.documents(spark, []), target).count() == 0
