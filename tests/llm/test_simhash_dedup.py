import random
import re

import numpy as np
import pytest
import xxhash
from itertools import combinations

from adlake.llm.simhash_dedup import bucket_keys, drop_near_duplicates, first_shared_key, near_duplicates
from helpers import components, documents


def plain_fingerprint(text, k):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_close_fingerprints_always_share_a_bucket():
    rng = random.Random(3)
    for _ in range(400):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(1, 5)):
            b ^= 1 << bit
        pair = np.array([a, b], np.uint64).view(np.int64)
        row, key = bucket_keys(pair)
        assert len(set(zip(row, key, strict=True))) == len(row)
        common = set(key[row == 0]) & set(key[row == 1])
        assert first_shared_key(pair[:1], pair[1:])[0] in common


@pytest.mark.parametrize("k, bits", [(4, 4), (2, 3)])
def test_components_match_all_pairs(spark, k, bits):
    rng = random.Random(k)
    vocabulary = [f"W{i}é" for i in range(60)]
    base = [rng.choices(vocabulary, k=rng.choice([3, 30, 120])) for _ in range(25)]
    texts = [None, "", " \n", "\x85 a\xa0b", "one", "ONE", "a b c d", "w " * 30_000]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [texts[20]] * 300
    prints = [plain_fingerprint(t, k) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= bits]
    rows = near_duplicates(documents(spark, texts), words=k, max_bits=bits).orderBy("doc_id").collect()
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in rows] == components(len(texts), links)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    rows = near_duplicates(documents(spark, ["x y", "x y", "z"], [None, 5, None])).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(5, 5), (None, 5), (None, None)}


def test_columns_may_have_any_name(spark):
    docs = documents(spark, ["a b c d e", "a b c d e", "other words"]).selectExpr("*", "7 as _kept", "8 as component_id")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [0, 2]
