import random

import numpy as np

from adlake.llm import substring_dedup
from adlake.llm.fm_index import FMIndex
from adlake.llm.substring_dedup import remove_repeated_passages
from helpers import documents


def expected(texts, span):
    first, words = {}, [(t or "").split(" ") if t else [] for t in texts]
    words = [[w for w in ws if w] for ws in words]
    for i, ws in enumerate(words):
        for k in range(len(ws) - span + 1):
            first.setdefault(tuple(ws[k : k + span]), i)
    out = []
    for i, ws in enumerate(words):
        gone = {k + j for k in range(len(ws) - span + 1) if first[tuple(ws[k : k + span])] < i for j in range(span)}
        out.append((i, len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone)))
    return out


def test_removed_words_match_a_dictionary_of_windows(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "The", "the"]
    passages = [rng.choices(vocabulary, k=n) for n in (12, 13, 14, 40, 200)]
    texts = [None, "", "one", "z " * 3000, "z " * 13]
    for _ in range(300):
        parts = [rng.choices(vocabulary, k=rng.randrange(30)) for _ in range(4)]
        parts.insert(rng.randrange(4), rng.choice(passages))
        texts.append(" ".join(w for p in parts for w in p))
    texts += [texts[9]] * 40 + ["a b a b a b a b " * 5, "b a b a b a b a " * 5]
    for span in (13, 4):
        rows = remove_repeated_passages(documents(spark, texts), span=span).orderBy("doc_id").collect()
        assert [tuple(r) for r in rows] == expected(texts, span)


def test_a_passage_in_many_surroundings_never_fills_one_index(spark, monkeypatch):
    limit, search = 2 * 50, substring_dedup._search

    def bounded(span):
        inner = search(span)

        def run(table):
            if table.num_rows > limit:
                raise ValueError(f"{table.num_rows} segments in one index")
            return inner(table)

        return run

    monkeypatch.setattr(substring_dedup, "SHARD_SEGMENTS", 50)
    monkeypatch.setattr(substring_dedup, "_search", bounded)
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(16)]
    texts = [" ".join(rng.choices("abc", k=9) + passage[: rng.choice([5, 12, 16])] + rng.choices("abc", k=9)) for _ in range(900)]
    texts += texts[:100]
    rows = remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == expected(texts, 13)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 4, 500), 0)
    index = FMIndex(text, 6)
    ends = np.arange(6, 501)
    for end, low, high in zip(ends, *index.search(ends, 6), strict=True):
        same = [i for i in range(496) if (text[i : i + 6] == text[end - 6 : end]).all()]
        assert sorted(index.suffixes[low:high]) == same


def test_missing_ids_and_empty_table(spark):
    long = " ".join(map(str, range(20)))
    rows = remove_repeated_passages(documents(spark, [long, long, long], [None, 3, 4])).collect()
    assert sorted(r.n_removed for r in rows) == [0, 0, 20]
    assert remove_repeated_passages(documents(spark, [])).count() == 0
