"""Held-out accuracy and odd rows of the toxicity tagger and the quality votes, on made-up texts."""

import random

import numpy as np

from adlake.llm import quality, toxicity
from helpers import documents

WORDS = [a + b for a in ("bel", "dor", "fan", "gul", "hem", "jol", "kip") for b in ("ta", "no", "ri", "su", "ve", "lo", "mi")]
ODD = [None, "", "   ", "x" * 100_000, "word " * 30_000]


def texts(n, seed, spoil):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randrange(20, 200))
        out.append((" ".join(spoil(rng, words) if i % 4 == 0 else words), int(i % 4 == 0)))
    return out


def insult(rng, words):
    for _ in range(rng.randrange(1, 5)):
        words[rng.randrange(len(words))] = rng.choice(["Rudeword!", "zarkoid", "zarkest", "zarkly,"])
    return words


def fitted(spark, module, fit, spoil, label):
    train = texts(800, 1, spoil)
    docs = documents(spark, [t for t, _ in train])
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(train)], "doc_id long, y int")
    return fit(docs, labels, label_col="y")


def test_toxic_documents_and_their_words_are_found(spark):
    tagger = fitted(spark, toxicity, toxicity.fit_tagger, insult, "toxic")
    held = texts(400, 2, insult)
    rows = toxicity.toxic_spans(documents(spark, [t for t, _ in held] + ODD), tagger).orderBy("doc_id").collect()
    assert np.mean([(r.score >= 0.7) == y for r, (_, y) in zip(rows, held, strict=False)]) > 0.98
    for r, (text, y) in zip(rows, held, strict=False):
        words = text.split()
        assert not y or {w for s in r.spans for w in words[s.first : s.end]} & {"Rudeword!", "zarkoid", "zarkest", "zarkly,"}
    assert [r.score < 0.7 for r in rows[len(held) :]] == [True] * len(ODD)
    clean = toxicity.drop_toxic(documents(spark, [t for t, _ in held] + ODD).selectExpr("*", "1 as score"), tagger)
    assert clean.columns == ["doc_id", "text", "score"] and clean.count() == sum(r.score < 0.7 for r in rows)


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    odds, moves, lengths = np.exp(rng.normal(size=9)), rng.normal(size=(2, 2)), np.array([3, 0, 5, 1])
    forward, after = toxicity._messages(odds, lengths, moves)
    at = 0
    for n in lengths:
        total = np.zeros((n, 2))
        for code in range(2**n):
            y = [code >> k & 1 for k in range(n)]
            weight = np.prod([odds[at + k] ** y[k] for k in range(n)]) * np.exp(sum(moves[a, b] for a, b in zip(y, y[1:], strict=False)))
            total[range(n), y] += weight
        assert np.allclose(total[:, 1] / total[:, 0], (forward * after)[at : at + n])
        at += n


def test_badly_written_documents_score_low(spark):
    votes = fitted(spark, quality, quality.fit_votes, lambda rng, w: [x.upper() + "!!" for x in w], "quality")
    held = texts(400, 3, lambda rng, w: [x.upper() + "!!" for x in w])
    rows = quality.quality_scores(documents(spark, [t for t, _ in held] + ODD), votes).orderBy("doc_id").collect()
    assert np.mean([(r.score >= 0.5) == y for r, (_, y) in zip(rows, held, strict=False)]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == len(held) + len(ODD)


def test_no_labels_and_no_documents(spark):
    none = documents(spark, []).selectExpr("doc_id", "1 as y")
    docs = documents(spark, ["a", None])
    assert [r.score for r in quality.quality_scores(docs, quality.fit_votes(docs, none, "y")).collect()] == [0.5, 0.5]
    tagger = toxicity.fit_tagger(docs, none, "y")
    assert all(r.score < 0.1 for r in toxicity.toxic_spans(docs, tagger).collect())
    assert toxicity.toxic_spans(docs.limit(0), tagger).count() == 0
