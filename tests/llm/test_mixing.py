import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import types as T

import corpus_pipeline
from helpers import documents
from adlake.llm.mixing import mix_sources, temperature

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("source", T.StringType()), T.StructField("n", T.IntegerType())])


def table(spark, sizes):
    rows, i = [], 0
    for source, count in sizes.items():
        for _ in range(count):
            rows.append((i, "w " * (i % 7 + 1), source, 1))
            i += 1
    return rows, spark.createDataFrame(rows, SCHEMA)


def entropy(weights):
    total = sum(weights)
    return -sum(w / total * math.log(w / total) for w in weights)


def test_temperature_meets_its_limits(spark):
    shares = [0.7, 0.2, 0.06, 0.04]
    df = spark.createDataFrame([(s,) for s in shares], "share double")
    a = temperature(df, max_epochs=3)
    assert max((s / 0.7) ** (a - 1) for s in shares) == pytest.approx(3)
    a = temperature(df, min_entropy=1.2)
    assert entropy([s**a for s in shares]) == pytest.approx(1.2, abs=1e-3)
    assert temperature(df, min_entropy=0.1) == 1 and temperature(df, min_entropy=9.0) == 0


def test_every_document_is_read_and_small_sources_more_often(spark):
    rows, df = table(spark, {"big": 3000, "mid": 600, None: 300})
    rows += [(None, None, "empty", 1), (9001, "", "empty", 1), (9002, "again", "mid", 1), (9002, "again", "mid", 1)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), max_epochs=2.0)
    assert mixed.columns == ["doc_id", "text", "source", "n", "mix"]
    out = mixed.collect()
    seen = Counter((r.doc_id, r.text, r.source, r.n) for r in out)
    assert set(seen) == set(rows)
    read, have = defaultdict(int), defaultdict(int)
    for r in out:
        read[r.source] += r.mix.tokens
        assert r.mix.tokens == len((r.text or "").split()) and 0 <= r.mix.order <= 1
    for row in rows:
        have[row[2]] += len((row[1] or "").split())
    assert read["big"] == have["big"] and read[None] == 2 * have[None] and read["empty"] == 0
    power = 1 - math.log(2) / math.log(have["big"] / have[None])
    assert read["mid"] == pytest.approx(have["mid"] * (have["mid"] / have["big"]) ** (power - 1), abs=7)


def test_a_budget_is_met_within_a_document_per_source(spark):
    rows, df = table(spark, {"a": 5000, "b": 1000})
    total = sum(len(r[1].split()) for r in rows)
    out = mix_sources(df, budget_tokens=total // 2).collect()
    assert sum(r.mix.tokens for r in out) == pytest.approx(total // 2, abs=14)
    assert mix_sources(df.limit(0)).count() == 0


def test_the_pipeline_keeps_the_order_of_the_mixture(spark):
    _, df = table(spark, {"big": 3000, "small": 300})
    out = corpus_pipeline.mix_sources(spark, df, "").collect()
    places = defaultdict(list)
    for place, row in enumerate(out):
        places[row.doc_id].append(place)
    gaps = sorted(p[1] - p[0] for p in places.values() if len(p) == 2)
    assert len(gaps) == 300 and gaps[150] > len(out) / 4
    quarters = Counter(4 * place // len(out) for place, row in enumerate(out) if row.source == "small")
    assert min(quarters.values()) > 100


def test_a_column_named_mix_gives_way(spark):
    docs = documents(spark, ["a b", "c"]).selectExpr("*", "'s' as source", "1 as mix")
    mixed = mix_sources(docs)
    assert mixed.columns == ["doc_id", "text", "source", "mix"] and {r.mix.epoch for r in mixed.collect()} == {0}
