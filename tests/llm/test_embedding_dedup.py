from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import types as T

from adlake.llm.embedding_dedup import _met, near_duplicate_vectors
from helpers import components

SCHEMA = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType()))])


@pytest.mark.parametrize("dims, spread", [(3, 1.0), (24, 0.1)])
def test_links_match_all_pairs(spark, dims, spread):
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(12, dims))
    x = (centres[rng.integers(12, size=400)] + spread * rng.normal(size=(400, dims))).astype(np.float32)
    x[50:90] = x[7]
    x[3] *= np.float32(1e-30)
    vectors = [v.tolist() for v in x]
    # Vectors that can't be compared, made for the test.
    vectors[10:16] = [None, [], [0.0] * dims, [None] + [1.0] * (dims - 1), [float("nan")] * dims, [float("inf")] + [1.0] * (dims - 1)]
    vectors[16] = [1.0] * (dims + 2)
    usable = [i for i in range(400) if not 10 <= i <= 16]
    unit = {i: np.array(vectors[i], float) / np.linalg.norm(np.array(vectors[i], float)) for i in usable}
    links = [(i, j) for i, j in combinations(usable, 2) if unit[i] @ unit[j] >= 0.9]
    counts = np.bincount(np.array(links).ravel(), minlength=400)
    df = spark.createDataFrame([*enumerate(vectors), (None, vectors[0])], SCHEMA)
    rows = near_duplicate_vectors(df, block_rows=16, fan_out=3).orderBy("vec_id").collect()
    roots = components(400, links)
    assert [tuple(r) for r in rows] == [(i, counts[i], roots[i], roots[i] == i) for i in range(400)]


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([(4, None)], SCHEMA)).collect() == [(4, 0, 4, True)]


def test_blocks_are_not_shuffled_for_each_pair(spark):
    blocks = spark.createDataFrame([(b, 1, bytes([b]), bytes(8)) for b in range(5)], "block long, dims int, ids binary, units binary")
    pairs = [(0, 0), (0, 3), (1, 2), (3, 3)]
    met = _met(blocks, spark.createDataFrame(pairs, "left long, right long"))
    assert "Exchange" not in met._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.lb, r.rb, r.li[0], r.ri[0]) for r in met.collect()) == [(a, b, a, b) for a, b in pairs]
