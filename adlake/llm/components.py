"""Connected components: a distributed star contraction, and its in-task counterpart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of some links and, for each, the smallest id it reaches through them."""
    ids, flat = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = flat[: len(left)], flat[len(left) :]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return ids, ids[label]
        label = new


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node``, ``component`` (its smallest reachable id) for every id that has a link.

    Alternates two contractions until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise. The number of
    links never grows and the rounds grow with the logarithm of a component's size.
    Each round is cut with a checkpoint, so a lost executor costs one round at most.
    Minima are pre-aggregated and joined back, so a hub with a third of all links is a
    skewed join that Spark splits, not a group in one task. Links with a null end and
    links of an id with itself say nothing and are left out.
    """
    a, b = F.col(left), F.col(right)
    edges = links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        seen = mark
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        large = (
            both.join(low, both.a == low.hub)
            .filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        low = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        edges = (
            large.join(low, large.a == low.hub)
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .filter("a != b")
            .distinct()
            .checkpoint()
        )
