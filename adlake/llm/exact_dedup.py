"""Exact deduplication by merging runs of text digests in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = 64
FAN_IN = 8
_DIGEST = ["_sha", "_bytes", "_check"]


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("_id"),
        F.unhex(F.sha2(text, 256)).alias("_sha"),
        F.octet_length(text).alias("_bytes"),
        F.xxhash64(text).alias("_check"),
    )


def merge_digest_runs(digests: DataFrame, keep: str = "smallest", runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text: ``_keep`` (the id that stays) and ``_size`` (its rows).

    Every input partition is sorted into a run of digests. In each round, ``fan_in``
    neighbouring runs exchange their digests and merge into one sorted run, keeping per
    digest the retained id and the row count; the rounds end when one run, spread over all
    tasks by digest, is left. Equal digests are neighbours in a sorted run, so each task
    merges its own before it sends them: a text with a third of all rows reaches the next
    round as one row per task, and a task holds one digest in memory at a time. A digest is
    SHA-256 verified by the text's length and a second, independent hash.
    """
    retain = {"smallest": F.min, "largest": F.max}[keep]
    # Spark aggregates a struct by sorting its input, a plain number by hashing. Rows without an id don't count.
    kept = F.when(F.col("_keep").isNotNull(), F.struct("_keep"))
    level = digests.select((F.spark_partition_id() % runs).alias("_run"), *_DIGEST, F.col("_id").alias("_keep"), F.lit(1).cast("long").alias("_size"))
    while True:
        runs = -(-runs // fan_in)
        level = (
            level.withColumn("_run", F.floor(F.col("_run") / fan_in))
            .groupBy("_run", *_DIGEST)
            .agg(retain(kept)["_keep"].alias("_keep"), F.sum("_size").alias("_size"))
        )
        if runs == 1:
            return level.drop("_run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """For every row: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when all their characters are; a null text counts as empty. ``keep``
    names the id that stays of each group. Rows without an id only stay if no row of
    their group has one. Rows that repeat the id that stays are all marked ``kept``
    (``drop_exact_duplicates`` leaves one of them). An empty table gives an empty result.
    """
    rows = _digests(docs, id_col, text_col)
    groups = merge_digest_runs(rows, keep).filter("_size > 1")
    group = groups.select(*[F.col(c).alias(f"g{c}") for c in _DIGEST], "_keep", "_size")
    same = [rows[c] == group[f"g{c}"] for c in _DIGEST]
    keep_id = F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return rows.join(group, same, "left").select(
        F.col("_id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).alias("group_size"),
        F.col("_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with their columns unchanged.

    Texts of one row each need no decision, so only ids of dropped rows are looked up.
    Rows that repeat both the id and the text of the row that stays are reduced to one.
    """
    verdict = exact_duplicates(docs, id_col, text_col, keep)
    groups = verdict.filter("group_size > 1")
    dropped = groups.filter("not kept").select(F.col(id_col).alias("_dropped"), F.col("text_sha256").alias("_text")).distinct()
    again = groups.filter("kept").groupBy(F.col(id_col).alias("_again"), F.col("text_sha256").alias("_text")).count().filter("count > 1")
    sha = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    left = docs.join(dropped, docs[id_col].eqNullSafe(dropped._dropped) & (sha == dropped._text), "left_anti")
    sha = F.sha2(F.coalesce(left[text_col], F.lit("")), 256)
    repeats = left[id_col].eqNullSafe(again._again) & (sha == again._text)
    # By digest, since a null text and an empty one are equal.
    once = left.join(again, repeats, "left_semi").withColumn("_once", sha).dropDuplicates([id_col, "_once"]).select(*[left[c] for c in docs.columns])
    return left.join(again, repeats, "left_anti").union(once)
