"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes every
stage's result to the shared folder and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm import exact_dedup, mixing, packing, queries, simhash_dedup, toxicity
from adlake.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold, by a tagger trained on the folder's labels."""
    return toxicity.drop_toxic(docs, queries.toxicity_tagger(docs, spark, folder))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text, the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: four-word shingles, four differing bits at most."""
    return simhash_dedup.drop_near_duplicates(docs, words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of smaller sources up to twice, so that the largest source weighs less.

    Rows are sorted by ``mix_order``, which interleaves the sources and keeps the readings of a document apart.
    """
    return mixing.mix_sources(docs, max_epochs=2.0).withColumn("mix_order", F.col("mix.order")).drop("mix").orderBy("mix_order", "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2,048 tokens, in the order of the mixture."""
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.PACK_END_ID, order_col="mix_order")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    out = new_run_folder(spark, "corpus")
    docs = queries.documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
