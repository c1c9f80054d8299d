"""The training-data operators applied to whole tables of a folder.

Every query takes ``(spark, folder)`` and returns a DataFrame. Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm import (
    best_fit_packing,
    embedding_dedup,
    exact_dedup,
    importance,
    mixing,
    packing,
    pii,
    quality,
    simhash_dedup,
    spelling,
    substring_dedup,
    token_records,
    toxicity,
)
from adlake.session import new_run_folder

PACK_END_ID = 1
RECORD_END_ID = 2
WHOLE_END_ID = 0
LETTER_DROPPED_IN = 199


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; the row with the largest doc_id of each group stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder), keep="largest")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in a training sequence of 2,048 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file(), PACK_END_ID)


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read the files back and sum up each document."""
    out = new_run_folder(spark, "token-records")
    index = token_records.write_token_records(documents(spark, folder), out, tokenizer_file(), end_id=RECORD_END_ID)
    records = token_records.read_token_records(spark, out, index)
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document's four-word shingles, and the component of those within four bits."""
    return simhash_dedup.near_duplicates(documents(spark, folder), words=4, max_bits=4)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all vectors with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), min_cosine=0.9)


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def fold(divisor: int) -> Column:
    """Which of ``divisor`` parts a document is in; one part of each task is held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_tagger(docs: DataFrame, spark: SparkSession, folder: str) -> toxicity.SpanTagger:
    return toxicity.fit_tagger(docs, labels(spark, folder).filter(fold(3) != 1))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic word spans of every document; a third of them is held out from training."""
    docs = documents(spark, folder)
    scored = toxicity.toxic_spans(docs, toxicity_tagger(docs, spark, folder))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "spans")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from training."""
    docs = documents(spark, folder)
    model = quality.fit_votes(docs, labels(spark, folder).filter(fold(5) != 0))
    return quality.quality_scores(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often and in which order the mixture reads each document; no source is read over twice."""
    mixed = mixing.mix_sources(documents(spark, folder), max_epochs=2.0)
    return mixed.select("doc_id", "source", "mix.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of e-mail addresses, IP addresses, card and phone numbers in every document."""
    found = pii.personal_data(documents(spark, folder))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier document has."""
    left = substring_dedup.remove_repeated_passages(documents(spark, folder), span=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, uncut if it fits, and its place in as few sequences of 2,048 tokens as best fit finds."""
    return best_fit_packing.pack_whole_documents(documents(spark, folder), tokenizer_file(), WHOLE_END_ID)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary of all documents with the commoner word that each variant stands for.

    One in 199 words of a document loses a letter first, so that there are misspellings of known origin.
    """
    words = spelling.vocabulary(documents(spark, folder), change=spelling.drop_letters(LETTER_DROPPED_IN))
    return spelling.spelling_variants(words)


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of all documents towards the benchmark's texts, and the 5 % drawn by them."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return importance.importance_sample(documents(spark, folder), target)
