"""Small tables and brute-force counterparts for the training-data operators."""

import functools
import hashlib
import os

import numpy as np
from pyspark.sql import types as T
from tokenizers import Tokenizer

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark, texts, ids=None, parts=3):
    rows = list(zip(ids if ids is not None else range(len(texts)), texts, strict=True))
    return spark.createDataFrame(rows, DOCUMENTS).repartition(parts)


@functools.cache
def _tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def token_ids(text):
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def components(n, links):
    """The smallest reachable index of each of ``n`` nodes."""
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]
