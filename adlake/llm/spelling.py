"""Spelling variants: words one edit away from a much commoner word.

Every distinct word of the corpus is counted, and near words are found by a bidirectional
full-text index. One edit leaves one half of a word as it is, so that half is matched
exactly and the search is extended across the other, allowing one error there. The
vocabulary is spread over many indexes by these halves: near words share the first or the
second half of the shorter one, so each word goes to the shards of its own halves and of
those that a partner with one character less would have.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.batches import by_text_size
from adlake.llm.bidirectional_index import WordIndex

MIN_LENGTH = 6
MIN_COUNT = 5
COMMONER = 5  # times as many occurrences as the variant
SHARD_WORDS = 20_000
_COUNTED_WORDS = 200_000

# Of the Latin-1 characters, A-Z are lower-cased; what is neither a-z nor from U+00C0 on ends a word.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))

Change = Callable[[int | None, bytes], bytes]


def same_word(key: int | None, word: bytes) -> bytes:
    return word


def drop_letters(every: int) -> Change:
    """A ``change`` that takes one letter out of a word in a document if ``every`` divides the CRC-32 of ``<id>:<word>``.

    It makes misspellings whose origin is known, to measure how many are found.
    """

    def change(key: int | None, word: bytes) -> bytes:
        if key is None:
            return word
        crc = zlib.crc32(b"%d:%b" % (key, word if word.isascii() else word.decode("latin-1").encode()))
        at = crc % len(word)
        return word if crc % every else word[:at] + word[at + 1 :]

    return change


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1: runs of Latin letters, A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_FOLD).split()


def _count(change: Change, min_length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def emit() -> pa.RecordBatch:
            columns = [pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in by_text_size(batches):
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for word, n in Counter(words_of(text)).items():
                    if len(word) >= min_length:
                        counts[change(key, word)] += n
                if len(counts) > _COUNTED_WORDS:
                    yield emit()
        yield emit()

    return run


def vocabulary(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, change: Change = same_word, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of at least ``min_length`` characters that occur ``min_count`` times.

    ``change`` may alter a word of a document before it is counted. Null texts have no words.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = rows.mapInArrow(_count(change, min_length), "word string, n long").filter(F.char_length("word") >= min_length)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _halves(word: Column) -> Column:
    """The shared halves by which a word meets its near words: of its own length, and of one character less."""
    length = F.char_length(word)
    keys = []
    for shorter in (length, length - 1):
        first = F.floor(shorter / 2).cast("int")
        keys += [F.xxhash64(shorter, F.lit("first"), F.left(word, first)), F.xxhash64(shorter, F.lit("second"), F.right(word, shorter - first))]
    return F.array(*keys)


def _search(table: pa.Table) -> pa.Table:
    table = table.sort_by([("word", "ascending")])
    word, near = WordIndex(table["word"].to_pylist()).one_edit_apart()
    found = table.take(near)
    return pa.table({"word": table["word"].take(word), "near": found["word"], "near_n": found["n"]})


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``word``, ``near``, ``near_n``: all pairs of distinct ``words`` that differ by one inserted, deleted or replaced character.

    A shard holds the words of many halves. A single half can't fill it: only so many words
    of its length exist.
    """
    shards = max(8, 4 * words.count() // shard_words)
    spread = words.select("word", "n", F.explode(_halves(F.col("word"))).alias("half")).select("word", "n", F.pmod("half", F.lit(shards)).alias("shard")).distinct()
    found = spread.groupBy("shard").applyInArrow(lambda table: _search(table.select(["word", "n"])), "word string, near string, near_n long")
    return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: where the forms lead in the end.

    Each round doubles the steps taken. A form is several times as common as its word, so
    there are few steps and no circles.
    """
    jumps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = jumps.select(F.col("word").alias("from"), F.col("root").alias("to"))
        further = jumps.join(ahead, F.col("root") == F.col("from"), "left").select("word", F.coalesce("to", "root").alias("root"), F.col("to").isNotNull().alias("moved")).checkpoint()
        jumps = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return jumps


def spelling_variants(words: DataFrame, commoner: int = COMMONER) -> DataFrame:
    """For every word: ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has distinct words and their occurrences ``n``. Near words differ by one
    inserted, deleted or replaced character; ``n_near`` counts them. The commonest of them
    (of equally common ones the first in code-point order) is the word's ``form`` if it
    occurs at least ``commoner`` (over 1) times as often, else there is none. ``root`` is
    the last word that forms lead to, or the word itself. An empty table gives an empty result.
    """
    words = words.select("word", "n").checkpoint()
    best = near_words(words).groupBy(F.col("word").alias("w")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = words.join(best, F.col("word") == F.col("w"), "left")
    commonest = -F.col("best.less")
    chosen = commonest >= commoner * F.col("n")
    formed = joined.select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, commonest).alias("form_n")
    ).checkpoint()
    roots = _roots(formed.filter("form is not null")).select(F.col("word").alias("r"), "root")
    return formed.join(roots, F.col("word") == F.col("r"), "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
