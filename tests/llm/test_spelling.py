import random
import re
import zlib
from collections import Counter

import helpers
import pytest

from adlake.llm import spelling
from adlake.llm.bidirectional_index import WordIndex


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def dropped(word, key):
    at = zlib.crc32(f"{key}:{word}".encode()) % len(word)
    return word[:at] + word[at + 1 :]


def made_words(seed, letters="abÀ", count=400, longest=9):
    draw = random.Random(seed)
    return sorted({"".join(draw.choices(letters, k=draw.randint(6, longest))) for _ in range(count)})


def variants(words):
    """Form, root and near words of each word of a dictionary of counts, pair by pair."""
    out = {}
    for word, n in words.items():
        others = sorted(((-words[v], v) for v in words if near(word, v)))
        form = others[0][1] if others and -others[0][0] >= 5 * n else None
        out[word] = [form, word, n, len(others), words[form] if form else None]
    for row in out.values():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return out


@pytest.mark.parametrize("seed", range(6))
def test_index_finds_every_pair_one_edit_apart(seed):
    words = made_words(seed, letters="ab" if seed % 2 else "abcÿ", longest=8 + seed)
    a, b = WordIndex(words).one_edit_apart()
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == {(i, j) for i, x in enumerate(words) for j, y in enumerate(words) if near(x, y)}


def test_index_of_one_word():
    assert [len(x) for x in WordIndex(["aaaaaa"]).one_edit_apart()] == [0, 0]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    words = {w: int(5 ** draw.uniform(1, 5)) for w in made_words(1) + made_words(2, "xyz", 100, 7)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = spelling.spelling_variants(table.repartition(5), commoner=5).collect()
    assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in found} == variants(words)
    pairs = spelling.near_words(table, shard_words=50).collect()
    assert len(pairs) == len(set(pairs)) == sum(near(a, b) for a in words for b in words)


def test_vocabulary_counts_words_of_whole_texts(spark):
    # Invented text with a letter dropped from some words.
    texts = ["Straße straße ÉCOLES écoles don't", "letters letters, LETTERS; lettersé_letters", None, "", "short word", "日本lettersĀletters" * 300, "×÷×÷×÷ " * 7]
    expected = Counter()
    for key, text in enumerate(texts):
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{key}:{word}".encode())
            expected[word if h % 3 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    found = spelling.vocabulary(helpers.documents(spark, texts), min_count=1, change=spelling.drop_letters(3)).collect()
    assert {r.word: r.n for r in found} == {w: n for w, n in expected.items() if len(w) >= 6}


def test_odd_tables(spark):
    docs = helpers.documents(spark, ["letters " * 4, "letters", "letters"], ids=[1, 1, None]).selectExpr("*", "1 as word", "2 as n", "3 as id")
    assert [tuple(r) for r in spelling.vocabulary(docs).collect()] == [("letters", 6)]
    # Without an id, there is nothing to draw the dropped letter by.
    assert {r.word: r.n for r in spelling.vocabulary(docs, min_count=1, change=spelling.drop_letters(1)).collect()} == {"letters": 1, dropped("letters", 1): 5}
    empty = spelling.vocabulary(helpers.documents(spark, []))
    assert spelling.spelling_variants(empty).count() == 0
