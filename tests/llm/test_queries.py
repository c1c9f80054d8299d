"""The registered queries and the corpus pipeline over a small made-up folder, against plain Python."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from adlake.llm import queries
from adlake.session import new_run_folder
from helpers import as_bytes, sha256, token_ids
from test_classifiers import insult, texts
from test_simhash_dedup import plain_fingerprint
from test_substring_dedup import expected

WRITTEN = texts(600, 1, insult)
# Two copies of the second text, the third one in capitals, an address that is made up, no text, and the fourth text over and over.
TEXTS = [t for t, _ in WRITTEN] + [WRITTEN[1][0]] * 2 + [WRITTEN[2][0].upper(), "write to jo.doe@mail.example now", None, WRITTEN[3][0] * 20]
TOXIC = {i for i, (_, y) in enumerate(WRITTEN) if y}


@pytest.fixture(scope="module")
def folder(spark):
    out = new_run_folder(spark, "corpus-test")
    rows = [(i, t, "books" if i % 5 == 0 else "web") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{out}/documents.parquet")
    labels = [(i, int(i not in TOXIC), int(i in TOXIC)) for i in range(len(WRITTEN))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def crc(ids):
    return zlib.crc32(as_bytes(ids))


def check_pieces(rows, end_id):
    """Every id lies in one piece, and the pieces of a sequence follow each other without a gap."""
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for i, text in enumerate(TEXTS):
        ids, at = [*token_ids(text), end_id], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.ids_crc32 == crc(ids[at : at + r.length])
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        used = 0
        for offset, length in sorted(places):
            assert offset == used
            used += length
        assert used <= 2048


def test_token_queries(spark, folder):
    check_pieces(queries.packed_sequences(spark, folder).collect(), 1)
    check_pieces(queries.whole_document_sequences(spark, folder).collect(), 0)
    start = 0
    for i, r in enumerate(queries.token_record_files(spark, folder).orderBy("doc_id").collect()):
        ids = [*token_ids(TEXTS[i]), 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(ids), crc(ids))
        start += len(ids)


def test_duplicate_queries(spark, folder):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    for r in queries.exact_duplicates(spark, folder).collect():
        group = groups[TEXTS[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (group[-1], len(group), r.doc_id == group[-1], sha256(TEXTS[r.doc_id]))
    near = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert [near[i].fingerprint for i in range(len(TEXTS))] == [f"{plain_fingerprint(t, 4):016x}" for t in TEXTS]
    assert near[600].component_id == near[601].component_id == 1 and near[602].component_id == 2
    rows = queries.repeated_passages(spark, folder).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, n, gone, sha256(kept)) for i, n, gone, kept in expected(TEXTS, 13)]


def test_classifier_queries_hold_out_their_fold(spark, folder):
    for query, divisor, held, threshold in ((queries.toxicity_scores, 3, 1, 0.7), (queries.quality_scores, 5, 0, 0.3)):
        rows = query(spark, folder).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
        for r in rows:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % divisor == held)
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)


def test_personal_data_and_vocabulary(spark, folder):
    found = {r.doc_id: r for r in queries.personal_data(spark, folder).collect()}
    assert len(found) == len(TEXTS) and sum(r.n_email for r in found.values()) == 1
    assert found[603].base_sha256 == sha256("email:9:28") and found[0].base_sha256 == sha256("")
    counts = Counter()
    for i, text in enumerate(TEXTS):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{word}".encode())
            counts[word if h % 199 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    assert {r.word: r.n for r in queries.spelling_variants(spark, folder).collect()} == {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def test_pipeline_packs_one_clean_copy_of_each_text(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    # Of exact copies the largest id stays, of near copies the smallest. A text over and over has the fingerprint of the text.
    assert {r.doc_id for r in rows} == set(range(len(TEXTS))) - TOXIC - {1, 600, 602, 605}
    read = Counter()
    for r in rows:
        read[r.doc_id] += r.length
    times = {i: n / (len(token_ids(TEXTS[i])) + 1) for i, n in read.items()}
    assert set(times.values()) <= {1.0, 2.0}
    assert all(n == 1 for i, n in times.items() if i % 5) and any(n == 2 for n in times.values())
