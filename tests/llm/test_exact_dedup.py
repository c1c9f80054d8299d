import random
from collections import defaultdict

from adlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, merge_digest_runs, _digests
from helpers import documents, sha256

TEXTS = ["a", "b", "a", None, "", "a ", "A", "x" * 200_000, "x" * 200_000, "é", "a"]


def expected(texts, keep):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    return {i: (keep(g), len(g), i == keep(g), sha256(t)) for t, g in groups.items() for i in g}


def test_groups_match_a_dictionary(spark):
    for name, keep in (("smallest", min), ("largest", max)):
        rows = exact_duplicates(documents(spark, TEXTS), keep=name).collect()
        assert {r.doc_id: tuple(r[1:]) for r in rows} == expected(TEXTS, keep) and len(rows) == len(TEXTS)


def test_many_runs_and_a_hot_text(spark):
    rng = random.Random(5)
    texts = ["hot" if rng.random() < 0.4 else f"text {rng.randrange(300)}" for _ in range(3000)]
    df = documents(spark, texts, parts=30)
    assert {r.doc_id: tuple(r[1:]) for r in exact_duplicates(df).collect()} == expected(texts, min)
    for fan_in in (2, 5):
        merged = merge_digest_runs(_digests(df, "doc_id", "text"), runs=16, fan_in=fan_in).collect()
        assert sorted((r._keep, r._size) for r in merged) == sorted({v[:2] for v in expected(texts, min).values()})


def test_every_round_merges_sorted_runs(spark):
    merged = merge_digest_runs(_digests(documents(spark, TEXTS), "doc_id", "text"), runs=16, fan_in=4)
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    # Two rounds, each merging within the tasks before the exchange and again behind it.
    assert plan.count("SortAggregate") == 4 and "HashAggregate" not in plan


def test_rows_that_stay_keep_their_columns(spark):
    df = documents(spark, TEXTS + ["a", None], list(range(len(TEXTS))) + [0, None]).selectExpr("doc_id", "text", "'k' as _keep", "1 as _size")
    kept = drop_exact_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 5, 6, 7, 9]


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_a_null_and_an_empty_text_of_one_id_leave_one_row(spark):
    docs = documents(spark, [None, "", "a", "a"], ids=[1, 1, 2, 2])
    assert sorted(r.doc_id for r in drop_exact_duplicates(docs).collect()) == [1, 2]
