"""Spans against the plain patterns and rules; all personal data here is made up for the test."""

import random
import re

from adlake.llm.pii import KINDS, estimate, personal_data, train
from helpers import documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m.group())]
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_base_spans_match_the_plain_patterns(spark):
    rng = random.Random(4)
    pieces = ["a@b.co", "x.y+z@mail-1.example.org", "@", "a@b", ".com", "_", "1.2.3.4", "10.0.0.256", "1.2.3.4.5.6.7.8", "0000255.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "378282246310005", "+1 (377) 555-0271", "+44 20", "+", "(", "12", "7", " ", " ", "-", "é", "\n", "\x01", "\x02", "𝄞", "card ", "9" * 40]
    texts = [None, "", "5" * 60_000, "a" * 50_000, "a.b@" * 5_000, "1." * 20_000] + ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(1500)]
    rows = personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    for r, text in zip(rows, texts, strict=True):
        assert r.base_spans == expected(text), repr(text)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [r.base_spans.count(k + ":") for k in KINDS]
        assert set(filter(None, r.base_spans.split(","))) <= set(r.spans.split(","))


def test_context_proposes_spans_that_the_patterns_lack(spark):
    plain = ["write to ann.lee@example.org", "phone +1 (377) 555-0271", "no data"] * 10
    texts = ["my phone: (377) 555-0271.", "email ann.lee (at) example (dot) org now", "order 3775550271", "phone +1 (377) 555-0272", "call 12 times, 3 (at) noon"]
    rows = personal_data(documents(spark, texts + plain)).orderBy("doc_id").collect()[: len(texts)]
    assert [r.spans for r in rows] == ["phone:10:24", "email:6:36", "", "phone:6:23", ""]
    assert [r.base_spans for r in rows] == ["", "", "", "phone:6:23", ""]


def test_agreeing_labelers_are_trusted():
    # The third labeler votes at random; the first two agree.
    votes = {(y, y, v): 100 for y in (0, 1) for v in (0, 1)} | {(1, 0, 1): 5}
    belief = estimate(votes)
    assert belief[1, 1, 0] > 0.9 > 0.1 > belief[0, 0, 1]
    accepted = train({(2, *v, 16): n for v, n in votes.items()})
    assert (2, 1, 1, 0, 16) in accepted and (2, 0, 0, 1, 16) not in accepted


def test_empty_table(spark):
    assert personal_data(documents(spark, [])).count() == 0
