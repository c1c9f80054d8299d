"""Personal data by rules, and by weak supervision where a rule alone is too strict.

Each kind has a pattern and a rule that its matches must pass. Matches that pass are
always reported. The others get votes from three labelers: the rule itself, a gazetteer
of values in real use, and the words before the match. E-mail addresses and phone numbers
are also written in ways that their patterns don't cover; such spans are proposed from the
words around them, and the rule has no vote on them. Expectation-maximisation
estimates how reliable each labeler is from how they agree over the whole corpus, and a
logistic classifier trained on its estimates decides which of the failing matches are
reported as well, and which proposed ones. Only counts of vote patterns, a few dozen rows, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Patterns start where the plain ones can: never inside a run that has failed before it.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Spans that only the other labelers can judge: addresses written out ("ann (at) example (dot) org"),
# and numbers without a leading plus behind a word for a telephone.
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[](?i:at)[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[](?i:dot)[)\]]\x20?)[A-Za-z0-9-]++)++",
    "phone": r"(?=[(0-9])(?<=(?i:phone|tel|call|mobile|fax|tel[eé]fono)[^\w+(]{1,3})\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}(?![0-9])",
}
# Shorter digit runs are neither cards nor worth a vote.
_LEAST_CARD_DIGITS = 12

# Gazetteer: common top-level domains; address blocks of single hosts; issuer digits; calling codes.
GAZETTEER = {
    "email": r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu)$",
    "ip": r"^(?!0|10\.|127\.)(1?[0-9]?[0-9]|2[01][0-9]|22[0-3])\.",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6[05])",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
# The same for proposals: the domain may be written out; numbers start with a trunk zero or an area code.
PROPOSALS_GAZETTEER = {"email": r"(?i)[^a-z](com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu)$", "phone": r"^\(?(0[1-9]|[2-9])"}
CUES = {
    "email": r"(?i)(e-?mail|contact|write to|correo|courriel)\W*$",
    "ip": r"(?i)(\bip|address|host|server|client)\W*$",
    "card": r"(?i)(card|visa|mastercard|amex|credit|tarjeta|carte|karte)\W*$",
    "phone": r"(?i)(phone|tel|call|mobile|fax|tel[eé]fono)\W*$",
}
COUNTER_CUES = r"(?i)(version|release|order|invoice|isbn|serial|id|no\.?|=)\W*$"

_OPEN, _CLOSE, _OTHER = "\x01", "\x02", "\x03"
_MATCH = "array<struct<first:bigint,last:bigint,value:string,before:string>>"
_FEATURES = ("kind", "rule", "known", "cue", "size")


def matches(text: Column, pattern: str) -> Column:
    """All matches in order: code point positions (end exclusive), value and up to 24 characters before.

    Matches are marked with control characters, which those of the text itself make way
    for one by one, and positions follow from the lengths of the parts between.
    """

    def step(seen: Column, part: Column) -> Column:
        hit, value = F.contains(part, F.lit(_CLOSE)), F.substring_index(part, _CLOSE, 1)
        new = F.struct(
            seen.at.alias("first"), (seen.at + F.char_length(value)).alias("last"), value.alias("value"), F.substring_index(seen.before, _CLOSE, -1).alias("before")
        )
        return F.struct(
            (seen.at + F.char_length(part) - F.when(hit, 1).otherwise(0)).cast("long").alias("at"),
            F.right(part, F.lit(24)).alias("before"),
            F.when(hit, F.array_append(seen.found, new)).otherwise(seen.found).alias("found"),
        )

    marked = F.regexp_replace(F.translate(text, _OPEN + _CLOSE, _OTHER * 2), f"({pattern})", f"{_OPEN}$1{_CLOSE}")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("before"), F.array().cast(_MATCH).alias("found"))
    return F.aggregate(F.split(marked, _OPEN), start, step, lambda seen: seen.found)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    backwards = F.reverse(digits)

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(backwards, at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_rule(kind: str, value: Column) -> Column:
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
        "card": F.length(digits).between(14, 19) & F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _candidate(kind: str, proposed: bool = False) -> Callable[[Column], Column]:
    """A match with its votes: 1 for, 0 against, -1 none."""
    gazetteer = (PROPOSALS_GAZETTEER if proposed else GAZETTEER)[kind]

    def vote(m: Column) -> Column:
        value = m["value"]
        known = (_digits(value) if kind == "card" else value).rlike(gazetteer)
        return F.struct(
            m["first"].alias("first"),
            m["last"].alias("last"),
            F.lit(KINDS.index(kind)).alias("kind"),
            (F.lit(-1) if proposed else passes_rule(kind, value).cast("int")).alias("rule"),
            known.cast("int").alias("known"),
            F.when(m["before"].rlike(CUES[kind]), 1).when(m["before"].rlike(COUNTER_CUES), 0).otherwise(-1).alias("cue"),
            F.least(F.length(_digits(value)), F.lit(20)).alias("size"),
        )

    return vote


def candidates(text: Column) -> Column:
    """Every match of every kind's pattern and every proposal, with the labelers' votes."""
    found = []
    for kind in KINDS:
        hits = matches(text, PATTERNS[kind])
        if kind == "card":
            hits = F.filter(hits, lambda m: F.length(_digits(m["value"])) >= _LEAST_CARD_DIGITS)
        found.append(F.transform(hits, _candidate(kind)))
        if kind in PROPOSALS:
            found.append(F.transform(matches(text, PROPOSALS[kind]), _candidate(kind, proposed=True)))
    return F.concat(*found)


def estimate(votes: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each pattern of votes is personal data, by expectation-maximisation.

    Every labeler has a rate of each vote for either truth; they start from the majority.
    """
    patterns = list(votes)
    belief = {p: (1 + sum(v == 1 for v in p)) / (2 + sum(v >= 0 for v in p)) for p in patterns}
    for _ in range(rounds):
        mass = [sum(n * abs(1 - y - belief[p]) for p, n in votes.items()) + 1 for y in (0, 1)]
        rates = [
            {(k, v): (sum(n * abs(1 - y - belief[p]) for p, n in votes.items() if p[k] == v) + 0.5) / (mass[y] + 0.5) for k in range(len(patterns[0])) for v in (-1, 0, 1)}
            for y in (0, 1)
        ]
        for p in patterns:
            no, yes = (math.log(mass[y]) + sum(math.log(rates[y][k, v]) for k, v in enumerate(p)) for y in (0, 1))
            belief[p] = 1 / (1 + math.exp(min(700, no - yes)))
    return belief


def train(counts: dict[tuple[int, ...], int], rounds: int = 300) -> list[tuple[int, ...]]:
    """The feature patterns that a logistic classifier, trained on estimated labels, accepts."""
    votes: dict[int, dict[tuple[int, ...], int]] = {}
    for (kind, *rest), n in counts.items():
        own = votes.setdefault(kind, {})
        own[tuple(rest[:3])] = own.get(tuple(rest[:3]), 0) + n
    belief = {kind: estimate(own) for kind, own in votes.items()}
    weights: dict[tuple, float] = {}
    total = sum(counts.values())
    features = {x: [("all",), *((x[0], i, v) for i, v in enumerate(x))] for x in counts}
    score = lambda x: 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(weights.get(f, 0.0) for f in features[x])))))
    for _ in range(rounds):
        change: dict[tuple, float] = {}
        for x, n in counts.items():
            gap = n / total * (belief[x[0]][x[1:4]] - score(x))
            for f in features[x]:
                change[f] = change.get(f, 0.0) + gap
        for f, c in change.items():
            weights[f] = weights.get(f, 0.0) + 2 * c
    return [x for x in counts if score(x) >= 0.5]


def _joined(spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda c: F.struct(c["first"].alias("first"), c["kind"].alias("kind"), c["last"].alias("last"))))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", names[c["kind"]], c["first"].cast("string"), c["last"].cast("string"))), ",")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its id, the spans that pass their kind's rule, and all spans found.

    Columns: ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (matches that pass),
    ``base_spans`` (those matches) and ``spans`` (with the ones that the classifier adds).
    Spans are ``kind:start:end`` in code points, by start and then kind, comma-joined. A
    null text counts as empty; repeated rows and rows without an id are searched each.
    """
    rows = docs.select(F.col(id_col).alias("id"), candidates(F.coalesce(F.col(text_col), F.lit(""))).alias("found")).checkpoint()
    patterns = rows.select(F.explode("found").alias("c")).groupBy(*[F.col(f"c.{f}").alias(f) for f in _FEATURES]).count()
    counts = {tuple(r[:-1]): r[-1] for r in patterns.collect()}  # bounded by votes and sizes
    accepted = ["/".join(map(str, x)) for x in sorted(train(counts))]
    feature = lambda c: F.concat_ws("/", *[c[f].cast("string") for f in _FEATURES])
    base = F.filter("found", lambda c: c["rule"] == 1)
    every = F.filter("found", lambda c: (c["rule"] == 1) | feature(c).isin(accepted))
    count = lambda k: F.size(F.filter("found", lambda c: (c["rule"] == 1) & (c["kind"] == k))).cast("long")
    return rows.select(F.col("id").alias(id_col), *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)], _joined(base).alias("base_spans"), _joined(every).alias("spans"))
