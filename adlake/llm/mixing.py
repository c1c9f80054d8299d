"""Temperature mixing of sources, realised as permutations of blocks within a budget."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_EPOCHS = 2.0
BLOCK_ROWS = 1000
_SECTIONS = 32
_SENT_SOURCES = 100_000  # at about 100 bytes each, the list of sources goes to every task up to this length


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def temperature(shares: DataFrame, max_epochs: float | None = None, min_entropy: float | None = None) -> float:
    """The exponent, 0 (uniform) to 1 (as is), that ``share ** exponent`` mixes sources by.

    With ``max_epochs``, the smallest at which no source is read more often than that
    while the largest is read once. With ``min_entropy``, the largest whose weights have
    that entropy (in nats), or 0 if even equal weights don't. With both, the repetition
    limit wins. Each pass sums up ``_SECTIONS`` candidates at once, so the list of
    sources stays distributed.
    """
    low, high = 0.0, 1.0
    share, limit = F.col("share"), math.log(max_epochs) if max_epochs else math.inf
    ends = shares.agg(F.min("share").alias("least"), F.max("share").alias("most")).first()
    if not ends.most:
        return 1.0
    floor = max(0.0, 1 - limit / math.log(ends.most / ends.least)) if ends.most > ends.least else 0.0
    if min_entropy is None:
        return floor
    for _ in range(4):
        steps = [low + (high - low) * k / _SECTIONS for k in range(_SECTIONS + 1)]
        sums = shares.agg(*[f(F.pow(share, F.lit(a))) for a in steps for f in (F.sum, lambda w: F.sum(w * F.log(share)))]).first()
        entropy = [math.log(z) - a * s / z for a, z, s in zip(steps, sums[::2], sums[1::2], strict=True)]
        enough = [a for a, h in zip(steps, entropy, strict=True) if h >= min_entropy - 1e-12]
        if not enough:
            return floor
        low, high = max(enough), min(1.0, max(enough) + (high - low) / _SECTIONS)
    return max(low, floor)


def mix_sources(
    docs: DataFrame,
    max_epochs: float | None = MAX_EPOCHS,
    min_entropy: float | None = None,
    budget_tokens: int | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs`` as often as the mixture reads them, with ``mix``: a struct of
    ``epoch``, ``tokens`` and ``order`` (0 to 1; sorting by it interleaves the sources).

    A source's weight is its share of tokens to the power that ``temperature`` finds.
    The budget is the smallest that reads every document at least once unless
    ``budget_tokens`` names another. A source is read in whole epochs and a part of one:
    its documents fall into blocks by a hash, another one in each epoch, and the last
    epoch takes blocks in order up to the budget, the last block document by document.
    No text is shuffled but that of those last blocks. A null source is a source of its
    own; sources without tokens are read once; repeated rows are read each; a row without
    an id is read like any other; a column ``mix`` of ``docs`` gives way to the new one; an
    empty table gives an empty result.
    """
    text, key = F.col(text_col), F.col(id_col)
    rows = docs.select(F.col(source_col).alias("s"), key.alias("k"), word_count(text).alias("n"))
    totals = rows.groupBy("s").agg(F.sum("n").alias("tokens"), F.count("*").alias("rows")).checkpoint()
    overall = totals.agg(F.sum("tokens").alias("t"), F.max("tokens").alias("most"), F.count("*").alias("sources")).first()
    all_tokens, most = overall.t or 1, overall.most or 1
    shares = totals.filter("tokens > 0").select((F.col("tokens") / all_tokens).alias("share"))
    power = temperature(shares, max_epochs, min_entropy)
    if budget_tokens is None:
        scale = 1.0
    else:
        weights = shares.agg(F.sum(F.pow("share", F.lit(power)))).first()[0] or 1.0
        scale = budget_tokens / (all_tokens * weights) * (most / all_tokens) ** (power - 1)
    epochs = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / most, F.lit(power - 1)) * scale).otherwise(F.lit(1.0))
    plan = (
        totals.withColumn("epochs", F.round(epochs, 9))
        .withColumn("whole", F.floor("epochs"))
        .withColumn("part", F.col("tokens") * (F.col("epochs") - F.col("whole")))
        .withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS))
        .select(F.col("s").alias("ps"), "epochs", "whole", "part", "blocks")
    )

    def planned(rows: DataFrame) -> DataFrame:
        """``rows`` with their source's plan; with so many sources that it can't be sent to all tasks, they are shuffled."""
        return rows.join(F.broadcast(plan) if overall.sources <= _SENT_SOURCES else plan, F.col("s").eqNullSafe(F.col("ps")))

    def block(key: Column, epoch: Column) -> Column:
        return F.pmod(F.xxhash64(key, epoch, F.lit(seed)), F.col("blocks"))

    # The block of each source's last epoch in which its budget ends, and what that block may use.
    sums = planned(rows).filter("part > 0").groupBy("s", "part", block(F.col("k"), F.col("whole")).alias("b")).agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("s").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = sums.withColumn("before", before).filter("before < part").groupBy(F.col("s").alias("es")).agg(F.max("b").alias("cut"), F.max_by(F.col("part") - F.col("before"), "b").alias("rest"))
    plan = plan.join(ends, F.col("ps").eqNullSafe(F.col("es")), "left").drop("es").checkpoint()

    row = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("s"), key.alias("k"), word_count(text).alias("n"))
    read = planned(row).withColumn("epoch", F.explode(F.expr("sequence(0L, whole)"))).withColumn("b", block(F.col("k"), F.col("epoch")))
    spread = F.pmod(F.xxhash64("k", "epoch", F.lit(seed + 1)), F.lit(1 << 30)) / (1 << 30)
    read = read.withColumn("spread", spread)
    whole = read.filter((F.col("epoch") < F.col("whole")) | (F.col("b") < F.col("cut")))
    last = read.filter((F.col("epoch") == F.col("whole")) & (F.col("b") == F.col("cut")))
    used = F.coalesce(F.sum("n").over(Window.partitionBy("s").orderBy("spread", "k").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = last.withColumn("used", used).filter("used < rest").drop("used")
    order = (F.col("epoch") + (F.col("b") + F.col("spread")) / F.col("blocks")) / F.greatest("epochs", F.lit(1e-9))
    mixed = whole.unionByName(last).select("row", F.struct("epoch", F.col("n").alias("tokens"), F.least(order, F.lit(1.0)).alias("order")).alias("mix"))
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "mix"], "mix")
