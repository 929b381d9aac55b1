"""Mixing a corpus to target shares of tokens by several traits at once.

Given wanted shares for each source, each language and each topic, iterative
proportional fitting ("raking") scales the tokens of every combination of
traits until each trait's totals have the wanted shares. Documents are then
sampled with a probability equal to their combination's scale. The overall scale
follows from the share of tokens to keep: combinations too rare for their part
are kept whole, and the others are fitted to what remains of the targets.

All steps are DataFrame operations, and the fitting runs on one row per
combination of traits, never on documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: Topics told by their marker words; a text with none of them is "general".
TOPIC_WORDS = {
    "licensing": ("license", "licence", "copyright", "warranty"),
    "accounts": ("password", "secret", "token =", "api_key", "apikey"),
    "contact": ("@", "phone", "+1 (", "street"),
}


def topic(text: Column) -> Column:
    """The first topic of ``TOPIC_WORDS`` with a marker word in the text."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    found = F.lit("general")
    for name, words in reversed(TOPIC_WORDS.items()):
        hit = F.lit(False)
        for w in words:
            hit = hit | F.contains(lower, F.lit(w))
        found = F.when(hit, F.lit(name)).otherwise(found)
    return found


def word_tokens(text: Column) -> Column:
    """Approximate token count of a text: its spaces and line ends, plus one; 0 for null or empty."""
    full = F.coalesce(text, F.lit(""))
    return F.when(full == "", F.lit(0)).otherwise(
        F.length(full) - F.length(F.replace(F.replace(full, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))) + 1).cast("long")


def tempered_shares(cells: DataFrame, traits: Sequence[str], power: float) -> dict[str, DataFrame]:
    """Target shares that flatten the trait combinations: proportional to their tokens raised to ``power``.

    1 keeps the present shares and 0 gives every combination the same. Returns ``trait``,
    ``share`` for each trait. As all are totals of one table, they never contradict each other.
    """
    flat = cells.where("tokens > 0").withColumn("t", F.pow(F.col("tokens").cast("double"), F.lit(power)))
    return {trait: flat.groupBy(trait).agg(F.sum("t").alias("t"))
            .select(trait, (F.col("t") / F.sum("t").over(Window.partitionBy())).alias("share")) for trait in traits}


def _fill(cells: DataFrame, want: Column, by: Sequence[str]) -> DataFrame:
    """Multiply ``scale`` by one factor per group of ``by``, so that the group keeps ``want`` tokens.

    A combination keeps ``tokens`` times its scale, but never more than ``tokens``. With the
    largest scales capped and the rest multiplied by f, a group keeps at most the sum of both
    parts, wherever the cut between them lies; so the largest f of all cuts is the right one.
    """
    group = Window.partitionBy(*by)
    rising = group.orderBy("scale").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    capped = F.sum("tokens").over(group) - F.sum("tokens").over(rising)
    factors = cells.withColumn("factor", (want - capped) / F.sum(F.col("tokens") * F.col("scale")).over(rising))
    scale = F.col("scale") * F.max("factor").over(group)
    return factors.withColumn("scale", F.greatest(F.least(scale, F.lit(1e100)), F.lit(1e-100))).drop("factor")


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], keep: float | None = None,
         tolerance: float = 1e-6, max_rounds: int = 100) -> DataFrame:
    """Sampling probability of the trait combinations in ``cells``, for the target shares.

    ``targets`` maps each trait to a table of ``trait``, ``share``; combinations with a value
    without a share are left out, as are those without tokens. Shares of values that do not
    occur are spread over the others. ``keep`` is the share of all tokens to keep: values and
    combinations too rare for their part are kept whole, and the others fill the gap. Without
    ``keep``, nothing is capped, and the combination scaled most is kept whole.

    Adds ``probability`` and ``short_of``, the traits whose value stays more than a hundredth
    below its target. Runs until the shares of no trait are off by more than ``tolerance``
    together, or until further rounds bring them no closer, as no scaling can meet them.
    """
    if keep is not None and not 0 < keep <= 1:
        raise ValueError(f"the share of tokens to keep must be above 0 and at most 1, not {keep}")
    fitted = cells.where("tokens > 0")
    for trait, shares in targets.items():
        wanted = shares.where("share > 0").select(F.col(trait).alias("value"), F.col("share").cast("double").alias(f"share_{trait}"))
        fitted = fitted.join(wanted, fitted[trait].eqNullSafe(wanted["value"])).drop("value")
    fitted = stored(fitted)
    within = fitted.agg(F.sum("tokens")).first()[0] or 0
    # Without a share to keep, so few tokens are asked for that no combination runs out.
    kept = within * 1e-30 if keep is None else min(within, keep * cells.agg(F.sum("tokens")).first()[0]) if within else 0.0
    for trait in targets:
        present = fitted.select(trait, f"share_{trait}").distinct().agg(F.sum(f"share_{trait}")).first()[0] or 1.0
        total = F.sum("tokens").over(Window.partitionBy(trait))
        fitted = fitted.withColumn(f"share_{trait}", F.col(f"share_{trait}") / present).withColumn("scale", F.col(f"share_{trait}") / total)
        part = F.sum(F.col("tokens") * F.least("scale", F.lit(1.0))).over(Window.partitionBy(trait))
        fitted = _fill(fitted, F.lit(kept), []).withColumn(f"want_{trait}", part)
    fitted = stored(fitted.withColumn("scale", F.lit(1.0)))
    tokens, last = F.col("tokens") * F.least("scale", F.lit(1.0)), float("inf")
    for _ in range(0, max_rounds, 4):
        for _ in range(4):
            for trait in targets:
                fitted = _fill(fitted, F.col(f"want_{trait}"), [trait])
        fitted = stored(fitted)
        off = max((fitted.groupBy(t).agg(F.abs(F.sum(tokens) - F.first(f"want_{t}")).alias("d"))
                   .agg(F.sum("d")).first()[0] or 0.0) for t in targets) / (kept or 1.0)
        if off <= tolerance or off > 0.99 * last:
            break
        last = off
    top = 1.0 if keep is not None else fitted.agg(F.max("scale")).first()[0] or 1.0
    short = [F.when(F.sum(tokens).over(Window.partitionBy(t)) < 0.99 * kept * F.col(f"share_{t}"), F.lit(t)) for t in targets]
    return fitted.select(*cells.columns, F.least(F.col("scale") / top, F.lit(1.0)).alias("probability"),
                         F.array_compact(F.array(*short)).alias("short_of"))


def mix(docs: DataFrame, traits: Sequence[str], targets: Mapping[str, DataFrame] | None = None,
        power: float = 0.8, seed: int = 7, keep: float | None = None) -> DataFrame:
    """Sampling probability and decision for every document.

    ``docs`` needs ``doc_id``, ``tokens`` and the trait columns; others are ignored. Without
    ``targets``, the traits are flattened by :func:`tempered_shares` with ``power``. ``keep`` is
    the share of tokens to keep; without it the rarest combination limits how much is kept.
    Returns one row per input row: ``doc_id``, the traits, ``tokens``, ``probability`` (0 to 1),
    ``sampled`` and ``short_of``, the traits whose value has too little text for its target
    share. A null trait is a value of its own; documents without tokens carry no weight and are
    not sampled. The draw is a hash of doc_id and ``seed``, so it repeats exactly, and repeated
    rows of one id and equal traits share their fate.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *traits, F.col("tokens").cast("long").alias("tokens")))
    cells = stored(rows.groupBy(*traits).agg(F.sum("tokens").alias("tokens")))
    fitted = rake(cells, targets or tempered_shares(cells, traits, power), keep)
    odds = stored(fitted.select(*[F.col(t).alias(f"of_{t}") for t in traits], F.col("probability").alias("odds"), "short_of"))
    same = [rows[t].eqNullSafe(odds[f"of_{t}"]) for t in traits]
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (rows.join(odds, same, "left").withColumn("probability", F.coalesce("odds", F.lit(0.0)))
            .select("doc_id", *traits, "tokens", "probability",
                    ((F.col("tokens") > 0) & (draw < F.col("probability"))).alias("sampled"),
                    F.coalesce("short_of", F.array().cast("array<string>")).alias("short_of")))
