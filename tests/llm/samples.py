"""Small made-up tables for tests of corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, words string"
WORDS = "amber basil cedar delta ember fjord grove heron inlet jetty karst larch mango nectar otter plume".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def table(spark, rows):
    """Documents from (doc_id, text) pairs, with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, None, "s", "x", None) for i, t in rows], SCHEMA)


def odd_rows(seed: int = 1):
    """Copies, near copies, shared passages, nulls, empty and blank texts, repeated rows and a long text."""
    rng = random.Random(seed)
    base = [prose(rng, n) for n in (60, 80, 40, 3, 1)]
    near = base[0].split()
    near[30] = "changed"
    shared = prose(rng, 12)
    rows = list(enumerate(base)) + [
        (10, base[0]), (11, " ".join(near)), (12, base[1] + "\n" + shared), (13, shared + "\n" + base[2]),
        (14, None), (15, ""), (16, "  \n\t "), (17, "é" * 60), (18, "a" * 200), (19, "a" * 120 + "b"),
        (20, prose(rng, 5000)), (21, base[1]), (21, base[1]), (None, base[2]), (None, None), (5, "\n".join([shared] * 3))]
    rng.shuffle(rows)
    return rows
