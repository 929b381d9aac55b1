"""Repeated lines against a comparison of all pairs."""

import random

import numpy as np

from eventide.llm.lines import SIGNATURE, candidates, drop_repeated_lines, first_holders, prefix_keys
from tests.llm.samples import odd_rows, prose, table


def expected(rows, least=0.8):
    lines = [((i is None, i or 0), n, set(line.lower().split()), line) for i, t in dict(rows).items() if t
             for n, line in enumerate(t.split("\n"))]
    kept = {}
    for place, n, words, line in lines:
        repeat = words and any(len(words & w) >= least * len(words | w) - 1e-9 for p, m, w, _ in lines if w and (p, m) < (place, n))
        kept.setdefault(place, [])
        if not repeat:
            kept[place].append(line)
    return {i: "\n".join(kept[(i is None, i or 0)]) if t else t for i, t in dict(rows).items()}


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    pool = [prose(rng, n).split() for n in (1, 2, 5, 9, 10, 11, 20, 40) for _ in range(3)]

    def line():
        words = list(rng.choice(pool))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = rng.choice(["Other", "word", "here"])
        rng.shuffle(words)
        return " ".join(words)

    rows = [(i, t) for i, t in odd_rows() if i is not None] + [(100 + i, "\n".join(line() for _ in range(6))) for i in range(60)]
    found = drop_repeated_lines(table(spark, rows)).collect()
    assert len(found) == len(rows)
    want = expected(rows)
    assert {r.doc_id: r.text for r in found} == want
    assert all(r.n_lines - r.n_removed == (len(r.text.split("\n")) if r.text else 0) for r in found)


def test_rows_without_id_come_last(spark):
    found = drop_repeated_lines(table(spark, [(None, "one two\nthree"), (9, "Two  one")])).collect()
    assert {(r.doc_id, r.text) for r in found} == {(None, "three"), (9, "Two  one")}


def test_empty_table(spark):
    assert drop_repeated_lines(table(spark, [])).collect() == []


def test_only_similar_lines_share_keys():
    """Made-up lines of 40 frequent words each: single words are common to many, groups of words are not."""
    rng = np.random.default_rng(5)
    lines = [rng.choice(400, 40, replace=False) for _ in range(1000)]
    near = [np.append(line[4:], np.arange(500, 504)) for line in lines]
    words = np.concatenate(lines + near)
    keys, sets = prefix_keys(words, np.full(2000, 40), 1000, 0.8)
    held = {}
    for key, place in zip(keys.tolist(), sets.tolist()):
        held.setdefault(key, set()).add(place)
    together = {(a, b) for places in held.values() for a in places for b in places if a < b}
    assert {(i, i + 1000) for i in range(1000)} <= together
    assert len(together) < 100_000  # of two million pairs, nearly all of which share a word


def test_near_copies_are_compared_with_the_first_one_only(spark):
    """Made-up sets that all share two keys and may all be similar."""
    rows = [(key, i, 40, 0, 1 << i % 8) for i in range(300) for key in (1, 2)]
    entries = spark.createDataFrame(rows, "key long, at long, n long, " + ", ".join(f"{x} long" for x in SIGNATURE))
    found = candidates(entries, first_holders(entries), 0.8).collect()
    assert sorted((r.later, r.earlier) for r in found) == sorted((i, 0) for i in range(1, 300) for _ in range(2))


def test_near_copies_of_a_later_line_go_too(spark):
    """Made-up lines, each one word further from the first: most resemble their neighbours and not the first."""
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[i:i + 20])) for i in range(40)]
    assert {r.doc_id: r.text for r in drop_repeated_lines(table(spark, rows)).collect()} == expected(rows)
