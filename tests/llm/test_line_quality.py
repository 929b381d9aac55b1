"""The chain of lines against all labellings of short texts, and accuracy on documents it has not seen."""

import itertools
import random

import numpy as np

from eventide.llm.line_quality import OWN, LineModel, fit_line_quality, read_lines, score_quality
from tests.llm.samples import odd_rows, prose, table


def test_marginals_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    model = LineModel(np.zeros(OWN), np.ones(OWN), rng.normal(size=(OWN, 3)) / 3, 0.2, rng.normal(size=(2, 2)))
    texts = ["a b\nC d!!\n\nx x x", "", "Hello there.\n12 34\nzz", "one", "\n\n\n\n\n\n"]
    found, _ = model.marginals(lines := read_lines(texts))
    for number, text in enumerate(texts):
        own = read_lines([text]).features @ model.weights
        n, total, good = len(own), 0, 0
        for labels in itertools.product((0, 1), repeat=n):
            score = sum(y * (model.bias + own[i, 0] + (own[i - 1, 1] if i else 0) + (own[i + 1, 2] if i + 1 < n else 0)) for i, y in enumerate(labels))
            weight = np.exp(score + sum(model.moves[a, b] for a, b in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * np.array(labels)
        assert np.allclose(found[lines.document == number], good / total)


def labelled_texts(seed, n=300):
    """Made-up prose, and the same with marks, capitals or repeated words: (doc_id, text, good)."""
    rng, rows = random.Random(seed), []
    spoil = [str.upper, lambda t: t.replace(" ", " ## "), lambda t: " ".join(w for w in t.split(" ") for _ in range(4))]
    for i in range(n):
        lines = [prose(rng, rng.randrange(3, 20)) for _ in range(rng.randrange(1, 6))]
        good = i % 3 > 0
        rows.append((i, "\n".join(lines if good else [rng.choice(spoil)(t) for t in lines]), int(good)))
    return rows


def test_accuracy_on_unseen_documents(spark):
    known, unseen = labelled_texts(1), labelled_texts(2)
    labels = spark.createDataFrame([(i, g) for i, _, g in known] + [(None, 1), (3, None), (4, 9), (999, 1)], "doc_id long, good int")
    model = fit_line_quality(table(spark, [r[:2] for r in known]), labels, texts_per_label=80)
    found = {r["doc_id"]: r["score"] for r in score_quality(table(spark, [r[:2] for r in unseen]), model).collect()}
    assert np.mean([(found[i] >= 0.5) == g for i, _, g in unseen]) > 0.97


def test_odd_texts_and_no_labels(spark):
    rows = odd_rows() + [(50, "\n" * 5000), (51, "x" * 3_000_000), (52, "퟿\U0010ffff")]
    nothing = spark.createDataFrame([], "doc_id long, good int")
    neutral = fit_line_quality(table(spark, rows), nothing)
    assert {round(r["score"], 9) for r in score_quality(table(spark, rows), neutral).collect()} == {0.5}
    one_label = fit_line_quality(table(spark, rows), spark.createDataFrame([(0, 1), (10, 1)], "doc_id long, good int"))
    found = score_quality(table(spark, rows), one_label).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    assert len({r["score"] for r in found if r["doc_id"] in (14, 15)}) == 1  # null and empty texts
    assert score_quality(table(spark, []), one_label).collect() == []
