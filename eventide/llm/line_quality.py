"""Document quality from a chain of lines, each labelled good or bad in view of its neighbours.

A linear-chain conditional random field reads a document's lines. What it sees of a line are
the shares of pairs of neighbouring character classes (a small letter before a mark, say) and
a few lengths, for the line itself and for the lines before and after it. The score of a document is the
probability that a line is good, given all lines, averaged over lines by length.

Training uses a sample of labelled documents of a stated size, where every line takes the label of
its document. Scoring goes over whole texts where they lie.

All steps work on many documents at once. The chain's sums over labellings are products of
2 x 2 matrices, so they are formed for all lines in a number of steps that grows with the
logarithm of the longest document only.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import sized, stored

NEWLINE, SPACE, LOWER, UPPER, LETTER, DIGIT, STOP, MARK = range(8)
CLASSES = 8
LENGTHS = 4
OWN = CLASSES * CLASSES + LENGTHS  # features of a line without its neighbours
PIECE = 1 << 19  # characters whose classes are looked up at a time


def _character_classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER, "L": LETTER, "M": LETTER, "N": DIGIT, "Z": SPACE, "C": SPACE}
    table = np.full(sys.maxunicode + 1, MARK, dtype=np.uint8)
    for code in range(0x20000):
        category = unicodedata.category(chr(code))
        table[code] = kinds.get(category, kinds.get(category[0], MARK))
    table[0x20000:0x40000] = LETTER  # the planes of rarer ideographs
    table[[ord(c) for c in ".,;:?!'\"-。、，"]] = STOP
    table[ord("\n")] = NEWLINE
    return table


CLASS_OF = _character_classes()


@dataclass
class Lines:
    """Lines of some documents: ``features`` (a row per line), ``length`` in characters, line break
    included, and for each document the number of its first line in ``first``."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray

    def __post_init__(self) -> None:
        self.last = np.append(self.first[1:], len(self.length)) - 1
        self.document = np.repeat(np.arange(len(self.first)), self.last - self.first + 1)
        self.has_before = np.ones(len(self.length), dtype=bool)
        self.has_before[self.first] = False
        self.has_after = np.ones(len(self.length), dtype=bool)
        self.has_after[self.last] = False


def read_lines(texts: list[str]) -> Lines:
    """Split texts into lines and measure each; an empty text is one empty line."""
    joined = "\n".join(texts) + "\n"
    shares, length, words, repeats, before = [], [], [], [], ""
    for start in range(0, len(joined), PIECE):  # each piece ends where a line does
        piece = before + joined[start:start + PIECE]
        cut = piece.rfind("\n") + 1
        piece, before = piece[:cut], piece[cut:]
        if not piece:
            continue
        code = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        kind = CLASS_OF[code]
        size = np.diff(np.flatnonzero(kind == NEWLINE), prepend=-1)
        line, gap = np.repeat(np.arange(len(size)), size), kind <= SPACE
        pair = np.append(np.uint8(NEWLINE), kind[:-1]) * np.uint8(CLASSES) + kind
        pairs = np.bincount(line * CLASSES ** 2 + pair, minlength=len(size) * CLASSES ** 2).reshape(len(size), -1)
        shares.append((pairs / size[:, None]).astype(np.float32))
        length.append(size)
        opens = np.flatnonzero(~gap & np.append(True, gap[:-1]))
        words.append(np.bincount(line[opens], minlength=len(size)))
        name = np.add.reduceat(np.where(gap, 0, code * np.uint32(2654435761) >> 7), opens) if len(opens) else opens  # equal words have equal names
        again = (name[1:] == name[:-1]) & (line[opens[1:]] == line[opens[:-1]])
        repeats.append(np.bincount(line[opens[1:][again]], minlength=len(size)))
    shares, length, words, repeats = map(np.concatenate, (shares, length, words, repeats))
    features = np.column_stack([shares, np.log1p(length), np.log1p(words), np.log1p(length / (words + 1)), repeats / (words + 1)])
    lines = np.array([t.count("\n") + 1 for t in texts], dtype=np.int64)
    return Lines(features.astype(np.float32), length, np.cumsum(lines) - lines)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of 2 x 2 matrices whose entries are logarithms."""
    return np.logaddexp(a[:, :, :1] + b[:, :1, :], a[:, :, 1:] + b[:, 1:, :])


def _running_products(steps: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Product of each document's matrices up to and including each line."""
    done, reach, here = steps.copy(), 1, np.arange(len(steps))
    while len(more := here[here - reach >= start]):
        done[more] = _times(done[more - reach], done[more])
        reach *= 2
    return done


@dataclass
class LineModel:
    """What speaks for a good line: ``weights`` of its own features, of those of the line before and of
    the line after (a column each), and ``moves`` for each label after each (bad, good)."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and of each pair of labels of the line before and itself."""
        seen = ((lines.features - self.mean) / self.spread) @ self.weights
        good = self.bias + seen[:, 0]
        good[1:] += seen[:-1, 1] * lines.has_before[1:]
        good[:-1] += seen[1:, 2] * lines.has_after[:-1]
        own = np.column_stack([np.zeros(len(good)), np.clip(good, -50, 50)])
        steps = own[:, None, :] + self.moves * lines.has_before[:, None, None]
        forward = _running_products(steps, lines.first[lines.document])[:, 0, :]
        turned = np.swapaxes(steps, 1, 2)[::-1]
        from_here = _running_products(turned, (len(good) - 1 - lines.last[lines.document])[::-1])[::-1]
        backward = np.zeros_like(forward)
        backward[:-1][lines.has_after[:-1]] = np.logaddexp(from_here[1:, 0], from_here[1:, 1])[lines.has_after[:-1]]
        total = np.logaddexp(*(forward + backward).T)
        pairs = np.zeros((len(good), 2, 2))
        pairs[1:] = np.exp(np.minimum(forward[:-1, :, None] + steps[1:] + backward[1:, None, :] - total[1:, None, None], 0)) * lines.has_before[1:, None, None]
        return np.exp(forward[:, 1] + backward[:, 1] - total), pairs

    def scores(self, texts: list[str]) -> np.ndarray:
        """Share of good text in each document."""
        lines = read_lines(texts)
        good, _ = self.marginals(lines)
        return np.clip(np.add.reduceat(good * lines.length, lines.first) / np.add.reduceat(lines.length, lines.first), 0, 1)


def _fit(lines: Lines, good: np.ndarray, weight: np.ndarray, rounds: int = 120, penalty: float = 1e-3) -> LineModel:
    """Most likely weights, given each document's label and its weight, by steps of adaptive size (Rprop)."""
    mean, spread = lines.features.mean(axis=0), lines.features.std(axis=0) + 1e-3
    model = LineModel(mean, spread, np.zeros((OWN, 3)), 0.0, np.zeros((2, 2)))
    scaled = (lines.features - mean) / spread
    share = (weight / weight.sum() / (lines.last - lines.first + 1))[lines.document]
    label = good[lines.document]
    same = np.eye(2)[label]
    wanted = same[:, :, None] * same[:, None, :] * lines.has_before[:, None, None]
    values, size, before = np.zeros(OWN * 3 + 5), np.full(OWN * 3 + 5, 0.05), np.zeros(OWN * 3 + 5)
    for _ in range(rounds):
        model.weights, model.bias, model.moves = values[:-5].reshape(OWN, 3), values[-5], values[-4:].reshape(2, 2)
        found, pairs = model.marginals(lines)
        missing = (label - found) * share
        seen = np.zeros((len(missing), 3))
        seen[:, 0] = missing
        seen[:-1, 1] = missing[1:] * lines.has_before[1:]
        seen[1:, 2] = missing[:-1] * lines.has_after[:-1]
        slope = np.concatenate([(scaled.T @ seen).ravel(), [missing.sum()], ((wanted - pairs) * share[:, None, None]).sum(axis=0).ravel()]) - penalty * values
        turn = slope * before
        size = np.clip(np.where(turn > 0, size * 1.2, np.where(turn < 0, size * 0.5, size)), 1e-6, 1.0)
        before = np.where(turn < 0, 0, slope)
        values = values + np.sign(before) * size
    return model


def fit_line_quality(docs: DataFrame, labels: DataFrame, texts_per_label: int = 1500, characters: int = 16_000) -> LineModel:
    """Learn from ``text`` of ``docs`` and ``good`` (0 or 1) of ``labels``, joined by ``doc_id``.

    The sample has about ``texts_per_label`` documents of each label, chosen by a hash of the id, and of each
    a run of at most so many ``characters``, so its size does not depend on the corpus. Labels count as often as they occur
    in ``labels``. Rows without id or label are left out. Without any labelled text, every score is one half.
    """
    usable = labels.where("doc_id is not null and good in (0, 1)").select("doc_id", F.col("good").cast("int").alias("good"))
    found = {r["good"]: r["count"] for r in usable.groupBy("good").count().collect()}
    share = F.when(F.col("good") == 1, texts_per_label / found.get(1, 1)).otherwise(texts_per_label / found.get(0, 1))
    chosen = stored(usable.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000 < share))
    text = F.coalesce("text", F.lit(""))
    begin = F.pmod(F.xxhash64("doc_id", F.lit("begin")), F.greatest(F.length(text) - characters, F.lit(0)) + 1) + 1
    rows = sorted((r["text"], r["good"]) for r in docs.select("doc_id", "text").join(sized(chosen, 10 * texts_per_label), "doc_id")
                  .select(F.substring(text, begin.cast("int"), F.lit(characters)).alias("text"), "good").collect())
    if not rows:
        return LineModel(np.zeros(OWN), np.ones(OWN), np.zeros((OWN, 3)), 0.0, np.zeros((2, 2)))
    good = np.array([g for _, g in rows])
    weight = np.where(good == 1, found.get(1, 0) / max(good.sum(), 1), found.get(0, 0) / max((1 - good).sum(), 1))
    return _fit(read_lines([t for t, _ in rows]), good, weight)


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document, from its whole text alone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty, and an empty
    one is a single empty line. Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for start in range(0, len(texts), 512):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start:start + 512].astype("Int64"), "score": shared.value.scores(texts[start:start + 512])})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(score, "doc_id long, score double")
