"""Token counts under a unigram vocabulary, without producing the tokens.

For each word, an Aho-Corasick automaton finds all vocabulary pieces in it, and
dynamic programming over the end positions carries only the best score and its
number of pieces. The rules of the ``tokenizers`` library's Unigram model hold:

* every space starts a word and is read as ``SPACE``, as is the start of a text;
* of splits with equal scores, the one whose last piece is longest wins;
* a character that no piece covers alone may stand as unknown, at ten below the
  lowest score, and counts as many tokens as it has UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MOST_WORDS = 1_000_000


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model, without control, unknown and byte pieces."""
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {sp.id_to_piece(i): sp.get_score(i) for i in range(sp.get_piece_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}


class PieceCounter:
    """Counts the pieces of texts; words seen so far are kept, up to a bound."""

    def __init__(self, vocabulary: Mapping[str, float]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        text = SPACE + word
        best: list[float | None] = [0.0] + [None] * len(text)
        count = [0] * (len(text) + 1)
        filled = 0  # end positions up to here are final

        def unknown_until(end: int) -> None:
            nonlocal filled
            while filled < end:  # no piece is this character, so it may stand as unknown
                filled += 1
                score = best[filled - 1] + self.unknown
                if best[filled] is None or score > best[filled]:
                    best[filled], count[filled] = score, count[filled - 1] + len(text[filled - 1].encode("utf-8", "surrogatepass"))

        for last, (size, score) in self.pieces.iter(text):  # longest piece first at each end
            end = last + 1
            unknown_until(last)
            total = best[end - size] + score
            if best[end] is None or total > best[end]:
                best[end], count[end] = total, count[end - size] + 1
            if size == 1:
                filled = end
        unknown_until(len(text))
        return count[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        words = text.removeprefix(" ").split(" ")
        known = self.known
        if len(known) > MOST_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self._count_word(word)
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    """One counter for all tasks that a Python worker runs, so that known words carry over."""
    return PieceCounter(dict(vocabulary))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Number of tokens of every whole text: ``doc_id``, ``n_tokens``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts
    have none. One row per input row. ``model_file`` is a SentencePiece model, read on the
    driver, whose pieces and scores are taken as the unigram vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_vocabulary(model_file).items()))

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        counter = _counter(shared.value)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), n_tokens("text").alias("n_tokens"))
