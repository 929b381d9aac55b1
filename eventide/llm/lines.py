"""Removing lines that repeat earlier lines, exactly or nearly, anywhere in a corpus.

Lines are compared as sets of words. A line goes if an earlier one (by doc_id, then by
place in the text) has a Jaccard similarity of at least ``min_similarity`` with it.
The set-similarity join finds such lines without comparing all pairs:

* **Prefix.** A line's words are dealt into small groups, by hash, and the groups ordered
  from rare to frequent. A differing word spoils one group, so two similar lines share one
  among their first few, and only lines with a common group there are compared. Groups of
  words stay rare in a large corpus, where single words do not.
* **Length and signature.** Pairs whose sizes rule out enough overlap are skipped, as are
  those whose 128-bit word signatures differ too much.
* **Verification.** The words of the remaining lines are compared exactly.

A line needs one earlier partner and not a list of them, so each is compared with the earliest
line of each of its keys, and only lines that differ from those with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import sized, stored

#: Words making up more than one in so many of all words are ranked by frequency, which
#: bounds their number; all others count as equally rare.
RANKED_SHARE = 100_000
#: Prefix keys that one task sorts at a time, about; 16 bytes each.
KEYS_PER_PART = 2_000_000
#: Up to so many short rows are sent to all executors; beyond that, joins shuffle.
SENT_ROWS = 1_000_000


#: White space beyond one byte, and the one-byte kind.
WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
#: Texts whose words are found at a time, which bounds memory.
TEXTS_AT_ONCE = 1000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any 64-bit ones (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _line_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every word: its hash in lower case, a negative number, the place of its text, and its line there."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    if pc.any(pc.match_substring_regex(texts, WIDE_SPACE)).as_py():
        texts = pc.replace_substring_regex(texts, WIDE_SPACE, " ")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    data = np.zeros(size + 8, np.uint8)
    data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    borders = offsets - offsets[0]
    inside = ~SPACE[data[:size]]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = borders[(borders > 0) & (borders < size)]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    begin = np.flatnonzero(begins)
    length = np.flatnonzero(ends) + 1 - begin

    eight = np.ndarray(size + 1, "<u8", data, strides=(1,))
    found = length.astype(np.uint64)
    left, at = np.arange(len(begin)), begin
    while len(left):
        rest = length[left] - (at - begin[left])
        unused = (8 * (8 - np.minimum(rest, 8))).astype(np.uint64)
        found[left] = _mixed(found[left] ^ (eight[at] << unused))
        more = rest > 8
        left, at = left[more], at[more] + 8

    breaks = np.flatnonzero(data[:size] == 10)
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(begin, borders)))
    line = np.cumsum(np.bincount(np.searchsorted(begin, breaks), minlength=len(begin) + 1))[:len(begin)]
    return ~(found >> np.uint64(1)).view(np.int64), text, line - np.searchsorted(breaks, borders[:-1])[text]


def frequent_words(docs: DataFrame) -> np.ndarray:
    """The hashes of frequent words of ``text``, from the least to the most frequent.

    A word that makes up some share of all words does so in one batch of texts at least, so
    only words that are frequent in their batch leave it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.sort(np.concatenate([_line_words(batch["text"].slice(i, TEXTS_AT_ONCE))[0] for i in range(0, len(batch), TEXTS_AT_ONCE)]))
            begin = np.flatnonzero(np.append(True, words[1:] != words[:-1])[:len(words)])
            n = np.diff(np.append(begin, len(words)))
            frequent = n > len(words) / RANKED_SHARE
            yield pa.RecordBatch.from_arrays([pa.array(np.append(words[begin[frequent]], 0)), pa.array(np.append(n[frequent], len(words)))], ["word", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.where("word = 0").agg(F.sum("n")).first()[0] or 0
    top = counts.where((F.col("word") != 0) & (F.col("n") > total / RANKED_SHARE)).orderBy("n", "word").select("word").collect()
    return np.array([row["word"] for row in top], np.int64)


#: A set's signature: 128 bits, each turned by every word that falls on it.
SIGNATURE = ["bits0", "bits1"]
LINE_COLUMNS = ["row", "doc_id", "line", "words", "n", *SIGNATURE]


def packed_words(words: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each set of words, eight bytes a word."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((8 * offsets).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(words))])


def _split_lines(ranked: np.ndarray):
    """Maps texts to one row per line with words; frequent words become their places, which take less room."""
    order = np.argsort(ranked)
    known = np.append(ranked[order], 1)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(i, TEXTS_AT_ONCE)
                words, text, line = _line_words(batch["text"])
                new_line = np.append(True, (text[1:] != text[:-1]) | (line[1:] != line[:-1]))[:len(words)]
                number = np.cumsum(new_line) - 1
                text, line = text[new_line], line[new_line]
                packed = number << 40 | (words >> 23) & ((1 << 40) - 1)
                by_line = np.argsort(packed)
                packed = packed[by_line]
                if len(text) > 1 << 23 or np.any((packed[1:] == packed[:-1]) & (words[by_line[1:]] != words[by_line[:-1]])):
                    by_line = np.lexsort((words, number))
                words, number = words[by_line], number[by_line]
                once = np.append(True, (words[1:] != words[:-1]) | (number[1:] != number[:-1]))[:len(words)]
                words, number = words[once], number[once]
                begin = np.flatnonzero(np.append(True, number[1:] != number[:-1])[:len(number)])
                bits = [np.bitwise_xor.reduceat(np.where(words >> 6 & 1 == i, 1 << (words & 63), 0), begin) if len(begin) else begin for i in range(len(SIGNATURE))]
                at = np.searchsorted(known, words)
                words = np.where(known[at] == words, np.append(order, 0)[at], words)
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(pa.array(text)), batch["doc_id"].take(pa.array(text)), pa.array(line.astype(np.int32)),
                     packed_words(words, np.append(begin, len(words))), pa.array(np.diff(np.append(begin, len(words)))), *map(pa.array, bits)], LINE_COLUMNS)
    return split


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def prefix_keys(words: np.ndarray, sizes: np.ndarray, ranked: int, min_similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the rarest word groups of each set, and the number of the set of each key.

    ``words`` has the sets one after the other, ``sizes`` their lengths. Sets of at least
    ``min_similarity`` have a key in common unless they are equal.
    """
    apart = (1 - min_similarity) / min_similarity
    level = np.frexp(sizes)[1] - 1
    lowest = np.frexp(np.ceil(sizes * min_similarity - 1e-9))[1] - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spread = _mixed(words)
    rarity = np.rint(16 * np.log(np.where(words < 0, ranked, ranked - words) + 1.0))
    keys, sets = [], []
    for down in range(int((level - lowest).max(initial=-1)) + 1):
        # A pair is compared at the level of its smaller set, so larger sets also have keys one level down.
        differ = np.floor(sizes * (apart if down == 0 else 2 * (1 - min_similarity) / (1 + min_similarity)) + 1e-9).astype(np.int64)
        used = np.flatnonzero((level - down >= lowest) & (differ > 0))
        if not len(used):
            continue
        at_level = level[used] - down
        groups = (1.25 * 2.0 ** (at_level + 1) * max(apart, 2 * apart / (1 + min_similarity))).astype(np.int64) + 2
        begin = np.cumsum(groups) - groups
        place = np.full(len(sizes), -1)
        place[used] = np.arange(len(used))
        mine = place[owner]
        chosen = mine >= 0
        mine, mixed = mine[chosen], spread[chosen]
        group = ((mixed >> np.uint64(32)) * groups[mine].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        slot, total = begin[mine] + group, int(groups.sum())
        content = _mixed(mixed)
        low = np.bincount(slot, (content & np.uint64(0xFFFFFFFF)).astype(float), total).astype(np.uint64)
        high = np.bincount(slot, (content >> np.uint64(32)).astype(float), total).astype(np.uint64)
        score = np.minimum(np.bincount(slot, rarity[chosen], total), 65535).astype(np.int64)
        of = np.repeat(np.arange(len(used)), groups)
        number = np.arange(total) - begin[of]
        order = np.sort(of << 40 | (65535 - score) << 24 | number)
        first = order[np.arange(total) - begin[of] <= differ[used][of]]
        of, number = first >> 40, first & 0xFFFFFF
        slot = begin[of] + number
        name = _mixed((at_level[of] << 32 | number).astype(np.uint64))
        keys.append(_mixed(_mixed(low[slot] ^ name) + high[slot]))
        sets.append(used[of])
    return (np.concatenate(keys), np.concatenate(sets)) if keys else (np.empty(0, np.uint64), np.empty(0, np.int64))


def shared_keys(sets: DataFrame, ranked: int, min_similarity: float) -> DataFrame:
    """``key`` and ``id`` of the prefix keys that several ids have; ``sets`` has ``id``, ``n`` and ``words``, and may repeat.

    Keys travel packed, many to a row, as nearly all of them belong to one set only.
    """
    parts = min(max(sets.count() * 16 // KEYS_PER_PART, 1), 65536)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, once = np.unique(batch["id"].to_numpy(), return_index=True)
            words = np.frombuffer(b"".join(batch["words"].take(pa.array(once)).to_pylist()), np.int64)
            keys, at = prefix_keys(words, batch["n"].to_numpy()[once], ranked, min_similarity)
            part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            packed = np.stack([keys.view(np.int64)[order], ids[at[order]]], axis=1)
            found, begin = np.unique(part[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int32)), pa.array([x.tobytes() for x in np.split(packed, begin[1:])][:len(found)], pa.binary())], ["part", "packed"])

    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        key, ids = np.frombuffer(b"".join(group["packed"]), np.int64).reshape(-1, 2).T
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        order = order[np.append(same, False) | np.append(False, same)]
        found = pd.DataFrame({"key": key[order], "id": ids[order]}).drop_duplicates()
        return found[found.duplicated("key", keep=False)]

    return (sets.select("id", "n", "words").mapInArrow(pack, "part int, packed binary")
            .groupBy("part").applyInPandas(repeated, "key long, id long"))


def _similar(min_similarity: float):
    """Of pairs with ``words`` and ``others``, keeps the ``later`` place of those that are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x, np.int64) for x in batch[side].to_pylist()] for side in ("words", "others")]
            common = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)], np.int64)
            total = np.array([len(a) + len(b) for a, b in zip(*sides)], np.int64)
            enough = common >= np.ceil(total * (min_similarity / (1 + min_similarity)) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch["later"].filter(pa.array(enough))], ["later"])
    return check


def candidates(later: DataFrame, earlier: DataFrame, min_similarity: float) -> DataFrame:
    """Places, ``at``, of ``later`` and ``earlier`` sets that have a key in common and may be similar enough, by size and signature."""
    need = F.ceil((F.col("a.n") + F.col("b.n")) * F.lit(min_similarity / (1 + min_similarity)) - F.lit(1e-9))
    # Signatures differ in one bit at most for every word that only one of two sets has.
    differ = sum((F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) for x in SIGNATURE), F.lit(0))
    may_match = ((F.col("a.key") == F.col("b.key")) & (F.col("a.at") > F.col("b.at"))
                 & (F.least("a.n", "b.n") >= need) & (differ <= F.col("a.n") + F.col("b.n") - 2 * need))
    return (later.alias("a").join(earlier.alias("b"), may_match)
            .select(F.col("a.at").alias("later"), F.col("b.at").alias("earlier")))


def first_holders(entries: DataFrame) -> DataFrame:
    """The earliest set of every key."""
    return (entries.groupBy("key").agg(F.min(F.struct("at", "n", *SIGNATURE)).alias("first"))
            .select("key", "first.*"))


def similar_to_earlier(lines: DataFrame, sets: DataFrame, ranked: int, min_similarity: float = 0.8) -> DataFrame:
    """The ``id`` of every word set for which an earlier one is similar enough.

    ``lines`` has the ``id``, ``words`` and their number ``n`` of every line; ``sets`` has,
    once for each id, ``n``, the signature, and ``at``, by which sets are earlier or later.
    ``ranked`` is the number of frequent words.
    """
    entries = stored(shared_keys(lines, ranked, min_similarity).join(sets.select("id", "at", "n", *SIGNATURE), "id").drop("id"))

    def verified(pairs: DataFrame) -> DataFrame:
        used = stored(pairs.select(F.explode(F.array("later", "earlier")).alias("at")).distinct())
        used = stored(sets.select("at", "id").join(sized(used, SENT_ROWS), "at"))
        words = stored(lines.select("id", "words").join(sized(used, SENT_ROWS), "id").select("at", "words").dropDuplicates(["at"]))
        return stored(pairs.join(words.withColumnRenamed("at", "later"), "later")
                      .join(words.select(F.col("at").alias("earlier"), F.col("words").alias("others")), "earlier")
                      .select("later", "words", "others").mapInArrow(_similar(min_similarity), "later long").distinct())

    # Nearly all sets that go resemble the earliest holder of one of their keys, so a large
    # group of near copies takes one pair for each key; only the other sets need all pairs.
    late = verified(stored(candidates(entries, first_holders(entries), min_similarity).distinct()))
    others = entries.join(late.select(F.col("later").alias("at")), "at", "left_anti")
    rest = verified(stored(candidates(others, entries, min_similarity).distinct()))
    return sets.join(late.union(rest).select(F.col("later").alias("at")), "at").select("id").distinct()


def drop_repeated_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Every document without the lines that an earlier line resembles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Lines are judged on
    the input, not on what is left; those without words always stay. Words are runs of
    anything but white space, in lower case.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed`` and ``text``, the
    remaining lines. A null or empty text has no lines and stays as it is. Identical rows
    lose the same lines; rows with a null doc_id come after all others.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", _row_key())
    full = texts.where("text <> ''")
    ranked = frequent_words(full)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "line")
    lines = stored(full.mapInArrow(_split_lines(ranked), "row long, doc_id long, line int, words binary, n long, " + ", ".join(f"{x} long" for x in SIGNATURE))
                   .select("*", F.xxhash64("words").alias("id"), F.xxhash64(F.lit(1), "words").alias("id2")), "zstd").withColumn("place", place)
    sets = stored(lines.groupBy("id", "id2").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"), *[F.max(x).alias(x) for x in ("n", *SIGNATURE)])
                  .orderBy("first").withColumn("at", F.monotonically_increasing_id()))
    late = stored(similar_to_earlier(lines, sets, len(ranked), min_similarity)).withColumn("late", F.lit(True))
    repeated = stored(sets.select("id", "id2", "first", "copies").join(sized(late, SENT_ROWS), "id", "left")
                      .where("late or copies > 1").select("id", "id2", "first", "late"))
    removed = (lines.select("id", "id2", "place", "row", "line").join(sized(repeated, SENT_ROWS), ["id", "id2"]).where("late or place <> first")
               .groupBy("row").agg(F.collect_set("line").alias("removed")))
    pieces = F.split("text", "\n")
    kept = F.filter(pieces, lambda _, i: ~F.array_contains("removed", i))
    return (texts.join(sized(stored(removed), SENT_ROWS), "row", "left")
            .select("doc_id", F.when(F.col("text") != "", F.size(pieces)).otherwise(0).alias("n_lines"),
                    F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed"),
                    F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")))
