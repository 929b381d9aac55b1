"""Near-duplicate documents by SimHash and multi-index hashing.

A document's 64-bit fingerprint holds, per bit, the majority of its word
shingles' hashes. Documents whose fingerprints differ in at most
``max_distance`` (4 by default) bits are linked, directly or through others.

Finding the links without comparing all pairs:

* **Segments.** Each fingerprint is cut into two 32-bit segments. If two
  fingerprints differ in at most four bits, they differ in at most two bits of
  the first segment or in at most one bit of the second. Every fingerprint is
  filed under its first segment and the 32 values one bit away (a Hamming ball
  of radius one), so a pair of the first kind meets under a common value. One
  bit changes whether the number of ones is odd. So in the second segment only
  odd values are filed under their ball and even ones just under themselves.
  Fingerprints that meet are compared over all 64 bits.
* **Large entries.** Many near copies meet in one entry. Their connections are
  found inside the entry, and each member is linked to the first one it is
  connected with, so links grow with the members and not with their square.
* **Crowded entries.** The members of entries with more than ``CROWD``
  fingerprints are not compared there but filed under all values at most two
  bits away from the whole fingerprint. Two that meet there differ in at most
  four bits, so linking every member of an entry to its first one is exact.

Equal fingerprints are one row throughout, so exact copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .links import components
from .tables import stored

PAIRS_UP_TO = 16
CROWD = 4096
HASH_SEED = 42
#: One bit in each segment, or none: the values a fingerprint's segment is filed under.
SEGMENT_BALL = np.array([0] + [1 << i for i in range(32)], dtype=np.uint64)
#: All ways to flip at most two of 64 bits.
WHOLE_BALL = np.array([0] + [1 << i for i in range(64)]
                      + [(1 << i) | (1 << j) for i, j in combinations(range(64), 2)], dtype=np.uint64)


def text_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[shingle_words:] or [len(joined) + 1]
    hashed = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED)
                          for a, b in zip(starts, ends)), dtype="<u8", count=len(ends))
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashed), 1 << 16):
        bits = np.unpackbits(hashed[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashed), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed bigint) of every row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), simhash("text").alias("fingerprint"))


def _file_by_segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        own = batch["fingerprint"].to_numpy().view(np.uint64)
        for segment in (0, 1):
            part = (own >> np.uint64(32 * segment)) & np.uint64(0xFFFFFFFF)
            alone = (np.bitwise_count(part) % 2 == 0) & (segment == 1)
            for filed, ball in ((~alone, SEGMENT_BALL), (alone, SEGMENT_BALL[:1])):
                entry = (part[filed, None] ^ ball).reshape(-1) | np.uint64(segment << 32)
                yield pd.DataFrame({"entry": entry.view(np.int64),
                                    "fingerprint": np.repeat(own[filed], len(ball)).view(np.int64)})


def _first_connected(members: np.ndarray, max_distance: int) -> np.ndarray:
    """For each of some sorted fingerprints, the first that can be reached over near ones."""
    near = np.concatenate([np.bitwise_count((members[i:i + 256, None] ^ members).view(np.uint64)) <= max_distance
                           for i in range(0, len(members), 256)])
    label = near.argmax(axis=1)
    while True:
        least = np.array([label[row].min() for row in near])
        least = least[least]
        if (least == label).all():
            return members[label]
        label = least


def _compare_entries(max_distance: int, crowd: int):
    """Maps rows sorted by entry to links, and to (x, null) for each x in a crowded entry."""

    def crowded(members: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"a": members, "b": pd.array([None] * len(members), dtype="Int64")})

    def links(entry: np.ndarray, own: np.ndarray) -> Iterator[pd.DataFrame]:
        first = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]])[:len(entry)])
        size = np.diff(np.append(first, len(entry)))
        for begin, n in zip(first[size > PAIRS_UP_TO], size[size > PAIRS_UP_TO]):
            members = np.sort(own[begin:begin + n])
            if n > crowd:
                yield crowded(members)
            else:
                root = _first_connected(members, max_distance)
                yield pd.DataFrame({"a": root, "b": members}).astype({"b": "Int64"})[root != members]
        few = np.repeat(size <= PAIRS_UP_TO, size)
        entry, own = entry[few], own[few]
        for step in range(1, min(PAIRS_UP_TO, len(own))):
            meet = entry[step:] == entry[:-step]
            a, b = own[:-step][meet], own[step:][meet]
            near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield pd.DataFrame({"a": a[near], "b": b[near]}).astype({"b": "Int64"})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty((2, 0), dtype=np.int64)  # the last entry, which may go on in the next batch
        for batch in batches:
            rows = np.concatenate([held, batch[["entry", "fingerprint"]].to_numpy().T], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1]) if len(batch) else 0
            yield from links(*rows[:, :last])
            held = rows[:, last:]
            if held.shape[1] > crowd:
                yield crowded(held[1])
                held = held[:, :crowd + 1]  # enough to tell that the entry is crowded
        yield from links(*held)

    return compare


def _file_whole(reach: int):
    ball = WHOLE_BALL[np.bitwise_count(WHOLE_BALL) <= reach]

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = batch["a"].to_numpy().view(np.uint64)
            for i in range(0, len(every), 256):
                own = every[i:i + 256]
                yield pd.DataFrame({"entry": (own[:, None] ^ ball).reshape(-1).view(np.int64),
                                    "fingerprint": np.repeat(own, len(ball)).view(np.int64)})
    return file


def fingerprint_links(distinct: DataFrame, max_distance: int = 4, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_distance`` bits apart.

    ``distinct`` has one row per ``fingerprint``. Every link joins two
    that are connected; within large entries only enough links are given to
    connect the same fingerprints. Entries of more than ``crowd`` are crowded.
    """
    if max_distance not in (2, 4):
        raise ValueError("max_distance must be 2 or 4")
    entries = distinct.mapInPandas(_file_by_segment, "entry long, fingerprint long")
    met = stored(entries.repartition("entry").sortWithinPartitions("entry")
                 .mapInPandas(_compare_entries(max_distance, crowd), "a long, b long").distinct())
    crowded = met.where("b is null").select("a")
    spread = (crowded.mapInPandas(_file_whole(max_distance // 2), "entry long, fingerprint long")
              .groupBy("entry").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")
              .select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
              .where("a <> b").distinct())
    return met.where("b is not null").union(spread)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text
    of fewer than ``shingle_words`` words is one shingle; a null, empty or
    blank text has fingerprint zero and is linked like any other.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest doc_id that can be reached over links.
    Repeated rows are returned as often as they occur; rows with a null doc_id
    are grouped but never name a group unless all its rows lack an id.
    """
    prints = stored(fingerprints(docs, shingle_words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(fingerprint_links(distinct, max_distance))
    grouped = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
               .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id"))
    heads = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(heads, "root").select("fingerprint", "component_id"))
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
