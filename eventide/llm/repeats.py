"""Removing passages that repeat text of earlier documents, byte for byte.

Sorting every suffix of a corpus to find strings of ``LENGTH`` bytes that occur twice
takes many times the corpus in space. Two ideas of blockwise suffix sorting avoid it:

* **Difference cover.** Only suffixes that start at places of ``COVER`` (modulo ``PERIOD``)
  are sorted at first. For any two places, some shift below ``PERIOD`` takes both into the
  cover, so two equal strings always hold an equal piece that starts at cover places in
  both. Text without such a piece is unique and takes no further part.
* **Ties.** A cover place also has a name for its wide surroundings. Equal names settle all
  strings around it at once, so long repeats need no further sorting. Only where equal
  pieces have different surroundings, at the ends of repeats, are the strings themselves
  sorted.
* **Filter.** Most pieces of a corpus occur once. Chunks first send four bytes for each
  piece, and only pieces that share them with another are named in full.
* **Buckets.** Names are dealt to buckets by value, and each bucket is sorted in memory by
  itself. It answers with a bit or two for every name, in the order in which they came.

Documents travel in chunks of some megabytes. A chunk names each piece once, however often
it holds it, so a passage that many documents share weighs no more than the chunks it is in.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

LENGTH = 50
#: A perfect difference set: every number below PERIOD is a difference of two members, modulo PERIOD.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
PIECE = LENGTH - PERIOD + 1
MARGIN = PERIOD - 1
CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20
NO_ID = np.iinfo(np.int64).max
CHUNK_SCHEMA = "chunk long, doc_ids array<long>, lengths array<long>, data binary"
MESSAGE_SCHEMA = "bucket long, chunk long, payload binary"

#: What each bucket answered.
Replies = Mapping[int, bytes]


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit name for each pair of names."""
    named = a * np.uint64(0x9E3779B97F4A7C15) + b
    named ^= named >> np.uint64(32)
    named *= np.uint64(0xD6E8FEB86659FD93)
    named ^= named >> np.uint64(29)
    return named


def _dealt(names: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of names in ascending order, and where each bucket's names begin."""
    return np.unique((names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), return_index=True)


def _messages(names: np.ndarray, buckets: int, *columns: np.ndarray) -> list[tuple[int, bytes]]:
    """For each bucket, the rows of ``columns`` that belong to its ``names``, column by column."""
    numbers, starts = _dealt(names, buckets)
    return [(int(k), b"".join(c[i:j].tobytes() for c in columns))
            for k, i, j in zip(numbers, starts, np.append(starts[1:], len(names)))]


def _answers(names: np.ndarray, buckets: int, replies: Replies, kinds: int) -> np.ndarray:
    """What the buckets say of each name, one row for each kind of answer."""
    numbers, starts = _dealt(names, buckets)
    told = [np.unpackbits(np.frombuffer(replies[int(k)], dtype=np.uint8).reshape(kinds, -1), axis=1, count=int(n))
            for k, n in zip(numbers, np.diff(np.append(starts, len(names))))]
    return np.concatenate(told, axis=1).astype(bool) if told else np.zeros((kinds, 0), dtype=bool)


class Chunk:
    """Some documents in ascending order of doc_id, laid out with margins between them.

    Margins hold a byte that UTF-8 never uses, so a name that reaches past the end of a
    text equals only names that do so at the same place.
    """

    def __init__(self, doc_ids, lengths, data: bytes):
        self.ids = np.asarray(doc_ids, dtype=np.int64)
        self.lengths = np.asarray(lengths, dtype=np.int64)
        self.begin = np.cumsum(self.lengths + MARGIN) - self.lengths
        self.size = len(data) + MARGIN * (len(self.ids) + 1) + LENGTH
        self.doc = np.repeat(np.arange(len(self.ids) + 1, dtype=np.int32),
                             np.append(self.lengths + MARGIN, MARGIN + LENGTH))
        self.codes = np.full(self.size, 0xFF, dtype=np.uint8)
        self.starts = np.zeros(self.size, dtype=bool)  # where strings of LENGTH bytes start
        self.cover = np.zeros(self.size, dtype=bool)
        pattern = np.resize(np.isin(np.arange(PERIOD), COVER), self.lengths.max(initial=0))
        held, at = np.frombuffer(data, dtype=np.uint8), 0
        for begin, n in zip(self.begin.tolist(), self.lengths.tolist()):
            self.codes[begin:begin + n] = held[at:at + n]
            self.starts[begin:begin + max(n - LENGTH + 1, 0)] = True
            pieces = max(n - PIECE + 1, 0)
            self.cover[begin:begin + pieces] = pattern[:pieces]
            at += n
        eight = np.ndarray(self.size - 7, dtype="<u8", buffer=self.codes, strides=(1,)).copy()
        self.sixteen = _join(eight[:-8], eight[8:])  # names of all strings of 16 bytes

    def _name(self, at: np.ndarray, *shifts: int) -> np.ndarray:
        """Names of what the strings of 16 bytes at some shifts from each place hold together."""
        named = self.sixteen[at + shifts[0]]
        for shift in shifts[1:]:
            named = _join(named, self.sixteen[at + shift])
        return named

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Places in the cover, and names of the pieces there."""
        at = np.flatnonzero(self.cover)
        return at, self._name(at, 0, PIECE - 16)

    def places(self, buckets: int) -> list[tuple[int, bytes]]:
        """Four bytes for each distinct piece, by bucket."""
        names = np.unique(self.pieces()[1])
        return _messages(names, buckets, names.astype("<u4"))

    def suspects(self, buckets: int, shared: Replies) -> Names:
        """Pieces that may occur more than once, with their surroundings."""
        at, piece = self.pieces()
        names, group, times = np.unique(piece, return_inverse=True, return_counts=True)
        found = np.flatnonzero(((times > 1) | _answers(names, buckets, shared, 1)[0])[group])
        at, piece = at[found], piece[found]
        wide = self._name(at, -MARGIN, 16 - MARGIN, 32 - MARGIN, PIECE, PIECE + MARGIN - 16)
        return Names(at, piece, _join(piece, wide), self.ids[self.doc[at]])

    def _around(self, at: np.ndarray) -> np.ndarray:
        """Marks the strings that hold the pieces at the given places."""
        edges = np.zeros(self.size + 1, dtype=np.int32)
        edges[at - MARGIN] += 1
        edges[at + 1] -= 1
        return (np.cumsum(edges[:-1], dtype=np.int32) > 0) & self.starts

    def settled(self, buckets: int, shared: Replies, compared: Replies) -> tuple[np.ndarray, Names]:
        """Marks strings known to repeat an earlier document, and names those still open."""
        pieces = self.suspects(buckets, shared)
        repeated, differs = pieces.judged(buckets, compared)
        repeats = self._around(pieces.at[repeated])
        at = np.flatnonzero(self._around(pieces.at[differs]) & ~repeats)
        return repeats, Names(at, self._name(at, 0, 16), self._name(at, LENGTH - 32, LENGTH - 16), self.ids[self.doc[at]])


class Names:
    """Pairs of names at places of a chunk, each distinct pair with its smallest doc_id there."""

    def __init__(self, at: np.ndarray, a: np.ndarray, b: np.ndarray, doc: np.ndarray):
        self.at, self.doc = at, doc
        _, first, group = np.unique(_join(a, b), return_index=True, return_inverse=True)
        order = np.argsort(a[first], kind="stable")
        first, spot = first[order], np.empty_like(order)
        spot[order] = np.arange(len(order))
        self.a, self.b, self.least, self.group = a[first], b[first], doc[first], spot[group]

    def messages(self, buckets: int) -> list[tuple[int, bytes]]:
        return _messages(self.a, buckets, self.a, self.b, self.least)

    def judged(self, buckets: int, replies: Replies) -> tuple[np.ndarray, np.ndarray]:
        """For each place, whether a smaller doc_id has its pair, and whether its first name has other partners."""
        earlier, differs = _answers(self.a, buckets, replies, 2)
        return earlier[self.group] | (self.least[self.group] < self.doc), differs[self.group]


def _chunk_maker(chunk_bytes: int):
    """Maps documents to chunks of about so many bytes."""
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, number = [], 0, 0

        def row() -> pd.DataFrame:
            held.sort(key=lambda d: d[0])
            return pd.DataFrame({"chunk": [TaskContext.get().partitionId() << 32 | number], "doc_ids": [[d[0] for d in held]],
                                 "lengths": [[len(d[1]) for d in held]], "data": [b"".join(d[1] for d in held)]})

        for batch in batches:
            for doc_id, data in zip(batch["doc_id"], batch["data"]):
                held.append((int(doc_id), data))
                size += len(data)
                if size >= chunk_bytes:
                    yield row()
                    held, size, number = [], 0, number + 1
        if held:
            yield row()
    return make


def _replies(rows: pd.DataFrame, width: int, *answers: np.ndarray) -> pd.DataFrame:
    """Tells each chunk the answers to what it sent, ``width`` bytes a name."""
    ends = np.cumsum(rows["payload"].map(len).to_numpy() // width)
    return rows[["bucket", "chunk"]].assign(
        payload=[np.packbits(part, axis=1).tobytes() for part in np.split(np.array(answers), ends[:-1], axis=1)])


def _find_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Which of a bucket's pieces may be in several chunks."""
    places = np.frombuffer(b"".join(rows["payload"]), dtype="<u4")
    order = np.argsort(places)
    same = places[order[1:]] == places[order[:-1]]
    shared = np.zeros(len(places), dtype=bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return _replies(rows, 4, shared)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Sort a bucket's names: which pairs have a smaller doc_id elsewhere, and which first names have several partners."""
    a, b, doc = np.concatenate([np.frombuffer(p, dtype=np.uint64).reshape(3, -1) for p in rows["payload"]], axis=1)
    doc = doc.view(np.int64)
    order = np.lexsort((doc, b, a))
    new_a = np.append(True, a[order[1:]] != a[order[:-1]])
    new_b = new_a | np.append(True, b[order[1:]] != b[order[:-1]])
    earlier, differs = np.empty(len(a), dtype=bool), np.empty(len(a), dtype=bool)
    earlier[order] = doc[order[np.flatnonzero(new_b)]][np.cumsum(new_b) - 1] < doc[order]
    differs[order] = (np.add.reduceat(new_b.astype(np.int64), np.flatnonzero(new_a)) > 1)[np.cumsum(new_a) - 1]
    return _replies(rows, 24, earlier, differs)


def _with_chunks(chunks: DataFrame, replies: list[DataFrame]):
    """Chunks and what they were told, grouped by chunk; ``kind`` numbers the replies."""
    rows = chunks.withColumns({"kind": F.lit(-1), "bucket": F.lit(None).cast("long"), "payload": F.lit(None).cast("binary")})
    for kind, told in enumerate(replies):
        rows = rows.unionByName(told.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    return rows.groupBy("chunk")


def _open_chunk(rows: pd.DataFrame) -> tuple[Chunk, list[Replies]]:
    own = rows[rows["kind"] == -1].iloc[0]
    told = [rows[rows["kind"] == kind] for kind in range(3)]
    return Chunk(own["doc_ids"], own["lengths"], own["data"]), [dict(zip(t["bucket"].astype(int), t["payload"])) for t in told]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that repeat documents of smaller doc_id.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document with
    a smaller doc_id; strings are judged on the input, not on what is left, and never cross
    documents. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``starts`` and ``ends`` (of the
    removed runs, in bytes) and ``kept`` (the remaining bytes). A null text counts as empty.
    Rows that share a doc_id do not remove each other's text; a null doc_id is larger than
    any other.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    chunks = stored(texts.mapInPandas(_chunk_maker(CHUNK_BYTES), CHUNK_SCHEMA))
    total = chunks.agg(F.sum(F.length("data"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    def sent(chunk: int, messages: list[tuple[int, bytes]]) -> pd.DataFrame:
        return pd.DataFrame([(k, chunk, p) for k, p in messages], columns=["bucket", "chunk", "payload"])

    def name_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c in batch.itertuples():
                yield sent(c.chunk, Chunk(c.doc_ids, c.lengths, c.data).places(buckets))

    def name_suspects(rows: pd.DataFrame) -> pd.DataFrame:
        chunk, (shared, _, _) = _open_chunk(rows)
        return sent(rows["chunk"].iloc[0], chunk.suspects(buckets, shared).messages(buckets))

    def name_open(rows: pd.DataFrame) -> pd.DataFrame:
        chunk, (shared, compared, _) = _open_chunk(rows)
        return sent(rows["chunk"].iloc[0], chunk.settled(buckets, shared, compared)[1].messages(buckets))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        chunk, (shared, compared, further) = _open_chunk(rows)
        repeats, strings = chunk.settled(buckets, shared, compared)
        repeats[strings.at[strings.judged(buckets, further)[0]]] = True
        edges = np.zeros(chunk.size + 1, dtype=np.int32)
        edges[:-1] += repeats
        edges[LENGTH:] -= repeats[:chunk.size + 1 - LENGTH]
        gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
        found = []
        for doc_id, begin, n in zip(chunk.ids, chunk.begin, chunk.lengths):
            mine = gone[begin:begin + n]
            turns = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).astype(np.int8)))
            kept = chunk.codes[begin:begin + n][~mine].tobytes()
            found.append((None if doc_id == NO_ID else doc_id, n, turns[::2], turns[1::2], kept))
        return pd.DataFrame(found, columns=["doc_id", "n_bytes", "starts", "ends", "kept"]).astype({"doc_id": "Int64"})

    def asked(messages: DataFrame, answer) -> DataFrame:
        return stored(messages.groupBy("bucket").applyInPandas(answer, MESSAGE_SCHEMA))

    shared = asked(chunks.mapInPandas(name_places, MESSAGE_SCHEMA), _find_shared)
    compared = asked(_with_chunks(chunks, [shared]).applyInPandas(name_suspects, MESSAGE_SCHEMA), _compare)
    further = asked(_with_chunks(chunks, [shared, compared]).applyInPandas(name_open, MESSAGE_SCHEMA), _compare)
    return _with_chunks(chunks, [shared, compared, further]).applyInPandas(
        cut, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")
