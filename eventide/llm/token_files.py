"""Token ids of a corpus in packed binary files.

Files are Parquet, one row per block of whole documents:

======================  ====================================================
``shard``, ``block``    place of the block in the corpus; documents ascend by
                        doc_id over shards, blocks and places in a block
``first``               ids in the shard before this block
``doc_ids``             the documents of the block
``lengths``             ids of each document, end id included
``first_words``         each document's first word in ``words``
``words``               64-bit little-endian words, see :mod:`.packing`
``escaped``             values too wide for a word, 64 bits each
======================  ====================================================

A block decodes with a few vector operations, and one document of it alone by
its first word. Spark's writer commits the files, so a lost executor or a task
run twice leaves neither gaps nor repeats.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .packing import pack, unpack
from .tables import sized, stored

BLOCK_IDS = 1 << 19
#: Texts encoded at once: the more, the fewer words are looked up again.
GROUP_CHARACTERS = 4_000_000
FILE_SCHEMA = ("shard int, block int, first long, doc_ids array<long>, lengths array<long>, "
               "first_words array<long>, words binary, escaped binary")


class KnownIds:
    """Strings with the token ids of each, in a few flat arrays."""

    def __init__(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.empty(0, dtype=np.uint32)
        self.begin = np.zeros(1, dtype=np.int64)

    def add(self, strings: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.place.update(zip(strings, range(len(self.place), len(self.place) + len(strings))))
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids])

    def places(self, strings: list[str]) -> np.ndarray:
        """The place of each string, -1 for unknown ones."""
        return np.fromiter(map(self.place.get, strings, repeat(-1)), dtype=np.int64, count=len(strings))

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids at these places in one array, and where those of each place begin and end."""
        found = pa.LargeListArray.from_arrays(self.begin, self.ids).take(pa.array(places))
        return found.flatten().to_numpy(), found.offsets.to_numpy() - found.offsets[0].as_py()


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), dtype=np.uint32), np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))


class CachingEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never merges over a space that a word follows, so a text's ids are those of the parts
    between such spaces; and inside a part it never merges from letters to digits or marks. Arrow finds the distinct parts, and only
    new pieces of new parts reach the tokenizer's model. Characters that Unicode versions might class differently, and texts that name a
    special token, take the tokenizer's own way through whole parts or texts. What was seen is kept up to a number of characters.
    """

    CUT = re.compile(r" (?=\S)")
    PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+| ?[0-9]+| ?[^\sA-Za-z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|\s+(?!\S)|\s+")
    PLAIN = re.compile(r"[\n!-~\u00c0-\u024f]+")
    FIRST = "\U0010ffff"  # before the first part of a text, which has no space before it
    MOST_CHARACTERS = 6_000_000

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.need_whole = [self.FIRST, *special]
        # The model reads bytes as characters: printable ones as they are, the others from U+0100 up.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.shown = {b: b for b in shown} | {b: 256 + n for n, b in enumerate(sorted(set(range(256)).difference(shown)))}
        vocabulary = self.tokenizer.get_vocab()
        self.has_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.has_space[[i for token, i in vocabulary.items() if token.startswith(chr(self.shown[32]))]] = True
        self._forget()

    def _forget(self) -> None:
        self.size = 0
        self.pieces, self.parts = KnownIds(), KnownIds()

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain_ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of parts without a space in them, and how many each part has."""
        pieces = self.PIECES.findall(" " + " ".join(parts))  # each part begins with the only piece that has a space
        places = self.pieces.places(pieces)
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            new = list({pieces[i] for i in unknown.tolist()})
            shown = "\0".join(new).encode().decode("latin-1").translate(self.shown).split(chr(self.shown[0]))
            tokenize = self.tokenizer.model.tokenize
            self.pieces.add(new, *_flat([[t.id for t in tokenize(p)] for p in shown]))
            places[unknown] = self.pieces.places([pieces[i] for i in unknown.tolist()])
        ids, _ = self.pieces.take(places)
        return ids, np.diff(np.append(np.flatnonzero(self.has_space[ids]), len(ids)))

    def _places(self, parts: list[str]) -> np.ndarray:
        """Places of the distinct ``parts``; those not seen yet are encoded first."""
        places = self.parts.places(parts)
        unknown = np.flatnonzero(places < 0)
        new = [parts[i] for i in unknown.tolist()]
        self.size += sum(map(len, new))
        if self.size > self.MOST_CHARACTERS:
            self._forget()
            new, unknown, self.size = parts, np.arange(len(parts)), sum(map(len, parts))
        plain = list(filter(self.PLAIN.fullmatch, new))
        if plain:
            self.parts.add(plain, *self._plain_ids(plain))
        if len(plain) < len(new):
            rest = list(set(new).difference(plain))
            self.parts.add(rest, *_flat(self._whole([p[1:] if p.startswith(self.FIRST) else " " + p for p in rest])))
        places[unknown] = self.parts.places(new)
        return places

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer itself gives them."""
        whole = [i for i, t in enumerate(texts) if any(map(t.__contains__, self.need_whole))]
        marked = pa.array([self.FIRST + t if t else "" for t in texts], type=pa.large_string())
        parts = pc.split_pattern(marked, " ")
        coded = parts.flatten().dictionary_encode()
        distinct, at, ends = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), parts.offsets.to_numpy()[1:] - parts.offsets.to_numpy()[0]
        if any(not c or c.isspace() for c in pc.utf8_slice_codeunits(coded.dictionary, 0, 1).unique().to_pylist()):  # a space before a space, or at an end, cuts nothing
            lists = [self.CUT.split(t) if t else [] for t in marked.to_pylist()]
            coded = pa.array(list(chain.from_iterable(lists)), type=pa.large_string()).dictionary_encode()
            distinct, at, ends = coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.cumsum(list(map(len, lists)), dtype=np.int64)
        known = self._places(distinct)
        ids, places = self.parts.take(known[at])
        found = np.split(ids, places[ends])[:-1]
        for i, own in zip(whole, self._whole([texts[i] for i in whole])):
            found[i] = np.array(own, dtype=np.uint32)
        del marked, parts, coded
        pa.default_memory_pool().release_unused()  # many workers share a machine's memory
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> CachingEncoder:
    """One encoder for all tasks that a Python worker runs, so that known words carry over."""
    return CachingEncoder(tokenizer_json)


def _groups(batches: Iterator[pd.DataFrame], characters: int) -> Iterator[tuple[list, list[str]]]:
    """Documents in order, in groups of about so many characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
            ids.append(None if doc_id is pd.NA else int(doc_id))
            texts.append(text or "")
            size += len(texts[-1])
            if size >= characters:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _blocks(doc_ids: list, encoded: list[np.ndarray]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Encoded documents in order, in blocks of about ``BLOCK_IDS`` ids."""
    block = np.cumsum(list(map(len, encoded))) // BLOCK_IDS
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(encoded)]
    for a, b in zip(cuts, cuts[1:]):
        yield doc_ids[a:b], encoded[a:b]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id``, and write the files to the new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents are written
    in ascending doc_id order, null ids first and repeated ids in any order among themselves.
    A null text has only the end id. ``tokenizer_file`` is a byte-level BPE tokenizer for the
    ``tokenizers`` library; it is read on the driver and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        shard, first = TaskContext.get().partitionId(), 0
        blocks = chain.from_iterable(_blocks(ids, encoder.encode(texts)) for ids, texts in _groups(batches, GROUP_CHARACTERS))
        for block, (doc_ids, found) in enumerate(blocks):
            ids = [np.append(x, np.uint32(end_id)) for x in found]
            words, escaped, first_words = pack(ids)
            yield pd.DataFrame({
                "shard": [shard], "block": [block], "first": [first], "doc_ids": [doc_ids],
                "lengths": [[len(x) for x in ids]], "first_words": [first_words],
                "words": [words.astype("<u8").tobytes()], "escaped": [escaped.astype("<u8").tobytes()]})
            first += sum(map(len, ids))

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInPandas(encode, FILE_SCHEMA).write.parquet(path))


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files in ``path`` and describe each document's ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (end id
    included) and ``ids_crc32`` (CRC-32 of its ids as little-endian 32-bit numbers).
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                docs = unpack(np.frombuffer(b.words, "<u8"), np.frombuffer(b.escaped, "<u8"), b.first_words, b.lengths)
                yield pd.DataFrame({
                    "shard": b.shard, "doc_id": pd.array(b.doc_ids, dtype="Int64"),
                    "start": b.first + np.cumsum(b.lengths) - b.lengths, "n_tokens": b.lengths,
                    "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in docs]})

    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = (blocks.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
              .groupBy("shard").agg(F.sum("n").alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("before")))
    found = blocks.mapInPandas(describe, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return (found.join(sized(stored(shards), 1_000_000), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
