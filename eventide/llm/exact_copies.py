"""Exact de-duplication of whole texts, with a Bloom filter in front of the shuffle.

Most texts of a corpus occur once, so shuffling every hash to find the few
that repeat is mostly wasted. Two passes over the stored hashes avoid it:

1. every hash takes two places of a Bloom filter. Each partition sends the places
   that its hashes take, four bytes for each, and those taken more than once in all
   are kept as bitmaps;
2. a hash with a place outside those bitmaps is certainly unique and passes
   straight through; the others are grouped by their full hash.

The filter can only err by letting a unique hash through to the grouping, so
results are exact whatever its size. It grows with the corpus, by one to two bytes
a text, and is divided into pages by hash. The second pass looks at as many pages at a time
as fit into ``max_filter_bytes``, and at the hashes that belong to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

#: Largest page of the filter. About two million texts share one, which a single task merges.
PAGE_BITS = 1 << 24


def _places(digests: list[bytes], pages: int, page_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The page of each digest, and its two places there. Both counts are powers of two."""
    numbers = np.frombuffer(b"".join(digests), dtype="<u4").reshape(-1, 8)
    return numbers[:, 0] & np.uint32(pages - 1), numbers[:, 1:3] & np.uint32(page_bits - 1)


def shared_places(digests: DataFrame, pages: int, page_bits: int) -> DataFrame:
    """For each ``page``, a ``bitmap`` of the places that more than one ``digest`` takes."""
    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_places(batch["digest"].to_pylist(), pages, page_bits) for batch in batches]
        if not found:
            return
        page = np.concatenate([p for p, _ in found]).astype(np.int64)
        keys = np.sort(((page * page_bits)[:, None] + np.concatenate([at for _, at in found])).ravel())
        # A place taken many times is sent twice, which says as much.
        keys = keys[np.append([True, True], keys[2:] != keys[:-2])[:len(keys)]]
        cuts = np.flatnonzero(np.diff(keys // page_bits)) + 1
        for part in np.split(keys, cuts):
            if len(part):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part[0] // page_bits]), pa.array([(part % page_bits).astype("<u4").tobytes()])], ["page", "places"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        places, times = np.unique(np.frombuffer(b"".join(rows["places"]), dtype="<u4"), return_counts=True)
        bits = np.zeros(page_bits, dtype=bool)
        bits[places[times > 1]] = True
        return pd.DataFrame({"page": rows["page"].iloc[:1], "bitmap": [np.packbits(bits, bitorder="little").tobytes()]})

    return (digests.select("digest").mapInArrow(taken, "page long, places binary")
            .groupBy("page").applyInPandas(merge, "page long, bitmap binary"))


def mark_suspects(digests: DataFrame, max_filter_bytes: int) -> DataFrame:
    """``digests`` with ``suspect``: true for every ``digest`` that occurs more than once, and for few others."""
    bits = max(64, 1 << (8 * digests.count()).bit_length())
    page_bits = min(bits, PAGE_BITS, max(8, 1 << ((8 * max_filter_bytes).bit_length() - 1)))
    pages = bits // page_bits
    at_once = min(pages, max(1, 8 * max_filter_bytes // page_bits))
    bitmaps = stored(shared_places(digests, pages, page_bits))

    def marked(first: int) -> DataFrame:
        filled = np.zeros((at_once, page_bits // 8), dtype=np.uint8)
        for page, bitmap in bitmaps.where(F.col("page").between(first, first + at_once - 1)).toLocalIterator():
            filled[page - first] = np.frombuffer(bitmap, dtype=np.uint8)
        held = digests.sparkSession.sparkContext.broadcast(filled)

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                page, places = _places(batch["digest"].to_pylist(), pages, page_bits)
                here = (page >= first) & (page < first + at_once)
                page, places = page[here, None] - np.uint32(first), places[here]
                suspect = ((held.value[page, places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=1)
                yield batch.filter(pa.array(here)).append_column("suspect", pa.array(suspect))

        found = stored(digests.mapInArrow(look_up, "doc_id long, digest binary, suspect boolean"))
        held.destroy()
        return found

    return reduce(DataFrame.union, [marked(first) for first in range(0, pages, at_once)])


def exact_copies(docs: DataFrame, max_filter_bytes: int = 128 << 20) -> DataFrame:
    """Which document stays of each group of equal texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    are equal when they are identical byte for byte; a null text counts as the
    empty text. Of equal texts the row with the largest ``doc_id`` stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the doc_id that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex).
    Repeated rows of one doc_id are each counted and share their ``kept``; a
    null doc_id loses to any other. An empty table gives an empty result.
    """
    digests = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                 F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest")))
    marked = mark_suspects(digests, max_filter_bytes)
    shuffled = marked.where("suspect").select("doc_id", "digest")
    groups = stored(shuffled.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                                   F.count(F.lit(1)).alias("group_size")))
    alone = marked.where("not suspect").select("doc_id", "digest", F.col("doc_id").alias("keep_id"),
                                               F.lit(1).cast("long").alias("group_size"))
    return (shuffled.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size").union(alone)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
