"""Finding benchmark items inside training documents.

An item is contained in a document if the document holds at least
``min_containment`` of the item's distinct five-word shingles; an item of fewer
words is one shingle of its own length. Characters of scripts without spaces
between words count as words. Items are short
and documents long, so the two sets are never similar as a whole, and MinHash
sketches of both would say nothing. Only the short side is sketched:

* Items are partitioned by their number of shingles, and each partition's
  MinHash sketches are as long as its size needs: an item of n shingles keeps
  its ``n - ceil(min_containment * n) + 1`` smallest hashes. A document that
  holds enough of the item then holds at least one hash of the sketch.
* Every document's shingle hashes are looked up in the sketches, which yields
  pairs to check; the pairs are verified by counting the item's shingles that
  the document really holds.

All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import sized, stored


#: Letters, vowel signs, tone marks and digits of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer,
#: Japanese and Chinese. Given as ranges, since looking up the script of every character takes several times as long.
UNSPACED = (r"\x{E01}-\x{E3A}\x{E40}-\x{E4E}\x{E50}-\x{E59}\x{E81}-\x{EDF}\x{1000}-\x{1049}\x{1050}-\x{109D}\x{1780}-\x{17D3}"
            r"\x{17E0}-\x{17E9}\x{3005}-\x{3007}\x{3041}-\x{309F}\x{30A1}-\x{30FA}\x{30FC}-\x{30FF}\x{31F0}-\x{31FF}"
            r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{323AF}")


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case, or single characters of ``UNSPACED``."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    characters = F.split(F.regexp_replace(lower, f"([{UNSPACED}])", " $1 "), rf"[^\p{{L}}\p{{N}}{UNSPACED}]+")
    words = F.when(lower.rlike(r"[\x{E01}-\x{323AF}]"), characters).otherwise(F.split(lower, r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(df: DataFrame, key: str, lengths: Sequence[int]) -> DataFrame:
    """Every shingle of ``text``, repeats included.

    Returns ``key``, ``length``, ``shingle`` (a hash of so many consecutive words) and ``n_words`` of the text.
    """
    hashed = df.select(key, word_hashes(F.col("text")).alias("w")).where("size(w) > 0")
    shifted = [F.slice("w", 1 + i, F.greatest(F.size("w") - F.lit(i), F.lit(0))).alias(f"w{i}") for i in range(max(lengths))]
    rows = hashed.select(key, F.size("w").alias("n_words"), F.inline(F.arrays_zip(*shifted)))
    hashes = {n: F.xxhash64(*[f"w{i}" for i in range(n)]).alias("shingle") for n in lengths}
    if len(hashes) == 1:
        (n, shingle), = hashes.items()
        return rows.where(f"w{n - 1} is not null").select(key, "n_words", F.lit(n).alias("length"), shingle)
    found = [F.when(F.col(f"w{n - 1}").isNotNull(), F.struct(F.lit(n).alias("length"), h)) for n, h in hashes.items()]
    return rows.select(key, "n_words", F.inline(F.array_compact(F.array(*found))))


def item_sketches(items: DataFrame, min_containment: float = 0.8) -> DataFrame:
    """MinHash sketches ``item``, ``size``, ``length``, ``shingle`` of the distinct shingles in ``items``."""
    by_hash = Window.partitionBy("item").orderBy("shingle")
    ranked = items.select("item", "size", "length", "shingle", F.row_number().over(by_hash).alias("rank"))
    return ranked.where(F.col("rank") <= F.col("size") - F.ceil(min_containment * F.col("size") - F.lit(1e-9)) + 1).drop("rank")


def contained_items(docs: DataFrame, benchmark: DataFrame, words: int = 5,
                    min_containment: float = 0.8, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Benchmark items that documents contain.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. Returns one row per pair found: ``doc_id``, ``item_id``, ``shingles``
    (distinct shingles of the item) and ``containment`` (the share of them in the document).
    Null, empty and wordless texts match nothing; an item shorter than a shingle matches
    documents that hold its words in a row. Rows repeated under one id count as one text, and rows
    without an id are ignored.
    """
    item = shingles(benchmark.where("item_id is not null").select(F.col("item_id").alias("item"), "text"), "item", range(1, words + 1))
    own = item.where(F.col("length") == F.least("n_words", F.lit(words))).select("item", "length", "shingle").distinct()
    distinct = stored(own.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("item"))))
    lengths = sorted(r[0] for r in distinct.select("length").distinct().collect()) or [words]
    sketches = sized(stored(item_sketches(distinct, min_containment)), max_broadcast_rows)
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc"), "text")
    pairs = stored(shingles(texts, "doc", lengths).join(sketches, ["length", "shingle"]).select("doc", "item").distinct())
    suspects = texts.join(pairs.select("doc").distinct(), "doc", "left_semi")
    shared = (shingles(suspects, "doc", lengths).join(sized(distinct, max_broadcast_rows), ["length", "shingle"])
              .groupBy("doc", "item", "size").agg(F.count_distinct("shingle").alias("held")))
    return (shared.join(pairs, ["doc", "item"], "left_semi")
            .where(F.col("held") >= min_containment * F.col("size") - 1e-9)
            .select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), F.col("size").alias("shingles"),
                    (F.col("held") / F.col("size")).alias("containment")))
