"""Exact copies, SimHash groups and benchmark leaks against plain comparisons."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from eventide.llm.contamination import contained_items
from eventide.llm.exact_copies import exact_copies, mark_suspects
from eventide.llm.simhash import _file_by_segment, fingerprint_links, near_duplicates
from eventide.llm.links import components
from eventide.llm.tables import stored
from tests.llm.samples import odd_rows, table


def test_exact_copies(spark):
    rows = odd_rows()
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    want = []
    for t, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(t.encode()).hexdigest()) for i in ids]
    assert sorted(map(tuple, exact_copies(table(spark, rows)).collect()), key=repr) == sorted(want, key=repr)
    in_passes = exact_copies(table(spark, rows), max_filter_bytes=8)
    assert sorted(map(tuple, in_passes.collect()), key=repr) == sorted(want, key=repr)
    assert exact_copies(table(spark, [])).collect() == []


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 1 << 9])
def test_suspects_hold_all_repeated_digests(spark, max_filter_bytes):
    ids = [*range(2000), *range(0, 2000, 10), *[7] * 500]
    digests = (spark.createDataFrame([(i,) for i in ids], "doc_id long").repartition(5)
               .withColumn("digest", F.unhex(F.sha2(F.col("doc_id").cast("string"), 256))))
    found = mark_suspects(stored(digests), max_filter_bytes).groupBy("doc_id", "suspect").count().collect()
    repeated = {*range(0, 2000, 10), 7}
    assert sum(r["count"] for r in found) == len(ids) and len(found) == 2000
    suspects = {r.doc_id for r in found if r.suspect}
    assert repeated <= suspects and len(suspects - repeated) < 200


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, reach=4):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= reach:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {p: find(p) for p in prints}


def test_near_duplicates(spark):
    rows = [(i, t) for i, t in odd_rows() if i is not None]
    prints = {i: plain_fingerprint(t) for i, t in dict(rows).items() if i != 5}
    found = [r for r in near_duplicates(table(spark, [r for r in rows if r[0] != 5])).collect()]
    group = plain_groups(set(prints.values()))
    heads = {}
    for i, p in sorted(prints.items()):
        heads.setdefault(group[p], i)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{p:016x}", heads[group[p]]) for i, p in prints.items()}
    assert near_duplicates(table(spark, [])).collect() == []


def test_near_fingerprints_meet_in_few_entries():
    """All ways to share up to four flipped bits between the segments, on even and odd values."""
    rng = np.random.default_rng(5)
    for flips in range(5):
        for low in range(flips + 1):
            for a in [0, 1 << 32, *(int(v) for v in rng.integers(1 << 62, size=40))]:
                bits = [*rng.choice(32, low, replace=False), *(32 + rng.choice(32, flips - low, replace=False))]
                pair = np.array([a, a ^ sum(1 << int(i) for i in bits)], dtype=np.uint64).view(np.int64)
                filed = pd.concat(_file_by_segment(iter([pd.DataFrame({"fingerprint": pair})])))
                first, second = (set(filed.entry[filed.fingerprint == p]) for p in pair)
                assert first & second and {len(first), len(second)} <= {34, 66}
    every = pd.DataFrame({"fingerprint": rng.integers(1 << 62, size=2000)})
    assert sum(map(len, _file_by_segment(iter([every])))) < 52 * len(every)


def test_crowded_entries_keep_all_links(spark):
    centre = 0x0123456789ABCDEF
    prints = {centre ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(1, 64, 7)} | {centre ^ 0xFFFF << 20}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    df = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    want = plain_groups(prints)
    for crowd in (5, 50, 4096):
        got = {r.node: r.root for r in components(fingerprint_links(df, crowd=crowd)).collect()}
        assert {(a, b) for a in prints for b in prints if want[a] == want[b]} == {
            (a, b) for a in prints for b in prints if got.get(signed[a], signed[a]) == got.get(signed[b], signed[b])}


def test_benchmark_items_in_documents(spark):
    rows = odd_rows() + [(80, "前に書いた。日本の首都はどこですか?答えは東京です。"), (81, "日本の山はどこですか")]
    texts = {i: t for i, t in rows if i is not None}
    items = [(1, " ".join(texts[20].split()[900:930])), (2, "not in any of the documents at all"), (3, None), (4, ""),
             (5, " ".join(texts[20].split()[40:60] + ["other"])), (6, texts[4]),
             (7, " ".join(texts[20].split()[700:703])), (8, "日本の首都はどこですか"), (9, "東京")]
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")

    def shingles(text, lengths=None):
        words = re.findall(r"[\u3040-\u30ff\u4e00-\u9fff]|[^\W_\u3040-\u30ff\u4e00-\u9fff]+", (text or "").lower())
        return {tuple(words[i:i + n]) for n in lengths or [min(len(words), 5)] if n for i in range(len(words) - n + 1)}

    want = set()
    for i in texts:
        held = set().union(*[shingles(t, range(1, 6)) for j, t in rows if j == i])
        want |= {(i, item) for item, t in items if (s := shingles(t)) and len(s & held) >= 0.8 * len(s)}
    assert {(20, 1), (20, 5), (20, 7), (80, 8), (80, 9)} <= want and (81, 8) not in want
    found = contained_items(table(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
