"""Repeated passages against a dictionary of all strings."""

import random

import pytest

from eventide.llm import repeats
from tests.llm.samples import odd_rows, prose, table


def expected(rows, length=repeats.LENGTH):
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in texts:
        for at in range(len(b) - length + 1):
            s = b[at:at + length]
            first[s] = min(first.get(s, i), i)
    found = []
    for i, b in texts:
        gone = bytearray(len(b))
        for at in range(len(b) - length + 1):
            if first[b[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        found.append((None if i == float("inf") else i, len(b), bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(found, key=repr)


def found(df):
    return sorted(((r.doc_id, r.n_bytes, bytes(r.kept)) for r in df.collect()), key=repr)


def test_every_shift_is_covered():
    cover = repeats.COVER
    assert {(a - b) % repeats.PERIOD for a in cover for b in cover} == set(range(repeats.PERIOD))


@pytest.mark.parametrize("chunk_bytes", [1, 700, 1 << 20])
def test_matches_all_strings(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(chunk_bytes)
    passages = [prose(rng, 14) for _ in range(6)]
    rows = odd_rows() + [(100 + i, "".join(rng.choice([p, p[rng.randrange(40):], prose(rng, 4)]) for p in rng.choices(passages, k=4)))
                         for i in range(40)]
    rows += [(200, "x" + "q" * 49), (201, "q" * 49), (202, "q" * 50), (203, "r" * 7 + "q" * 50 + "s")]
    df = repeats.repeated_passages(table(spark, rows))
    assert found(df) == expected(rows)
    for r in df.collect():
        assert r.n_bytes - len(r.kept) == sum(e - s for s, e in zip(r.starts, r.ends))


def test_only_pieces_seen_twice_are_named_in_full():
    rng = random.Random(5)
    texts = [prose(rng, 400).encode(), rng.randbytes(20_000).replace(b"\xff", b"x")]
    chunk = repeats.Chunk([1, 2], [len(t) for t in texts], b"".join(texts))
    asked = chunk.places(3)
    assert sum(len(p) for _, p in asked) <= 4 * chunk.cover.sum()
    alone = {k: bytes(-(-len(p) // 32)) for k, p in asked}
    begin = chunk.begin[1]
    assert not (chunk.suspects(3, alone).at >= begin).any()
    everywhere = {k: b"\xff" * len(p) for k, p in alone.items()}
    assert len(chunk.suspects(3, everywhere).at) == chunk.cover.sum()


def test_empty_table(spark):
    assert repeats.repeated_passages(table(spark, [])).collect() == []
