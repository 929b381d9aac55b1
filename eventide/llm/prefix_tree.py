"""Prefix tree of conversations: which openings they share, and what sharing them saves.

A node is a sequence of first turns that at least one conversation starts with. The
tree is built from *vertical bitmaps*. Conversations are cut into shards of
neighbouring ids, and each shard has one bitset per (place, turn), with a bit for every
conversation that has this turn at this place. Intersecting a node's bitset with those
of the next place gives its children; counting bits gives its conversations; and the
bitset of conversations that are over at this place gives those that end here.

Shards hold a bounded number of turns however often an opening occurs, so a popular one
is spread over all of them. The nodes of all shards are then merged by a digest of their
turns. Sums over subtrees also come from the shards: a node is counted in the one shard
that holds its smallest conversation, and the shards' sums add up.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 16
ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"

SHARD_NODES = ("shard long, node int, parent int, key binary, depth int, words long, n_convs long, least long, "
               "grows boolean, ends array<long>")


@dataclass
class PrefixTree:
    """``nodes`` has one row per node. ``ends`` has the conversations that end at each node,
    in pieces: ``key`` (the node), ``first`` (smallest id of the piece) and ``conv_ids``."""

    nodes: DataFrame
    ends: DataFrame


def _digested(turns: DataFrame) -> DataFrame:
    """Turns without their texts: a digest of role and text, and the number of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[int, list[tuple[bytes, int]]]]]:
    """Whole conversations in order of id, in lists of bounded size; a longer conversation is alone."""
    shard, size = [], 0
    for batch in batches:
        for conv_id, digest, words in zip(batch["conv_id"], batch["digest"], batch["words"]):
            if not shard or shard[-1][0] != conv_id:
                if len(shard) == SHARD_CONVERSATIONS or size >= SHARD_TURNS:
                    yield shard
                    shard, size = [], 0
                shard.append((int(conv_id), []))
            if digest is not None:
                shard[-1][1].append((bytes(digest), int(words)))
                size += 1
    if shard:
        yield shard


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(shard: list[tuple[int, list[tuple[bytes, int]]]]) -> list[tuple]:
    """The nodes of one shard, each after its parent (columns of ``SHARD_NODES`` from ``node``)."""
    postings: dict[tuple[int, bytes | None], int] = defaultdict(int)
    for i, (_, turns) in enumerate(shard):
        for place, (digest, _) in enumerate(turns):
            postings[place, digest] |= 1 << i
        postings[len(turns), None] |= 1 << i
    found, open_nodes = [], [(-1, ROOT, 0, 0, (1 << len(shard)) - 1)]
    while open_nodes:
        parent, key, depth, words, members = open_nodes.pop()
        node, over = len(found), members & postings.get((depth, None), 0)
        rest = members ^ over
        found.append((node, parent, key, depth, words, members.bit_count(), shard[(members & -members).bit_length() - 1][0],
                      bool(rest), [shard[i][0] for i in _members(over)]))
        while rest:
            digest, size = shard[(rest & -rest).bit_length() - 1][1][depth]
            child = rest & postings[depth, digest]
            rest ^= child
            open_nodes.append((node, hashlib.md5(key + digest).digest(), depth + 1, size, child))
    return found


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number = TaskContext.get().partitionId() << 32
    names = [c.split()[0] for c in SHARD_NODES.split(", ")[1:]]
    for shard in _shards(batches):
        nodes = pd.DataFrame(shard_nodes(shard), columns=names)
        nodes.insert(0, "shard", number)
        yield nodes
        number += 1


def _add_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """Sums over the subtrees of one shard; nodes whose smallest conversation is elsewhere count there."""
    nodes = nodes.sort_values("node", ignore_index=True)
    own = nodes["least"] == nodes["conv_id"]
    parents = nodes["parent"].tolist()
    children = [0] * len(nodes)
    leaves = (own & ~nodes["grows"]).astype(int).tolist()
    saved = (nodes["n_convs"] * nodes["words"] - own * nodes["words"]).tolist()
    for node in range(len(nodes) - 1, 0, -1):
        parent = parents[node]
        children[parent] += int(own[node])
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
    least = nodes["conv_id"].to_numpy()
    nodes["parent_conv_id"] = pd.array([None if p < 0 else least[p] for p in parents], dtype="Int64")
    return nodes.assign(n_children=children, n_leaves=leaves, saved_tokens=saved)[
        ["key", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The prefix tree of the conversations in ``turns``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are ordered by ``turn``, null first, and equal ones by a digest of their content. A null
    role or text is empty; a row without ``conv_id`` belongs to no conversation and is left out. Repeated
    rows are turns of their own. ``conversations`` may name (in ``conv_id``) conversations
    without any turn. Without conversations there is no node, not even a root.

    Nodes have ``key`` (digest of their turns), ``depth`` (0 for the root), ``conv_id`` (smallest
    conversation starting with these turns), ``parent_conv_id`` (that of the parent), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree) and ``saved_tokens``: the
    words that need no second reading when every node of the subtree is read once.
    """
    rows = _digested(turns)
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(),
                                allowMissingColumns=True)
    pieces = stored(rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
                    .select("conv_id", "digest", "words").mapInPandas(_index, SHARD_NODES))
    same = Window.partitionBy("key")
    merged = pieces.drop("ends").withColumns({"conv_id": F.min("least").over(same), "grows": F.max("grows").over(same)})
    sums = merged.groupBy("shard").applyInPandas(
        _add_up, "key binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    nodes = sums.groupBy("key").agg(
        *[F.min(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    return PrefixTree(nodes, pieces.where(F.size("ends") > 0).select("key", F.element_at("ends", 1).alias("first"), F.col("ends").alias("conv_ids")))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Pieces of one node are read one after the other, so a node where very many conversations
    end needs no more memory than any other.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, sha = None, None
        for batch in batches:
            done = []
            for piece_key, conv_ids in zip(batch["key"], batch["conv_ids"]):
                text = ",".join(map(str, conv_ids)).encode()
                if piece_key == key:
                    sha.update(b"," + text)
                else:
                    if sha:
                        done.append((key, sha.hexdigest()))
                    key, sha = piece_key, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if sha:
            yield pd.DataFrame([(key, sha.hexdigest())], columns=["key", "ends_sha256"])

    return (ends.repartition("key").sortWithinPartitions("key", "first").select("key", "conv_ids")
            .mapInPandas(digest, "key binary, ends_sha256 string"))
