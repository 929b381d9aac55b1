"""The prefix tree of conversations against a plain tree of tuples."""

import hashlib
import random
import re
from collections import defaultdict

from eventide.llm import prefix_tree as trees
from eventide.llm.prefix_tree import end_digests, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth string, shard string"


def turns_of(conversations):
    """Rows of made-up conversations, with extra columns whose names clash with the tree's own."""
    return [(c, n, role, text, "k", None, "s") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]


def plain_tree(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].append((c, len(turns) == d))
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c, over in sorted(members[node]) if over)
        parent = min(members[node[:-1]])[0] if node else None
        rows.append((min(members[node])[0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(rows)


def found_tree(turns, conversations=None):
    tree = prefix_tree(turns, conversations)
    rows = tree.nodes.join(end_digests(tree.ends), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return sorted(map(tuple, rows.collect()))


def test_tree_over_many_small_shards(spark, monkeypatch):
    rng = random.Random(3)
    say = [("user", "hello there"), ("assistant", "hi"), (None, None), ("user", ""), ("", "a\tb\nc"), ("user", "é  ü")]
    conversations = {c: [rng.choice(say[:3 + c % 4]) for _ in range(rng.randrange(6))] for c in range(-40, 300, 3)}
    conversations |= {1000 + c: [say[0], say[1]] for c in range(60)}  # one conversation held over and over
    conversations[5000] = [rng.choice(say) for _ in range(3000)]
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(turns_of(conversations), SCHEMA)
    assert found_tree(turns, everyone) == plain_tree(conversations)
    shard = [(c, [(repr(t).encode(), 1) for t in turns]) for c, turns in sorted(conversations.items())]
    assert sum(len(n[-1]) for n in trees.shard_nodes(shard)) == len(conversations)


def test_turn_order_nulls_and_repeats(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, "user", "b"), (1, 1, "user", "b"), (None, 0, "user", "x"),
            (2, 0, "user", "a"), (2, 1, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert found_tree(turns) == plain_tree({1: [("user", x) for x in "abbc"], 2: [("user", x) for x in "ab"]})


def test_shards_are_bounded():
    import pandas as pd
    batch = pd.DataFrame({"conv_id": [i // 3 for i in range(30_000)], "digest": [b"x"] * 30_000, "words": [1] * 30_000})
    shards = list(trees._shards(iter([batch])))
    assert sum(map(len, shards)) == 10_000 and max(map(len, shards)) <= trees.SHARD_CONVERSATIONS


def test_no_conversation(spark):
    assert found_tree(spark.createDataFrame([], SCHEMA)) == []
