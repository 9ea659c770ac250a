import hashlib
import random
from collections import defaultdict

import pytest

from rowtide.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute(conversations):
    """Every node of a trie of {conversation id: [(role, text), ...]}, by counting all prefixes."""
    members, ends, children = defaultdict(set), defaultdict(set), defaultdict(set)
    for c, turns in conversations.items():
        ends[tuple(turns)].add(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))

    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children.get(node, ())), leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, sorted(ends.get(node, ())))).encode()).hexdigest())
                  for node, own in members.items())


def found(df):
    return sorted(tuple(-1 if x is None else x for x in r) for r in df.collect())


def made_up(n, seed):
    """Conversations of few different turns, so that openings, whole conversations and long runs repeat."""
    rng = random.Random(seed)
    out = {}
    for c in range(n):
        length = rng.choice([1, 2, 3, 3, 4, 6, 40 if c % 50 == 0 else 5])
        out[c] = [(rng.choice(["user", ""]), rng.choice(["a", "é", "", "long text"])) if rng.random() < 0.4 else ("user", "a") for _ in range(length)]
    return out


@pytest.mark.parametrize("cells", [prefixes.BLOCK_CELLS, 60, 1])
def test_against_all_prefixes(spark, cells):
    talks = made_up(700, 5)
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "nobody", "x"))
    random.Random(1).shuffle(rows)
    talks |= {5000: [], 5001: []}
    ids = spark.createDataFrame([(c,) for c in talks] + [(5000,), (None,)], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found(prefixes.conversation_trie(turns, ids, cells)) == brute(talks)


def test_ids_of_one_path_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "IDS_TOGETHER", 3)
    talks = {c: [("user", "same")] for c in [*range(95, 120), 7, 1002]}
    turns = spark.createDataFrame([(c, 0, "user", "same", "") for c in talks], SCHEMA)
    assert found(prefixes.conversation_trie(turns)) == brute(talks)


def test_no_conversations(spark):
    assert prefixes.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    only = spark.createDataFrame([(3,)], "conv_id long")
    assert found(prefixes.conversation_trie(spark.createDataFrame([], SCHEMA), only)) == brute({3: []})
