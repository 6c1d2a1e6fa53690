import hashlib
import random
import re

import pytest

from cinerank.llm.prefixes import prefix_tree

TURN = "conv_id long, turn long, role string, text string"


def brute_tree(conversations):
    """Every node from all prefixes of all conversations ``{id: [(role, text), ...]}``."""
    members = {}
    for one, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(one)

    def below(node):
        return [other for other in members if other[:len(node)] == node]

    out = set()
    for node, own in members.items():
        ends = [c for c in sorted(own) if len(conversations[c]) == len(node)]
        inner = [len(x) for x in below(node)]
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                 inner.count(len(node) + 1),
                 sum(not any(len(y) > len(x) for y in below(x)) for x in below(node)),
                 sum((len(members[x]) - 1) * len(re.findall(r"[^ \t-\r]+", x[-1][1])) for x in below(node) if x),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def made_conversations(seed, n, depth):
    """Made-up turns from a tiny vocabulary, so that many conversations begin alike."""
    rng = random.Random(seed)
    return {i: [(rng.choice(["user", "assistant"]), rng.choice(["", "a b", "c", "d e f"]))
                for _ in range(rng.choice([0, 1, 2, 3, depth]))] for i in range(n)}


@pytest.mark.parametrize("seed, n, depth, shard_rows", [(1, 150, 5, 8192), (2, 150, 5, 8), (3, 80, 30, 10)])
def test_tree_equals_all_prefixes(spark, seed, n, depth, shard_rows):
    conversations = made_conversations(seed, n, depth)
    conversations |= {1000 + i: conversations[7] for i in range(60)}  # one very common conversation
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, TURN).repartition(5), ids, shard_rows).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute_tree(conversations)


def test_odd_turns(spark):
    """Null turns come first, null texts are empty, repeated rows stay, rows without an id go."""
    rows = [(1, 0, "user", "x"), (1, None, None, None), (2, 5, "", ""), (2, 9, "user", "x"), (2, 9, "user", "x"),
            (None, 0, "user", "x")]
    found = prefix_tree(spark.createDataFrame(rows, TURN + "").selectExpr("*", "'y' as node", "1 as n")).collect()
    one, two = [("", ""), ("user", "x")], [("", ""), ("user", "x"), ("user", "x")]
    assert set(map(tuple, found)) == brute_tree({1: one, 2: two})
    assert prefix_tree(spark.createDataFrame([], TURN)).count() == 0


def test_one_very_long_conversation(spark):
    turns = spark.range(30_000).selectExpr("5 as conv_id", "id as turn", "'user' as role", "cast(id as string) as text")
    tree = prefix_tree(turns.unionByName(spark.createDataFrame([(4, 0, "user", "0")], TURN)), shard_rows=8)
    assert tree.count() == 30_001
    assert tuple(tree.where("depth = 1").first())[:7] == (4, 1, 4, 2, 1, 1, 1)
