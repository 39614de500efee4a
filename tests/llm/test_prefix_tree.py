"""The tree of shared beginnings against one built from every prefix; all chats are made up for the
tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from incidentflow.llm import queries


def every_prefix(chats):
    members = defaultdict(list)
    for key, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, keys in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(keys) - 1) * len(node[-1][1].encode()) if node else 0
    for node, keys in members.items():
        ends = ",".join(str(key) for key in sorted(keys) if len(chats[key]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(keys), len(node), parent, len(keys), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()


def made_up():
    draw = random.Random(5)
    chats = {key: [(draw.choice(["user", ""]), draw.choice(["a", "é", ""])) for _ in range(draw.randrange(6))] for key in range(-5, 300)}
    chats |= {key: [("user", "hello"), ("assistant", "hi")] for key in range(300, 500)}
    return chats | {500: [("user", "hello")], 501: [("user", str(k)) for k in range(60)], 502: [("user", str(k)) for k in range(59)]}


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_nodes_of_any_partitioning(spark, partitions):
    chats = made_up()
    rows = [(key, None if k == 0 else k, role or None, text or None, "x") for key, turns in chats.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(key,) for key in [*chats, 3, None]], "conv_id long")
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = queries.conversation_prefixes(turns, ids).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert Counter(map(tuple, got)) == Counter(every_prefix(chats))


def test_no_conversations_have_no_tree(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.conversation_prefixes(turns, turns.select("conv_id")).count() == 0
