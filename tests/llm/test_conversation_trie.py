"""The conversation trie against one built node by node, on made-up turns."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from basketlake.llm import conversation_trie
from basketlake.llm.conversation_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, n_convs int"


def expected(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(x) == len(node) + 1 for x in below),
                    sum(not any(y[:len(x)] == x and len(y) > len(x) for y in below) for x in below),
                    sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_conversations():
    rng = random.Random(5)
    texts = ["hi", "hello there", "", "a b  c\td", "what is this", "ok \x0b fine", "日本 語"]
    out = {k * 3: [(rng.choice(["user", "assistant"]), rng.choice(texts[:3])) for _ in range(rng.randrange(6))]
           for k in range(150)}
    out |= {1000 + k: [("user", "same"), ("assistant", "copy of it")] for k in range(60)}
    return out | {2000 + k: [("user", "same"), ("assistant", "copy of it"), ("user", str(k))] for k in range(9)}


@pytest.mark.parametrize("chunk", [1 << 18, 7])
def test_nodes_equal_those_built_one_by_one(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversation_trie, "CHUNK_TURNS", chunk)
    held = made_up_conversations()
    turns = [(c, None if t == 0 else t, r, x or None, 1, 1) for c, own in held.items() for t, (r, x) in enumerate(own)]
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in held] + [(None,)], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(turns + [(None, 1, "user", "x", 1, 1)], TURNS).repartition(5), ids)
    assert sorted(map(tuple, found.collect()), key=str) == expected(held)


def test_only_empty_conversations_and_none(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    found = prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id bigint")).collect()
    assert list(map(tuple, found)) == expected({4: [], 2: []})
