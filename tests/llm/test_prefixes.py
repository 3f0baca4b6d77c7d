"""The prefix trie against a plain one in Python, on small made-up conversations."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from lakeshelf.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, block string, key string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        words = len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(inside) - 1) * words
            leaves[node[:depth]] += not children[node]
    return [(min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, inside in members.items()]


def nodes(spark, rows):
    found = prefixes.prefix_nodes(prefixes.turn_digests(spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)))
    assert found.columns == COLUMNS
    return Counter(map(tuple, found.collect()))


def test_equals_a_plain_trie(spark):
    rnd = random.Random(5)
    conversations = {c: [(rnd.choice(["user", "bot"]), rnd.choice(["", "hello there", "a b\tc", "no"])) for _ in range(rnd.randint(1, 3))]
                     for c in rnd.sample(range(-50, 5000), 60)}
    long = [("user", f"turn {i} of a long talk") for i in range(23)]
    conversations |= {7001: long, 7002: long[:22], 7003: long, 7004: long[:8], 7005: long[:9] + [("bot", "other")]}
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    rnd.shuffle(rows)
    assert nodes(spark, rows) == Counter(plain_trie(conversations))


def test_nulls_repeats_and_ids(spark):
    rows = [(1, 5, "user", "second"), (1, None, None, None), (2, 0, "", ""), (2, 1, "user", "second"),
            (3, 0, "user", "again"), (3, 0, "user", "again"), (None, 0, "user", "nobody")]
    want = {1: [("", ""), ("user", "second")], 2: [("", ""), ("user", "second")], 3: [("user", "again")] * 2}
    assert nodes(spark, rows) == Counter(plain_trie(want))


def test_role_and_text_are_told_apart(spark):
    assert sum(nodes(spark, [(1, 0, "ab", "c"), (2, 0, "a", "bc")]).values()) == 3


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(4, None, None, None), (9, None, None, None), (9, 0, b"x", 3)],
                                  "conv_id long, turn long, digest binary, words int")
    ends = [hashlib.sha256(x).hexdigest() for x in (b"4", b"9")]
    assert Counter(map(tuple, prefixes.prefix_nodes(turns).collect())) == Counter([(4, 0, None, 2, 1, 1, 0, ends[0]), (9, 1, 4, 1, 0, 1, 0, ends[1])])


@pytest.mark.parametrize("rows", [[], [(None, 0, "user", "nobody")]])
def test_no_conversations_give_no_nodes(spark, rows):
    assert not nodes(spark, rows)
