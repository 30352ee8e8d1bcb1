"""The conversation trie against one that is built from every prefix of every conversation."""

from __future__ import annotations

import hashlib
import random

import pytest

from millrace.llm.conversation_trie import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string, path string, head int"


def _expected(conversations):
    members = {}
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)

    def below(node):
        return [other for other in members if other[: len(node)] == node]

    def row(node):
        children = [n for n in below(node) if len(n) == len(node) + 1]
        leaves = [n for n in below(node) if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        return (members[node][0], len(node), parent, len(members[node]), len(children), len(leaves), saved,
                hashlib.sha256(ends.encode()).hexdigest())

    return sorted(map(row, members), key=str)


def _built(spark, rows, ids=(), **settings):
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    every = spark.createDataFrame([(i, "x") for i in ids], "conv_id long, turn string")
    return sorted((tuple(r) for r in conversation_trie(turns, every, **settings).select(COLUMNS).collect()), key=str)


def _rows(conversations):
    rows = [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    return rows


# Chat turns made up for the test.
TURNS = [("user", "hello"), ("bot", "hello"), ("user", "schön"), ("user", "")]


@pytest.mark.parametrize("container_turns", [1, 6, 20_000])
def test_equals_trie_of_all_prefixes(spark, container_turns):
    rng = random.Random(4)
    conversations = {c: rng.choices(TURNS, k=rng.choice([0, 1, 2, 3, 5])) for c in range(0, 120, 2)}
    # Long shared openings, one of which is a whole conversation, and many copies of one.
    conversations |= {200 + c: [TURNS[0]] * 40 + rng.choices(TURNS, k=c % 4) for c in range(12)}
    conversations |= {1000 + c: TURNS for c in range(30)}
    got = _built(spark, _rows(conversations), conversations, container_turns=container_turns)
    assert got == _expected(conversations)


def test_null_turns_come_first_and_null_texts_are_empty(spark):
    rows = [(1, 5, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 1, "user", None), (None, 0, "user", "x")]
    assert _built(spark, rows) == _expected({1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "")]})


def test_roles_and_texts_keep_apart(spark):
    rows = [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, 0, "a", "b" * 300_000)]
    assert len(_built(spark, rows)) == 4


def test_no_conversations_and_conversations_without_turns(spark):
    assert _built(spark, []) == []
    assert _built(spark, [], [3, 1]) == _expected({1: [], 3: []})
