import hashlib
import random
from collections import defaultdict

import pytest

from marquee.llm.conversation_trie import conversation_trie


def expected(conversations):
    """The trie of ``{conv_id: [(role, text), ...]}``, one prefix at a time."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        parents = {p[:-1] for p in below if p}
        ends = [c for c in convs if len(conversations[c]) == len(prefix)]
        rows.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                  sum(len(p) == len(prefix) + 1 for p in below), sum(p not in parents for p in below),
                  sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def table(spark, conversations, extra=()):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, *extra], "conv_id long, turn long, role string, text string")
    names = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return turns, names


# Made-up chats: few different turns, so that many conversations begin alike.
@pytest.mark.parametrize("longest", [3, 40])
def test_trie_equals_brute_force(spark, longest):
    draw = random.Random(longest)
    conversations = {}
    for c in range(60):
        base = conversations[draw.randrange(c)] if c and draw.random() < 0.7 else []
        more = [(draw.choice(["user", "assistant"]), draw.choice(["hi", "a\tb", "Zürich", ""])) for _ in range(draw.randint(0, 5))]
        conversations[c * 97 - 300] = []
        conversations[c] = (base[:draw.randint(0, len(base))] + more + [("user", "ha")] * draw.randint(0, longest))[:longest]
    got = conversation_trie(*table(spark, conversations)).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == expected(conversations)


def test_nulls_repeated_rows_and_other_columns(spark):
    turns, _ = table(spark, {5: [("user", "a")], 7: [("user", "a"), ("user", "a")]},
                     [(None, 0, "user", "a"), (8, None, None, None), (8, 1, "user", "a"), (9, 0, "", "")])
    got = conversation_trie(turns.selectExpr("*", "text as t", "conv_id as node", "turn as position", "turn as base"))
    assert set(map(tuple, got.collect())) == expected(
        {5: [("user", "a")], 7: [("user", "a")] * 2, 8: [("", ""), ("user", "a")], 9: [("", "")]})
    assert conversation_trie(turns.limit(0)).count() == 0
