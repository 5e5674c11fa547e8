"""The prefix trie of conversations, against a dictionary of all prefixes."""

import random
from hashlib import sha256

from tessera.llm.prefixes import ZFastTrie, prefix_trie, two_fattest

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, key string"


def brute_force(conversations):
    """Nodes by their turns, from the docstring's definitions."""
    members = {}
    for conv_id, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv_id, len(turns)))
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(map(str, sorted(c for c, length in own if length == len(node))))
        rows.add((min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own),
                  sum(bool(m) and m[:-1] == node for m in members), len(childless),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), sha256(ends.encode()).hexdigest()))
    return rows


def found(spark, rows, **more):
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(4)
    result = [tuple(r) for r in prefix_trie(frame, **more).collect()]
    assert len(result) == len(set(result))
    return set(result)


def test_two_fattest():
    for low in range(40):
        for high in range(low + 1, 41):
            power = lambda n: n & -n
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=power)


def test_exit_nodes_of_random_paths():
    chance = random.Random(4)
    for _ in range(300):
        trie, seen = ZFastTrie(), set()
        for _ in range(30):
            path = "".join(chance.choices("ab", [9, 1], k=chance.randint(0, 20)))
            keys = [path[:d].encode() or bytes(16) for d in range(len(path) + 1)]
            trie.insert(keys, [1] * len(keys)).add(1, 1, 0, 0, len(path), 0)
            seen |= set(keys)
        rows = [r[0] for r in trie.expand()]
        assert sorted(rows) == sorted(seen)


def test_nodes_equal_brute_force(spark):
    # Made-up chat turns.
    chance = random.Random(2)
    turns = [("user", "hi"), ("user", "hé"), ("us", "erhi"), (None, "hi"), ("assistant", None), ("assistant", "yes")]
    conversations = {i: chance.choices(turns, [8, 1, 1, 1, 4, 4], k=chance.randint(0, 7)) for i in range(2, 160)}
    conversations |= {1: None, 400: [("user", "hi")] * 70, 401: [("user", "hi")] * 65 + [("user", "bye")]}
    want = brute_force(conversations)
    assert found(spark, conversations.items()) == want
    assert found(spark, conversations.items(), batch_turns=20) == want


def test_repeated_and_missing_rows(spark):
    hello = [("user", "hi")]
    assert found(spark, [(5, hello), (5, hello), (None, hello)]) == brute_force({5: hello})
    assert found(spark, [(5, None)]) == brute_force({5: []})
    assert found(spark, []) == set()
