from __future__ import annotations

import hashlib
import random

from courtside.llm import conversation_trie
from courtside.llm.conversation_trie import ZFastTrie, fattest, gather_turns, prefix_trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every opening by looking at all conversations."""
    nodes = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {n: [c for c, turns in conversations.items() if tuple(turns[: len(n)]) == n] for n in nodes}
    rows = []
    for n in nodes:
        below = [m for m in nodes if m[: len(n)] == n]
        children = [m for m in below if len(m) == len(n) + 1]
        leaves = [m for m in below if not any(k[: len(m)] == m and len(k) > len(m) for k in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(c) for c in sorted(members[n]) if len(conversations[c]) == len(n))
        parent = min(members[n[:-1]]) if n else None
        rows.append((min(members[n]), len(n), parent, len(members[n]), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up_chats(seed: int, many: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chat turns of one letter, so that many openings are shared; one chat is common, one is very long."""
    rng = random.Random(seed)
    chats = {i - 20: [(rng.choice(["user", "bot"]), rng.choice(["", "a", "é"])) for _ in range(rng.choice([0, 1, 3, 9]))] for i in range(many)}
    return chats | {1000 + i: [("user", "a"), ("bot", "a")] for i in range(30)} | {7: [("user", str(i % 3)) for i in range(300)]}


def test_exit_is_found_at_every_depth():
    assert [fattest(0, 9), fattest(4, 7), fattest(8, 11), fattest(5, 6)] == [8, 6, 10, 6]
    rng = random.Random(5)
    for _ in range(50):
        paths = set()
        for _ in range(40):
            text = "".join(rng.choices("ab", weights=[5, 1], k=rng.randint(0, 20)))
            paths.add(text)
        trie, counts = ZFastTrie(), {}
        for i, text in enumerate(sorted(paths, key=lambda _: rng.random())):
            path = [conversation_trie.ROOT, *(text[: d + 1] for d in range(len(text)))]
            trie.insert(i, path, [1] * len(path))
            for p in path:
                counts[p] = counts.get(p, 0) + 1
        assert {name: n for name, _, _, _, n, _ in trie.expanded()} == counts


def test_nodes_are_those_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_PER_CHUNK", 7)
    chats = made_up_chats(1, 150)
    found = prefix_trie(spark.createDataFrame(list(chats.items()), TURNS).repartition(4))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute_force(chats)


def test_turns_are_gathered_in_order(spark):
    # Invented chat turns.
    rows = [(1, 2, "bot", "b"), (1, 1, None, "a"), (1, None, "user", None), (2, 1, "user", "x"), (2, 1, "user", "x"), (None, 1, "user", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' path", "'x' node")
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gather_turns(table).collect()}
    assert found == {1: [("user", ""), ("", "a"), ("bot", "b")], 2: [("user", "x"), ("user", "x")]}
    assert prefix_trie(gather_turns(table)).count() == 6
    assert prefix_trie(gather_turns(table.limit(0))).count() == 0
