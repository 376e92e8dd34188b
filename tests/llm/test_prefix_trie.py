"""The conversation trie against nested dictionaries, on small made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from riskpanel.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for path, here in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(
            len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(here) if len(chats[c]) == len(path))
        out.add((min(here), len(path), min(members[path[:-1]]) if path else None, len(here),
                 len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("container_bytes", [1 << 18, 400, 0])
def test_trie_equals_brute_force(spark, container_bytes):
    pick = random.Random(2)
    texts = ["", "a", "b c", "d e f"]
    chats = {c: [("u" * pick.randint(0, 1), pick.choice(texts)) for _ in range(pick.randint(0, 4))]
             for c in range(-20, 140)}
    opening = [("u", f"turn {k}") for k in range(12)]  # long openings that many share
    chats |= {1000 + c: opening + chats[c] for c in range(60)}
    chats |= {c * 5000: list(opening) for c in range(1, 40)}
    rows = [(c, k or None, role or None, text or None, "clash")
            for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "u", "of nobody", None))
    pick.shuffle(rows)
    members = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), members, container_bytes).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(chats)


def test_empty_and_repeated_turns(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(7, 1, "u", "hello", "")] * 2, SCHEMA)
    assert {(r.depth, r.n_convs) for r in prefix_trie(twice).collect()} == {(0, 1), (1, 1), (2, 1)}
