"""Repeated lines, repeated words and repeated conversation beginnings, against plain versions.

All texts and conversations are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from campaignlens.llm import periodic_runs, prefix_trie, repeated_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lines_by_force(rows: list[tuple[int, str | None]]) -> list[tuple]:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40 and doc is not None:
                holders[key(line)].add(doc)
    found = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc is None or len(holders[key(line)]) < 5 or max(holders[key(line)]) == doc]
        found.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


def test_repeated_lines_stay_in_one_document(spark):
    footer, notice = "All rights reserved, É. Example and partners", "x" * 39
    rows = [(i, f"own line {i}\n \t{footer.upper() if i % 2 else footer}\x0b\n{notice}\n{footer}") for i in range(9)]
    rows += [(20 + i, "a passage that only four documents hold, so it stays") for i in range(4)]
    rows += [(30, None), (31, ""), (32, "\n\n"), (33, footer), (33, footer), (35, footer.replace("É", "é")), (34, "y" * 100_000), (None, footer)]
    rows += [(40 + i, "the whole text is this line, which five documents hold") for i in range(5)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id bigint, text string, line string, place int")
    found = [tuple(r) for r in repeated_lines.drop_repeated_lines(table).collect()]
    assert sorted(found, key=str) == sorted(lines_by_force(rows), key=str)
    assert sum(n for _, _, n, _ in found) == 9 * 2 + 4
    assert repeated_lines.drop_repeated_lines(table.limit(0)).count() == 0


def runs_by_force(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            run = words[at:end + period]
            if len(run) >= max(6, 4 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((at, len(run), period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force(spark):
    draw = random.Random(5)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "z " * 20_000, "w" * 50_000,
             "a b a b a b a b a b c b c b c b c b c"]
    for _ in range(400):
        letters = draw.choice([1, 2, 3, 30])
        words = [str(draw.randrange(letters)) for _ in range(draw.choice([0, 5, 30, 120]))]
        for _ in range(draw.randrange(3)):
            unit = [str(draw.randrange(letters)) for _ in range(draw.randrange(1, 20))]
            at = draw.randrange(len(words) + 1)
            words[at:at] = (unit * 8)[:draw.randrange(1, len(unit) * 8 + 1)]
        texts.append(draw.choice([" ", "\n", "  \x0b"]).join(words))
    table = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)],
                                  "doc_id int, text string, runs string")
    expected = []
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [(0, len(words), 1)] if text and text.startswith("z") else runs_by_force(words)
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        expected.append((i // 2, runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed)
             for r in periodic_runs.periodic_runs(table).collect()]
    assert sorted(found) == sorted(expected)
    assert periodic_runs.periodic_runs(table.limit(0)).count() == 0


def trie_by_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conversation, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(WORD.findall(node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        found.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                   len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("turns_per_block", [8, 100_000])
def test_prefix_trie_equals_brute_force(spark, monkeypatch, turns_per_block):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", turns_per_block)
    monkeypatch.setattr(prefix_trie, "BLOCK_PATHS", 3)
    draw = random.Random(3)
    conversations = {c: [(draw.choice(["user", "assistant", ""]), draw.choice(["", "yes", "tell me more"]))
                         for _ in range(draw.randrange(6))] for c in range(300)}
    conversations |= {c: [("user", "hello there")] * 3 for c in range(300, 500)}
    conversations |= {500: [("user", f"turn {k}") for k in range(900)], 501: [("user", "w " * 50_000)], 502: []}
    rows = [(c, None if k == 0 else k, role or None, text or None, "clash")
            for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "clash")],
                                  "conv_id bigint, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie.prefix_trie(table, ids)
    assert {tuple(r) for r in found.collect()} == trie_by_force(conversations)
    if turns_per_block == 8:
        assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
        repeated = table.where("conv_id = 500").unionByName(table.where("conv_id = 500"))
        assert {r.depth for r in prefix_trie.prefix_trie(repeated).collect()} == set(range(1801))
