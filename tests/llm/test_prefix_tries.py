"""The trie against one built in plain Python."""

import hashlib
import random

from workforce.llm import prefix_tries
from workforce.llm.jobs import shared_beginnings
from workforce.llm.prefix_tries import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, node string"


def frame(spark, conversations):
    return spark.createDataFrame([(i, turns, "extra") for i, turns in conversations], SCHEMA)


def made_up(seed=8, count=150):
    # Made-up conversations from few turns, so that many begin alike or are equal.
    rnd = random.Random(seed)
    turns = [("user", "hi"), ("assistant", "hello é"), ("user", ""), (None, None), ("user", "h"), ("us", "erhi")]
    return [(rnd.randrange(10**6), [rnd.choice(turns[:rnd.randint(1, 6)]) for _ in range(rnd.choice([0, 1, 2, 3, 5, 9]))]) for _ in range(count)]


def plain_trie(conversations):
    members = {}
    for i, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((i, len(turns)))
    rows = []
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = ",".join(str(i) for i, length in sorted(own) if length == len(node))
        rows.append((min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own),
                     sum(len(m) == len(node) + 1 for m in below), sum(m not in parents for m in below),
                     sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_nodes_against_a_plain_trie(spark):
    rows = made_up() + [(10**7, None), (10**7 + 1, [("user", "long")] * 300)]
    assert sorted((tuple(r) for r in shared_beginnings(frame(spark, rows)).collect()), key=str) == plain_trie(rows)


def test_long_end_lists_come_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefix_tries, "END_LIST_IDS", 10)
    rows = [(i, [("user", "same")]) for i in range(95)] + [(200, [])]
    assert sorted((tuple(r) for r in shared_beginnings(frame(spark, rows)).collect()), key=str) == plain_trie(rows)
    pieces = [r.conv_ids for r in prefix_trie(frame(spark, rows))[1].orderBy("node", "piece").collect()]
    assert pieces == [[200]] + [list(range(a, min(a + 10, 95))) for a in range(0, 95, 10)]


def test_rows_without_an_id_and_repeated_ones(spark):
    nodes, ends = prefix_trie(frame(spark, [(None, [("user", "x")]), (1, [("user", "a")]), (1, [("user", "a")])]))
    assert sorted((r.depth, r.n_convs) for r in nodes.collect()) == [(0, 2), (1, 2)]
    assert [r.conv_ids for r in ends.collect()] == [[1, 1]]


def test_empty_table(spark):
    assert shared_beginnings(frame(spark, [])).collect() == []
