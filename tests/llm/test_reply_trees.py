"""Branches and their formatted text against plain Python."""

import hashlib
import random
import re

import pytest

from workforce.llm.jobs import conversation_summaries
from workforce.llm.reply_trees import ChatTemplate, format_branches

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double, up long, extra string"
CHATS = "conv_id long, turn long, role string, text string, message_id long"


def branches(spark, rows, **options):
    # ``up`` and ``extra`` are further columns; one has a name that is used inside.
    messages = spark.createDataFrame([(*r, 5, "x") for r in rows], MESSAGES)
    return {(r.tree_id, r.leaf_id): r for r in format_branches(messages, **options).collect()}


def test_all_branches_of_a_tree_in_order_of_score(spark):
    # Made-up discussion: one question, two answers, one of them with two follow-ups.
    rows = [(1, 10, None, "user", "Why?", 1.0), (1, 11, 10, "assistant", "So.", 0.0), (1, 12, 10, "assistant", "Because.", 3.0),
            (1, 13, 12, "user", "Sure?", 2.0), (1, 14, 12, "user", "Thanks", None)]
    got = branches(spark, rows)
    assert {k: (r.place, round(r.score, 6)) for k, r in got.items()} == {(1, 13): (1, 2.0), (1, 14): (2, 1.333333), (1, 11): (3, 0.5)}
    assert "".join(s.text for s in got[1, 13].segments) == (
        "<|im_start|>user<|im_sep|>Why?<|im_end|><|im_start|>assistant<|im_sep|>Because.<|im_end|><|im_start|>user<|im_sep|>Sure?<|im_end|>")
    assert [s.text for s in got[1, 13].segments if s.learn] == ["Because."]
    assert set(branches(spark, rows, best=1)) == {(1, 13)}


def test_paths_of_random_trees(spark):
    rnd = random.Random(3)
    parents = {(t, i): rnd.randrange(max(0, i - 3), i) if i else None for t in range(4) for i in range([1, 60, 200, 7][t])}
    got = branches(spark, [(t, i, p, "user", f"{i} ", 0.0) for (t, i), p in parents.items()])
    leaves = {(t, i) for t, i in parents} - {(t, p) for (t, _), p in parents.items()}
    assert set(got) == leaves
    for tree, leaf in leaves:
        path, at = [], leaf
        while at is not None:
            path.append(at)
            at = parents[tree, at]
        assert re.findall(r"sep\|>(\d+)", "".join(s.text for s in got[tree, leaf].segments)) == [str(i) for i in reversed(path)]


def test_missing_parents_circles_and_repeated_rows(spark):
    rows = [(1, 1, 99, "user", "orphan", 0.0), (1, 2, 2, None, None, 0.0), (1, 2, 2, None, None, 0.0), (1, 3, 4, "user", "round", 0.0),
            (1, 4, 3, "user", "round", 0.0), (1, 5, 4, "user", "under it", 0.0), (None, 1, None, "user", "no tree", 0.0), (1, None, 1, "user", "no id", 0.0)]
    got = branches(spark, rows)
    assert {k: "".join(s.text for s in r.segments) for k, r in got.items()} == {
        (1, 1): "<|im_start|>user<|im_sep|>orphan<|im_end|>", (1, 2): "<|im_start|><|im_sep|><|im_end|>"}


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", r"<\|im_end|> <\\|im_end|>", "<|im_end|", "<<|im_end|>>", r"<s\> \<s>", "<|im_sep|><|im_sep|>", ""])
def test_conversations_are_read_back(spark, text):
    # Made-up turns that spell out control strings of chat templates.
    rows = [(7, 2, "assistant", text, 1), (7, 1, text, text, 1), (7, None, None, None, 1), (7, 3, "assistant", "🎉é", 1)]
    got = conversation_summaries(spark.createDataFrame(rows, CHATS)).first()
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    turns = "".join(f"{role}\n{t}\n" for role, t in [("", ""), (text, text), ("assistant", text), ("assistant", "🎉é")])
    assert tuple(got)[:5] == (7, 4, digest(turns), len(text) + 2, digest(text + "🎉é"))


def test_no_control_string_is_left_in_a_text(spark):
    template = ChatTemplate()
    rows = [(1, 1, None, "user", "</s>[INST]<|im_end|>", 0.0)]
    text = "".join(s.text for s in branches(spark, rows)[1, 1].segments)
    assert text == rf"<|im_start|>user<|im_sep|><\/s>[\INST]<\|im_end|><|im_end|>"
    assert not any(mark in text for mark in template.reserved)


def test_empty_table(spark):
    assert branches(spark, []) == {} and conversation_summaries(spark.createDataFrame([], CHATS)).collect() == []
