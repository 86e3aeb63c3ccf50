"""Chat formatting of reply trees: every branch from a first message to a last reply as one conversation.

Messages answer one another, so a discussion is a tree. Ancestors 1, 2, 4, 8, ... replies up are found
by joining the links with themselves, and the paths of all last replies are put together from them, so
the number of joins grows with the logarithm of the longest path. Branches are ranked by the mean score
of their messages, and each chosen one is written out under a template.

All of this is built-in Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.operators.ordinals import number_rows
from workforce.sources.tables import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """begin, role, middle, text, end: one turn. Texts of the learned role are what a model learns.

    The three marks, and further strings that a tokenizer may take for control tokens, are escaped in
    roles and texts: a backslash is put behind their first character, and one more if some stand there
    already, so escaping can always be undone. Control strings must not overlap one another or hold a
    backslash.
    """

    begin: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned_role: str = "assistant"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def _any(self, pattern: str) -> str:
        control = (self.begin, self.middle, self.end, *self.reserved)
        return "|".join(pattern.format(re.escape(c[0]), re.escape(c[1:])) for c in control)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._any(r"(?<={0})(?=\\*{1})"), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._any(r"(?<={0})\\(?=\\*{1})"), "")

    def segments(self, role: Column, text: Column) -> Column:
        """One turn as pieces of text, each to be learned or not."""
        head = F.concat(F.lit(self.begin), self.escape(role), F.lit(self.middle))
        piece = lambda value, learn: F.struct(value.alias("text"), F.lit(learn).alias("learn"))
        return F.when(role == self.learned_role, F.array(
            piece(head, False), piece(self.escape(text), True), piece(F.lit(self.end), False))).otherwise(
            F.array(piece(F.concat(head, self.escape(text), F.lit(self.end)), False)))

    def read_turns(self, formatted: Column) -> Column:
        """Role, line break, text, line break of every turn of a formatted conversation."""
        for mark, plain in ((self.begin, ""), (self.middle, "\n"), (self.end, "\n")):
            formatted = F.replace(formatted, F.lit(mark), F.lit(plain))
        return self.unescape(formatted)

    def read_learned(self, segments: Column) -> Column:
        """The texts to be learned, one after another, as they were before formatting."""
        return F.array_join(F.transform(F.filter(segments, lambda s: s.learn), lambda s: self.unescape(s.text)), "")


def reply_paths(links: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, message_id, up): all messages above each last reply, ``up`` replies away.

    ``links`` holds tree_id, message_id and parent_id. A message without a stored parent begins a path.
    """
    links = materialize(links, "reply-links")
    up = links.select("tree_id", F.col("message_id").alias("from"), F.col("parent_id").alias("to"))
    stored = links.select("tree_id", F.col("message_id").alias("to"))
    jumps = [materialize(up.where("from <> to").join(stored, ["tree_id", "to"], "left_semi"), "reply-jumps")]
    total = links.count()
    while not jumps[-1].isEmpty() and 2 ** (len(jumps) - 1) < total:
        first, then = jumps[-1], jumps[-1].select("tree_id", F.col("from").alias("to"), F.col("to").alias("next"))
        jumps.append(materialize(first.join(then, ["tree_id", "to"]).select("tree_id", "from", F.col("next").alias("to")), "reply-jumps"))

    answered = jumps[0].select("tree_id", F.col("to").alias("message_id"))
    # A message as many replies deep as there are messages answers itself in a circle, which has no beginning.
    endless = jumps[-1].select("tree_id", F.col("from").alias("message_id"))
    last = links.join(answered, ["tree_id", "message_id"], "left_anti").join(endless, ["tree_id", "message_id"], "left_anti")
    paths = materialize(last.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("up")), "reply-paths")
    for k in range(len(jumps) - 2, -1, -1):
        above = paths.join(jumps[k].withColumnRenamed("from", "message_id"), ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("to").alias("message_id"), F.col("up") + 2 ** k)
        paths = materialize(paths.union(above), "reply-paths")
    return paths


def format_branches(messages: DataFrame, best: int | None = None, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The ``best`` branches of every reply tree, or all, as formatted conversations.

    ``messages`` has tree_id, message_id, parent_id, role, text and score. Returns tree_id, leaf_id (the
    branch's last message), place (from 1, by falling mean score, then leaf_id), score, and segments:
    pieces of text, which joined are the conversation, each with ``learn``, whether a model should
    learn it.

    Null roles and texts count as empty, null scores as 0. A message whose parent is null, itself or not
    stored begins a tree of its own under the same tree_id. Rows with a null tree_id or message_id are
    left out, and of rows that share both ids the least counts (by parent, role, text, score). Messages
    that answer each other in a circle have no first one and belong to no branch. Other columns are
    not read.
    """
    fields = {"parent_id": F.col("parent_id"), "role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit("")),
              "score": F.coalesce(F.col("score").cast("double"), F.lit(0.0))}
    row = F.min(F.struct(*[c.alias(name) for name, c in fields.items()])).alias("row")
    messages = materialize(messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
                           .groupBy("tree_id", "message_id").agg(row).select("tree_id", "message_id", "row.*"), "messages")
    paths = reply_paths(messages.select("tree_id", "message_id", "parent_id"))
    scored = paths.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
    # Summed in whole millionths, so the order of the rows makes no difference.
    mean = F.sum(F.round(F.col("score") * 1_000_000).cast("decimal(38,0)")).cast("double") / F.count("*") / 1_000_000
    branches = scored.groupBy("tree_id", "leaf_id").agg(mean.alias("score")).withColumn("_falling", -F.col("score"))
    ranked = materialize(number_rows(branches, ["tree_id"], ["_falling", "leaf_id"], "place").drop("_falling"), "ranked-branches")
    chosen = ranked if best is None else ranked.where(F.col("place") <= best)
    turns = paths.join(chosen, ["tree_id", "leaf_id"]).join(messages.drop("score"), ["tree_id", "message_id"])
    pieces = F.struct(-F.col("up"), template.segments(F.col("role"), F.col("text")).alias("segments"))
    return turns.groupBy("tree_id", "leaf_id", "place", "score").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(pieces)), lambda t: t.segments)).alias("segments"))
