"""The trie of shared beginnings of conversations, for storing or computing common prefixes once.

Whole conversations are collapsed first: equal ones become one weighted sequence with the list of its
conversations. Sequences that are proper prefixes of others are told from the leaves by an anti-join.
Then every prefix of every sequence adds the sequence's weight to its node.

Only digests of the prefixes are shuffled, 128 bits each, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.tables import bounded_batches
from workforce.sources.tables import materialize

END_LIST_IDS = 1 << 16


def with_prefixes(conversations: DataFrame) -> DataFrame:
    """(conv_id, nodes, rest): digest of each prefix, from the empty one, and bytes of text from its last turn on."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            nodes, rest = [], []
            for turns in rows["turns"].to_pylist():
                so_far, digests, sizes = hashlib.blake2b(digest_size=16), [b""], [0]
                for turn in turns or ():
                    role, text = ((turn or {}).get(part) or "" for part in ("role", "text"))
                    role, text = role.encode(), text.encode()
                    so_far.update(b"%d %d " % (len(role), len(text)) + role + text)
                    digests.append(so_far.digest())
                    sizes.append(len(text))
                nodes.append(digests)
                rest.append(np.cumsum(sizes[::-1])[::-1])
            yield pa.RecordBatch.from_arrays(
                [rows["conv_id"], pa.array(nodes, pa.list_(pa.binary())), pa.array(rest, pa.list_(pa.int64()))], ["conv_id", "nodes", "rest"])

    bounded_batches(conversations.sparkSession)
    return conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turns").mapInArrow(
        scan, "conv_id long, nodes array<binary>, rest array<long>")


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every distinct beginning of the conversations as a node, and the conversations that end at each.

    ``conversations`` has conv_id and turns, an array of (role, text). A node is a distinct sequence of
    first turns, the root the empty one; its members are the conversations that begin with it. Returns

    - nodes: node (digest of the sequence, empty for the root), parent (null for the root), depth,
      conv_id (smallest member), parent_conv_id, n_convs, n_children, n_leaves (nodes without children
      below it or itself) and saved_bytes, what storing each node of its subtree once saves: bytes of the
      node's last text for every member but one;
    - ends: node, piece, conv_ids: members that are no longer than the node. Lists are in order and hold
      ids of one span of 65,536, so a sequence of very many conversations has many.

    Null roles and texts count as empty, null turns as none. Rows without a conv_id are left out; rows
    that share one count separately. No conversations give no nodes.
    """
    prefixes = materialize(with_prefixes(conversations).select("*", F.element_at("nodes", -1).alias("node")), "conversation-prefixes")
    ends = prefixes.groupBy("node", F.floor(F.col("conv_id") / END_LIST_IDS).alias("piece")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    whole = materialize(prefixes.groupBy("node").agg(F.count("*").alias("weight"), F.min(F.struct("conv_id", "nodes", "rest")).alias("first"))
                        .select("node", "weight", "first.*"), "whole-sequences")

    every = whole.select("conv_id", F.posexplode("nodes").alias("depth", "node"), (F.size("nodes") - 1).alias("length"))
    proper = materialize(every.where("depth < length").select("node").distinct(), "proper-prefixes")
    leaves = whole.join(proper, "node", "left_anti").select("node", F.lit(1).alias("leaf"))
    # Each node belongs to its smallest member, so a sequence owns its nodes from some depth on.
    owned = every.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth")).groupBy("conv_id").agg(F.min("depth").alias("own_depth"))
    weighted = materialize(whole.join(leaves, "node", "left").join(owned, "conv_id", "left").select(
        "*", F.get("rest", "own_depth").alias("own_rest")), "weighted-sequences")

    steps = F.posexplode(F.arrays_zip("nodes", F.concat(F.array(F.lit(None).cast("binary")), "nodes").alias("parents"), "rest")).alias("depth", "step")
    step = weighted.select("conv_id", "weight", "leaf", "own_depth", "own_rest", steps).where("step.rest IS NOT NULL")
    # Bytes of all members' turns from here on, less those of the distinct nodes.
    once = F.when(F.col("depth") >= F.col("own_depth"), F.col("step.rest")).otherwise(F.coalesce("own_rest", F.lit(0)))
    nodes = materialize(step.groupBy(F.col("step.nodes").alias("node"), F.col("step.parents").alias("parent"), "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("step.rest") - once).alias("saved_bytes")), "trie-nodes")

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["node", "parent", F.col("depth").cast("long"), "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    root = nodes.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    # An inner join of written tables, so that a node with very many children can be split.
    return nodes.join(above, "parent").select(columns).union(root.select(columns)), ends


def digest_end_lists(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ids in ``ends``, in order and joined by commas.

    A list is read piece by piece, so its length does not matter.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = lambda node, so_far: pa.RecordBatch.from_arrays(
            [pa.array([node], pa.binary()), pa.array([so_far.hexdigest()])], ["node", "ends_sha256"])
        node = so_far = None
        for rows in batches:
            for next_node, ids in zip(rows["node"].to_pylist(), rows["ids"].to_pylist()):
                if so_far and next_node == node:
                    so_far.update(b"," + ids.encode())
                    continue
                if so_far:
                    yield result(node, so_far)
                node, so_far = next_node, hashlib.sha256(ids.encode())
        if so_far:
            yield result(node, so_far)

    bounded_batches(ends.sparkSession)
    return (ends.select("node", "piece", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(scan, "node binary, ends_sha256 string"))
