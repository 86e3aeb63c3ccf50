"""Balanced sharding: groups of equal texts stay together and shards end up near equal in bytes."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.tables import whole_text
from workforce.sources.tables import materialize

ROW_BYTES = 16          # counted for each document besides its text
PLANNED_ITEMS = 10_000  # at most so many large groups, and so many bundles of small ones
CELL_ROWS = 1_000_000   # rows numbered together in one task


def assign_longest_first(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each item: largest items first, each to the shard with the fewest bytes so far.

    ``sizes`` holds (item, bytes). Equal sizes go by item, equal loads by shard number.
    """
    loads = [(0, s) for s in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_by_size(docs: DataFrame, shards: int = 40, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Every document with its shard and its place there.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law ("bytes"), shard, slot
    (0, 1, ... without gaps in each shard) and grown_shard (null: this law fixes no growth). A null
    text has no bytes and counts as equal to the empty text. Repeated rows are kept, each with its
    own slot. An empty table gives no rows.

    Groups of at least 1/10,000 of all bytes are placed one by one, so there are at most 10,000 of
    them; smaller groups are first bundled by hash into as many bundles. The heap therefore sees a
    bounded list at any scale. Slots are numbered in cells of about ``cell_rows`` rows, also within
    a group that holds a large share of all rows.
    """
    text = whole_text()
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest")), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    large = groups.where(F.col("bytes") * PLANNED_ITEMS >= total).select("digest")
    large = materialize(large.select("digest", (F.lit(-1) - F.monotonically_increasing_id()).alias("large_item")), "shard-large")
    # At most PLANNED_ITEMS digests of 32 bytes, so they can be broadcast.
    items = rows.join(F.broadcast(large), "digest", "left").select(
        "doc_id", "size", "text_crc32",
        F.coalesce("large_item", F.pmod(F.xxhash64("digest"), F.lit(PLANNED_ITEMS))).alias("item"))
    sizes = items.groupBy("item").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    placed = assign_longest_first([(r["item"], r["bytes"]) for r in sizes], shards)
    plan = docs.sparkSession.createDataFrame(
        [(r["item"], placed[r["item"]], -(-r["rows"] // cell_rows)) for r in sizes], "item long, shard int, cells long")
    dealt = items.join(F.broadcast(plan), "item").withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.col("cells")))
    cells = dealt.groupBy("shard", "item", "cell").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("item", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("item", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("item", "cell").orderBy("doc_id", "text_crc32"))
    numbered = dealt.withColumn("place", place).join(starts, ["item", "cell"])
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
