"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items that share a run of words are compared: the longest runs of words
they have in common are marked one after another, without overlaps, until none of the least length
is left. A document leaks an item if the marked runs cover enough of the item, in whatever order
they stand in the document. Words are compared in lower case and without punctuation.

Items too short for a run leak only into documents that say nothing else.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.tables import bounded_batches
from workforce.llm.words import mix, plain_tokens, shingles, slices
from workforce.sources.tables import materialize

SHORTEST = 5         # words in the shortest run that counts
COVERAGE = 0.5       # share of an item's words that a leak covers
FILTER_BITS = 24     # the seed filter has 2**24 bits, whatever the size of the benchmark


def rolling_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` tokens."""
    n = len(tokens) - size + 1
    value = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        value = value * np.uint64(0x9E3779B97F4A7C15) + tokens[k:k + n]
    return value


def free_runs(free: np.ndarray, size: int) -> np.ndarray:
    """Places where ``size`` unmarked tokens start."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[size:] == taken[:-size]) if len(free) >= size else np.zeros(0, np.int64)


def greedy_tiles(text: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """(place in text, place in item, length) of the tiles: longest common runs first, no overlaps.

    Each round looks for matches of at least the search length by their rolling hashes, extends them
    as far as both sides are unmarked and equal, and marks them from the longest down. The search
    length starts at the item's length and is halved once nothing that long is left.
    """
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    tiles: list[tuple[int, int, int]] = []
    size = min(len(text), len(item))
    while size >= shortest:
        places = defaultdict(list)
        item_hashes = rolling_hashes(item, size)
        for j in free_runs(free_item, size):
            places[int(item_hashes[j])].append(int(j))
        text_hashes = rolling_hashes(text, size)
        starts = free_runs(free_text, size)
        starts = starts[np.isin(text_hashes[starts], np.array(list(places), np.uint64))]
        matches = []
        for i in map(int, starts):
            for j in places[int(text_hashes[i])]:
                length = 0
                while (i + length < len(text) and j + length < len(item) and free_text[i + length]
                       and free_item[j + length] and text[i + length] == item[j + length]):
                    length += 1
                if length >= size:
                    matches.append((-length, i, j))
        marked = False
        for minus, i, j in sorted(matches):
            if free_text[i:i - minus].all() and free_item[j:j - minus].all():
                free_text[i:i - minus] = free_item[j:j - minus] = False
                tiles.append((i, j, -minus))
                marked = True
        if not marked:
            size = max(shortest, size // 2) if size > shortest else 0
    return tiles


def find_seeds(tokens: np.ndarray, starts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first token of every run of ``shortest`` tokens; a text with fewer is one run."""
    runs, at = shingles(tokens, starts, shortest)
    size = np.diff(starts)
    short = np.flatnonzero((size > 0) & (size < shortest))
    whole = size[short].astype(np.uint64)
    for k in range(shortest - 1):
        more = size[short] > k
        whole[more] = mix(whole[more] + tokens[starts[short[more]] + k])
    return np.concatenate([runs, whole]), np.concatenate([at, starts[short]])


def seed_rows(items: DataFrame, shortest: int) -> DataFrame:
    """(item_key, item_id, tokens, seeds, places) of the items that have words.

    ``places`` tells how often each seed stands in the item.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, limit=2 << 20):
            tokens, starts = plain_tokens(rows["text"])
            found, at = find_seeds(tokens, starts, shortest)
            owner = np.searchsorted(starts, at, "right") - 1
            for i in np.unique(owner):
                own = tokens[starts[i]:starts[i + 1]]
                seeds, places = np.unique(found[owner == i], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "item_key": rows["item_key"].slice(i, 1), "item_id": rows["item_id"].slice(i, 1),
                    "tokens": pa.array([own.tobytes()], pa.binary()),
                    "seeds": pa.array([seeds.view(np.int64)], pa.list_(pa.int64())),
                    "places": pa.array([places], pa.list_(pa.int64()))})

    keyed = items.select(F.xxhash64("item_id", "text").alias("item_key"), F.col("item_id").cast("long"), "text")
    return keyed.dropDuplicates(["item_key"]).mapInArrow(
        read, "item_key long, item_id long, tokens binary, seeds array<long>, places array<long>")


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of 2 MB that has every seed's bit set, for documents to test their runs against."""
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    parts = (seeds.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS) + 32_768, bool)
    for part in parts:
        # Bucket b holds the numbers from (b - 1) * 32,768 + 1 on; number 0 lies in bucket 0.
        own = np.unpackbits(np.frombuffer(part["bits"], np.uint8), bitorder="little")
        first = (part["part"] - 1) * 32_768 + 1
        if part["part"] == 0:
            bits[0] |= bool(own[0])
        else:
            bits[first:first + len(own)] |= own.astype(bool)
    return np.packbits(bits[:1 << FILTER_BITS], bitorder="little")


def telling_seeds(known: DataFrame, held: DataFrame, shortest: int, coverage: float) -> DataFrame:
    """(seed, item_key): each item's seeds without its most common ones, which no leak needs.

    Tiles of ``shortest`` words or more that cover ``coverage`` of an item start or hold seeds at one
    place at least for every ``shortest`` words covered. So seeds of one place fewer can be left out,
    and a leak still shares another. ``held`` has a row for each document and seed in it.
    """
    needed = F.ceil(F.octet_length("tokens") / 8 * coverage / shortest - 1e-9)
    seeds = known.select("item_key", needed.alias("needed"), F.inline(F.arrays_zip("seeds", "places")))
    common = held.groupBy(F.col("seed").alias("seeds")).agg(F.count("*").alias("documents"))
    order = Window.partitionBy("item_key").orderBy(F.desc("documents"), "seeds").rowsBetween(Window.unboundedPreceding, 0)
    return (seeds.join(common, "seeds").withColumn("passed", F.sum("places").over(order))
            .where(F.col("passed") >= F.col("needed")).select(F.col("seeds").alias("seed"), "item_key"))


def find_leaks(docs: DataFrame, items: DataFrame, shortest: int = SHORTEST, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and leaked benchmark item: doc_id, item_id, coverage, tiles, longest.

    ``coverage`` is the share of the item's words in tiles, ``tiles`` their number and ``longest``
    the words in the longest. Null and empty texts leak nothing; an item of fewer than ``shortest``
    words leaks into texts of just these words. Repeated rows count once, and equal items are each reported.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    known = materialize(seed_rows(items, shortest), "benchmark-seeds")
    sent = spark.sparkContext.broadcast(seed_filter(known.select(F.explode("seeds").alias("seed"))))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each document, the runs of words whose seeds pass the filter, zeros between the runs."""
        bitmap = sent.value
        for rows in slices(batches, limit=2 << 20):
            tokens, starts = plain_tokens(rows["text"])
            found, at = find_seeds(tokens, starts, shortest)
            slot = (found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            hit = np.flatnonzero((bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
            owner = np.searchsorted(starts, at[hit], "right") - 1
            for i in np.unique(owner):
                own = hit[owner == i]
                covered = np.unique((at[own][:, None] + np.arange(shortest)).ravel())
                covered = covered[covered < starts[i + 1]]
                gaps = np.flatnonzero(np.diff(covered) > 1) + 1
                yield pa.RecordBatch.from_pydict({
                    "doc_key": rows["doc_key"].slice(i, 1), "doc_id": rows["doc_id"].slice(i, 1),
                    "runs": pa.array([np.insert(tokens[covered], gaps, 0).tobytes()], pa.binary()),
                    "seeds": pa.array([np.unique(found[own]).view(np.int64)], pa.list_(pa.int64()))})

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), F.col("doc_id").cast("long"), "text")
    hits = keyed.mapInArrow(scan, "doc_key long, doc_id long, runs binary, seeds array<long>")
    hits = materialize(hits.dropDuplicates(["doc_key"]), "seed-hits")  # read three times below
    held = hits.select("doc_key", F.explode("seeds").alias("seed"))
    telling = materialize(telling_seeds(known, held, shortest, coverage), "telling-seeds")
    pairs = held.join(telling, "seed").select("doc_key", "item_key").distinct()
    compared = (pairs.join(hits.select("doc_key", "doc_id", "runs"), "doc_key")
                .join(known.select("item_key", "item_id", "tokens"), "item_key")
                .select("doc_id", "item_id", "runs", "tokens"))

    def tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, counts, longest = [], [], []
            for runs, tokens in zip(batch["runs"].to_pylist(), batch["tokens"].to_pylist()):
                item = np.frombuffer(tokens, np.uint64)
                lengths = [n for _, _, n in greedy_tiles(np.frombuffer(runs, np.uint64), item, min(shortest, len(item)))]
                shares.append(sum(lengths) / len(item))
                counts.append(len(lengths))
                longest.append(max(lengths, default=0))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["item_id"], pa.array(shares, pa.float64()), pa.array(counts, pa.int32()),
                 pa.array(longest, pa.int32())], ["doc_id", "item_id", "coverage", "tiles", "longest"])

    tiled = compared.mapInArrow(tile, "doc_id long, item_id long, coverage double, tiles int, longest int")
    return tiled.where(F.col("coverage") >= coverage)
