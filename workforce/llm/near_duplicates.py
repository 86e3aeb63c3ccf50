"""Near-duplicate documents: DartMinHash signatures, banded joining and exact comparison.

A document is the set of its runs of five words, each weighted by how often it occurs. Darts are
thrown by hash at the weight of every run; the earliest dart that falls to each coordinate makes up
the signature, so two documents agree in a coordinate with a probability equal to their weighted
similarity. The work for a signature grows with the document plus the signature, not their product.

Documents that agree in a whole band of coordinates are compared exactly. In each bucket a few
documents are compared with all others, first the one that shares most buckets, then more and more
of those left, and only across classes not yet joined. A large group of copies is thus settled by
its first comparisons, while no pair of different classes in a bucket is left out. Pairs are ruled
out before they leave the join if short sketches show that their runs differ too much.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.tables import bounded_batches
from workforce.llm.words import mix, plain_tokens, shingles, slices
from workforce.operators.components import connected_components
from workforce.sources.tables import materialize

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 30, 5     # two documents of similarity 0.8 miss each other in 7 of 1,000,000 cases
POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(16)])  # darts in a cell of area 1
SKETCH_LONGS = 16
CELLS = 1 << 21
OPEN = np.uint64(2**64 - 1)


def weighted_runs(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Distinct word runs of all texts: text number, hash, occurrences; and a digest of each text's words.

    A text with fewer words than a run has all of them as its only run; one without words has none.
    """
    tokens, starts = plain_tokens(texts)
    hashes, at = shingles(tokens, starts, words)
    owner = np.searchsorted(starts, at, "right") - 1
    digests = [hashlib.blake2b(tokens[a:b].tobytes(), digest_size=16).digest() for a, b in zip(starts, starts[1:])]
    sizes = np.diff(starts)
    short = np.flatnonzero((sizes > 0) & (sizes < words))
    owner = np.concatenate([owner, short])
    hashes = np.concatenate([hashes, np.array([int.from_bytes(digests[i][:8], "little") for i in short], np.uint64)])
    ranked = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(ranked)))
    return (ranked[first] >> np.uint64(40)).astype(np.int64), ranked[first] & np.uint64(2**40 - 1), counts, digests


def weight(counts: np.ndarray) -> np.ndarray:
    """A run that occurs again and again counts more than one that occurs once, but not in proportion."""
    return 1 + np.log2(counts)


def dart_signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates for all texts, as hashes of the darts that came first.

    The plane of weight and time is cut into cells of area 1, each holding a Poisson number of darts
    drawn from the hash of the element and the cell. Time advances, in steps that double, for the
    texts that still have a coordinate without a dart.
    """
    first = np.full(texts * size, OPEN)
    signature = np.zeros(texts * size, np.uint64)
    levels = np.ceil(weights).astype(np.int64)
    cell_owner = np.repeat(owner, levels)
    level = np.arange(len(cell_owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    width = np.minimum(1, np.repeat(weights, levels) - level)
    cells = mix(np.repeat(elements, levels) + level.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    time, step = 0, 1
    while len(cells):
        span = max(1, CELLS // len(cells))
        for begin in range(time, time + step, span):
            moments = np.arange(begin, min(begin + span, time + step), dtype=np.uint64)
            seeds = mix(cells[:, None] + (moments + np.uint64(1)) * np.uint64(0x8CB92BA72F3D8DD7)).ravel()
            darts = np.searchsorted(POISSON, (seeds >> np.uint64(11)) / 2.0**53)
            hit = np.repeat(np.arange(len(seeds)), darts)
            number = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
            dart = mix(seeds[hit] + (number + 1).astype(np.uint64))
            place = mix(dart)
            cell = hit // len(moments)
            inside = (place & np.uint64(2**32 - 1)) / 2.0**32 < width[cell]
            hit, dart, place, cell = hit[inside], dart[inside], place[inside], cell[inside]
            when = (moments[hit % len(moments)] << np.uint64(32)) | (place >> np.uint64(32))
            slot = cell_owner[cell] * size + (dart % np.uint64(size)).astype(np.int64)
            np.minimum.at(first, slot, when)
            won = first[slot] == when
            signature[slot[won]] = dart[won]
        time, step = time + step, step * 2
        waiting = (first.reshape(texts, size) == OPEN).any(axis=1)[cell_owner]
        cells, cell_owner, width = cells[waiting], cell_owner[waiting], width[waiting]
    return signature.reshape(texts, size)


def sign(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, digest, bands): digest of the text's words, and a hash of each band of its signature."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=2 << 20):
            owner, elements, counts, digests = weighted_runs(part["text"], words)
            coordinates = dart_signatures(owner, elements, weight(counts), len(part), bands * rows)
            keys = np.zeros((len(part), bands), np.uint64)
            for i in range(rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, i::rows])
            filled = np.bincount(owner, minlength=len(part)) > 0
            lists = pa.array([k if f else [] for k, f in zip(keys.view(np.int64), filled)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(digests, pa.binary()), lists],
                                             ["doc_id", "digest", "bands"])

    return docs.mapInArrow(run, "doc_id long, digest binary, bands array<long>")


def pack_runs(docs: DataFrame, words: int) -> DataFrame:
    """(node, runs, counts, total, sketch): the distinct word runs of each text, for exact comparison.

    The sketch holds a bit for each part of the hash range: whether an odd number of runs falls there.
    Two sketches differ in no more bits than there are runs that only one of the texts has.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=2 << 20):
            owner, elements, counts, _ = weighted_runs(part["text"], words)
            runs, edges = (elements >> np.uint64(8)).astype(np.uint32), np.searchsorted(owner, np.arange(len(part) + 1))
            bits = SKETCH_LONGS * 64
            odd = np.bincount(owner * bits + (elements % np.uint64(bits)).astype(np.int64), minlength=len(part) * bits) % 2
            sketch = np.packbits(odd.astype(bool)).view(np.int64).reshape(len(part), SKETCH_LONGS)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([runs[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                 pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                 pa.array(np.bincount(owner, weight(counts), len(part))), pa.array(list(sketch), pa.list_(pa.int64()))],
                ["node", "runs", "counts", "total", "sketch"])

    return docs.mapInArrow(run, "node long, runs binary, counts binary, total double, sketch array<long>")


def similarity(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> float:
    """Weighted Jaccard similarity of two packed documents."""
    (runs_a, counts_a), (runs_b, counts_b) = ((np.frombuffer(x, np.uint32) for x in pair) for pair in (a, b))
    weight_a, weight_b = weight(counts_a), weight(counts_b)
    _, i, j = np.intersect1d(runs_a, runs_b, return_indices=True)
    shared = np.minimum(weight_a[i], weight_b[j]).sum()
    return float(shared / (weight_a.sum() + weight_b.sum() - shared))


def may_be_linked(least: float) -> Column:
    """Whether the sketches of (total, sketch) and (total_a, sketch_a) leave room for that similarity."""
    differing = reduce(add, (F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch_a")[i])) for i in range(SKETCH_LONGS)))
    return differing <= (F.col("total") + F.col("total_a")) * ((1 - least) / (1 + least)) + 1e-6


def linked(pairs: DataFrame, packed: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose documents are at least that similar."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("runs_a", "counts_a", "runs_b", "counts_b"))
            near = pa.array([similarity((ra, ca), (rb, cb)) >= least for ra, ca, rb, cb in zip(*columns)], pa.bool_())
            yield batch.select(["a", "b"]).filter(near)

    sides = pairs
    for side in ("a", "b"):
        sides = sides.join(packed.select(F.col("node").alias(side), F.col("runs").alias(f"runs_{side}"),
                                         F.col("counts").alias(f"counts_{side}")), side)
    return sides.select("a", "b", "runs_a", "counts_a", "runs_b", "counts_b").mapInArrow(run, "a long, b long")


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY, words: int = WORDS,
                           bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """(doc_id, class_id) of every document: documents linked by a similarity of ``least`` or more
    share a class, also through others, named by its smallest doc_id.

    Words are compared in lower case and without punctuation. Texts of the same words share a class,
    and so do all null, empty and wordless ones. Rows that repeat a doc_id share a class and are all
    kept; a null doc_id takes the class of equal texts, or null.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = materialize(sign(texts, words, bands, rows), "signatures")
    nodes = materialize(signed.groupBy("digest").agg(F.min("doc_id").alias("node")), "distinct-texts")
    keys = (signed.join(nodes, [signed["digest"] == nodes["digest"], signed["doc_id"] == nodes["node"]])
            .select("node", F.posexplode("bands").alias("band", "key"))
            .select("node", F.xxhash64("band", "key").alias("bucket")).distinct())
    keys = materialize(keys, "band-keys")
    sizes = materialize(keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = materialize(keys.join(sizes, "bucket"), "bucket-members")
    reach = materialize(members.groupBy("node").agg(F.sum("size").alias("reach")), "reach")
    packed = materialize(pack_runs(texts.join(reach, texts["doc_id"] == reach["node"], "left_semi"), words), "word-runs")

    # The turn in which a member is compared with all others of its bucket: the one with the widest
    # reach at 0, then about 4, 16, 64, ... by hash.
    heads = materialize(members.join(reach, "node").groupBy("bucket").agg(
        F.min(F.struct(-F.col("reach"), "node"))["node"].alias("head")), "bucket-heads")
    share = (F.pmod(F.xxhash64("node", "bucket"), F.lit(1 << 20)) + 1) / (1 << 20)
    turn = F.when(F.col("node") == F.col("head"), 0).otherwise(
        F.greatest(F.lit(1), F.ceil(F.log(4.0, F.col("size") * share)))).cast("int")
    waiting = materialize(members.join(heads, "bucket").select("bucket", "node", turn.alias("turn"), F.col("node").alias("class")), "turns")
    sketches = packed.select("node", "total", "sketch")
    links, classes, compared, now = None, None, None, 0
    while not waiting.isEmpty():
        pivots = waiting.where(F.col("turn") == now)
        new = (F.col("class") != F.col("class_a")) & ((F.col("turn") > now) | (F.col("node") > F.col("a")))
        if now:
            new &= may_be_linked(least)
        renamed = [F.col(c).alias("a" if c == "node" else f"{c}_a") for c in pivots.columns if c not in ("bucket", "turn")]
        pivots = materialize(pivots.select(F.col("bucket").alias("bucket_a"), *renamed), "pivots")
        pairs = (waiting.join(pivots, (F.col("bucket") == F.col("bucket_a")) & new)
                 .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "pairs")
        compared = pairs if compared is None else compared.union(pairs)
        found = materialize(linked(pairs, packed, least), "links")
        links = found if links is None else links.union(found)
        if classes is None or not found.isEmpty():
            classes = materialize(connected_components(links), "classes")
        now += 1
        left = (waiting.where(F.col("turn") >= now).select("bucket", "node", "turn").join(classes, "node", "left")
                .select("bucket", "node", "turn", F.coalesce("component", "node").alias("class")))
        mixed = left.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        waiting = materialize(left.join(materialize(mixed, "mixed-buckets"), "bucket", "left_semi").join(sketches, "node"), "turns")
    named = nodes if classes is None else nodes.join(classes, "node", "left").withColumn("node", F.coalesce("component", "node"))
    named = materialize(named.select("digest", F.col("node").alias("class_id")), "text-classes")
    return signed.select("doc_id", "digest").join(named, "digest", "left").select("doc_id", "class_id")
