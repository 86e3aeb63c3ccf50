"""Passages of many words that occur more than once in a collection of texts.

Every run of 51 words holds an anchor: of its runs of 16 words, the one with the least hash. Equal
runs hold equal anchors, so each text falls into pieces of consecutive runs that share an anchor.
Most pieces are equal as a whole or have their anchor to themselves; only where different pieces
share an anchor are their runs matched one by one. Where a text says the same over and over, equal
pieces follow each other; they are kept as one row, with how many times they do.

Words are compared in lower case and without punctuation, so a passage is found whatever stands
around it or between its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.words import mix, plain_hashes, slices, sliding_least, split_words, stretches
from workforce.sources.tables import materialize

WORDS = 51
ANCHOR_WORDS = 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all plain words in order: hash, text number, and the bytes of the text where it begins and ends."""
    words = split_words(texts)
    tokens, owner = plain_hashes(words.distinct)[words.codes], words.text_of_word()
    parts = [part or b"" for part in texts.cast(pa.large_binary()).to_pylist()]
    blank = BLANK[np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    first = np.cumsum([0] + [len(part) + 1 for part in parts])[owner]
    real = tokens != 0
    return tokens[real], owner[real], (edges[::2] - first)[real], (edges[1::2] - first)[real]


def run_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` tokens, joined from those of shorter runs."""
    value, span = tokens, 1
    while span < size:
        step = min(span, size - span)
        value = mix(value[:-step] * MULTIPLIER + value[step:])
        span += step
    return value


def find_passages(keyed: DataFrame, words: int = WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """(key, start, size): bytes of each text that are runs of at least ``words`` words found elsewhere too.

    ``keyed`` has a text's key and its ``text``; rows that repeat a key count as further texts. The
    bytes may overlap.
    """
    def runs_of(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        tokens, owner, begin, end = word_places(rows["text"])
        at = np.flatnonzero(owner[:max(0, len(owner) - words + 1)] == owner[words - 1:])
        return tokens, owner, begin, end, at, run_hashes(tokens, words) if len(at) else tokens[:0]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.uint64(2**32 - 1)
        for rows in slices(batches, limit=2 << 20):
            tokens, owner, begin, end, at, runs = runs_of(rows)
            if not len(at):
                continue
            hashes = run_hashes(tokens, anchor)
            least = sliding_least((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), words - anchor + 1)
            place = (least & low).astype(np.int64)[at]
            edge = np.concatenate([[True], place[1:] != place[:-1], [True]])
            first, last = at[edge[:-1]], at[edge[1:]]
            # The first and the last run of a piece cover all its words.
            piece = mix(runs[first] * MULTIPLIER + runs[last] + (last - first).astype(np.uint64))
            anchors = hashes[place[edge[:-1]]]
            same, times = stretches(owner[first], anchors, piece)
            start, stop = begin[first[same]], end[last + words - 1]
            yield pa.RecordBatch.from_arrays(
                [rows["key"].take(pa.array(owner[first[same]])), pa.array(anchors[same].view(np.int64)),
                 pa.array(piece[same].view(np.int64)), pa.array(start), pa.array(stop[same] - start),
                 pa.array(times), pa.array(stop[same + times - 1] - start)],
                ["key", "anchor", "piece", "start", "size", "times", "whole_size"])

    def spell_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, limit=1 << 20):
            _, owner, begin, end, at, runs = runs_of(rows)
            start = rows["start"].to_numpy()[owner[at]] + begin[at]
            yield pa.RecordBatch.from_arrays(
                [rows["key"].take(pa.array(owner[at])), pa.array(start), pa.array(end[at + words - 1] - begin[at]),
                 pa.array(runs[at].view(np.int64))], ["key", "start", "size", "run"])

    places = materialize(keyed.where(F.octet_length("text") >= 2 * words - 1).mapInArrow(
        scan, "key long, anchor long, piece long, start long, size long, times long, whole_size long"), "passage-pieces")
    pieces = materialize(places.groupBy("anchor", "piece").agg(
        F.sum("times").alias("copies"), *(F.first(c).alias(c) for c in ("key", "start", "size"))), "distinct-pieces")
    whole = materialize(pieces.where("copies > 1").select("anchor", "piece"), "repeated-pieces")
    shared = materialize(pieces.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    mixed = materialize(pieces.join(shared, "anchor", "left_semi").select("key", "start", "size"), "mixed-pieces")
    data = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("size").cast("int"))
    runs = materialize(keyed.join(mixed, "key").select("key", "start", data.cast("string").alias("text")).mapInArrow(
        spell_out, "key long, start long, size long, run long"), "passage-runs")
    again = materialize(runs.groupBy("run").count().where("count > 1").select("run"), "repeated-runs")
    return (places.join(whole, ["anchor", "piece"], "left_semi").select("key", "start", F.col("whole_size").alias("size"))
            .union(runs.join(again, "run", "left_semi").select("key", "start", "size")))
