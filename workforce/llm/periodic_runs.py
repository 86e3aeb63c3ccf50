"""Periodic runs: stretches of a text that repeat the same words at least three times over.

Periods are searched by powers of two. A run with a period of at least ``size`` words holds one of the
blocks that start at multiples of ``size``, together with the place one period further on where that
block occurs again. So each block is compared with the words that follow it, at all distances at once:
the sum of squared differences of the words' numbers is a convolution, computed by a number-theoretic
transform, and is zero where the block occurs without a mismatch. Each such distance is then extended
to both sides, word by word, as far as the period holds.

Most blocks need no transform: a block can only occur again within a distance if each of its words
does, and one that lies deep inside a run of a shorter period belongs to no other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.tables import bounded_batches
from workforce.llm.words import slices, split_words

WORDS = 24
# Sums are known modulo both primes, so they are exact up to 2**61. Each has a primitive root and
# roots of unity for transforms of up to 2**26 words.
PRIMES = (2_013_265_921, 1_811_939_329)
PRIMITIVE_ROOTS = (31, 13)
TRANSFORM_WORDS = 1 << 18


def powers(root: int, count: int, prime: int) -> np.ndarray:
    """root**0, root**1, ... modulo ``prime``; ``count`` is a power of two."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), prime)) % np.uint64(prime)])
    return out


def transform(values: np.ndarray, root: int, prime: int) -> np.ndarray:
    """Number-theoretic transform of each row, its results in bit-reversed order."""
    modulus, (rows, size) = np.uint64(prime), values.shape
    turns = powers(root, size // 2, prime)
    for half in (size >> k for k in range(1, size.bit_length())):
        pairs = values.reshape(rows, -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        values = np.stack([first + second, (first + modulus - second) * turns[::size // 2 // half]], axis=2) % modulus
    return values.reshape(rows, size)


def transform_back(values: np.ndarray, root: int, prime: int) -> np.ndarray:
    """The rows whose transforms these are."""
    modulus, (rows, size) = np.uint64(prime), values.shape
    turns = powers(pow(root, -1, prime), size // 2, prime)
    for half in (1 << k for k in range(size.bit_length() - 1)):
        pairs = values.reshape(rows, -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1] * turns[::size // 2 // half] % modulus
        values = np.stack([first + second, first + modulus - second], axis=2) % modulus
    return values.reshape(rows, size) * np.uint64(pow(size, -1, prime)) % modulus


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Whether each block equals its window at offsets 0, 1, ... up to the block's size.

    Windows are twice as long as blocks. Sum of (block - window)**2 = squares of both - 2 * products.
    """
    size = windows.shape[1]
    equal = np.ones((len(blocks), size // 2 + 1), bool)
    for prime, primitive in zip(PRIMES, PRIMITIVE_ROOTS):
        modulus, root = np.uint64(prime), pow(primitive, (prime - 1) // size, prime)
        block, window = blocks.astype(np.uint64) % modulus, windows.astype(np.uint64) % modulus
        reversed_block = np.zeros_like(window)
        reversed_block[:, 0] = block[:, 0]
        reversed_block[:, size // 2 + 1:] = block[:, :0:-1]
        products = transform_back(transform(reversed_block, root, prime) * transform(window, root, prime) % modulus, root, prime)
        sums = np.zeros((len(window), size + 1), np.uint64)
        np.cumsum(window * window % modulus, axis=1, out=sums[:, 1:])
        squares = sums[:, size // 2:] - sums[:, :size // 2 + 1] + (block * block % modulus).sum(axis=1, dtype=np.uint64)[:, None]
        equal &= squares % modulus == 2 * products[:, :size // 2 + 1] % modulus
    return equal


def matching_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words at the start of both are equal; looks no further than twice that."""
    done, step = 0, 64
    while done < len(left):
        differ = left[done:done + step] != right[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return len(left)


def find_runs(words: np.ndarray, ahead: np.ndarray, least: int = WORDS) -> np.ndarray:
    """(start, end, period) of each run, by start and period.

    ``words`` are numbers. It begins and ends with one that occurs nowhere else, and such numbers
    also keep texts apart. ``ahead`` is the distance to the next place of each word in its text.
    """
    size = 1 << (least // 3).bit_length() - 1
    padded = np.concatenate([words, np.full(3 * size, words.max() + 1)])
    recur = ahead[:len(words) // size * size].reshape(-1, size).max(axis=1, initial=0)
    runs: dict[tuple[int, int], int] = {}
    nearest = 0
    while len(recur) and 3 * nearest < len(words):
        starts, ends = np.array(sorted(runs), np.int64).reshape(-1, 2).T
        inside = np.concatenate([[0], np.maximum.accumulate(ends)])    # furthest end of the runs that start before
        at = np.flatnonzero(recur <= nearest + size) * size
        at = at[inside[np.searchsorted(starts, at, "right")] < at + 2 * size + nearest]
        seeds = []
        for some in np.array_split(at, -(-len(at) * size // TRANSFORM_WORDS)) if len(at) else ():
            reach = some[:, None] + np.arange(2 * size)
            row, offset = np.nonzero(occurrences(padded[reach[:, :size]], padded[reach + nearest]))
            seeds.append(np.stack([offset + nearest, some[row]], axis=1))
        seeds = np.concatenate(seeds) if seeds else np.zeros((0, 2), np.int64)
        seen = (0, 0)
        for period, place in seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))].tolist():
            if not period or (period == seen[0] and place < seen[1]):
                continue
            after = matching_words(words[place:-period], words[place + period:])
            before = matching_words(words[place - 1::-1], words[place + period - 1:period - 1:-1])
            seen = (period, place + after)
            start, end = place - before, place + after + period
            if end - start >= max(least, 3 * period):
                # A multiple of the period finds the same stretch.
                runs[start, end] = min(period, runs.get((start, end), period))
        if nearest:
            size *= 2
            recur = recur[:len(recur) // 2 * 2].reshape(-1, 2).max(axis=1, initial=0)
            padded = np.concatenate([padded, padded[-1:].repeat(2 * size)])
        nearest = size
    return np.array(sorted((start, period, end) for (start, end), period in runs.items()), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def periodic_runs(docs: DataFrame, least: int = WORDS) -> DataFrame:
    """The periodic runs of every document, and its text with each run cut down to its first period.

    Returns doc_id, n_words, runs and collapsed. A run is a stretch of words (separated by ASCII white
    space, compared as they are) in which words ``period`` apart are identical, for its smallest
    period; it is at least three periods and ``least`` words long, and no neighbouring word extends
    it. ``runs`` has start (number of its first word, from 0), length and period, by start and period.
    ``collapsed`` joins by one blank the words that no run contains after its first period.

    A null or empty text has no words, no runs and an empty collapsed text; repeated rows give
    repeated results; other columns are not read.
    """
    bounded_batches(docs.sparkSession)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            text = split_words(rows["text"])
            owner = text.text_of_word()
            order = np.argsort(text.codes, kind="stable")
            again = (text.codes[order[1:]] == text.codes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
            # One number of its own stands before each text and after the last.
            place = np.arange(len(owner)) + owner + 1
            words = np.arange(len(owner) + len(rows) + 1) + len(text.distinct)
            words[place] = text.codes
            ahead = np.full(len(words), len(words))
            ahead[place[order[:-1][again]]] = np.diff(order)[again]
            runs = find_runs(words, ahead, least)

            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, runs[:, 1], -1)
            kept = np.cumsum(edges)[place] == 0
            offsets = np.concatenate([[0], np.cumsum(kept)])[text.starts]
            spellings = pa.array(text.distinct, pa.binary()).cast(pa.string())
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spellings.take(pa.array(text.codes[kept])))

            before = text.starts + np.arange(len(rows) + 1)     # place of the number before each text
            of_text = np.searchsorted(before, runs[:, 0], "right") - 1
            found = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - before[of_text] - 1), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                ["start", "length", "period"])
            bounds = np.searchsorted(of_text, np.arange(len(rows) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(np.diff(text.starts)), pa.ListArray.from_arrays(pa.array(bounds), found),
                 pc.binary_join(lists, " ")], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
