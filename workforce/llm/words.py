"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than the six ASCII white-space characters. Texts of one Arrow
batch share a list of distinct words, so costly work is done once for each of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
OTHER = re.compile(r"[\W_]+")


@dataclass
class Words:
    codes: np.ndarray         # for each word in text order, its place in ``distinct``
    starts: np.ndarray        # text i holds codes[starts[i]:starts[i + 1]]
    distinct: list[bytes]     # the distinct words, in UTF-8

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array) -> Words:
    """The words of each text; null and empty texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    real = pc.greater(pc.binary_length(words), 0)
    owner = owner[real.to_numpy(zero_copy_only=False)]
    coded = words.filter(real).dictionary_encode()
    starts = np.zeros(len(lists) + 1, np.int64)
    np.cumsum(np.bincount(owner, minlength=len(lists)), out=starts[1:])
    return Words(coded.indices.to_numpy().astype(np.int64), starts,
                 coded.dictionary.cast(pa.large_binary()).to_pylist())


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finalising steps of splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values, from the running least of blocks that long."""
    blocks = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(after[:len(values) - width + 1], before[width - 1:len(values)])


def stretches(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of equal neighbouring rows begins, and how many rows it has."""
    new = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    begin = np.flatnonzero(np.concatenate([[True], new]))
    return begin, np.diff(np.append(begin, len(columns[0])))


def plain_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word in lower case and without punctuation; 0 where nothing is left."""
    plain = [OTHER.sub("", w.decode("utf-8", "replace").lower()) for w in words]
    hashes = pd.util.hash_array(np.array(plain, dtype=object), categorize=False) if plain else np.zeros(0, np.uint64)
    hashes[np.array([not p for p in plain], dtype=bool)] = 0
    return hashes


def plain_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all plain words of the texts in order, and where each text starts among them."""
    words = split_words(texts)
    tokens = plain_hashes(words.distinct)[words.codes]
    real = tokens != 0
    before = np.concatenate([[0], np.cumsum(real)])
    return tokens[real], before[words.starts]


def shingles(tokens: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` tokens within one text, and the place of each run's first token."""
    n = len(tokens) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value = value * np.uint64(0x9E3779B97F4A7C15) + tokens[k:k + n]
    left = np.repeat(starts[1:], np.diff(starts))[:n] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return mix(value[at]), at
