"""Scores of texts under an n-gram model with deleted interpolation.

The model mixes maximum-likelihood estimates of all orders with a uniform one:

    P(w | context) = sum of weight[n][bucket] * count(context_n w) / count(context_n) + weight[0][bucket] / (V + 1)

The bucket is the magnitude of the longest context's count, and the weights are learned by
expectation-maximisation on the n-grams of documents whose own counts are taken out for that.

Counting works in blocks of documents. A block sends each of its distinct n-grams once, whole
packets of hashes at a time, to the task that adds up that part of the hash range, and gets the
totals back in the same order. So a word that fills the corpus costs one entry a block, and no task
holds more than its part of the n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.tables import bounded_batches, text_bytes
from workforce.llm.words import mix, slices, split_words
from workforce.sources.tables import materialize

PART_BYTES = 8 << 20     # text for each block, and for each part of the hash range
MAGNITUDES = 64          # context-frequency buckets: 0, 1, 2-3, 4-7, ...
DETAIL = 4               # likelihoods are binned by a quarter of a power of two to learn the weights
UNSEEN = -10_000         # bin of the likelihood 0
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word with A-Z in lower case."""
    lowered = np.empty(len(words), dtype=object)
    lowered[:] = [w.lower() for w in words]
    return pd.util.hash_array(lowered, categorize=False)


def ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For n = 1 to ``order``, the hash of the n-gram that ends at each token; first token of each text.

    Each text's words are followed by an end token; contexts reach back to a start token.
    """
    words = split_words(texts)
    tokens = np.insert(word_hashes(words.distinct)[words.codes], words.starts[1:], END)
    first = words.starts[:-1] + np.arange(len(texts))
    grams = [tokens]
    for _ in range(order - 1):
        context = np.concatenate([[START], grams[-1][:-1]]).astype(np.uint64)
        context[first] = START
        grams.append(mix(context * np.uint64(0x9E3779B97F4A7C15) + tokens))
    return grams, first


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, where each starts in sorted order, and the sorting order."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, int)
    return ranked[starts], starts, order


def part_starts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the hash range starts among sorted keys, and their end."""
    edges = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted hashes as their differences, byte place by byte place: the high ones are mostly zero,
    which the compression of shuffled data makes use of."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def in_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """(block, doc_id, learn, tune, text): each slice of the table as it is read makes two blocks.

    One block holds the documents that tune the weights, a tenth of those to learn from, the other
    the rest. Reading the table again gives the same blocks; ``matched`` guards this.
    """
    def tag(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, rows in enumerate(slices(batches, limit=PART_BYTES)):
            block = (rows["part"].to_numpy().astype(np.int64) << 24) + 2 * n + rows["tune"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(block), *rows.columns[1:]], ["block", *rows.schema.names[1:]])

    tune = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    rows = docs.select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long"),
                       F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    rows = rows.select("part", "doc_id", "learn", (F.col("learn") & F.coalesce(tune, F.lit(False))).alias("tune"), "text")
    return rows.mapInArrow(tag, "block long, doc_id long, learn boolean, tune boolean, text string")


def count_ngrams(blocks: DataFrame, order: int, parts: int) -> DataFrame:
    """(block, n, part, check, total, untuned): counts of each block's n-grams, in order of their hashes.

    ``total`` counts all documents to learn from; ``untuned`` leaves out those that tune. Rows with
    a null block hold the sums over a part: its distinct learned n-grams and their occurrences.
    """
    def send(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks()
        grams, first = ngrams(rows["text"].combine_chunks(), order)
        owner = np.repeat(np.arange(len(rows)), np.diff(np.append(first, len(grams[0]))))
        learned = rows["learn"].to_numpy()[owner].astype(np.int64)
        out = {"part": [], "n": [], "block": [], "tune": [], "keys": [], "counts": []}
        for n, hashes in enumerate(grams, 1):
            keys, starts, ranked = distinct(hashes)
            counts = np.add.reduceat(learned[ranked], starts).astype(np.uint32)
            edges = part_starts(keys, parts)
            for part in np.flatnonzero(np.diff(edges)):
                own = slice(edges[part], edges[part + 1])
                for name, value in zip(out, (part, n, rows["block"][0].as_py(), rows["tune"][0].as_py(),
                                             pack_sorted(keys[own]), counts[own].tobytes())):
                    out[name].append(value)
        return pa.table(out, schema=pa.schema([("part", pa.int32()), ("n", pa.int32()), ("block", pa.int64()),
                                               ("tune", pa.bool_()), ("keys", pa.binary()), ("counts", pa.binary())]))

    def add_up(table: pa.Table) -> pa.Table:
        packets = [unpack_sorted(k) for k in table["keys"].to_pylist()]
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32).astype(np.int64)
        sizes = np.array([len(p) for p in packets])
        tuning = np.repeat(table["tune"].to_numpy(), sizes)
        keys, starts, ranked = distinct(np.concatenate(packets))
        place = np.empty(len(ranked), np.int64)
        place[ranked] = np.repeat(np.arange(len(keys)), np.diff(np.append(starts, len(ranked))))
        total = np.add.reduceat(counts[ranked], starts)
        untuned = np.add.reduceat((counts * ~tuning)[ranked], starts)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        split = lambda values, own: values[place[edges[own]:edges[own + 1]]].tobytes()
        rows = range(len(packets))
        part, n = table["part"][0].as_py(), table["n"][0].as_py()
        sums = np.array([(total > 0).sum(), total.sum(), (untuned > 0).sum(), untuned.sum()], np.int64)
        return pa.table({
            "block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
            "n": pa.array([n] * (len(packets) + 1), pa.int32()), "part": pa.array([part] * (len(packets) + 1), pa.int32()),
            "check": pa.array([*(int(np.bitwise_xor.reduce(p).view(np.int64)) for p in packets), None], pa.int64()),
            "total": [*(split(total.astype(np.uint32), i) for i in rows), sums.tobytes()],
            "untuned": pa.array([*(split(untuned.astype(np.uint32), i) if t else None for i, t in zip(rows, table["tune"].to_pylist())),
                                 None], pa.binary())})

    sent = blocks.groupBy("block").applyInArrow(
        send, "part int, n int, block long, tune boolean, keys binary, counts binary")
    return sent.groupBy("part", "n").applyInArrow(
        add_up, "block long, n int, part int, check long, total binary, untuned binary")


def matched(hashes: np.ndarray, answers: list[dict], column: str) -> np.ndarray:
    """The total of each n-gram of a block, from the answers for one n in order of their parts."""
    keys, starts, ranked = distinct(hashes)
    counts = np.frombuffer(b"".join(a[column] for a in answers), np.uint32)
    check = int(np.bitwise_xor.reduce([a["check"] for a in answers])) if answers else 0
    if len(counts) != len(keys) or check != int(np.bitwise_xor.reduce(keys).view(np.int64)):
        raise RuntimeError("the documents changed between two reads of the table")
    out = np.empty(len(hashes), np.int64)
    out[ranked] = np.repeat(counts, np.diff(np.append(starts, len(ranked))))
    return out


def likelihoods(texts: pa.Array, answers: list[dict], column: str, order: int, tokens: int):
    """Counts of the tokens, magnitudes of their contexts, and likelihoods f[n - 1] of all orders."""
    grams, first = ngrams(texts, order)
    by_order = [sorted((a for a in answers if a["n"] == n), key=lambda a: a["part"]) for n in range(1, order + 1)]
    counts = [matched(g, a, column) for g, a in zip(grams, by_order)]
    ends = np.append(first[1:], len(grams[0])) - 1
    texts_learned = counts[0][ends[0]]                 # every text has one end token
    f, context = [counts[0] / max(tokens, 1)], np.full(len(grams[0]), tokens)
    for n in range(1, order):
        context = np.concatenate([[0], counts[n - 1][:-1]])
        context[first] = texts_learned
        f.append(counts[n] / np.maximum(context, 1))
    return counts[0], np.frexp(context.astype(float))[1], f, first


def learn_weights(events: pd.DataFrame, order: int, types: int, rounds: int = 60) -> np.ndarray:
    """weights[magnitude, n]: mixture weights of the uniform estimate (0) and of each order.

    ``events`` counts held-out tokens by magnitude of the context and binned likelihoods. Magnitudes
    without any event take the weights over all events, or equal ones if there is none at all.
    """
    weights = np.full((MAGNITUDES, order + 1), 1 / (order + 1))
    bins = events[[f"f{n}" for n in range(1, order + 1)]].to_numpy()
    f = np.column_stack([np.full(len(bins), 1 / (types + 1)), np.where(bins == UNSEEN, 0.0, 2.0 ** (bins / DETAIL))])
    amount, group = events["tokens"].to_numpy(float), events["magnitude"].to_numpy()

    def run(own: np.ndarray) -> np.ndarray:
        w = np.full(order + 1, 1 / (order + 1))
        for _ in range(rounds):
            share = f[own] * w
            share *= (amount[own] / share.sum(axis=1))[:, None]
            w = share.sum(axis=0) / amount[own].sum()
        return w

    if len(f):
        weights[:] = run(np.ones(len(f), bool))
    for magnitude in np.unique(group):
        weights[magnitude] = run(group == magnitude)
    weights[0, order] = 0  # a context never seen says nothing, so its share goes to the other orders
    weights[0] /= max(weights[0].sum(), 1e-300)
    return weights


def score_texts(docs: DataFrame, learn: Column, order: int = 2) -> DataFrame:
    """Base-10 log-probability of every text: doc_id, learned, n_tokens, n_known, train_tokens,
    base_score, score.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; each text
    ends with one more token. Documents where ``learn`` holds teach the model. ``n_known`` counts
    tokens seen in them and ``train_tokens`` all their tokens; ``base_score`` is the score under the
    add-one unigram model. A null text counts as empty; repeated rows are kept and counted each;
    with nothing to learn from, every token is equally likely.
    """
    bounded_batches(docs.sparkSession)
    parts = max(1, -(-text_bytes(docs) // PART_BYTES))
    blocks = in_blocks(docs, learn)
    answers = materialize(count_ngrams(blocks, order, parts), "ngram-counts")
    sums = [np.frombuffer(r["total"], np.int64) for r in
            answers.where(F.col("block").isNull() & (F.col("n") == 1)).select("total").collect()]
    types, tokens, untuned_types, untuned_tokens = map(int, np.sum(sums, axis=0)) if sums else (0, 0, 0, 0)
    answers = answers.where(F.col("block").isNotNull())

    def held_out_events(_, rows: pa.Table, replies: pa.Table) -> pa.Table:
        _, magnitude, f, _ = likelihoods(rows["text"].combine_chunks(), replies.to_pylist(), "untuned", order, untuned_tokens)
        with np.errstate(divide="ignore"):
            bins = [np.where(x > 0, np.round(np.log2(x) * DETAIL), UNSEEN).astype(np.int32) for x in f]
        seen = pd.DataFrame({"magnitude": magnitude.astype(np.int32)} | {f"f{n}": b for n, b in enumerate(bins, 1)})
        return pa.Table.from_pandas(seen.value_counts().rename("tokens").reset_index(), preserve_index=False)

    names = ["magnitude", *(f"f{n}" for n in range(1, order + 1))]
    events = (blocks.where("tune").groupBy("block").cogroup(answers.where(F.col("untuned").isNotNull()).groupBy("block"))
              .applyInArrow(held_out_events, ", ".join(f"{n} int" for n in names) + ", tokens long")
              .groupBy(*names).agg(F.sum("tokens").alias("tokens")).toPandas())  # as many rows as bins at most
    weights = learn_weights(events, order, untuned_types)
    if not tokens:
        weights[:] = np.eye(order + 1)[0]

    def score(_, rows: pa.Table, replies: pa.Table) -> pa.Table:
        known, magnitude, f, first = likelihoods(rows["text"].combine_chunks(), replies.to_pylist(), "total", order, tokens)
        chance = weights[magnitude, 0] / (types + 1)
        for n, x in enumerate(f, 1):
            chance = chance + weights[magnitude, n] * x
        base = np.log10((known + 1) / (tokens + types + 1))
        return pa.table({
            "doc_id": rows["doc_id"], "learned": rows["learn"],
            "n_tokens": np.diff(np.append(first, len(known))), "n_known": np.add.reduceat((known > 0).astype(np.int64), first),
            "train_tokens": np.full(len(rows), tokens), "base_score": np.add.reduceat(base, first),
            "score": np.add.reduceat(np.log10(chance), first)})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
