"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is represented by the average of the embeddings of its subwords: runs of 2 to 4 bytes of its
lower-cased words, word ends included. Embeddings and softmax weights are fitted together by
stochastic gradient descent in numpy on a bounded sample of labelled texts. A further part of that
sample calibrates the scores and sets the score below which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.tables import bounded_batches
from workforce.llm.words import slices

SIZES = (2, 3, 4)
BITS = 16
STEP = 1 << 20


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray       # for each bucket, its share of the logits: embedding times softmax weights
    bias: np.ndarray
    scale: float            # calibration: logits are multiplied by it
    reject_below: float     # calibrated scores under this are not to be trusted


def subwords(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, buckets) of the subwords of each size in lower-cased bytes with single blanks."""
    blank = data == 32
    for size in SIZES:
        if len(data) < size:
            continue
        n = len(data) - size + 1
        value, inner = np.zeros(n, np.uint32), np.zeros(n, bool)
        for k in range(size):
            value = value * np.uint32(257) + data[k:k + n]
            if 0 < k < size - 1:
                inner |= blank[k:k + n]
        at = np.flatnonzero(~inner & ~(blank[:n] & blank[size - 1:size - 1 + n]))
        hashed = (value[at] + np.uint32(size)) * np.uint32(2654435761)
        yield at, (hashed >> np.uint32(32 - BITS)).astype(np.int64)


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, white space as blanks, one blank around each; text starts."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    parts = [b" " + t.encode() + b" " for t in lowered]
    data = np.frombuffer(b"".join(parts), np.uint8).copy()
    data[(data >= 9) & (data <= 13)] = 32
    return data, np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def mean_logits(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Average table row over the subwords of each text."""
    data, starts = as_bytes(texts)
    total, count = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts))
    for first in range(0, len(data), STEP):
        for at, bucket in subwords(data[first:first + STEP + max(SIZES) - 1]):
            own = at < STEP
            owner = np.searchsorted(starts, at[own] + first, "right") - 1
            rows = table[bucket[own]]
            count += np.bincount(owner, minlength=len(texts))
            for k in range(table.shape[1]):
                total[:, k] += np.bincount(owner, rows[:, k], len(texts))
    return total / np.maximum(count, 1)[:, None]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: list[str], languages: list[str], dim: int = 8, epochs: int = 4, rate: float = 40.0,
        batch: int = 64, keep: float = 0.995, seed: int = 7) -> LanguageModel:
    """Fit the model; every fifth text is kept for calibration.

    Texts are learned in excerpts of 2 to 60 words, so short texts are recognised as well.
    """
    names = sorted(set(languages))
    target = np.searchsorted(names, languages)
    random = np.random.default_rng(seed)
    held = np.arange(len(texts)) % 5 == 4
    excerpts, labels = [], []
    for i in np.flatnonzero(~held):
        words = texts[i].split()
        for _ in range(4):
            length = int(random.integers(2, 61))
            start = int(random.integers(0, max(1, len(words) - length + 1)))
            excerpts.append(" ".join(words[start:start + length]))
            labels.append(target[i])
    bags = [np.concatenate([b for _, b in subwords(as_bytes(pa.array([excerpt]))[0])]) for excerpt in excerpts if excerpt]
    labels = np.array([label for label, excerpt in zip(labels, excerpts) if excerpt])
    embedding = random.normal(0, 0.1, (1 << BITS, dim))
    weights, bias = np.zeros((dim, len(names))), np.zeros(len(names))
    steps, step = max(1, epochs * -(-len(bags) // batch)), 0
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            sizes = np.array([len(bags[i]) for i in chosen])
            bucket = np.concatenate([bags[i] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), sizes)
            hidden = np.add.reduceat(embedding[bucket], np.cumsum(sizes) - sizes) / sizes[:, None]
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            pace = rate * (1 - step / steps) / len(chosen)
            pull = (error @ weights.T) / sizes[:, None]
            np.add.at(embedding, bucket, -pace * pull[owner])
            weights -= pace / 20 * hidden.T @ error
            bias -= pace / 200 * error.sum(axis=0)
            step += 1
    table = (embedding @ weights).astype(np.float32)
    scale, reject_below = 1.0, 0.0
    if held.any():
        logits = mean_logits(pa.array([texts[i] for i in np.flatnonzero(held)]), table) + bias
        truth = target[held]
        loss = {s: -np.log(np.maximum(softmax(logits * s)[np.arange(len(truth)), truth], 1e-12)).mean()
                for s in 2.0 ** np.arange(-4, 5, 0.5)}
        scale = min(loss, key=loss.get)
        reject_below = float(np.quantile(softmax(logits * scale).max(axis=1), 1 - keep))
    return LanguageModel(names, table, bias, scale, reject_below)


def learn_languages(docs: DataFrame, learn: Column, texts_per_language: int = 1_000,
                    max_chars: int = 20_000) -> LanguageModel:
    """Fit on rows where ``learn`` holds and text and lang are not null.

    The sample is bounded: for each language the ``texts_per_language`` texts whose doc_id hashes
    lowest. Of a text of more than ``max_chars`` characters an excerpt that long is taken, from a
    place drawn by its doc_id.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "text")
    spare = F.greatest(F.lit(0), F.char_length("text") - max_chars)
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), spare + 1).cast("int") + 1
    rows = (docs.where(learn & F.col("lang").isNotNull() & (F.char_length("text") > 0))
            .select("doc_id", "lang", F.substring("text", start, F.lit(max_chars)).alias("text"))
            .select("lang", "text", F.row_number().over(order).alias("place"), F.xxhash64("doc_id").alias("shuffle"))
            .where(F.col("place") <= texts_per_language).orderBy("shuffle", "text").collect())
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every document, from its whole text.

    ``lang_pred`` is a learned language, or "und" with score 0 if the text is null or has no letter
    (or nothing was learned). ``score`` is the calibrated probability; ``rejected`` marks
    predictions under the calibrated limit. Repeated rows give repeated results.
    """
    bounded_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))  # 65,536 buckets by the number of languages

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**sent.value)
        names = np.array([*model.languages, "und"])
        for rows in slices(batches, limit=2 << 20):
            readable = pc.fill_null(pc.match_substring_regex(rows["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(rows), len(names) - 1), np.zeros(len(rows))
            if model.languages:
                chance = softmax((mean_logits(rows["text"], model.table) + model.bias) * model.scale)
                best = np.where(readable, chance.argmax(axis=1), best)
                score = np.where(readable, np.minimum(chance.max(axis=1), 1.0), 0.0)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(names[best].tolist(), pa.string()), pa.array(score),
                 pa.array(~readable | (score < model.reject_below))], ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean")
