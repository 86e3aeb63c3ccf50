"""Quality selection by importance resampling.

Two generative models of hashed n-grams are compared: one of target text (documents labelled good),
one of all raw text. A document's importance weight is the ratio of its probabilities under the
two. Documents are then drawn without replacement in proportion to their weights, by adding Gumbel
noise to the log weights and keeping the k largest.

The n-grams are single words, and single and paired outlines of words: their case, the punctuation
around them, and whether they repeat the word before. Each counts once for a document, so a text
that says one thing over and over, or a page of copies, doesn't shift the models.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.tables import bounded_batches
from workforce.llm.words import mix, plain_hashes, slices, split_words
from workforce.sources.tables import materialize

WORD_BITS, OUTLINE_BITS = 20, 16
BUCKETS = (1 << WORD_BITS) + (1 << OUTLINE_BITS)
TARGET_DOCUMENTS = 50_000   # labelled documents that make up the target model, at most
PRIOR = 0.5                 # documents added to both counts of an n-gram
LEAST_RATIO = 2.5           # log ratios nearer to 0 are within chance and count as 0
ALLOWANCE = 4.0             # log weight that a single odd n-gram may cost a text without harm
TEMPERATURE = 0.05          # scale of the Gumbel noise against the log weights
NO_WORDS = -50.0            # log weight of a text without words
WORD = re.compile(r"\w+")


def outline(word: bytes) -> str:
    text = word.decode("utf-8", "replace")
    case = "U" if text.isupper() and len(text) > 3 else "T" if text[:1].isupper() else "l"
    return case + WORD.sub("w", text)


def document_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every n-gram that a text has, once each."""
    words = split_words(texts)
    shapes = np.empty(len(words.distinct), dtype=object)
    shapes[:] = [outline(w) for w in words.distinct]
    word = plain_hashes(words.distinct)[words.codes]
    shape = pd.util.hash_array(shapes, categorize=False)[words.codes]
    owner = words.text_of_word()
    first = np.concatenate([[True], owner[1:] != owner[:-1]])[:len(owner)]
    before = np.where(first, np.uint64(0), np.roll(word, 1))
    shape = mix(shape + (before == word))
    pair = mix(np.where(first, np.uint64(1), np.roll(shape, 1)) * np.uint64(31) + shape)
    outlines = [(1 << WORD_BITS) + (x >> np.uint64(64 - OUTLINE_BITS)).astype(np.int64) for x in (shape, pair)]
    said = word != 0
    bucket = np.concatenate([(mix(word[said]) >> np.uint64(64 - WORD_BITS)).astype(np.int64), *outlines])
    ranked = np.sort(np.concatenate([owner[said], owner, owner]) << 32 | bucket)
    ranked = ranked[np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)]]
    return ranked >> 32, ranked & (2**32 - 1)


def log_ratios(docs: DataFrame, target: DataFrame, target_documents: int) -> np.ndarray:
    """Log ratio of each bucket's n-grams in target and raw text.

    ``target`` lists doc_ids; the ``target_documents`` that hash lowest are used, so they can be
    broadcast. The raw counts cover all documents.
    """
    chosen = materialize(target.select(F.col("doc_id").cast("long")).dropna().distinct()
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_documents), "target-ids")
    marked = docs.join(F.broadcast(chosen.withColumn("target", F.lit(True))), "doc_id", "left").select(
        "text", F.coalesce("target", F.lit(False)).alias("target"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for rows in slices(batches, limit=2 << 20):
            owner, bucket = document_ngrams(rows["text"])
            raw += np.bincount(bucket, minlength=BUCKETS)
            good += np.bincount(bucket[rows["target"].to_numpy(zero_copy_only=False)[owner]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        for at in range(0, len(seen), 1 << 16):
            own = seen[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array(raw[own]), pa.array(good[own])],
                                             ["bucket", "raw", "good"])

    counts = materialize(marked.mapInArrow(count, "bucket int, raw long, good long").groupBy("bucket")
                         .agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")), "ngram-documents")
    total = counts.agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).first()
    ratios = np.zeros(BUCKETS, np.float32)
    if total["good"]:
        expected = F.col("raw") * (total["good"] / total["raw"])
        ratio = F.log((F.col("good") + PRIOR) / (expected + PRIOR))
        telling = counts.select("bucket", ratio.alias("ratio")).where(F.abs("ratio") >= LEAST_RATIO).toPandas()
        ratios[telling["bucket"].to_numpy()] = telling["ratio"].to_numpy()
    return ratios


def kth_largest(values: DataFrame, column: str, k: int) -> int | None:
    """The k-th largest value of a column of non-negative longs: 12 bits a pass, counts only."""
    prefix, left = 0, k
    for shift in (60, 48, 36, 24, 12, 0):
        digits = (values.where(F.shiftright(column, shift + 12) == prefix if shift < 52 else F.lit(True))
                  .groupBy(F.shiftright(column, shift).alias("digit")).count().orderBy(F.desc("digit")).collect())
        for row in digits:
            if left <= row["count"]:
                prefix = row["digit"]
                break
            left -= row["count"]
        else:
            return None
    return prefix


def resample(docs: DataFrame, target: DataFrame, k: int | None = None, target_documents: int = TARGET_DOCUMENTS,
             temperature: float = TEMPERATURE, seed: int = 17) -> DataFrame:
    """doc_id, log_weight, draw and selected of every document.

    ``target`` has the doc_ids of good documents. ``draw`` is the log weight, raised by the allowance
    to 0 at most, over the temperature, plus Gumbel noise drawn from doc_id and seed; the k largest
    are selected, and ties with the last. Without a given ``k`` it is the sum of the weights so
    raised: the number of documents that are like the target. Null, empty and wordless texts are not. Without any target document
    all texts with words are alike. Repeated rows are kept and get equal draws.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sent = spark.sparkContext.broadcast(log_ratios(texts, target, target_documents))  # 4 MB

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = sent.value
        for rows in slices(batches, limit=2 << 20):
            owner, bucket = document_ngrams(rows["text"])
            weight = np.bincount(owner, ratios[bucket], len(rows))
            weight[np.bincount(owner[bucket < 1 << WORD_BITS], minlength=len(rows)) == 0] = NO_WORDS
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(weight)], ["doc_id", "log_weight"])

    noise = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    likeness = F.least(F.lit(0.0), F.col("log_weight") + ALLOWANCE) / temperature
    draw = likeness - F.log(-F.log(noise))
    drawn = texts.mapInArrow(weigh, "doc_id long, log_weight double").withColumn("draw", draw)
    # Draws in order as whole numbers: at most some hundred thousand either way, to 1/2**40.
    place = (F.greatest(F.lit(-1e6), F.least(F.lit(1e6), F.col("draw"))) + 1e6) * float(1 << 40)
    drawn = materialize(drawn.withColumn("place", place.cast("long")), "draws")
    if k is None:
        k = round(drawn.agg(F.sum(F.exp(likeness))).first()[0] or 0)
    last = kth_largest(drawn, "place", k) if k > 0 else None
    chosen = F.lit(k > 0) if last is None else F.col("place") >= last
    return drawn.select("doc_id", "log_weight", "draw", chosen.alias("selected"))
