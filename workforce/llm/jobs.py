"""The corpus operators applied to the tables under a folder, one function (spark, root) each.

The last ones, on periodic runs and conversations, take the rows themselves.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.llm.decontamination import find_leaks
from workforce.llm.language_model import score_texts
from workforce.llm.languages import learn_languages, predict_languages
from workforce.llm.licences import scan_licences
from workforce.llm.near_duplicates import near_duplicate_classes
from workforce.llm.periodic_runs import periodic_runs
from workforce.llm.prefix_tries import digest_end_lists, prefix_trie
from workforce.llm.quality import resample
from workforce.llm.repeats import remove_repeats
from workforce.llm.reply_trees import ChatTemplate, format_branches
from workforce.llm.sharding import shard_by_size
from workforce.llm.tables import read_corpus
from workforce.llm.tokens import decode_documents, encode_documents
from workforce.llm.vectors import search_vectors


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence of every document whose text is a known licence, and the licences its lines declare."""
    return scan_licences(read_corpus(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 40 shards of near equal bytes, equal texts together."""
    return shard_by_size(read_corpus(spark, root, "documents"), shards=40)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    coded = decode_documents(encode_documents(read_corpus(spark, root, "documents")))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _fold(folds: int):
    """Remainder of the CRC of the document's id, by which documents are held out of learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the four fifths that are not held out."""
    docs = read_corpus(spark, root, "documents")
    model = learn_languages(docs, learn=_fold(5) != 0)
    return predict_languages(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, also with their passages in another order."""
    return find_leaks(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all embeddings for each one whose id is divisible by 50."""
    return search_vectors(read_corpus(spark, root, "embeddings"), is_query=F.col("vec_id") % 50 == 0, k=5)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them."""
    scored = score_texts(read_corpus(spark, root, "documents"), learn=_fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of every document, shared by documents of similarity 0.8 or more in runs of five words."""
    return near_duplicate_classes(read_corpus(spark, root, "documents"))


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents labelled as of good quality and not toxic."""
    return read_corpus(spark, root, "labels").where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their importance weights, and which are drawn as like the good ones."""
    return resample(read_corpus(spark, root, "documents"), good_documents(spark, root))


def document_remainders(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur elsewhere are removed.

    n_passages and passage_bytes tell how much of it, removed or not, is passages of over 50 words that
    occur elsewhere.
    """
    cut = remove_repeats(read_corpus(spark, root, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.size("passages").cast("long").alias("n_passages"),
        F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["to"] - p["from"]).alias("passage_bytes"))


def run_summaries(docs: DataFrame) -> DataFrame:
    """Of every document: number of periodic runs, the one that repeats most, digests of all and of the rest.

    Among runs of equal length / period the first counts, then the one with the shorter period.
    """
    found = periodic_runs(docs)
    # Whole repeats and the part of one that follows, which are exact for periods up to 2**26 words.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        F.floor(r.length / r.period), (r.length % r.period) / r.period, -r.start, -r.period, r.length.alias("length"), r.alias("run"))))["run"]
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), listed.alias("listed"), "collapsed").select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def as_replies(conversations: DataFrame) -> DataFrame:
    """Stored conversations as reply trees of one branch: each row answers the one before it.

    Rows follow one another by turn, null first, and rows of one turn by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("message_id"), "role", "text").select(
        "*", (F.col("message_id") - 1).alias("parent_id"), F.lit(0).alias("score"))


def conversation_summaries(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training, and what can be read back from that: digests and sizes."""
    template = ChatTemplate()
    chats = format_branches(as_replies(conversations), template=template)
    read = chats.select(F.col("tree_id").alias("conv_id"), F.array_join("segments.text", "").alias("formatted"), template.read_learned(F.col("segments")).alias("learned"))
    return read.select(
        "conv_id", F.regexp_count("formatted", F.lit(re.escape(template.end))).cast("long").alias("n_turns"),
        F.sha2(template.read_turns(F.col("formatted")), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations given as conv_id and turns, with digests of what ends at each node."""
    nodes, ends = prefix_trie(conversations)
    return nodes.join(digest_end_lists(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
