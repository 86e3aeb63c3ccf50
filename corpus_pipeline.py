"""From raw documents to training tokens, in five stages.

Each stage is a function (spark, docs, root) that works on all documents the stage before it kept
and returns them with their columns; the last returns token ids. ``run`` writes each stage's result
as Parquet to the session's shared checkpoint folder and reads it back for the next, so a lost
executor or a rerun repeats one stage at most.

Documents are told apart by a key that the first stage gives them, so a doc_id may be missing or
shared by different texts. The key is the column _document_key; one of that name in the raw table is
replaced. Extra columns pass through; null texts count as empty; an empty
table gives an empty result in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm import repeats
from workforce.llm.decontamination import find_leaks
from workforce.llm.jobs import good_documents
from workforce.llm.near_duplicates import near_duplicate_classes
from workforce.llm.quality import resample
from workforce.llm.tables import free_name, read_corpus
from workforce.llm.tokens import encode_documents
from workforce.sources.tables import materialize


KEY = "_document_key"


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key of doc_id and text as they were at first, which only equal rows share."""
    return docs if KEY in docs.columns else docs.withColumn(KEY, F.xxhash64(F.col("doc_id").cast("long"), F.col("doc_id").isNull(), "text"))


def by_key(docs: DataFrame) -> DataFrame:
    """The texts with their keys as doc_id."""
    return docs.select(F.col(KEY).alias("doc_id"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents drawn as like those labelled good. Null, empty and wordless texts go."""
    docs = keyed(docs.drop(KEY))
    good = docs.join(good_documents(spark, root), "doc_id", "left_semi").select(F.col(KEY).alias("doc_id"))
    drawn = resample(by_key(docs), good).where("selected").select(F.col("doc_id").alias(KEY))
    return docs.join(drawn, KEY, "left_semi").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest doc_id of each class of near-duplicates.

    One without a doc_id stays only if its whole class has none. Of equal rows one stays.
    """
    docs = keyed(docs)
    classes = near_duplicate_classes(by_key(docs)).select(F.col("doc_id").alias(KEY), "class_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", KEY)
    first = (docs.select("doc_id", KEY).join(materialize(classes, "document-classes"), KEY)
             .groupBy("class_id").agg(F.min(order)[KEY].alias(KEY)).select(KEY))
    # Of very many documents, a few pairs share a key of 64 bits; a second one keeps both.
    second = free_name("_second_key", docs)
    return (docs.join(materialize(first, "first-of-class"), KEY, "left_semi").withColumn(second, F.xxhash64(F.lit(1), "doc_id", "text"))
            .dropDuplicates([KEY, second]).select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without what also stands elsewhere; n_chars, if there, is counted anew.

    Passages of over 50 words are cut out, and strings of 400 bytes whatever their words.
    """
    cut = repeats.documents_without_repeats(docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    docs = keyed(docs)
    leaks = find_leaks(by_key(docs), read_corpus(spark, root, "benchmark")).select(F.col("doc_id").alias(KEY)).distinct()
    return docs.join(materialize(leaks, "leaks"), KEY, "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, n_tokens and ids, the byte-level BPE token ids of the text."""
    return encode_documents(docs).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"corpus-{name}")
    return docs
