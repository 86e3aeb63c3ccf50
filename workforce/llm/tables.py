"""Reads of the corpus tables and the shared handling of their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.sources.tables import table_path

ARROW_BATCH_BYTES = 16 << 20


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table with every column it stores."""
    return spark.read.parquet(table_path(root, name))


def bounded_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes, so a run of very long texts never fills a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts, used to size partitions in proportion to the data."""
    return docs.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]


def free_name(name: str, docs: DataFrame) -> str:
    """The name, with underscores added until no column of the table has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
