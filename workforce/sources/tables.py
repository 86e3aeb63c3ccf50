"""Table scans and writes under the declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of Parquet files). Reads always pass
the declared schema, so nothing is inferred and the scan only decodes the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from workforce.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row and column of one table, typed by its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def load_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each exactly repeated row."""
    return df.distinct()


def unique_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows with an equal key are exact copies.

    Tables of numbers are reduced by key, which reads only the columns that are used later. With
    text columns that would need a sort of the whole table, so there whole rows are compared, in a
    hash aggregate; select the needed columns first.
    """
    if any(isinstance(f.dataType, StringType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates([key])


def write_table(df: DataFrame, path: str, sort_within: list[str] | None = None) -> DataFrame:
    """Write a table as Parquet to a new path and return it read back from storage.

    Reading back cuts the lineage, so later stages (and retries after a lost executor) start from
    the written files instead of recomputing the plan.
    """
    spark = df.sparkSession
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once into Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but the plan runs once (an eager RDD checkpoint runs it a
    second time to write), the data is stored columnar, and later plans get real file sizes for
    their join decisions. Each call writes a new folder.
    """
    from workforce.session import new_output_root

    path = new_output_root(df.sparkSession, f"stage-{label}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create (or replace, at a new path) a table from rows cast to the table's declared types.

    Columns are taken by name in declared order; a column the rows lack is NULL.
    """
    schema = SCHEMAS[name]
    cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return write_table(df.select(*cols), path)
