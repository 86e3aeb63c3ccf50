"""Exact top-k search by inner product with a uniform threshold, in three phases.

The components of the vectors are split into lists; the score of a pair is the sum of its parts
from each list.

1. Every block of candidates looks, for each query, at the candidates that lead one of its lists and
   reports the k best of them. The k-th best score among all reported ones is a cutoff that the true
   top k must reach. The block also reports a bound: no other candidate has more in any list than
   the last one looked at, so none scores more than these parts together.
2. The cutoffs go back to the blocks whose bound reaches them; in all others nothing is left to find.
   A pair that reaches the cutoff must reach the cutoff divided by the number of lists in at least
   one list, so only such pairs are collected.
3. Of the pairs collected, the parts that are still missing are added, and the pairs that reach the
   cutoff are ranked with those reported before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from workforce.llm.tables import bounded_batches
from workforce.sources.tables import materialize

BLOCK_ROWS = 4_096
QUERY_BLOCK_ROWS = 1_024
LISTS = 2
CELLS = 256                # groups of blocks; every query is sent to each once, however many blocks there are
DEPTH = 64                 # candidates looked at from the top of each list of a block
NO_CUTOFF = -(1 << 62)


def whole_vectors(rows: DataFrame, vector_id: str, vector: str, scale: int) -> DataFrame:
    """(id, values): components as floor(scale * x), without unusable vectors and repeated ids."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return (rows.where(F.col(vector_id).isNotNull() & F.col(vector).isNotNull() & usable)
            .groupBy(F.col(vector_id).cast("long").alias("id")).agg(F.min(values).alias("values")))


def part_of(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")


def pack(vectors: DataFrame, *by: str) -> DataFrame:
    """One row for each group of vectors, with their ids, cutoffs and a matrix."""
    def matrix(rows: pa.Table) -> pa.Table:
        lists = rows["values"].to_pylist()
        values = np.zeros((len(lists), max(map(len, lists))), np.int64)
        for i, own in enumerate(lists):
            values[i, :len(own)] = own
        return pa.table({**{name: rows[name][:1] for name in by}, "ids": [rows["id"].to_numpy().tobytes()],
                         "cutoffs": [rows["cutoff"].to_numpy().tobytes()],
                         "width": pa.array([values.shape[1]], pa.int32()), "matrix": [values.tobytes()]})

    return vectors.select(*by, "id", "cutoff", "values").groupBy(*by).applyInArrow(
        matrix, ", ".join(f"{name} int" for name in by) + ", ids binary, cutoffs binary, width int, matrix binary")


def parts(queries: np.ndarray, candidates: np.ndarray, lists: int) -> list[np.ndarray]:
    """For each list of components, the inner products of all pairs; exact whole numbers."""
    width = max(queries.shape[1], candidates.shape[1])
    queries, candidates = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, candidates))
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(width, 1)
    kind = np.float64 if bound < 2**53 else np.int64  # floats are exact below 2**53, and much faster
    return [(queries[:, own].astype(kind) @ candidates[:, own].T.astype(kind)).astype(np.int64)
            for own in np.array_split(np.arange(width), lists)]


def best_of_each(row, column, score, ids, k):
    """The k first pairs of each query, by falling score and then id."""
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row, "left") < k
    return row[kept], column[kept], score[kept]


def leaders(query_ids, ids, cutoffs, scores, k):
    """Phase 1: the k best of the candidates that lead a list, and for each query the bound of the rest."""
    total = sum(scores)
    chosen, bound = np.zeros(total.shape, bool), np.zeros(len(query_ids), np.int64)
    take = min(max(DEPTH, k) + 1, len(ids))
    for part in scores:
        best = np.argpartition(-part, take - 1, axis=1)[:, :take]
        np.put_along_axis(chosen, best, True, axis=1)
        bound += np.take_along_axis(part, best, axis=1).min(axis=1)
    if take == len(ids):
        bound[:] = NO_CUTOFF - 1
    row, column = np.nonzero(chosen & (query_ids[:, None] != ids[None, :]))
    return best_of_each(row, column, total[row, column], ids, k), bound


def survivors(query_ids, ids, cutoffs, scores, k):
    """Phases 2 and 3: of the pairs that reach their share of the cutoff in a list, those that reach
    it in all; at most the k first of each query and block, which is all that its top k can take."""
    reached = np.zeros(scores[0].shape, bool)
    for part in scores:
        reached |= part * len(scores) >= cutoffs[:, None]
    row, column = np.nonzero(reached & (query_ids[:, None] != ids[None, :]))
    total = sum(part[row, column] for part in scores)
    enough = total >= cutoffs[row]
    return best_of_each(row[enough], column[enough], total[enough], ids, k), cutoffs


def compare(queries: DataFrame, candidates: DataFrame, on: str, choose, k: int, lists: int) -> DataFrame:
    """(query_id, vec_id, score, block, bound) of the pairs that ``choose`` picks in the blocks that queries name.

    Queries name them by the column ``on``. Both sides hold whole matrices, whose size no estimate shows
    beforehand, so neither is ever broadcast.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                query_ids, ids = np.frombuffer(r["q_ids"], np.int64), np.frombuffer(r["ids"], np.int64)
                scores = parts(np.frombuffer(r["q_matrix"], np.int64).reshape(len(query_ids), r["q_width"]),
                               np.frombuffer(r["matrix"], np.int64).reshape(len(ids), r["width"]), lists)
                (row, column, score), bound = choose(query_ids, ids, np.frombuffer(r["q_cutoffs"], np.int64), scores, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[row]), pa.array(ids[column]), pa.array(score),
                     pa.array(np.full(len(row), r["block"], np.int32)), pa.array(bound[row])],
                    ["query_id", "vec_id", "score", "block", "bound"])

    sent = queries.select(on, *(F.col(name).alias(f"q_{name}") for name in ("ids", "cutoffs", "width", "matrix")))
    return sent.hint("merge").join(candidates, on).mapInArrow(run, "query_id long, vec_id long, score long, block int, bound long")


def best_first() -> WindowSpec:
    return Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")


def open_blocks(reported: DataFrame, k: int) -> DataFrame:
    """(id, block, cutoff): the blocks in which a query may still find one of its k best."""
    cutoffs = (reported.withColumn("rank", F.row_number().over(best_first())).where(F.col("rank") <= k)
               .groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(NO_CUTOFF).alias("cutoff")))
    bounds = reported.groupBy("query_id", "block").agg(F.max("bound").alias("bound"))
    return bounds.join(cutoffs, "query_id").where("bound >= cutoff").select(F.col("query_id").alias("id"), "block", "cutoff")


def report_leaders(asked: DataFrame, candidates: DataFrame, blocks: int, k: int, lists: int) -> DataFrame:
    """Phase 1 for all queries and blocks."""
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(min(blocks, CELLS) - 1))).alias("cell")
    in_cells = candidates.withColumn("cell", F.col("block") % CELLS)
    return compare(pack(asked, "part").select("*", everywhere), in_cells, "cell", leaders, k, lists)


def search_vectors(rows: DataFrame, is_query: Column, k: int = 5, scale: int = 256, vector_id: str = "vec_id",
                   vector: str = "embedding", lists: int = LISTS) -> DataFrame:
    """The k best-scoring other vectors of every query: query_id, rank (from 1), vec_id, score.

    Queries are the rows where ``is_query`` holds; candidates are all rows but the query's own. The
    score is the inner product of the components taken as floor(scale * x); equal scores go by
    smaller id. Null vectors, and those with null or non-finite components, take no part; shorter
    vectors count as filled up with zeros; rows that repeat an id count once. Queries with fewer
    than k candidates get all of them, and an empty table gives no rows.
    """
    bounded_batches(rows.sparkSession)
    free = F.lit(NO_CUTOFF).cast("long").alias("cutoff")
    vectors = materialize(whole_vectors(rows, vector_id, vector, scale).select("id", "values", free), "vectors")
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    candidates = materialize(pack(vectors.withColumn("block", part_of(blocks)), "block").drop("cutoffs"), "vector-blocks")
    asked = materialize(whole_vectors(rows.where(is_query), vector_id, vector, scale).select("id", "values", free), "vector-queries")
    asked = asked.withColumn("part", part_of(max(1, -(-asked.count() // QUERY_BLOCK_ROWS))))
    reported = materialize(report_leaders(asked, candidates, blocks, k, lists), "vector-leaders")
    informed = asked.drop("cutoff").join(open_blocks(reported, k), "id")
    collected = compare(pack(informed, "block", "part"), candidates, "block", survivors, k, lists)
    found = reported.union(collected).select("query_id", "vec_id", "score").distinct()
    return (found.withColumn("rank", F.row_number().over(best_first())).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
