"""Exact top-k search by inner product, with a pivot table that rules candidates out.

The distances of every vector to a fixed set of pivots are computed once.  By
the triangle inequality a query and a candidate are at least as far apart as
their distances to any pivot differ; the largest such difference bounds the
score from above.  Candidates are scored in the order of that bound until the
next bound is below the k-th best score, which makes the result exact.

Queries and vectors are dealt into blocks; every pair of blocks is one group
of bounded size, and only the k best of each query leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.session import new_work_folder

HITS = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances of all vectors to all pivots."""
    v, p = vectors.astype(np.float64), pivots.astype(np.float64)
    squares = (v * v).sum(1)[:, None] + (p * p).sum(1)[None] - 2 * (v @ p.T)
    return np.sqrt(np.maximum(squares, 0))


def best_of_block(
    query: np.ndarray, query_far: np.ndarray, vectors: np.ndarray, far: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The positions and scores of a query's k best vectors in a block, ties to the smaller id."""
    squares = (vectors * vectors).sum(1)
    apart = np.abs(far - query_far).max(1)
    # Rounding may lift the lower bound a little; the slack keeps every true hit.
    bound = (squares + query @ query - apart * apart) / 2 + 1e-6 * (squares + query @ query) + 1
    order = np.argsort(-bound)
    scores = np.empty(0)
    done, step = 0, max(64, 4 * k)
    while done < len(order):
        if done >= k and bound[order[done]] < np.partition(scores, -k)[-k]:
            break
        scores = np.concatenate([scores, vectors[order[done : done + step]] @ query])
        done, step = len(scores), 2 * step
    seen = order[:done]
    if done > k:
        enough = scores >= np.partition(scores, -k)[-k]
        seen, scores = seen[enough], scores[enough]
    best = np.lexsort((ids[seen], -scores))[:k]
    return seen[best], scores[best]


def hit_table(found: list[tuple[int, int, int]]) -> pa.Table:
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})


def best_of_large(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The ids and scores of a query's k best vectors, with components too large for exact floats.

    Rounded scores leave only the vectors that may be among the best; those are
    scored in whole numbers.  A score beyond the range of a long counts as its
    limit.
    """
    q, v = query.astype(np.float64), vectors.astype(np.float64)
    scores, slack = v @ q, (np.abs(v) @ np.abs(q)) * (len(q) + 4) * 2.0**-52
    least = -np.inf if len(ids) <= k else np.partition(scores - slack, -k)[-k]
    whole = query.tolist()
    limit = (1 << 63) - 1
    exact = [
        (max(-limit - 1, min(limit, sum(map(int.__mul__, vectors[at].tolist(), whole)))), int(ids[at]))
        # Scores at the limit tie, whatever lies beyond it.
        for at in np.flatnonzero(np.minimum(scores + slack, limit) >= np.minimum(least, limit))
    ]
    return [(found, score) for score, found in sorted(exact, key=lambda e: (-e[0], e[1]))[:k]]


def _search_blocks(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(queries) and len(vectors):
            ids = vectors["vec_id"].to_numpy()
            whole_q, whole_v = _matrix(queries["vector"]), _matrix(vectors["vector"])
            largest = float(np.abs(whole_q).max(initial=0)) * float(np.abs(whole_v).max(initial=0)) * whole_v.shape[1]
            if largest >= 2**52:
                for row, query_id in enumerate(queries["vec_id"].to_pylist()):
                    hits = best_of_large(whole_q[row], whole_v, ids, k + 1)
                    found += [(query_id, *hit) for hit in hits if hit[0] != query_id][:k]
                return hit_table(found)
            q, v = whole_q.astype(np.float64), whole_v.astype(np.float64)
            q_far, v_far = _matrix(queries["far"]), _matrix(vectors["far"])
            for row, query_id in enumerate(queries["vec_id"].to_pylist()):
                # One more than k, as the query's own row may be among them.
                at, scores = best_of_block(q[row], q_far[row], v, v_far, ids, k + 1)
                hits = [(query_id, int(ids[i]), int(s)) for i, s in zip(at, scores) if ids[i] != query_id]
                found += hits[:k]
        return hit_table(found)

    return search


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id and vector: each component times ``scale``, rounded down; without unusable rows.

    Rows take no part if their id or vector is null, or if a component is null,
    infinite or not a number.  Of rows that share an id the largest vector
    counts.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def top_k(
    spark: SparkSession,
    rows: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    pivots: int = 24,
    query_block: int = 4096,
    vector_block: int = 16384,
) -> DataFrame:
    """Each query's ``k`` highest inner products among all other vectors.

    ``rows`` has vec_id and embedding; ``is_query`` marks the queries.  Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id,
    and a query with fewer than ``k`` others gets them all.  ``whole_vectors``
    says which rows take part.  Shorter vectors count as filled up with zeros.
    An empty table, or one without queries, gives an empty result.
    """
    folder = new_work_folder(spark, "vector-search")
    whole_vectors(rows, scale).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    count, queries, width = vectors.agg(
        F.count("*"), F.count_if(is_query), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    if not queries or not width:
        return vectors.limit(0).select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("vec_id").alias("score")
        )
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    vectors = vectors.select("vec_id", filled.alias("vector"))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    pivot_rows = np.array([row["vector"] for row in chosen], np.int64)

    def with_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = _distances(_matrix(batch.column("vector")), pivot_rows)
                offsets = np.arange(0, far.size + 1, far.shape[1], dtype=np.int32)
                columns = [*batch.columns, pa.ListArray.from_arrays(offsets, far.ravel())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "far"])

    vectors.mapInArrow(with_distances, "vec_id long, vector array<long>, far array<double>").write.parquet(
        f"{folder}/pivot-table"
    )
    table = spark.read.parquet(f"{folder}/pivot-table")

    query_blocks = math.ceil(queries / query_block)
    vector_blocks = max(2 * spark.sparkContext.defaultParallelism, math.ceil(count / vector_block))

    def dealt(part: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        """Puts each row in one of its own blocks and copies it for all blocks of the other side."""
        return part.select(
            "*",
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
        )

    pair = ["query_block", "vector_block"]
    hits = (
        dealt(table.where(is_query), "query_block", query_blocks, "vector_block", vector_blocks)
        .groupBy(*pair)
        .cogroup(dealt(table, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*pair))
        .applyInArrow(_search_blocks(k), HITS)
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.select("query_id", F.row_number().over(ranked).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
