"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.llm.tables import stored

STEP = 1024


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, as whole doubles; NaN and infinity stay."""

    def floor(x: Column) -> Column:
        # Not F.floor, whose BIGINT has no NaN and no infinity.
        nearest = F.rint(x * scale)
        return F.when(nearest > x * scale, nearest - 1).otherwise(nearest)

    return F.transform(vector.cast("array<double>"), floor)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for i, row in enumerate(column.combine_chunks()):
        values = row.values.to_numpy()
        out[i, : len(values)] = values
    return out


def best_of_shard(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, vector id, score) of each query's ``k`` best vectors in one shard.

    A component can add at most the larger of its products with the shard's extremes.  The
    components with the highest bounds are essential: they are multiplied for every vector.  The
    others are looked up only for vectors whose partial score plus the remaining bounds can still
    reach the query's k-th best score so far.
    """
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2.0**53
    if not exact:  # too large for whole doubles: Python integers
        queries, vectors = queries.astype(object), vectors.astype(object)
        queries, vectors = np.vectorize(int, otypes=[object])(queries), np.vectorize(int, otypes=[object])(vectors)
    bound = np.maximum(queries * vectors.max(axis=0), queries * vectors.min(axis=0))
    order = np.argsort(-bound.sum(axis=0).astype(float), kind="stable")
    queries, vectors, bound = queries[:, order], vectors[:, order], bound[:, order]
    after = np.concatenate([np.cumsum(bound[:, ::-1], axis=1)[:, ::-1], np.zeros((len(queries), 1), bound.dtype)], axis=1)
    who, what, scores = np.zeros(0, int), np.zeros(0, ids.dtype), np.zeros(0, bound.dtype)
    least = np.full(len(queries), -np.inf)
    essential = queries.shape[1]
    for start in range(0, len(vectors), STEP):
        block, block_ids = vectors[start : start + STEP], ids[start : start + STEP]
        partial = queries[:, :essential] @ block[:, :essential].T
        open_ = (partial + after[:, essential, None] >= least[:, None]) & (query_ids[:, None] != block_ids)
        q, v = np.nonzero(open_)
        score = partial[q, v]
        if essential < queries.shape[1]:
            score = score + (queries[q, essential:] * block[v, essential:]).sum(axis=1)
        who, what, scores = np.append(who, q), np.append(what, block_ids[v]), np.append(scores, score)
        rank = np.lexsort((what, -scores, who))
        who, what, scores = who[rank], what[rank], scores[rank]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        kept = place < k
        least[who[place == k - 1]] = scores[place == k - 1].astype(float)
        who, what, scores = who[kept], what[kept], scores[kept]
        if np.isfinite(least).all():
            # Fewer components are essential once their remaining bounds are small beside the scores.
            slack = np.mean(after.astype(float), axis=0) <= 0.25 * max(0.0, float(least.mean()))
            essential = max(1, int(np.argmax(slack)))
    return who, what, scores


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, queries_each: int = 4096, vectors_each: int = 32_768
) -> DataFrame:
    """Each query's ``k`` highest integer inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector`` (whole numbers as doubles).  Queries are cut into
    blocks and vectors into shards of bounded size; every block meets every shard in a task of its
    own, and the shards' best are merged per query.  Ties go to the smaller ``vec_id``; a query's
    own id is no candidate.  Rows with a NULL id, a NULL vector or a NULL or non-finite component
    take no part; a shorter vector counts as padded with zeros.
    """

    def valid(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select("vec_id", "vector").where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))

    vectors, queries = stored(valid(vectors), "vectors"), stored(valid(queries), "queries")
    blocks = max(1, -(-queries.count() // queries_each))
    shards = max(1, -(-vectors.count() // vectors_each))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        # An int like the sequence: keys of different types hash apart, and the two sides never meet.
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        return df.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not held.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        width = max(max(len(x) for x in t["vector"]) for t in (asked, held))
        query_ids, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        who, what, scores = best_of_shard(_matrix(asked["vector"], width), query_ids, _matrix(held["vector"], width), ids, k)
        return pa.table([pa.array(query_ids[who]), pa.array(what), pa.array(scores.astype(np.int64))], names)

    found = (
        dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
        .cogroup(dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
