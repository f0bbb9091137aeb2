"""Exact top-k search by integer inner product, using no-random-access (NRA) aggregation.

The method is from Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003).
Candidates are hash-partitioned into bounded shards and queries into bounded blocks. Each task
builds a sorted list per dimension for one shard and searches it for one query block; the per-shard
results are then merged. Each task emits at most ``k`` rows per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.llm.ragged import Ragged
from bunchwatch.llm.shipping import ship_library
from bunchwatch.operators.ranking import top_per_group
from bunchwatch.session import materialize_as_table

# Query batch size, which limits how many score bounds are held in memory.
_QUERIES_AT_ONCE = 128

# Stop scanning once at most _FINALISTS * k candidates can still be in the top k.
_FINALISTS = 4


def quantize(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each x of ``embedding`` to ``floor(scale * x)``.

    Vectors that are null or have a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    return vectors.where(is_finite).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id and returns all candidates if there are fewer than ``k``. Ties go to the
    smaller id. Rows with a null id or vector are dropped, duplicate ids keep the greatest vector,
    and shorter vectors are zero-padded. Scores are clamped to the int64 range.
    """
    ship_library()
    queries, n_blocks = _assign_partitions(queries, "block", block_rows)
    candidates, n_shards = _assign_partitions(candidates, "shard", shard_rows)

    def replicate_to_cells(
        df: DataFrame, partition_col: str, n_partitions: int
    ) -> DataFrame:
        replicated = df.withColumn(
            partition_col, F.explode(F.expr(f"sequence(0L, {n_partitions - 1}L)"))
        )
        cells = replicated.selectExpr(
            "vec_id", "vector", f"int(block * {n_shards} + shard) AS cell"
        )
        # Force one task per (block, shard) cell: cells are small in bytes, so AQE would coalesce them.
        return cells.repartitionById(n_blocks * n_shards, "cell")

    hits = (
        replicate_to_cells(queries, "shard", n_shards)
        .groupBy("cell")
        .cogroup(replicate_to_cells(candidates, "block", n_blocks).groupBy("cell"))
        .applyInArrow(
            lambda block, shard: _search_cell(block, shard, k),
            "query_id long, vec_id long, score long",
        )
    )
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def read_lists(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan each dimension's sorted list from both ends, reading half of the remainder per round.

    Both ends are needed because query weights can be positive or negative. After each round, yield
    lower and upper bounds for every component: its exact value if it has been read, otherwise the
    last values read from the two ends of its list.
    """
    order = np.argsort(vectors, axis=0, kind="stable")
    sorted_lists = np.take_along_axis(vectors, order, axis=0)
    seen_values = np.zeros_like(vectors)
    is_seen = np.zeros(vectors.shape, bool)
    start, end = 0, len(vectors)
    while start < end:
        step = math.ceil((end - start) / 4)
        for entries in (slice(start, start + step), slice(end - step, end)):
            np.put_along_axis(
                seen_values, order[entries], sorted_lists[entries], axis=0
            )
            np.put_along_axis(is_seen, order[entries], True, axis=0)
        start, end = start + step, end - step
        yield np.where(is_seen, seen_values, sorted_lists[start - 1]), np.where(
            is_seen, seen_values, sorted_lists[end]
        )


def best_candidates(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices and scores of each query's top ``k`` vectors, by descending score.

    Ties go to the lower row index. ``k`` must not exceed the number of vectors.
    """
    # Float multiplication is much faster, so use floats whenever they represent all scores exactly.
    score_bound = (
        4 * queries.shape[1] * _max_magnitude(queries) * _max_magnitude(vectors)
    )
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    queries = queries.astype(dtype)
    vectors = vectors.astype(dtype)
    indices = np.empty((len(queries), k), np.int64)
    scores = np.empty((len(queries), k), dtype)

    is_pending = np.ones(len(queries), bool)
    for lower, upper in read_lists(vectors):
        bound_sum = (lower + upper).T
        bound_width = (upper - lower).T
        max_candidates = _FINALISTS * k if bound_width.any() else len(vectors)
        pending_queries = np.flatnonzero(is_pending)
        for batch in np.array_split(
            pending_queries, math.ceil(len(pending_queries) / _QUERIES_AT_ONCE)
        ):
            # estimate - margin and estimate + margin are twice the lower and upper score bounds.
            estimate = queries[batch] @ bound_sum
            margin = np.abs(queries[batch]) @ bound_width
            threshold = np.partition(estimate - margin, -k, axis=1)[:, [-k]]
            is_candidate = estimate + margin >= threshold
            for batch_pos in np.flatnonzero(
                np.count_nonzero(is_candidate, axis=1) <= max_candidates
            ):
                query_idx = batch[batch_pos]
                candidate_idx = np.flatnonzero(is_candidate[batch_pos])
                exact_scores = vectors[candidate_idx] @ queries[query_idx]
                top_idx = np.argsort(-exact_scores, kind="stable")[:k]
                indices[query_idx], scores[query_idx], is_pending[query_idx] = (
                    candidate_idx[top_idx],
                    exact_scores[top_idx],
                    False,
                )
        if not is_pending.any():
            break
    if dtype is object:
        scores = np.clip(scores, -(2**63), 2**63 - 1)
    return indices, scores.astype(np.int64)


def _max_magnitude(values: np.ndarray) -> int:
    return max(-int(values.min()), int(values.max()), 1)


def _assign_partitions(
    vectors: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a hash partition id, and the partition count."""
    vectors = materialize_as_table(
        vectors.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("vector").alias("vector"))
    )
    n_partitions = max(math.ceil(vectors.count() / rows_per_partition), 1)
    return (
        vectors.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))
        ),
        n_partitions,
    )


def _search_cell(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not (len(block) and len(shard)):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    shard = shard.sort_by("vec_id")
    ragged_arrays = [Ragged.of_lists(table["vector"]) for table in (block, shard)]
    n_dims = max(1, *(ragged.sizes.max() for ragged in ragged_arrays))
    matrices = [
        np.zeros((len(ragged.sizes), n_dims), np.int64) for ragged in ragged_arrays
    ]
    for matrix, ragged in zip(matrices, ragged_arrays, strict=True):
        matrix[np.arange(n_dims) < ragged.sizes[:, None]] = ragged.values

    # Fetch k + 1 results, since one of them may be the query itself.
    indices, scores = best_candidates(*matrices, min(k + 1, len(shard)))
    candidate_ids = shard["vec_id"].to_numpy()[indices]
    query_ids = np.broadcast_to(
        block["vec_id"].to_numpy()[:, None], candidate_ids.shape
    )
    keep_mask = (candidate_ids != query_ids) & (
        np.cumsum(candidate_ids != query_ids, axis=1) <= k
    )
    return pa.table(
        {
            "query_id": query_ids[keep_mask],
            "vec_id": candidate_ids[keep_mask],
            "score": scores[keep_mask],
        }
    )
