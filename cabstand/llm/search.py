"""Exact top-k inner product search with term-at-a-time scoring.

Vectors are sparse: `vec_id`, ascending `terms` and their integer `weights`. Queries and candidates
are hash-partitioned into blocks, and each pair of blocks is a unit of work of bounded size. There
is no pruning, so the result matches a brute-force search.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from cabstand.llm.batches import find_run_starts
from cabstand.llm.frames import materialize

# Keeping squared norms below this limit ensures that inner products fit in 64 bits.
_MAX_SQUARED_NORM = 9e18
# Sized so that the score accumulator fits in the CPU cache.
_ACCUMULATOR_CELLS = 1 << 15


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each dense `embedding` to a sparse vector with weights floor(scale * x).

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the weights
    could overflow a 64-bit score. Shorter vectors are treated as zero-padded. Rows are deduplicated
    by `vec_id`, keeping the lexicographically largest vector. The result is materialized.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null, infinite or NaN component propagates to the sum, so the norm filter drops the row.
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    entries = transform(
        "scaled", lambda x, term: struct(term.alias("term"), floor(x).alias("weight"))
    )
    vectors = (
        embeddings.select(
            col("vec_id").cast("long").alias("vec_id"), scaled.alias("scaled")
        )
        .filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .groupBy("vec_id")
        .agg(F.max("scaled").alias("scaled"))
        .select(
            "vec_id",
            F.filter(entries, lambda entry: entry.weight != 0).alias("entries"),
        )
        .selectExpr("vec_id", "entries.term AS terms", "entries.weight AS weights")
    )
    return materialize(vectors, "vectors")


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, rows_per_block: int = 4_096
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank`, `vec_id`, `score`.

    A candidate with the same id as the query is excluded. Ties are broken by ascending id.
    Candidates that share no terms with a query score 0 and are still ranked. Returns no rows if
    either input is empty.
    """
    num_query_blocks, num_candidate_blocks = (
        max(1, -(-df.count() // rows_per_block)) for df in (queries, candidates)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        return df.select(
            "vec_id",
            "terms",
            "weights",
            pmod(xxhash64("vec_id"), num_blocks).cast("int").alias(block_col),
            explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_block_col),
        ).groupBy("query_block", "candidate_block")

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        empty = np.empty((3, 0), np.int64)
        results = np.hstack(
            [empty, *_search_block(query_block, candidate_block.sort_by("vec_id"), k)]
        )
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    block_results = (
        group_by_block_pair(
            queries,
            "query_block",
            num_query_blocks,
            "candidate_block",
            num_candidate_blocks,
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                "candidate_block",
                num_candidate_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = block_results.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield query ids, candidate ids and scores for each query's top `k` in an id-sorted block."""
    num_candidates = len(candidates)
    if not num_candidates:
        return
    candidate_ids = candidates["vec_id"].to_numpy()
    postings = _build_inverted_index(candidates)
    batch_size = max(1, _ACCUMULATOR_CELLS // num_candidates)
    for start in range(0, len(queries), batch_size):
        query_batch = queries.slice(start, batch_size)
        scores = np.zeros(len(query_batch) * num_candidates, np.int64)
        for term, (rows, query_weights) in _build_inverted_index(query_batch).items():
            if term in postings:
                columns, candidate_weights = postings[term]
                flat_indices = (rows[:, None] * num_candidates + columns).ravel()
                np.add.at(
                    scores,
                    flat_indices,
                    (query_weights[:, None] * candidate_weights).ravel(),
                )
        query_ids = query_batch["vec_id"].to_numpy()
        scores = scores.reshape(-1, num_candidates)
        rows, columns = _select_top_k(scores, query_ids[:, None] != candidate_ids, k)
        yield np.stack([query_ids[rows], candidate_ids[columns], scores[rows, columns]])


def _build_inverted_index(
    vectors: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    terms = pc.list_flatten(vectors["terms"]).to_numpy()
    order = np.argsort(terms, kind="stable")
    rows = np.repeat(np.arange(len(vectors)), pc.list_value_length(vectors["terms"]))[
        order
    ]
    terms, weights = terms[order], pc.list_flatten(vectors["weights"]).to_numpy()[order]
    starts = find_run_starts(terms).tolist()
    return {
        term: (rows[start:end], weights[start:end])
        for term, start, end in zip(
            terms[starts].tolist(), starts, [*starts[1:], len(terms)]
        )
    }


def _select_top_k(
    scores: np.ndarray, is_eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's `k` highest eligible scores, breaking ties by lowest column."""
    scores = np.where(is_eligible, scores, np.iinfo(np.int64).min)
    kth = max(0, scores.shape[1] - k)
    threshold = np.partition(scores, kth, axis=1)[:, kth : kth + 1]
    is_above = scores > threshold
    is_tied = (scores == threshold) & is_eligible
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | is_tied & (np.cumsum(is_tied, axis=1) <= remaining_slots)
    )
