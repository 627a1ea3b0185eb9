"""Tests for exact top-k search, checked against brute-force pairwise scoring."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from cabstand.llm import queries, search
from cabstand.session import create_small_df
from cabstand.sql_specs import load_specs
from tests.comparing import assert_same_rows, connect
from tests.llm.corpus import to_multiset, read_sample_rows


def brute_force(rows, is_query, k):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id in filter(is_query, vectors):
        candidates = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(candidates[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def run_top_k(spark, rows, k, block_rows=4_096):
    df = create_small_df(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    )
    conflicting_columns = {
        name: lit("extra") for name in ("scaled", "terms", "score", "rank")
    }
    vectors_df = search.quantize(df.withColumns(conflicting_columns))
    return to_multiset(search.top_k(vectors_df, vectors_df, k, block_rows))


@pytest.mark.parametrize("block_rows", [3, 4_096])
def test_handles_ties_zeros_and_ragged_vectors(spark, block_rows):
    rng = random.Random(0)
    values = [0.0, 0.0, 0.5, -0.5, 0.001, -0.001]
    rows = [(n, rng.choices(values, k=rng.randint(0, 4))) for n in range(-10, 30)]
    assert run_top_k(spark, rows, 5, block_rows) == to_multiset(
        brute_force(rows, lambda _: True, 5)
    )


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [-1.0, 1e6]), (3, [0.0, 0.0])]
    ignored_rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0, 0.0]),
        (None, [1.0, 1.0]),
        (4, None),
        (5, [1.0, None]),
    ]
    ignored_rows += [(6, [math.nan, 1.0]), (7, [-math.inf, 1.0]), (8, [1e30, 1.0])]
    assert run_top_k(spark, valid_rows + ignored_rows, 5) == to_multiset(
        brute_force(valid_rows, lambda _: True, 5)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert not run_top_k(spark, rows, 5)


def test_query_matches_brute_force_on_sample_data(spark, large_dir):
    rows = read_sample_rows(large_dir, "vec_id", "embedding", table="embeddings")
    expected = brute_force(rows, lambda vec_id: vec_id % 50 == 0, 5)
    assert to_multiset(queries.nearest_vectors(spark, large_dir)) == to_multiset(
        expected
    )


def test_query_matches_sql_spec(spark, medium_dir):
    expected = connect(medium_dir).sql(load_specs()["nearest_vectors"]).to_arrow_table()
    assert_same_rows(queries.nearest_vectors(spark, medium_dir), expected)
