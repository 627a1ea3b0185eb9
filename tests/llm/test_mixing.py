"""Tests for source mixing, checked against a reference that allocates one block at a time."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabstand.llm import mixing, queries
from cabstand.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    nulls_last,
    generate_text,
    read_sample_rows,
    split_words,
)


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = {
        name: (3, 1, 2)[n % 3] for n, name in enumerate(sorted(sizes, key=nulls_last))
    }
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return sizes, targets | capped
        capped |= newly_capped


def assert_meets_targets(report, rows, tolerance):
    sizes, targets = reference_targets(rows)
    assert to_multiset(row[:2] for row in report) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    sampled_words = Counter()
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=tolerance, abs=2)


def test_quotas_match_sainte_lague_apportionment(spark):
    shares = {"a": 0.53125, "b": 0.1875, "c": 0.1875, "d": 0.0859375, "e": 0.0078125}
    allocated, expected = Counter(), Counter()
    for block in range(103):
        source = max(shares, key=lambda name: shares[name] / (2 * allocated[name] + 1))
        allocated[source] += 1
        expected[block // 10, source] += 1
    shares_df = create_small_df(
        spark, list(shares.items()), {"origin": "string", "share": "double"}
    )
    quotas = mixing.apportion(
        shares_df, len(shares), blocks=103, shard_blocks=10
    ).collect()
    assert {
        (q.shard, q.origin): q.end_block - q.first_block for q in quotas
    } == expected


def test_edge_case_mix_meets_targets_and_output_matches_report(spark):
    sources = [None, "b", "blank", "Z", "é", "a", "a", "😀", "￿", None, "b"]
    rows = [(*row, source) for row, source in zip(EDGE_CASE_ROWS, sources, strict=True)]
    docs_df = make_documents_df(spark, rows)
    mix = queries.plan_training_mix(docs_df)
    report = mix.report().collect()
    mixed_df = mix.apply(docs_df)
    assert_meets_targets(report, rows, tolerance=0)

    assert mixed_df.columns == docs_df.columns
    word_count_diff = Counter()
    for row in mixed_df.collect():
        assert dict(EDGE_CASE_ROWS)[row.doc_id].startswith(row.text)
        word_count_diff[row.doc_id] += len(split_words(row.text))
    for row in report:
        word_count_diff[row.doc_id] -= row.taken
    assert not any(word_count_diff.values())


def test_shards_are_full_and_do_not_depend_on_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, n * 7 % 90), "aabcd"[n % 5]) for n in range(100)]
    )
    schema = {"source": "string", "weight": "int"}
    weights_df = create_small_df(spark, [("a", 1), ("b", 2), ("c", 0)], schema)
    first_df, second_df = (
        mixing.plan_mix(df, weights_df, 0.5, block_words=8, shard_words=64).selection
        for df in (docs_df, docs_df.repartition(7))
    )
    assert to_multiset(first_df) == to_multiset(second_df)
    shards_df = (
        first_df.groupBy("shard")
        .agg(F.sum("words"), F.max("origin.source"))
        .orderBy("shard")
    )
    assert {row[1:] for row in shards_df.collect()[:-1]} == {(64, "b")}


def test_empty_table(spark):
    assert queries.plan_training_mix(make_documents_df(spark, [])).report().isEmpty()


def test_query_meets_targets_on_sample_data(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "doc_id", "text", "source")
    assert_meets_targets(
        queries.source_mix(spark, medium_dir).collect(), rows, tolerance=0.003
    )
