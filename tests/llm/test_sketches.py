"""Tests for scaled MinHash sketches, checked against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from cabstand.llm.sketches import ShingleSketcher, containment, jaccard_similarity
from cabstand.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))}


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    unscaled = dict(ShingleSketcher(scale=1).sketch_documents(docs_df).collect())
    scaled = ShingleSketcher(scale=8).sketch_documents(docs_df).collect()
    assert len(scaled) == len(EDGE_CASE_ROWS)
    for doc_id, sketch in scaled:
        assert len(unscaled[doc_id]) == len(shingles(dict(EDGE_CASE_ROWS)[doc_id]))
        assert sketch == (
            [value for value in unscaled[doc_id] if value < 2**60]
            or unscaled[doc_id][:1]
        )
    assert (
        unscaled[1] == unscaled[2] == unscaled[3] != unscaled[4]
        and unscaled[6] == unscaled[7]
    )


def test_estimates_containment_and_jaccard_for_very_different_text_lengths(spark):
    long_text = generate_text(1, 40_000)
    short_text = (
        " ".join(long_text.split()[500:1_700]).upper() + " " + generate_text(2, 800)
    )
    df = create_small_df(
        spark, [(short_text, long_text)], {"short": "string", "long": "string"}
    )
    short_sketch, long_sketch = (
        ShingleSketcher().sketch(col(name)) for name in df.columns
    )
    containment_score, jaccard_score = df.select(
        containment(short_sketch, long_sketch),
        jaccard_similarity(short_sketch, long_sketch),
    ).first()
    num_shared = len(shingles(short_text) & shingles(long_text))
    assert containment_score == pytest.approx(
        num_shared / len(shingles(short_text)), abs=0.08
    )
    assert jaccard_score == pytest.approx(
        num_shared / len(shingles(short_text) | shingles(long_text)), abs=0.01
    )


@pytest.mark.parametrize("length", [6, 400])
def test_merged_partial_sketches_equal_full_text_sketch(spark, length):
    words = generate_text(3, length).split()
    sketcher = ShingleSketcher()
    chunks = [
        " ".join(chunk)
        for chunk in (words[: length // 2 + 2], words[length // 2 - 2 :])
    ]
    first_sketch, second_sketch, full_sketch = (
        sketcher.sketch(lit(text)) for text in (*chunks, " ".join(words))
    )
    merged, expected = (
        spark.range(1)
        .select(sketcher.merge(first_sketch, second_sketch), full_sketch)
        .first()
    )
    assert merged == expected

    sketches_df = sketcher.sketch_documents(
        make_documents_df(spark, [(1, chunk) for chunk in chunks])
    )
    group_hashes = sorted(
        row.hash for row in sketcher.merge_groups(sketches_df, ["doc_id"]).collect()
    )
    assert group_hashes == [
        value for value in expected if value <= sketcher.greatest_hash
    ]


def test_empty_table(spark):
    assert ShingleSketcher().sketch_documents(make_documents_df(spark, [])).isEmpty()
