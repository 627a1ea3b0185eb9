"""Tests for each corpus pipeline stage, using sample data with injected synthetic documents."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from cabstand.llm.frames import materialize
from cabstand.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)

INJECTED_ROWS = [
    (5_000, generate_text(1, 200) + " you tr4sh"),
    (5_001, generate_text(2, 5_000)),
    (5_002, generate_text(2, 5_000) + " again"),
    (5_003, generate_text(3, 50) + " write to ann@mail.example"),
]


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    edge_cases = [(doc_id and doc_id + 6_000, text) for doc_id, text in EDGE_CASE_ROWS]
    injected_df = make_documents_df(spark, INJECTED_ROWS + edge_cases).withColumn(
        "n_chars", length("text")
    )
    docs_df = read_table(spark, medium_dir, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, medium_dir), name)
        stage_outputs.append(docs_df.collect())
    non_toxic, deduplicated, sanitized, mixed, packed = stage_outputs

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert 5_000 not in count_ids(non_toxic) and {5_001, 5_002, 6_001, None} <= set(
        count_ids(non_toxic)
    )
    assert 5_001 in count_ids(deduplicated) and 5_002 not in count_ids(deduplicated)
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.8 * len(non_toxic)
    )
    assert count_ids(sanitized) == count_ids(deduplicated)
    assert not any(re.search(r"\w@\w+\.\w", row.text or "") for row in sanitized)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (sanitized, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.002)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert count_ids(row for row in packed if row.piece == 0) == count_ids(mixed)


def test_empty_tables_produce_empty_output(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
