"""Tests for the DataFrame and Arrow batch helpers shared by the corpus operators."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from cabstand.llm.batches import rebatch_by_key
from cabstand.llm.frames import limit_arrow_batch_size, with_prefix_sums


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5), st.integers(1, 5))
def test_rebatch_by_key_does_not_split_groups(keys, batch_rows, target_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    key_batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_rows)
    ]
    assert sum(key_batches, []) == keys
    assert all(previous[-1] < current[0] for previous, current in pairwise(key_batches))
    assert all(batch.index(batch[-1]) < target_rows for batch in key_batches)


def test_prefix_sums_spread_skewed_group_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(600).selectExpr("id", "if(id % 10 = 0, 'cold', NULL) AS source")
    sums_df = with_prefix_sums(df, ["id"], {"before": col("id")}, within=["source"])
    actual = sums_df.withColumn("task", spark_partition_id()).collect()
    assert (
        len(actual) == 600
        and len({row.task for row in actual if row.source is None}) > 2
    )
    for row in actual:
        assert row.before == sum(
            n for n in range(row.id) if (n % 10 == 0) == bool(row.source)
        )


def test_arrow_batch_size_is_limited_unless_overridden(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    def get_max_batch_rows(session):
        df = session.range(20, numPartitions=1).select(repeat(lit("x"), 1 << 20))
        return max(
            limit_arrow_batch_size(df)
            .mapInArrow(count_batch_rows, "rows long")
            .collect()
        ).rows

    large_batch_session = spark.newSession()
    large_batch_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    assert (
        get_max_batch_rows(spark.newSession()),
        get_max_batch_rows(large_batch_session),
    ) == (4, 20)
