"""Detect duplicate keys and deduplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    expr,
    row_number,
    shiftrightunsigned,
)

from cabstand.functions.keys import key_hash
from cabstand.functions.reuse import built_once
from cabstand.session import materialize

# Duplicate keys are stored in a blocked Bloom filter of at most 16 MiB, with one block per row.
_BLOOM_BLOCKS = 1 << 17
_WORDS_PER_BLOCK = 16
_WORD_INDEX_EXPR = f"int((_hash div {_BLOOM_BLOCKS}) % {_WORDS_PER_BLOCK})"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (22, 28, 34)
)

# SQL expressions over `_hash`: the block index, the aggregate that builds a block's bit array
# (`_marks`), and the membership test.
BLOOM_BLOCK_EXPR = f"_hash & {_BLOOM_BLOCKS - 1}"
BLOOM_AGG_EXPR = f"array({', '.join(f'bit_or(if({_WORD_INDEX_EXPR} = {n}, {_BIT_MASK_EXPR}, 0))' for n in range(_WORDS_PER_BLOCK))})"
BLOOM_MIGHT_CONTAIN_EXPR = (
    f"coalesce((~_marks[{_WORD_INDEX_EXPR}] & ({_BIT_MASK_EXPR})) = 0, false)"
)


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts highest on the `order` columns.

    Null keys compare equal, and nulls sort lowest. Spark plans the rank filter as a window group
    limit on both sides of the shuffle, so each task shuffles at most one row per key regardless
    of the number of duplicates.
    """
    ranked = rows.withColumn("_rank", _rank(tuple(keys), tuple(order)))
    return ranked.filter("_rank = 1").drop("_rank")


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus any false positives from hash collisions.

    Only hashes are counted. When most keys are unique, this prunes most rows before a costly step.
    """
    hashed = rows.withColumn("_hash", key_hash(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    return hashed.join(
        materialize(duplicate_hashes, "repeated-keys"), "_hash", "semi"
    ).drop("_hash")


def short_hash(keys: Sequence[str]) -> Column:
    """Return the 40-bit key hash used by the duplicate-key Bloom filter."""
    return shiftrightunsigned(key_hash(*keys), 24)


def flag_repeats(rows: DataFrame, keys: Sequence[str], flag_column: str) -> DataFrame:
    """Add `flag_column`, true for every row with a duplicate key. False positives are possible.

    The input is read twice, but only hashes are shuffled. The broadcast Bloom filter has a fixed
    maximum size, so its false positive rate rises as it fills.
    """
    hashed = rows.withColumn("_hash", short_hash(keys))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bloom_filter = duplicate_hashes.groupBy(expr(BLOOM_BLOCK_EXPR).alias("_block")).agg(
        expr(BLOOM_AGG_EXPR).alias("_marks")
    )
    joined = hashed.join(
        broadcast(bloom_filter), expr(BLOOM_BLOCK_EXPR) == col("_block"), "left"
    )
    return joined.select(
        *rows.columns, expr(BLOOM_MIGHT_CONTAIN_EXPR).alias(flag_column)
    )


@built_once
def _rank(keys: tuple[str, ...], order: tuple[str, ...], /) -> Column:
    return row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order))
    )
