"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

The mix is a sequence of shards, each made of fixed-size word blocks. Blocks are allocated to
sources by the highest quotients target / 1, target / 3, target / 5 and so on, which gives every
shard integer quotas and keeps every prefix of the shards proportional. Each source fills its quotas
from a seeded shuffle of its documents, split into blocks, and starts a new epoch when exhausted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    format_string,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cabstand.llm.frames import (
    WORD_PATTERN,
    to_keyed_rows,
    deduplicate_by_key,
    row_key,
    materialize,
    with_prefix_sums,
    text_or_empty,
    replace_text,
)

_MAX_BLOCK_WORDS = 2_048
_BLOCKS_IN_SMALLEST_TARGET = 500


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a weighted mix of sources.

    - `sources`: `source_size` and `target` per `origin` (a null-safe join key for the source).
    - `quotas`: the block range [`first_block`, `end_block`) per `shard` and origin.
    - `streams`: each document's `key`, `size` and `offset` in its source's seeded order.
    - `selection`: the number of `words` selected from `first_word`, per document, `epoch` and shard.
    """

    block_words: int
    sources: DataFrame
    quotas: DataFrame
    streams: DataFrame
    selection: DataFrame

    def report(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, words `taken` and `source`."""
        selected_words = self.selection.groupBy("key", "offset").agg(
            F.sum("words").alias("taken")
        )
        return self.streams.join(selected_words, ["key", "offset"], "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "origin.source",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return one row per selected document and epoch. A source's last one may be truncated."""
        words_per_epoch = self.selection.groupBy("key", "offset", "size", "epoch").agg(
            F.sum("words").alias("words")
        )
        selected_rows = deduplicate_by_key(to_keyed_rows(documents, "source")).join(
            words_per_epoch, "key"
        )
        prefix_pattern = format_string(
            rf"^((?:[\x20\x09-\x0D]*+{WORD_PATTERN}+){{%d}}+)", "words"
        )
        truncated_text = regexp_extract_all("row.text", prefix_pattern)[0]
        return replace_text(
            selected_rows, when(col("words") < col("size"), truncated_text)
        )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    source_keys = documents.select(_source_key()).distinct()
    ranked = with_prefix_sums(source_keys, ["origin"], {"rank": lit(1)})
    weight = lit([float(value) for value in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("origin.source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    block_words: int | None = None,
    shard_words: int = 1 << 22,
) -> MixPlan:
    """Allocate `volume` times the corpus word count to sources by `weights` (`source`, `weight`).

    Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others.
    A null source is treated as a separate source. Sources without a positive weight get no
    allocation, nor do null or blank texts, whose size is 0. Duplicate rows and null ids count as
    documents. Tied quotients favour the earlier source. The result is independent of partitioning.
    Long texts are counted in full, extra columns are ignored, and empty input produces no rows.

    `block_words` defaults to 1/500 of the smallest target, clamped to between 1 and 2,048.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = documents.select(
        row_key("source").alias("key"), _source_key(), word_count.alias("size")
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = _compute_targets(doc_sizes, weights, volume, max_epochs)

    num_sources, total_target, min_target = (
        sources.filter("target > 0")
        .agg(count("*"), F.sum("target"), F.min("target"))
        .first()
    )
    if block_words is None:
        block_words = min(
            _MAX_BLOCK_WORDS,
            max(1, int((min_target or 0) / _BLOCKS_IN_SMALLEST_TARGET)),
        )
    # Round first to remove floating-point error that depends on summation order.
    total_target = round(total_target or 0, 3)
    shard_blocks = max(1, shard_words // block_words)
    shares = sources.withColumn("share", col("target") / (total_target or 1))
    quotas = apportion(
        shares.filter("share > 0"),
        num_sources,
        round(total_target / block_words),
        shard_blocks,
    )

    sort_keys = [xxhash64(lit(seed), "key"), col("key")]
    streams = with_prefix_sums(
        doc_sizes, sort_keys, {"offset": col("size")}, within=["origin"]
    )
    streams = materialize(streams.join(shares, "origin"), "streams")
    selection = _select_documents(
        streams, quotas, block_words, shard_blocks, max_epochs
    )
    return MixPlan(block_words, sources, quotas, streams, selection)


def apportion(
    shares: DataFrame, num_sources: int, blocks: int, shard_blocks: int
) -> DataFrame:
    """Compute Sainte-Laguë quotas from `num_sources` rows of `origin` and `share`.

    Shares must sum to 1. Of the highest h quotients, a source wins between its share of
    h - num_sources and its share of h + num_sources. Only the few quotients in that range need to
    be ranked, regardless of the number of blocks.
    """
    shard = col("shard")
    seat = col("seat")
    min_seats = col("sure")
    cumulative_blocks = least((shard + 1) * shard_blocks, lit(blocks))
    last_shard = lit(max(0, blocks - 1) // shard_blocks).cast("long")

    def proportional_seats(total_seats: Column) -> Column:
        return greatest(floor(col("share") * total_seats + 0.5), lit(0))

    shard_window = Window.partitionBy("shard")
    rank = row_number().over(
        shard_window.orderBy(desc(col("share") / (2 * seat + 1)), "origin")
    )
    remaining_seats = cumulative_blocks - F.sum(
        when(seat == min_seats, min_seats)
    ).over(shard_window)
    cumulative_quotas = (
        shares.select(
            "origin", "share", explode(sequence(lit(0), last_shard)).alias("shard")
        )
        .withColumn("sure", proportional_seats(cumulative_blocks - num_sources))
        .withColumn(
            "seat",
            explode(
                sequence(min_seats, proportional_seats(cumulative_blocks + num_sources))
            ),
        )
        .withColumn("won", rank <= remaining_seats)
        .groupBy("shard", "origin", "share")
        .agg((F.max(min_seats) + count_if("won")).alias("end_block"))
    )
    start_blocks = cumulative_quotas.selectExpr(
        "shard + 1 AS shard", "origin", "end_block AS first_block"
    )
    quotas = cumulative_quotas.join(start_blocks, ["shard", "origin"], "left").fillna(
        0, ["first_block"]
    )
    return quotas.filter("first_block < end_block")


def _source_key() -> Column:
    source = col("source").cast("string")
    return struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
        "origin"
    )


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute word targets by water-filling: uncapped sources absorb capped sources' shortfall."""
    source_weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(sources.join(source_weights, "origin", "left"), "sources")
    weight = greatest("weight", lit(0.0))
    max_words = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * words_per_weight)
        remaining_words = F.sum("source_size") * volume - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _select_documents(
    streams: DataFrame,
    quotas: DataFrame,
    block_words: int,
    shard_blocks: int,
    max_epochs: int,
) -> DataFrame:
    """Range join documents to quotas on word offsets within each source.

    Both sides are split into bins about one quota long, to spread a large source over many tasks.
    """
    bin_size = ceil(col("share") * shard_blocks) * block_words

    def bin_index(word_offset: Column) -> Column:
        return call_function("div", word_offset, bin_size)

    def explode_bins(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bins = sequence(bin_index(col(start_col)), bin_index(col(end_col) - 1))
        return ranges.withColumn("cell", explode(bins))

    doc_ranges = (
        streams.filter("size > 0 AND share > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("first", col("epoch") * col("source_size") + col("offset"))
        .withColumn("end", col("first") + col("size"))
    )
    quota_ranges = quotas.withColumns(
        {
            "opens": col("first_block") * block_words,
            "closes": col("end_block") * block_words,
        }
    )
    overlap_start = greatest("first", "opens")
    overlap_end = least("end", "closes")
    return (
        explode_bins(doc_ranges, "first", "end")
        .join(
            explode_bins(quota_ranges, "opens", "closes").drop("share"),
            ["origin", "cell"],
        )
        .filter(
            (overlap_start < overlap_end) & (bin_index(overlap_start) == col("cell"))
        )
        .withColumns(
            {
                "first_word": overlap_start - col("first"),
                "words": overlap_end - overlap_start,
            }
        )
        .select(
            "key", "origin", "offset", "size", "epoch", "shard", "first_word", "words"
        )
    )
