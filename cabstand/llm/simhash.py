"""Near-duplicate detection using SimHash (Charikar 2002) and a meet-in-the-middle search.

Two fingerprints are within a given radius if and only if their Hamming balls of half that radius
share a variant. Each distinct fingerprint is therefore shuffled to the tasks that handle its
variants (2,081 variants for a radius of 4). Variants are partitioned by prefix. All of a
fingerprint's variants with the same prefix are sent as one row and expanded after the shuffle.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    struct,
)

from cabstand.llm.batches import split_by_bytes, find_run_starts, rebatch_by_key
from cabstand.llm.frames import (
    limit_arrow_batch_size,
    to_keyed_rows,
    deduplicate_by_key,
    row_key,
    materialize,
    text_or_empty,
)
from cabstand.operators.components import connected_components
from cabstand.operators.unions import union_all

FINGERPRINT_BITS = 64
SEED = 42

_BITS_PER_SPLIT = 8
_ROWS_PER_SENDER = 1 << 21
_HASHES_PER_STEP = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased
    and words are split on ASCII whitespace. A text shorter than a shingle is treated as a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def near_duplicate_classes(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Fingerprints are connected if their Hamming distance is at most `radius`. Null, empty and blank
    texts have fingerprint 0 and are matched like any other. Rows with the same id are fingerprinted
    independently. `component_id` is null only if every id in the component is null.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    classes = _assign_classes(documents, shingle_words, radius)
    return classes.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate class, with all its columns."""
    canonical_keys = (
        _assign_classes(documents, shingle_words, radius)
        .filter("key = leader")
        .select("key")
    )
    canonical_rows = to_keyed_rows(documents).join(
        materialize(canonical_keys, "leaders"), "key", "left_semi"
    )
    return deduplicate_by_key(canonical_rows).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = 4, max_bucket_size: int = 1 << 21
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct, near-duplicate `fingerprint` values.

    The edges give the same connected components as all pairs within `radius`. Colliding
    fingerprints are linked to the smallest among them, which avoids a quadratic number of edges in
    dense clusters. A prefix with more than `max_bucket_size` variants is extended until it fits,
    which bounds per-task memory and does not affect the result.
    """
    half_radius = (radius + 1) // 2
    num_fingerprints = fingerprints.count()
    # Leave headroom so that only real clusters overflow a bucket.
    num_buckets = (
        8
        * num_fingerprints
        * _hamming_ball_size(FINGERPRINT_BITS, half_radius)
        // max_bucket_size
    )
    prefix_bits = min(FINGERPRINT_BITS, max(1, num_buckets.bit_length()))
    # Each fingerprint explodes into hundreds of rows, so file size is a poor basis for partitioning.
    num_partitions = (
        1
        + num_fingerprints
        * _hamming_ball_size(prefix_bits, half_radius)
        // _ROWS_PER_SENDER
    )
    fingerprints = fingerprints.repartition(num_partitions, "fingerprint")
    variants = _expand_variant_prefixes(
        fingerprints.withColumn("variant", col("fingerprint")),
        0,
        prefix_bits,
        half_radius,
    )
    edge_dfs = []
    while prefix_bits < FINGERPRINT_BITS:
        ball_sizes = lit(
            [
                _hamming_ball_size(
                    FINGERPRINT_BITS - prefix_bits, half_radius - used_flips
                )
                for used_flips in range(half_radius + 1)
            ]
        )
        bucket_sizes = variants.groupBy("prefix").agg(
            F.sum(ball_sizes[_variant_hamming_distance()]).alias("load")
        )
        skewed_prefixes = materialize(
            bucket_sizes.filter(col("load") > max_bucket_size), "crowded-prefixes"
        )
        if skewed_prefixes.isEmpty():
            break
        edge_dfs.append(
            _link_within_buckets(
                variants.join(skewed_prefixes, "prefix", "left_anti"),
                prefix_bits,
                radius,
            )
        )
        next_prefix_bits = min(FINGERPRINT_BITS, prefix_bits + _BITS_PER_SPLIT)
        skewed_variants = materialize(
            variants.join(skewed_prefixes, "prefix", "left_semi"), "crowded-variants"
        )
        variants, prefix_bits = (
            _expand_variant_prefixes(
                skewed_variants, prefix_bits, next_prefix_bits, half_radius
            ),
            next_prefix_bits,
        )
    return union_all([*edge_dfs, _link_within_buckets(variants, prefix_bits, radius)])


def _assign_classes(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (the key of its class's canonical row)."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_bytes(batches, "text"):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    keyed = documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    schema = "key struct<doc_id: long, digest: long>, fingerprint long"
    fingerprinted = materialize(
        limit_arrow_batch_size(keyed).mapInArrow(compute_fingerprints, schema),
        "fingerprints",
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("rank")),
        "distinct",
    )

    components = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), radius)
    )
    assignments = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    assignments = assignments.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    # Both sides of these joins are plain shuffles, so Spark can split partitions skewed by a large class.
    canonical_keys = materialize(
        assignments.groupBy("component").agg(F.min("rank").key.alias("leader")),
        "leaders",
    )
    canonical_by_fingerprint = assignments.join(canonical_keys, "component").select(
        "fingerprint", "leader"
    )
    return fingerprinted.join(canonical_by_fingerprint, "fingerprint")


def _hamming_ball_size(num_bits: int, max_flips: int) -> int:
    return sum(math.comb(num_bits, count) for count in range(max_flips + 1))


def _build_flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most `max_flips` of the given bit positions."""
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
    ).view(np.int64)


def _variant_hamming_distance() -> Column:
    return bit_count(col("variant").bitwiseXOR(col("fingerprint")))


def _expand_variant_prefixes(
    variants: DataFrame, prefix_bits: int, next_prefix_bits: int, half_radius: int
) -> DataFrame:
    """Enumerate prefix extensions from `prefix_bits` to `next_prefix_bits` within the flip budget."""
    bits = range(FINGERPRINT_BITS - next_prefix_bits, FINGERPRINT_BITS - prefix_bits)
    mask_groups = (
        _build_flip_masks(bits, half_radius - used_flips)
        for used_flips in range(half_radius + 1)
    )
    mask_lookup = array(
        *(expr(f"array({', '.join(f'{m}L' for m in masks)})") for masks in mask_groups)
    )
    variant = col("variant").bitwiseXOR(col("mask"))
    return variants.withColumn(
        "mask", explode(mask_lookup[_variant_hamming_distance()])
    ).select(
        shiftrightunsigned(variant, FINGERPRINT_BITS - next_prefix_bits).alias(
            "prefix"
        ),
        variant.alias("variant"),
        "fingerprint",
    )


def _link_within_buckets(df: DataFrame, prefix_bits: int, radius: int) -> DataFrame:
    """Repartition by variant prefix, enumerate the remaining bits and emit edges for collisions."""
    half_radius = (radius + 1) // 2
    suffix_bits = FINGERPRINT_BITS - prefix_bits

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask_groups = [
            _build_flip_masks(range(suffix_bits), half_radius - used_flips)
            for used_flips in range(half_radius + 1)
        ]
        for bucket in rebatch_by_key(batches, "prefix", 1):
            fingerprints = np.sort(bucket["fingerprint"].to_numpy())
            base_variants = bucket[
                "prefix"
            ].to_numpy() << suffix_bits | fingerprints & ((1 << suffix_bits) - 1)
            used_flips = np.bitwise_count(
                (base_variants ^ fingerprints).view(np.uint64)
            )
            row_groups = [
                np.flatnonzero(used_flips == count).astype(np.int32)
                for count in range(half_radius + 1)
            ]
            variants = [
                (base_variants[rows, None] ^ masks).ravel()
                for rows, masks in zip(row_groups, mask_groups)
            ]
            source_rows = [
                np.repeat(rows, len(masks))
                for rows, masks in zip(row_groups, mask_groups)
            ]
            pairs = _find_colliding_pairs(
                np.concatenate(variants),
                np.concatenate(source_rows),
                fingerprints,
                radius,
            )
            roots = _local_connected_components(len(fingerprints), *pairs)
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
            )

    partitioned = df.select("prefix", "fingerprint").repartition("prefix")
    return partitioned.sortWithinPartitions("prefix").mapInArrow(
        find_edges, "a long, b long"
    )


def _find_colliding_pairs(
    variants: np.ndarray, source_rows: np.ndarray, fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each source fingerprint of a shared variant with the source nearest to that variant.

    Returns distinct index pairs verified to be within `radius`. With an odd radius, two sources
    can be one bit too far apart, but only if both lie on the boundary of the Hamming ball. Those
    within the radius also share another variant for which one of them is not on the boundary.
    """
    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    order = order[np.append(equals_next, False) | np.append(False, equals_next)]
    variants = variants[order]
    source_rows = source_rows[order].astype(np.int64)
    starts = find_run_starts(variants)
    distances = np.bitwise_count(
        (variants ^ fingerprints[source_rows]).view(np.uint64)
    ).astype(np.int64)
    nearest_rows = (
        np.minimum.reduceat(distances << 32 | source_rows, starts) & 0xFFFFFFFF
    )
    pairs = np.sort(
        source_rows << 32
        | np.repeat(nearest_rows, np.diff(starts, append=len(source_rows)))
    )
    src, dst = np.divmod(pairs[find_run_starts(pairs)], 1 << 32)
    within_radius = (
        np.bitwise_count((fingerprints[src] ^ fingerprints[dst]).view(np.uint64))
        <= radius
    )
    return src[within_radius], dst[within_radius]


def _local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in a bucket with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
