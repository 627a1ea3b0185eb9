"""Exact substring deduplication using a sharded suffix array.

A window is a substring of the minimum match length. Its anchor (minimizer) is the short substring
within it that has the lowest hash. Equal windows have equal anchors, so the suffix array can be
sharded by anchor:

1. Consecutive windows that share an anchor form a segment. A segment whose anchor is unique in the
   corpus contains no duplicates, so its bytes are never shuffled.
2. Identical segments are deduplicated, keeping the earliest position.
3. Segments with a skewed anchor are split and repartitioned by a longer anchor.
4. Each shard's Burrows-Wheeler transform groups equal windows. The first occurrence in each group
   is kept, and all other candidate windows from step 1 are removed.

Hashes are only used to co-locate candidates. Equality is always checked on the actual bytes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cabstand.llm.batches import (
    split_by_bytes,
    get_bytes_and_offsets,
    concat_ranges,
    find_run_starts,
    rebatch_by_key,
)
from cabstand.llm.burrows_wheeler import build_suffix_and_lcp_arrays
from cabstand.llm.frames import limit_arrow_batch_size, materialize, select_texts

_DOCUMENT_KEY = ["doc_id", "digest"]
_SEGMENTS_PER_SHARD = 1_000
_WINDOWS_PER_STEP = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    documents: DataFrame, min_length: int = 100, skew_threshold: int = 4_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_length`-byte substring that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by start offset. Matches are evaluated against the
    original input and may overlap, but never span documents. Returns one row per input row with
    `doc_id`, `n_bytes`, `removed` (maximal byte spans, end exclusive) and `kept` (the remaining
    bytes, which may contain partial characters).

    Null, empty and short texts have nothing removed. Rows with the same id and text are treated as
    one document and get the same result. Different texts with the same id are ordered by hash, and
    null ids sort last. Long texts are not truncated, extra columns are ignored, and empty input
    returns no rows. Anchors with more than `skew_threshold` distinct segments are split, which
    does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    corpus = select_texts(documents).select(
        "doc_id",
        xxhash64("text").alias("digest"),
        col("text").cast("binary").alias("bytes"),
    )
    anchor_length = 1 << (max(1, min_length // 3).bit_length() - 1)
    candidates = materialize(
        _find_candidate_segments(corpus, min_length, anchor_length), "suspects"
    )
    corpus = corpus.select(struct(*_DOCUMENT_KEY).alias("key"), "bytes")
    segments = materialize(
        _deduplicate_segments(
            _extract_segments(corpus.join(candidates, "key"), min_length)
        ),
        "segments",
    )
    anchor = substring("bytes", col("lead") + 1, anchor_length)
    segments = segments.withColumn("anchor", xxhash64(anchor))
    segments = _split_skewed_anchors(
        segments, min_length, min_length - anchor_length + 1, skew_threshold
    )
    first_occurrences = materialize(
        _find_first_occurrences(segments, min_length), "originals"
    )
    annotated = corpus.join(candidates, "key", "left").join(
        first_occurrences, "key", "left"
    )
    annotated = annotated.select("key.doc_id", "bytes", "suspects", "originals")
    return annotated.mapInArrow(
        lambda batches: _remove_duplicate_spans(batches, min_length), _RESULT_SCHEMA
    )


def _find_candidate_segments(
    corpus: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return each document's segments whose anchor occurs more than once in the corpus.

    `start` is the segment's byte offset, `windows` is its window count, and `lead` is the offset
    of the anchor within the segment.
    """

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_bytes(batches, "bytes", 16 << 20):
            data, offsets = get_bytes_and_offsets(batch["bytes"])
            for rows, starts, window_counts, anchor_offsets, anchors in _iter_segments(
                data, offsets, min_length, anchor_length
            ):
                _, first_indices, inverse, counts = np.unique(anchors, True, True, True)
                columns = {
                    **{name: batch[name].take(rows) for name in _DOCUMENT_KEY},
                    "start": starts.astype(np.int32),
                    "windows": window_counts.astype(np.int32),
                    "lead": anchor_offsets.astype(np.int32),
                    "anchor": anchors,
                    "repeated": counts[inverse] > 1,
                    "delegate": first_indices[inverse] == np.arange(len(inverse)),
                }
                yield pa.record_batch(columns)

    segments = limit_arrow_batch_size(corpus).mapInArrow(
        find_segments,
        "doc_id long, digest long, start int, windows int, lead int, anchor long, "
        "repeated boolean, delegate boolean",
    )
    # Only one row per anchor and batch (`delegate`) is partitioned by anchor. The rest are known
    # repeats and can go to any partition, so a hot anchor does not overload a single task.
    partition_key = when(col("delegate"), col("anchor")).otherwise(
        xxhash64(*_DOCUMENT_KEY, "start")
    )
    repeats_across_batches = count("*").over(Window.partitionBy("meeting")) > 1
    return (
        segments.withColumn("meeting", partition_key)
        .withColumn("suspect", col("repeated") | repeats_across_batches)
        .filter("suspect")
        .groupBy(struct(*_DOCUMENT_KEY).alias("key"))
        .agg(collect_set(struct("start", "windows", "lead")).alias("suspects"))
    )


def _iter_segments(
    data: np.ndarray, offsets: np.ndarray, min_length: int, anchor_length: int
) -> Iterator[np.ndarray]:
    """Segment concatenated texts into row, start, window count, anchor offset and hash arrays."""
    buffer, num_buffered = [], 0
    for step_start in range(0, len(data) - min_length + 1, _WINDOWS_PER_STEP):
        # Extend the chunk on both sides so that segments starting in this step are not truncated.
        chunk_start = max(0, step_start - min_length)
        chunk = data[chunk_start : step_start + _WINDOWS_PER_STEP + 2 * min_length]
        hashes = _rolling_hashes(chunk, anchor_length)
        anchor_by_window = _sliding_argmin(hashes, min_length - anchor_length + 1)
        doc_boundaries = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start + 1, chunk_start + len(chunk)]
                    )
                )
            ]
            - chunk_start
        )
        cross_doc = (
            np.unique(doc_boundaries)[:, None] - np.arange(1, min_length)
        ).ravel()
        anchor_by_window[
            cross_doc[(cross_doc >= 0) & (cross_doc < len(anchor_by_window))]
        ] = -1

        starts = find_run_starts(anchor_by_window)
        window_counts = np.diff(starts, append=len(anchor_by_window))
        in_step = (anchor_by_window[starts] >= 0) & (
            (chunk_start + starts - step_start) // _WINDOWS_PER_STEP == 0
        )
        starts = starts[in_step]
        window_counts = window_counts[in_step]
        rows = np.searchsorted(offsets, chunk_start + starts, side="right") - 1
        anchor_positions = anchor_by_window[starts]
        columns = [
            rows,
            chunk_start + starts - offsets[rows],
            window_counts,
            anchor_positions - starts,
        ]
        buffer.append(np.stack([*columns, hashes[anchor_positions].view(np.int64)]))
        num_buffered += len(starts)
        if num_buffered >= 8 * _WINDOWS_PER_STEP:
            yield np.hstack(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of every `length`-byte substring. `length` must be a power of two."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(_HASH_MULTIPLIER)
    covered = 1
    while covered < length:
        shifted = hashes[:-covered] * np.uint64(pow(_HASH_MULTIPLIER, covered, 1 << 64))
        hashes = np.add(shifted, hashes[covered:], out=shifted)
        covered = 2 * covered
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _extract_segments(documents: DataFrame, min_length: int) -> DataFrame:
    """Extract each candidate segment's bytes, with a `place` key that sorts in corpus order."""
    segments = documents.select("key", "bytes", inline("suspects"))
    is_null_id = col("key.doc_id").isNull().alias("unnamed")
    return segments.select(
        "lead",
        substring("bytes", col("start") + 1, col("windows") + min_length - 1).alias(
            "bytes"
        ),
        struct(is_null_id, "key.doc_id", "key.digest", "start").alias("place"),
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy(segments.drop("place").columns).agg(
        F.min("place").alias("place")
    )


def _split_skewed_anchors(
    segments: DataFrame, min_length: int, num_anchor_offsets: int, skew_threshold: int
) -> DataFrame:
    """Split segments, preserving all windows, until no anchor has over `skew_threshold` segments.

    The second pass produces single windows keyed by a hash of all their bytes, so no skew remains.
    """
    non_skewed = segments.limit(0)
    for band_width in (math.isqrt(num_anchor_offsets), 1):
        skewed_anchors = (
            segments.groupBy("anchor").count().filter(col("count") > skew_threshold)
        )
        skewed_anchors = materialize(skewed_anchors, "crowded-anchors")
        if skewed_anchors.isEmpty():
            break
        non_skewed = non_skewed.unionByName(
            segments.join(skewed_anchors, "anchor", "left_anti")
        )
        split_segments = _split_into_bands(
            segments.join(skewed_anchors, "anchor", "left_semi"), min_length, band_width
        )
        segments = materialize(_deduplicate_segments(split_segments), "segments")
    return non_skewed.unionByName(segments)


def _split_into_bands(
    segments: DataFrame, min_length: int, band_width: int
) -> DataFrame:
    """Split segments into bands of `band_width` windows, based on each window's anchor offset.

    Equal windows fall into the same band. The windows in a band share all but `band_width - 1` of
    their bytes, and the shared bytes become the new anchor.
    """
    anchor_offset, band = col("lead"), col("band")
    min_offset = anchor_offset - (F.length("bytes") - min_length)
    bands = sequence(
        floor(min_offset / band_width).cast("int"),
        floor(anchor_offset / band_width).cast("int"),
    )
    band_max_offset = band * band_width + band_width - 1
    new_offset = least(anchor_offset, band_max_offset)
    window_count = new_offset - greatest(min_offset, band * band_width) + 1

    def slice_bytes(start: Column, length: Column | int) -> Column:
        return substring("bytes", start + 1, length)

    return segments.withColumn("band", explode(bands)).select(
        xxhash64(
            band,
            slice_bytes(anchor_offset - band * band_width, min_length - band_width + 1),
        ).alias("anchor"),
        new_offset.alias("lead"),
        slice_bytes(anchor_offset - new_offset, window_count + min_length - 1).alias(
            "bytes"
        ),
        col("place")
        .withField("start", col("place.start") + anchor_offset - new_offset)
        .alias("place"),
    )


def _find_first_occurrences(segments: DataFrame, min_length: int) -> DataFrame:
    """Return each document's runs of candidate windows that are first occurrences in the corpus."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "anchor", _SEGMENTS_PER_SHARD):
            # Segments never share a window, so after sorting the lowest offset is the first occurrence.
            shard = shard.sort_by(
                [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
            )
            data, offsets = get_bytes_and_offsets(shard["bytes"].combine_chunks())
            is_window_start = np.zeros(len(data) + 1, bool)
            is_window_start[
                concat_ranges(offsets[:-1], np.diff(offsets) - min_length + 1)
            ] = True

            suffix_array, lcp = build_suffix_and_lcp_arrays(data, min_length)
            positions = np.where(is_window_start[suffix_array], suffix_array, len(data))
            first_positions = np.minimum.reduceat(
                positions, np.flatnonzero(lcp < min_length)
            )
            first_positions = np.sort(first_positions[first_positions < len(data)])

            rows = np.searchsorted(offsets, first_positions, side="right") - 1
            run_starts = find_run_starts(
                first_positions + rows - np.arange(len(first_positions))
            )
            result = shard.select([*_DOCUMENT_KEY, "start"]).take(rows[run_starts])
            starts = (
                result["start"].to_numpy()
                + first_positions[run_starts]
                - offsets[rows[run_starts]]
            )
            result = result.select(_DOCUMENT_KEY).append_column("start", [starts])
            window_counts = np.diff(run_starts, append=len(first_positions))
            yield from result.append_column("windows", [window_counts]).to_batches()

    return (
        segments.select(
            "anchor", "bytes", "place.doc_id", "place.digest", "place.start"
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_shards, "doc_id long, digest long, start long, windows long")
        .groupBy(struct(*_DOCUMENT_KEY).alias("key"))
        .agg(collect_list(struct("start", "windows")).alias("originals"))
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Remove the bytes covered by candidate windows that are not first occurrences."""
    for batch in split_by_bytes(batches, "bytes"):
        texts = batch["bytes"].to_pylist()
        sizes = [len(text) for text in texts]
        removed_spans = [[] for _ in texts]
        candidates = batch["suspects"]
        first_occurrences = batch["originals"].fill_null([])
        for row in np.flatnonzero(candidates.is_valid()):
            starts, ends = _compute_duplicate_spans(
                candidates[row].values, first_occurrences[row].values, min_length
            )
            removed_spans[row] = list(zip(starts, ends))
            retained_spans = zip([0, *ends], [*starts, sizes[row]])
            texts[row] = b"".join(
                texts[row][start:end] for start, end in retained_spans
            )
        columns = [
            batch["doc_id"],
            sizes,
            pa.array(removed_spans, _SPANS_TYPE),
            pa.array(texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])


def _compute_duplicate_spans(
    candidates: pa.Array, first_occurrences: pa.Array, min_length: int
) -> tuple[list, list]:
    """Merge candidate windows, excluding first occurrences, into maximal byte spans (starts, ends)."""
    starts, window_counts = (
        np.concatenate([candidates.field(name), first_occurrences.field(name)])
        for name in ("start", "windows")
    )
    # First occurrences are a subset of the candidates, so a duplicate run starts or ends wherever
    # an odd number of run boundaries coincide.
    boundaries, boundary_counts = np.unique(
        np.append(starts, starts + window_counts), return_counts=True
    )
    starts, ends = boundaries[boundary_counts % 2 == 1].reshape(-1, 2).T
    ends = ends + min_length - 1
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    return (
        np.delete(starts, merge_indices + 1).tolist(),
        np.delete(ends, merge_indices).tolist(),
    )
