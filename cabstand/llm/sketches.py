"""FracMinHash document sketches, implemented with DataFrame operations only.

A sketch is the sorted set of a text's shingle hashes that fall below a fixed fraction of the hash
range (Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash", 2022).
Sketch size grows with the text, and shingles are sampled consistently across texts. Sketches can
therefore be merged by union and, unlike fixed-size sketches, can estimate the containment of a
short text in a very long one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    xxhash64,
)

from cabstand.llm.frames import WORD_PATTERN, eval_once, select_texts

_HASH_RANGE = 1 << 63


@dataclass(frozen=True)
class ShingleSketcher:
    """Samples one in `scale` shingles of `shingle_words` words, ignoring case and whitespace.

    A text shorter than a shingle is treated as a single shingle. Null, empty and blank texts have
    the same sketch. A text with no hash below the threshold falls back to its minimum hash, so
    short texts remain distinguishable and sketches are never empty.
    """

    scale: int = 8
    shingle_words: int = 5

    @property
    def greatest_hash(self) -> int:
        """The inclusive upper threshold for sampled hashes."""
        return _HASH_RANGE // self.scale - 1

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text as an ascending array of hashes."""

        def hash_shingles(word_hashes: Column) -> Column:
            width = self.shingle_words
            starts = sequence(lit(1), greatest(size(word_hashes) - width + 1, lit(1)))
            return transform(
                starts,
                lambda start: shiftrightunsigned(
                    xxhash64(F.slice(word_hashes, start, width)), 1
                ),
            )

        def sample_hashes(hashes: Column) -> Column:
            threshold = greatest(array_min(hashes), lit(self.greatest_hash))
            return eval_once(
                threshold,
                lambda threshold: F.filter(hashes, lambda value: value <= threshold),
            )

        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        hashes = eval_once(transform(words, lambda word: xxhash64(word)), hash_shingles)
        return sort_array(array_distinct(eval_once(hashes, sample_hashes)))

    def sketch_documents(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `sketch` for every row, including duplicate rows and null ids.

        Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
        """
        return select_texts(documents).select(
            "doc_id", self.sketch(col("text")).alias("sketch")
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        union = sort_array(array_union(left, right))
        return F.filter(
            union, lambda value, i: (i == 0) | (value <= self.greatest_hash)
        )

    def merge_groups(self, sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge `sketch` by group, returning one row per sampled `hash` since groups can be huge."""
        hashes = sketches.select(*keys, explode("sketch").alias("hash"))
        return hashes.filter(col("hash") <= self.greatest_hash).distinct()


def containment(query: Column, reference: Column) -> Column:
    """Estimate from two sketches the fraction of `query`'s shingles that occur in `reference`."""
    return size(array_intersect(query, reference)) / size(query)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets from their sketches."""
    return size(array_intersect(left, right)) / size(array_union(left, right))


def sketch_to_hex(sketch: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal values."""
    return lower(array_join(transform(sketch, lambda value: F.hex(value)), ","))
