"""Column expressions for text spans, using zero-based, end-exclusive code point offsets.

None of them rescans the full text for each match, so they scale to very long texts.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cabstand.llm.frames import eval_once

_PAGE_SIZE = 512


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(values: Column) -> Column:
        passes = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), values, scan_step
        )

    return eval_once(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return `start`, `end` and `value` for the leftmost non-overlapping matches of `pattern`.

    The pattern must not produce empty matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return zip_with(
            matches,
            prefix_scan(offset_deltas, operator.add),
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = eval_once(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return eval_once(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)


def paginate(text: Column) -> Column:
    """Split text into fixed-size pages so that `slice_pages` need not scan from the start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)


def slice_pages(pages: Column, start: Column, end: Column) -> Column:
    """Return the substring [`start`, `end`), clamped to the text. Empty if `end <= start`."""
    start = greatest(start, lit(0))
    length = greatest(end - start, lit(0))
    covering_pages = F.slice(
        pages,
        (start / _PAGE_SIZE).cast("int") + 1,
        (length / _PAGE_SIZE).cast("int") + 2,
    )
    return substring(array_join(covering_pages, ""), start % _PAGE_SIZE + 1, length)


def replace(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span with `replacement_fn(span)`. `spans` must be non-empty and sorted by start.

    Overlapping spans are merged and use the first span's replacement.
    """

    def apply_replacements(pages: Column, max_ends: Column) -> Column:
        def render_gap_and_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap = slice_pages(pages, prev_end, span.start)
            return when(span.start >= prev_end, concat(gap, replacement_fn(span)))

        suffix = slice_pages(pages, element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(spans, render_gap_and_span), ""), suffix)

    running_max_ends = prefix_scan(spans.end, greatest)
    return eval_once(
        paginate(text),
        lambda pages: eval_once(
            running_max_ends, lambda max_ends: apply_replacements(pages, max_ends)
        ),
    )
