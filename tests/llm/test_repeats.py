"""Tests for repeated passage removal, checked against a brute-force sliding window scan."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm import queries
from cabstand.llm.burrows_wheeler import build_suffix_and_lcp_arrays
from cabstand.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    nulls_last,
    generate_text,
    read_sample_rows,
)


def brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last(row[0])):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                extends_last_span = spans and spans[-1][1] >= start
                spans.append(
                    (spans.pop()[0] if extends_last_span else start, start + length)
                )
            seen.add(window)
        removed_offsets = {offset for span in spans for offset in range(*span)}
        retained = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        results[doc_id, text] = (doc_id, len(data), tuple(spans), retained)
    return [results[row] for row in rows]


def removed(spark, rows, *args):
    results = remove_repeats(make_documents_df(spark, rows), *args).collect()
    return to_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in results
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes), st.integers(1, 30)
)
def test_suffix_and_lcp_arrays_match_brute_force(data, limit):
    suffix_array, lcp = build_suffix_and_lcp_arrays(
        np.frombuffer(data, np.uint8), limit
    )
    prefixes = [data[start : start + limit] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data) + 1)) and prefixes == sorted(
        prefixes
    )
    assert lcp[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def test_edge_cases_and_boundary_conditions_match_brute_force(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=300))
    rows = EDGE_CASE_ROWS + [
        (10, passage),
        (11, f"<{passage[:99]}>"),
        (12, f"[{passage[100:200]}]"),
        (13, passage[150:250] + passage[:100]),
        (14, generate_text(14, 40) + " | " + generate_text(14, 40)),
        (15, passage[::-1][:60]),
        (16, passage[::-1][60:120]),
        (17, passage[::-1][:120]),
    ]
    assert removed(spark, rows) == to_multiset(brute_force(rows, 100))


@pytest.mark.parametrize(("length", "crowd_size"), [(1, 50), (9, 3), (100, 4)])
def test_splitting_skewed_anchors_finds_all_repeats(spark, length, crowd_size):
    rng = random.Random(length)
    shared_text = generate_text(0, 60)
    rows = [
        (
            n,
            "".join(rng.choices("ab", k=30))
            + shared_text[rng.randrange(3) :]
            + generate_text(n, 8),
        )
        for n in range(1, 60)
    ]
    assert removed(spark, rows, length, crowd_size) == to_multiset(
        brute_force(rows, length)
    )


def test_shared_passage_is_retained_once_for_duplicate_doc_id(spark):
    shared_text = generate_text(1, 40)
    retained = [
        row[3]
        for row in removed(spark, [(1, f"a{shared_text}"), (1, f"b{shared_text}")])
    ]
    assert sorted(map(len, retained)) == [1, 1 + len(shared_text.encode())]


def test_empty_table(spark):
    assert not removed(spark, [])


def test_query_matches_brute_force_on_sample_data(spark, medium_dir):
    expected = (
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, num_bytes, spans, retained in brute_force(
            read_sample_rows(medium_dir, "doc_id", "text"), 100
        )
    )
    assert to_multiset(queries.repeated_passages(spark, medium_dir)) == to_multiset(
        expected
    )
