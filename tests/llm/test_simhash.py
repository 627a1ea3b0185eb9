"""Tests for SimHash near-duplicate clustering, checked against brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash

from cabstand.llm import queries, simhash
from cabstand.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    nulls_last,
    generate_text,
    read_sample_rows,
)

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[n : n + 4] for n in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]


def brute_force(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = groups(fingerprints, find_close_pairs(fingerprints, 4))
    return [
        (
            doc_id,
            value,
            min(
                (d for d, v in doc_fingerprints if v in components[value]),
                key=nulls_last,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


@pytest.mark.parametrize(
    ("radius", "bucket"), [(4, 1 << 21), (4, 100_000), (3, 1 << 21), (0, 9)]
)
def test_connected_components_match_brute_force(spark, radius, bucket):
    rng = random.Random(radius)
    fingerprints = [0, -1, *(rng.getrandbits(64) - (1 << 63) for _ in range(20))]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(2, 6))
        value = (
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        ) & UINT64_MASK
        fingerprints.append(value - (value >> 63 << 64))
    fingerprints = {*fingerprints, *(rng.getrandbits(12) << 20 for _ in range(150))}
    df = create_small_df(
        spark, [(value,) for value in fingerprints], {"fingerprint": "bigint"}
    )
    edges = simhash.find_near_duplicate_edges(df, radius, bucket).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_close_pairs(fingerprints, radius)
    )


def test_edge_cases_match_brute_force(spark):
    results = simhash.near_duplicate_classes(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).collect()
    unsigned_rows = (
        (doc_id, value & UINT64_MASK, canonical_id)
        for doc_id, value, canonical_id in results
    )
    assert to_multiset(unsigned_rows) == to_multiset(brute_force(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (20, generate_text(9, 30_000) + " more")]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip([1, 4, 5, 6, None, -5, 2**62])
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_classes(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, medium_dir):
    expected = brute_force(read_sample_rows(medium_dir, "doc_id", "text"))
    expected_hex = (
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in expected
    )
    assert to_multiset(
        queries.near_duplicate_classes(spark, medium_dir)
    ) == to_multiset(expected_hex)
