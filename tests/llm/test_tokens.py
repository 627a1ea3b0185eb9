"""Tests for tokenization, packing and the token store, using whole-text encoding as a reference."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from cabstand.llm import packing, queries, rans
from cabstand.llm.token_files import read_tokens, write_tokens
from cabstand.llm.tokens import tokenize, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    nulls_last,
    generate_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.TOKENIZER_FILE_NAME)


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_token_ids(text, eos_id, name=queries.TOKENIZER_FILE_NAME):
    ids = tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, eos_id], "<u4").tobytes()


def expected_token_rows(rows):
    encoded = [
        (doc_id, encode_token_ids(text, 2))
        for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0]))
    ]
    offsets = accumulate((len(ids) // 4 for _, ids in encoded), initial=0)
    return [
        (doc_id, offset, len(ids) // 4, ids)
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]


def assert_packed(packed_rows, documents, capacity):
    """Assert that chunks match the documents and are packed contiguously; return the sequence count."""
    expected = []
    for doc_id, text in documents:
        ids = encode_token_ids(text, 0)
        for chunk_index, start in enumerate(range(0, len(ids), 4 * capacity)):
            chunk = ids[start : start + 4 * capacity]
            expected.append(
                (doc_id, chunk_index, start // 4, len(chunk) // 4, zlib.crc32(chunk))
            )
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE_NAME, "byte_bpe_50k.json"])
def test_token_ids_match_whole_text_encoding(spark, name):
    rng = random.Random(0)
    fragments = [*"aZéÉßÿ×.,.' \t\n1İΣ́  \x1f😀", "'s", "'LL", "<|endoftext|>", "the "]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=30))) for n in range(100, 1500)
    ]
    actual_df = tokenize(
        make_documents_df(spark, rows), resolve_tokenizer_path(name), 7
    ).select("doc_id", "ids")
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, encode_token_ids(text, 7, name)) for doc_id, text in rows
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def placement_cost(gaps, bin_index, length):
        gap_counts = Counter(
            gap - length * (n == bin_index) for n, gap in enumerate(gaps)
        )
        return (
            sum(count**2 for gap, count in gap_counts.items() if 0 < gap < 12),
            gaps[bin_index],
        )

    gaps = [12] * len(lengths)
    for length, bin_index in zip(
        lengths, packing.pack_sum_of_squares(np.array(lengths, int), 12)
    ):
        candidate_costs = (
            placement_cost(gaps, candidate, length)
            for candidate, gap in enumerate(gaps)
            if gap >= length
        )
        assert gaps[bin_index] >= length and placement_cost(
            gaps, bin_index, length
        ) == min(candidate_costs)
        gaps[bin_index] -= length


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_packing_handles_edge_cases(spark, rows):
    assert_packed(
        queries.build_packing_plan(make_documents_df(spark, rows)).collect(), rows, 2048
    )


def test_packing_overhead_on_sample_is_within_one_percent(spark, medium_dir):
    packed_rows = queries.packed_pieces(spark, medium_dir).collect()
    num_sequences = assert_packed(
        packed_rows, read_sample_rows(medium_dir, "doc_id", "text"), 2048
    )
    assert num_sequences <= 1.01 * sum(row.length for row in packed_rows) / 2048


def test_assembled_sequences_contain_all_chunks_across_shards(spark, vocabulary):
    tokens_df = tokenize(
        make_documents_df(spark, [(n, generate_text(n, n)) for n in range(60)]),
        vocabulary,
        0,
    )
    chunks_df = packing.chunk_documents(tokens_df, 32)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in packing.assemble_sequences(
            packing.pack_sequences(chunks_df, 32, shard_pieces=20)
        ).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 32])
    ]
    assert to_multiset(unpacked) == to_multiset(chunks_df.select("doc_id", "ids"))


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(1, 5_000), st.sampled_from([1, 2, 70_000]), st.integers(0, 99))
def test_rans_round_trips_and_compresses_near_entropy(num_tokens, alphabet_size, seed):
    ids = np.random.default_rng(seed).zipf(1.5, num_tokens) % alphabet_size
    symbols, counts = np.unique(ids, return_counts=True)
    coder = rans.RansCoder(symbols, rans.scale_counts(counts))
    states, stream = coder.encode(ids)
    assert coder.decode(states, stream, num_tokens).tolist() == ids.tolist()
    assert len(stream) <= 4 + 1.01 * (counts * np.log2(num_tokens / counts)).sum() / 8


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_store_round_trip(spark, tmp_path, vocabulary, rows):
    rows = rows and rows + [(n, generate_text(n, 20)) for n in range(100, 200)]
    write_tokens(
        make_documents_df(spark, rows), str(tmp_path), vocabulary, 2, block_tokens=200
    )
    assert to_multiset(read_tokens(spark, str(tmp_path))) == to_multiset(
        expected_token_rows(rows)
    )
    files = sorted((tmp_path / "blocks").glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for ids in pq.read_table(file)["doc_ids"]
        for doc_id in ids.as_py()
    ]
    assert stored_doc_ids == [row[0] for row in expected_token_rows(rows)]


def test_store_rejects_overwrite_and_detects_corruption(spark, tmp_path, vocabulary):
    documents_df = make_documents_df(spark, [(1, generate_text(1, 500))])
    write_tokens(documents_df, f"{tmp_path}/good", vocabulary, 2)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(documents_df, f"{tmp_path}/good", vocabulary, 2)
    for name in ("frequencies", "blocks", "checkpoints"):
        table = pq.read_table(tmp_path / "good" / name)
        if name == "blocks":
            # Deliberately corrupt the stream by reversing its bytes.
            corrupted_rows = [
                row | {"stream": row["stream"][::-1]} for row in table.to_pylist()
            ]
            table = pa.Table.from_pylist(corrupted_rows, table.schema)
        pq.write_to_dataset(table, tmp_path / "bad" / name)
    with pytest.raises(PythonException, match="damaged"):
        read_tokens(spark, f"{tmp_path}/bad").collect()


def test_stored_tokens_query_matches_reference_on_sample(spark, small_dir):
    token_rows = expected_token_rows(read_sample_rows(small_dir, "doc_id", "text"))
    expected = ((*row[:3], zlib.crc32(row[3])) for row in token_rows)
    assert to_multiset(queries.stored_tokens(spark, small_dir)) == to_multiset(expected)
