"""Pack documents into training sequences with the Sum-of-Squares bin packing algorithm.

Open sequences are grouped by gap (remaining capacity), and each chunk is placed to minimise the sum
of the squared group sizes (Csirik et al., "On the Sum-of-Squares algorithm for bin packing", 2006).
This keeps gaps of every size available, so most sequences end up exactly full.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from cabstand.llm.batches import offsets
from cabstand.llm.frames import materialize
from cabstand.llm.tokens import TOKEN_ID_DTYPE

_UNAVAILABLE = 1 << 40


def chunk_documents(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split `tokenize` output into chunks with `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` are split, into full chunks and a remainder. A null or
    empty text yields one chunk containing the end token. Duplicate rows and null ids are kept.
    """
    last_chunk_index = floor((col("n_tokens") - 1) / capacity).cast("int")
    start = col("piece").cast("long") * capacity
    first_byte = (start * TOKEN_ID_DTYPE.itemsize + 1).cast("int")
    return tokens.withColumn(
        "piece", explode(sequence(lit(0), last_chunk_index))
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        least(col("n_tokens") - start, lit(capacity)).alias("length"),
        substring("ids", first_byte, capacity * TOKEN_ID_DTYPE.itemsize).alias("ids"),
    )


def pack_sequences(
    chunks: DataFrame, capacity: int, shard_pieces: int = 10_000
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, based on its `length`.

    Existing columns with these two names are overwritten, and all others are preserved. Rows are
    hash-partitioned into shards of about `shard_pieces` rows, which are packed independently. Ties
    go to the tightest fit. The job fails if a length is null or outside 1 to `capacity`. Empty
    input produces no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    indexed_chunks = chunks.select(
        monotonically_increasing_id().alias("serial"),
        "length",
        struct("*").alias("row"),
    )
    indexed_chunks = materialize(indexed_chunks, "pieces")
    num_shards = max(1, -(-indexed_chunks.count() // shard_pieces))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("serial", "ascending")])
        lengths = shard["length"].fill_null(0).to_numpy()
        sequence_ids = assign_sequences(lengths, capacity)
        order = np.argsort(sequence_ids, kind="stable")
        sequence_ids = sequence_ids[order]
        shard_offsets = offsets(lengths[order])[:-1]
        output_columns = {
            "row": shard["row"].take(order),
            "sequence_id": key[0].as_py() << 32 | sequence_ids,
            "offset": shard_offsets
            - shard_offsets[np.searchsorted(sequence_ids, sequence_ids)],
        }
        return pa.table(output_columns)

    schema = (
        indexed_chunks.select("row")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded = indexed_chunks.withColumn(
        "shard", pmod(xxhash64("serial"), num_shards)
    ).groupBy("shard")
    return sharded.applyInArrow(pack_shard, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, listing its chunks' `doc_ids` and `offsets` in order."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts", lit(b""), lambda acc, chunk: concat(acc, chunk.ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def assign_sequences(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a sequence id for each chunk length.

    Sum-of-Squares leaves gaps for future chunks, which wastes space at the end of the input. The
    least-filled half of the open sequences is therefore repacked until the count stops decreasing.
    """
    sequence_ids = pack_sum_of_squares(lengths, capacity)
    while True:
        sequence_lengths = np.bincount(sequence_ids, lengths)
        partial_lengths = sequence_lengths[
            (sequence_lengths > 0) & (sequence_lengths < capacity)
        ]
        if len(partial_lengths) < 2:
            return sequence_ids
        repack_indices = np.flatnonzero(
            sequence_lengths[sequence_ids] <= np.median(partial_lengths)
        )
        repacked_ids = pack_sum_of_squares(lengths[repack_indices], capacity)
        if repacked_ids.max() + 1 >= len(np.unique(sequence_ids[repack_indices])):
            return sequence_ids
        sequence_ids[repack_indices] = repacked_ids + len(sequence_lengths)


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack `lengths` in one pass, in input order. Sequence ids are assigned in creation order."""
    if ((lengths < 1) | (lengths > capacity)).any():
        raise ValueError(f"every length must be from 1 to {capacity}")
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Objective change from removing or adding a sequence per gap. Empty and full ones are excluded.
    remove_cost = np.append(np.full(capacity, _UNAVAILABLE), 0)
    add_cost = np.append(0, np.ones(capacity, np.int64))

    def update_costs(gap: int) -> None:
        count = len(sequences_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else _UNAVAILABLE
        ), 1 + 2 * count

    sequence_ids = np.empty(len(lengths), np.int64)
    num_sequences = 0
    for index, length in enumerate(lengths.tolist()):
        new_gap = int((remove_cost[length:] + add_cost[:-length]).argmin())
        if new_gap + length == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[new_gap + length].pop()
            update_costs(new_gap + length)
        if new_gap:
            sequences_by_gap[new_gap].append(sequence_id)
            update_costs(new_gap)
        sequence_ids[index] = sequence_id
    return sequence_ids
