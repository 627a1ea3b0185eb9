"""On-disk storage for token ids, entropy coded in independently decodable blocks.

A token store is a directory of three Parquet tables. Writes use Spark's commit protocol, so a
retried task leaves no partial files on any file system.

- `frequencies`: the rANS frequency table shared by all blocks, computed over the whole corpus.
- `blocks`: each block's documents, lane states, word stream and the CRC-32 of its token ids, in
  ascending `doc_id` order.
- `checkpoints`: each block's global token offset. This table is written last, so an incomplete
  store cannot be read.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from cabstand.llm import rans
from cabstand.llm.batches import split_by_bytes, get_bytes_and_offsets, offsets
from cabstand.llm.frames import limit_arrow_batch_size, materialize, with_prefix_sums
from cabstand.llm.tokens import (
    TOKEN_ID_DTYPE,
    ids_to_binary_array,
    narrowest_id_type,
    tokenize,
)

_FREQUENCIES_SCHEMA = "id long, frequency long"
_BLOCKS_SCHEMA = (
    "block long, doc_ids array<long>, lengths array<long>, n_tokens long, "
    "states binary, stream binary, checksum long"
)
_CHECKPOINTS_SCHEMA = "block long, start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 20,
) -> None:
    """Tokenize every row and write a token store to `path`, which must not already contain one.

    Blocks contain whole documents and are closed once they reach `block_tokens` tokens. A null or
    empty text is stored as just `end_id`. Every row is stored: rows with the same id are adjacent,
    shortest first, and null ids sort last. Long texts are never split or truncated, extra columns
    are ignored, and empty input produces a store with no blocks.
    """
    spark = documents.sparkSession
    id_dtype = narrowest_id_type(tokenizer_path, end_id)
    tokens = materialize(
        tokenize(documents, tokenizer_path, end_id, id_dtype), "tokens"
    )
    symbols, frequencies = _build_frequency_table(tokens, id_dtype)
    frequency_table = spark.createDataFrame(
        pa.table({"id": symbols, "frequency": frequencies}), _FREQUENCIES_SCHEMA
    )
    frequency_table.coalesce(1).write.parquet(f"{path}/frequencies")

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(symbols, frequencies)
        for block_index, batch in enumerate(
            split_by_bytes(batches, "ids", block_tokens * id_dtype.itemsize)
        ):
            ids = (
                get_bytes_and_offsets(batch["ids"])[0]
                .view(id_dtype)
                .astype(TOKEN_ID_DTYPE)
            )
            states, stream = coder.encode(ids)
            block = {
                "block": [batch["range"][0].as_py() << 32 | block_index],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": pa.ListArray.from_arrays([0, len(batch)], batch["n_tokens"]),
                "n_tokens": [len(ids)],
                "states": [states],
                "stream": [stream],
                "checksum": [zlib.crc32(ids)],
            }
            yield pa.record_batch(block)

    sort_keys = [asc_nulls_last("doc_id"), col("n_tokens")]
    sorted_tokens = tokens.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "ids"
    )
    blocks = sorted_tokens.withColumn("range", spark_partition_id()).mapInArrow(
        encode_blocks, _BLOCKS_SCHEMA
    )
    # Parquet would otherwise buffer at least 100 of these large rows per page.
    writer = blocks.write.option("parquet.page.size.row.check.min", 1)
    writer.parquet(f"{path}/blocks", compression="none")

    block_sizes = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .select("block", "n_tokens")
    )
    block_offsets = with_prefix_sums(block_sizes, ["block"], {"start": col("n_tokens")})
    block_offsets.select("block", "start").write.parquet(f"{path}/checkpoints")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token store in parallel. A corrupt block fails the job.

    Returns one row per document with `doc_id`, `start` (its global token offset), `n_tokens` and
    `ids` (little-endian 32-bit integers).
    """
    frequency_table = (
        spark.read.schema(_FREQUENCIES_SCHEMA)
        .parquet(f"{path}/frequencies")
        .toArrow()
        .sort_by("id")
    )
    symbols = frequency_table["id"].to_numpy()
    frequencies = frequency_table["frequency"].to_numpy()

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(symbols, frequencies)
        for block in (
            row
            for batch in split_by_bytes(batches, "stream")
            for row in batch.to_pylist()
        ):
            ids = coder.decode(block["states"], block["stream"], block["n_tokens"])
            if zlib.crc32(ids) != block["checksum"]:
                raise ValueError(
                    f"block {block['block']} is damaged: its checksum differs"
                )
            lengths = np.array(block["lengths"], np.int64)
            decoded = {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + offsets(lengths)[:-1],
                "n_tokens": lengths,
                "ids": ids_to_binary_array(ids, lengths),
            }
            yield pa.record_batch(decoded)

    blocks = limit_arrow_batch_size(
        spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    )
    checkpoints = spark.read.schema(_CHECKPOINTS_SCHEMA).parquet(f"{path}/checkpoints")
    return blocks.join(checkpoints, "block", "left").mapInArrow(
        decode_blocks, _DOCUMENTS_SCHEMA
    )


def _build_frequency_table(
    tokens: DataFrame, id_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed token ids and their scaled frequencies, at most one per vocabulary entry."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in split_by_bytes(batches, "ids"):
            ids = get_bytes_and_offsets(batch["ids"])[0].view(id_dtype)
            counts = np.bincount(ids, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        observed_ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": observed_ids, "n": totals[observed_ids]})

    partition_counts = tokens.select("ids").mapInArrow(count_tokens, "id long, n long")
    token_counts = (
        partition_counts.groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("id")
    )
    return token_counts["id"].to_numpy(), rans.scale_counts(
        token_counts["n"].to_numpy()
    )
