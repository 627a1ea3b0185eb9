"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabstand.session import create_small_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row digest bytes start end length size offset score fingerprint ids spans words term "
    "copy shard taken toxic sketch kind count"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouéö"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉCOLE İstanbul ΟΔΟΣ é ́a 日本語 😀😀 no break nul\x00byte \x1c\x85 it's"),
    (6, generate_text(6, 60)),
    (6, generate_text(6, 60)),
    (7, generate_text(6, 60)),
    (None, generate_text(8, 40)),
    (-5, generate_text(9, 30_000)),
    (2**62, "x" * 20_000),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, plus columns with conflicting names."""
    rows = [(*row, None)[:3] for row in rows]
    df = create_small_df(
        spark, rows, {"doc_id": "bigint", "text": "string", "source": "string"}
    )
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def read_sample_rows(
    data_dir: str, *columns: str, table: str = "documents"
) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def nulls_last(value: int | str | None) -> tuple:
    return value is None, value
