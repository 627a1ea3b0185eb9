"""Helpers for composite keys with nullable columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    isnotnull,
    isnull,
    lit,
    md5,
    xxhash64,
)

from cabstand.functions.clock import epoch_micros


def trip_id(
    vendor: Column,
    pickup: Column,
    dropoff: Column,
    origin: Column,
    destination: Column,
    fare: Column,
) -> Column:
    """Return a trip's surrogate key: a deterministic 32-digit MD5 hex digest of the six values."""
    # Adding 0.0 normalizes a fare of -0.0, which equals 0.0 but casts to a different string.
    key_values = (
        vendor,
        epoch_micros(pickup),
        epoch_micros(dropoff),
        origin,
        destination,
        fare + 0.0,
    )
    key_strings = array(*(value.cast("string") for value in key_values))
    return md5(array_join(key_strings, "|", null_replacement=""))


def all_not_null(*columns: str) -> Column:
    """Return whether all `columns` are non-null. Unlike `dropna`, this pushes down to Parquet."""
    return reduce(and_, map(isnotnull, columns))


def key_hash(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash of `columns` that distinguishes (1, null) from (null, 1).

    Plain `xxhash64` skips nulls, so those two keys would collide.
    """
    return xxhash64(lit(seed), *columns, *(isnull(column) for column in columns))
