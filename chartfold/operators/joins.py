"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from chartfold.workspace import checkpoint, checkpoint_with_total

BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16

# Cap the Bloom filter's row count (two numeric fields per row) so it can always be broadcast.
_BLOOM_FILTER_WORDS = BROADCAST_BYTES // (2 * _BYTES_PER_FIELD)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df` to `df` on identically named keys using null-safe equality.

    Adaptive query execution (AQE) broadcasts a small lookup table and otherwise splits the skewed
    partitions of `df`. It can only split a join that has its own shuffle on both sides, which a
    plain equi-join loses when adjacent to an aggregation on the same key. A null-safe join never
    shares its partitioning with an aggregation, so it always qualifies.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), key_conditions, how).drop(
        *key_aliases.values()
    )


def _with_salt(df: DataFrame, ways: int) -> DataFrame:
    return df.withColumn("_salt", pmod(F.hash(*df.columns), lit(ways)))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], ways: int = 64
) -> DataFrame:
    """Perform a many-to-many inner join, spreading each key's output over `ways` salt buckets.

    Left rows are replicated only for the salts present for their key, which avoids needless
    copies for rare keys.
    """
    salted_right = _with_salt(right, ways)
    salted_left = lookup(
        left, salted_right.select(*keys, "_salt").distinct(), keys, "inner"
    )
    return lookup(salted_left, salted_right, [*keys, "_salt"], "inner").drop("_salt")


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and estimate its broadcast size in bytes in the same pass."""
    field_sizes = [octet_length(col(name).cast("string")) for name in df.columns]
    row_bytes = reduce(
        add, (coalesce(size, lit(0)) + _BYTES_PER_FIELD for size in field_sizes)
    )
    return checkpoint_with_total(df, row_bytes)


def checkpoint_and_broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if its size is at most `max_bytes`.

    Knowing the size before the join is planned avoids shuffling the other side at all. Larger
    DataFrames fall back to a regular shuffle join.
    """
    checkpointed_df, size_bytes = checkpoint_with_size(df)
    return broadcast(checkpointed_df) if size_bytes <= max_bytes else checkpointed_df


class BloomFilter:
    """A Bloom filter on a table's join keys that filters out non-matching rows without a shuffle.

    Its size is bounded, so the false positive rate grows with the number of keys, but there are
    no false negatives. The keys must have the same types on both sides.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        key_hash = xxhash64(*keys)
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        self._table, self._keys = table, keys
        self._word = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
        self._mask = reduce(_bitwise_or, bits)
        self._words = table.groupBy(self._word.alias("_word")).agg(
            bit_or(self._mask).alias("_bits")
        )

    def _where(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        joined_df = df.join(broadcast(self._words), self._word == col("_word"), "left")
        might_match = col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return joined_df.filter(might_match if keep_matches else ~might_match).drop(
            "_word", "_bits"
        )

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table or is a false positive."""
        return self._where(df, True)

    def lookup(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Return the exact `lookup` result, shuffling only the rows that pass the filter."""
        joined_df = lookup(self.narrowed(df), self._table, self._keys, how)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(self._where(df, False), allowMissingColumns=True)


def _bitwise_or(one: Column, other: Column) -> Column:
    return one.bitwiseOR(other)


class SparseTable:
    """A lookup table that matches only a small fraction of the rows it is joined to.

    The table is checkpointed as `rows` and broadcast if small enough. Otherwise its `BloomFilter`
    is broadcast instead. Either way, the join avoids a full shuffle of the other side.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        checkpointed_df, size_bytes = checkpoint_with_size(table)
        self._keys = keys
        self._sieve = (
            BloomFilter(checkpointed_df, keys) if size_bytes > BROADCAST_BYTES else None
        )
        self.rows = checkpointed_df if self._sieve else broadcast(checkpointed_df)

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table, plus all rows of any false positive keys."""
        return self._sieve.narrowed(df) if self._sieve else self.lookup(df, "left_semi")

    def lookup(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the table to `df` via `lookup`. Supports `left`, `inner`, `left_semi` and `left_anti`."""
        if self._sieve:
            return self._sieve.lookup(df, how)
        return lookup(df, self.rows, self._keys, how)


def add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Append `suffix` to every column name to distinguish one side of a join."""
    return df.toDF(*(name + suffix for name in df.columns))
