"""Skew-safe joins of tokens to word lists, and Bloom filtering of rows by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from hustings.functions.columns import ColumnOrName, unique_column_name
from hustings.operators.sizing import is_small
from hustings.operators.skew import compute_salt_counts

# 268 million bits, enough for about 30 million keys. More keys only raise the false positive rate.
_BLOOM_WORDS = 1 << 22
_BLOOM_BITS_PER_KEY = 4
# Key count at which the false positive rate reaches about 50%.
SIEVE_SATURATION = 30 * _BLOOM_WORDS


def skew_safe_join(
    tokens: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``tokens`` to ``lookup_df`` on ``key``, avoiding skew from frequent words.

    The lookup table is broadcast if it is small, using ``like`` as a size proxy when given.
    Otherwise key frequencies are counted first. Hot keys, matched or not, are salted evenly, and
    their lookup rows are replicated once per salt.

    The join key is the word's hash, because Spark probes a hash table of integers three times as
    fast as one of strings. The words themselves are still compared, but with a range predicate,
    which Catalyst does not add to the join key.
    """
    renamed = lookup_df.withColumnRenamed(key, "_entry")
    lookup_key = col("_entry")
    keys_match = (xxhash64(key) == xxhash64(lookup_key)) & col(key).between(
        lookup_key, lookup_key
    )
    if is_small(lookup_df if like is None else like):
        return tokens.join(broadcast(renamed), keys_match, how).drop("_entry")

    salt_count = compute_salt_counts(tokens, key)
    salted = tokens.withColumn("_piece", pmod(F.hash(*tokens.columns), salt_count(key)))
    replicated = renamed.withColumn(
        "_copy", explode(sequence(lit(0), salt_count("_entry") - 1))
    )
    joined = salted.join(replicated, keys_match & (col("_piece") == col("_copy")), how)
    return joined.drop("_entry", "_piece", "_copy")


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, *keys: ColumnOrName
) -> DataFrame:
    """Keep rows whose keys are in ``keys_df``, plus a few false positives, without shuffling ``df``.

    The keys are aggregated into a Bloom filter, stored as a table of its non-zero 64-bit words.
    The table is small for few keys and has a fixed maximum size, so it is always safe to broadcast.
    Rows with equal keys are either all kept or all dropped.
    """
    return df.join(*_sieve(df, keys_df, keys), "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *keys: ColumnOrName
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass :func:`bloom_prefilter` and definite non-matches."""
    join_args = _sieve(df, keys_df, keys)
    return df.join(*join_args, "left_semi"), df.join(*join_args, "left_anti")


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join on all columns of the saved table ``keys_df``, shuffling few of the retained rows."""
    if is_small(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_anti")
    possible_matches, unmatched = split_by_bloom_filter(df, keys_df, *keys_df.columns)
    return unmatched.unionByName(
        possible_matches.join(keys_df, keys_df.columns, "left_anti")
    )


def _sieve(
    df: DataFrame, keys_df: DataFrame, keys: tuple[ColumnOrName, ...]
) -> tuple[DataFrame, Column]:
    """Build the broadcast Bloom filter table and the join condition that tests membership."""
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(_BLOOM_WORDS))
    mask, one = lit(0), lit(1).cast("long")
    for i in range(_BLOOM_BITS_PER_KEY):
        bit_position = (shiftrightunsigned(key_hash, 58 - 6 * i) % 64).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_position))
    index_col = unique_column_name("word", df)
    bits_col = unique_column_name("bits", df)
    bloom = keys_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    return broadcast(bloom), (word_index == col(index_col)) & (
        col(bits_col).bitwiseAND(mask) == mask
    )
