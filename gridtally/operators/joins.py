"""Join and union helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nvl2, xxhash64

_KEY_HASH = "_key_hash"


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing skewed keys to be split across tasks.

    Spark broadcasts the lookup table if it is small enough. Otherwise, adaptive query execution
    splits skewed partitions of ``df``, but only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A lookup table just aggregated by the key
    breaks the first condition, and a later grouping by the key breaks the second. Adding the key's
    hash to the join keys restores both. It also lets the sorts compare a number instead of ids
    with a long common prefix.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Join key types must match.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys)
    hash_col = get_unique_column_name(df, _KEY_HASH)
    hashed_df = df.withColumn(hash_col, key_hash)
    return hashed_df.join(
        lookup_df.withColumn(hash_col, key_hash), [hash_col, *keys], how
    ).drop(hash_col)


def sparse_lookup_join(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Perform a left :func:`lookup_join` on an often-null key, salting null keys to avoid skew."""
    key_hash = xxhash64(on)
    salted_df = df.withColumn(_KEY_HASH, nvl2(col(on), key_hash, xxhash64(*df.columns)))
    hashed_df = lookup_df.withColumn(_KEY_HASH, key_hash)
    return salted_df.join(hashed_df, [_KEY_HASH, on], "left").drop(_KEY_HASH)


def semi_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``other_df``, which may contain duplicate keys."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, the complement of :func:`semi_join`."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def enable_exchange_reuse(aggregated_df: DataFrame) -> DataFrame:
    """Let all consumers of an aggregate within one query share a single computation.

    Spark reuses a shuffle only if every consumer needs the same rows and columns from it. Passing
    the rows through a generator blocks predicate pushdown and column pruning into the aggregate.
    """
    return aggregated_df.selectExpr("inline(array(struct(*)))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, recording each row's source in a leading ``tag_col`` column."""
    return union_all(
        [df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()]
    )
