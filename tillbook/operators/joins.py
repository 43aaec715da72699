"""Skew-resistant equi-joins for data with a hot key, such as a guest account.

Adaptive query execution (AQE) splits skewed partitions using shuffle statistics, so no input is
sampled or computed twice. It only does so if the join does not share its partitioning with an
adjacent operator, and a table that was just aggregated on the join key always shares it. These
joins therefore add a synthetic join key that no other operator uses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import unique_column_name
from tillbook.storage.sizes import fits_broadcast, fits_partitions, may_auto_broadcast

# At most about a million 64-bit words, so the Bloom filter can always be broadcast.
_FILTER_BITS = 2**26


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a lookup table; `how` must be inner or any left join type.

    The lookup table is broadcast if it is within the session's threshold. Otherwise both sides are
    shuffled and fact rows with a hot key are split across tasks. An inner join also handles skew
    in the lookup table, or on both sides.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    # The planner estimates exploded data at its pre-explode size and would broadcast all of it.
    if may_auto_broadcast(lookup, on) or (
        how == "inner" and may_auto_broadcast(facts, on)
    ):
        lookup = lookup.hint("merge")
    return _splittable_join(facts, lookup, on, how)


def hash_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join like `lookup_join` without buffering `facts`, for lookups with few narrow rows per key.

    AQE does not split a hot key until it reaches a few hundred compressed megabytes, which take
    gigabytes to sort. This join streams the facts against a hash table instead. If the next step
    sorts the result, pass columns that identify a fact row in `spread_by`: the output of a shuffle
    join is then repartitioned by them.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    join_hint = "shuffle_hash" if fits_partitions(lookup) else "merge"
    joined = _splittable_join(facts, lookup.hint(join_hint), on, how)
    return joined.repartition(*spread_by) if spread_by else joined


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join `df` to a much smaller set of `keys`, which should be cheap to read twice.

    If `keys` is too large to broadcast, it is hashed into a fixed-size Bloom filter. Up to roughly
    ten million keys, this drops most unmatched rows before the shuffle. The join then removes the
    false positives.
    """
    # Equal values only have the same hash if they have the same type.
    keys = keys.select(
        [F.col(name).try_cast(dict(df.dtypes)[name]).alias(name) for name in on]
    )
    if not fits_broadcast(keys):
        bit_index = F.pmod(F.hash(*on), F.lit(_FILTER_BITS))
        word_index = F.shiftright(bit_index, 6)
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        word_col = unique_column_name("word", df)
        bits_col = unique_column_name("bits", df)
        bloom_filter = keys.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(mask).alias(bits_col)
        )
        might_match = (word_index == F.col(word_col)) & (
            mask.bitwiseAND(F.col(bits_col)) != 0
        )
        df, keys = (
            df.join(F.broadcast(bloom_filter), might_match, "left_semi"),
            keys.distinct(),
        )
    return lookup_join(df, keys, on, "left_semi")


def get_column_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum, for pre-filtering the other side of a join.

    The bounds are literals, so Parquet scans can use them for data skipping. They are collected as
    strings because Python would interpret a timezone-naive timestamp as local time.
    """
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    lower, upper = (F.lit(bound).cast(df.schema[column].dataType) for bound in bounds)
    return lower, upper


def _splittable_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    synthetic_key = unique_column_name("route", facts, lookup)
    # Always 0, but written so that the optimizer does not constant-fold it.
    extra_cols = {synthetic_key: F.hash(on[0]) % 1}
    return (
        facts.withColumns(extra_cols)
        .join(lookup.withColumns(extra_cols), [*on, synthetic_key], how)
        .drop(synthetic_key)
    )
