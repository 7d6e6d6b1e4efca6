"""Skew-aware joins: broadcast below a size threshold, otherwise shuffle with hot keys salted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from theftmart.operators.sizing import (
    KeyProfile,
    get_broadcast_threshold,
    estimated_bytes,
    is_broadcastable,
    profile_keys,
)

_SALT = "_salt"
_HASH_BYTES = 8
# Prefiltering only pays off if the table is at least this many times the size of the key hashes.
_MIN_PREFILTER_RATIO = 16


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    fanout: int = 1,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    A small lookup is broadcast. A large one uses a shuffle join: rows with a hot key are salted
    across tasks by a hash of ``spread_by``, and only those keys' lookup rows are replicated.
    The salt is deterministic, so a row goes to the same task on retry if an executor is lost.

    ``how`` is ``left`` or ``inner``. ``fanout`` is the factor by which ``explode`` has multiplied
    the lookup, which Spark's size estimate doesn't account for.
    """
    on = _validate_join_keys(df, lookup, on)
    threshold = get_broadcast_threshold(df.sparkSession)
    lookup_bytes = estimated_bytes(lookup) * fanout
    if lookup_bytes <= threshold:
        return df.join(broadcast(lookup), on, how)
    profile = profile_keys(df, on)
    if profile.distinct * _HASH_BYTES <= min(
        threshold, lookup_bytes // _MIN_PREFILTER_RATIO
    ):
        lookup = _prefilter_by_keys(lookup, df, on)
    if fanout > 1:
        # Force a sort-merge join, or Spark might broadcast based on the pre-explode size.
        lookup = lookup.hint("merge")
    return salted_join(df, lookup, on, profile, spread_by=spread_by, how=how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    profile: KeyProfile,
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run the shuffle path of :func:`lookup_join`, given the key ``profile`` of ``df``."""
    if profile.is_hot is None:
        return df.join(lookup, on, how)
    salted = df.withColumn(_SALT, assign_salt(profile, spread_by))
    replicated = lookup.withColumn(_SALT, explode_salts(profile))
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def lookup_anti_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Return the rows for which :func:`lookup_join` finds no match."""
    lookup_keys = lookup.select(*on, lit(True).alias("_listed"))
    joined = lookup_join(df, lookup_keys, on, spread_by=spread_by)
    return joined.filter("_listed IS NULL").drop("_listed")


def assign_salt(profile: KeyProfile, spread_by: Sequence[str]) -> Column:
    """Return each row's salt; always 0 unless its key is hot."""
    return pmod(F.hash(*spread_by), _salt_count(profile))


def explode_salts(profile: KeyProfile) -> Column:
    """Generate one row per salt of a key, for the replicated side of a salted join."""
    return explode(sequence(lit(0), _salt_count(profile) - 1))


def filter_new_rows(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``table``, so that an append is idempotent.

    Keys should be unique in ``df``, while ``table`` may have any number of duplicates. For the
    opposite case, see :func:`lookup_anti_join`.
    """
    on = _validate_join_keys(df, table, on)
    existing_keys = table.select(on)
    if is_broadcastable(existing_keys):
        return df.join(broadcast(existing_keys), on, "left_anti")
    if is_broadcastable(df.select(on)):
        existing_keys = _prefilter_by_keys(existing_keys, df, on)
    return df.join(existing_keys.distinct(), on, "left_anti")


def _validate_join_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> list[str]:
    """Require matching join key types, as keys are compared by hash and hashes depend on type."""
    for key in on:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"the join key {key} has a different type on each side")
    return list(on)


def _salt_count(profile: KeyProfile) -> Column:
    return (
        lit(1)
        if profile.is_hot is None
        else when(profile.is_hot, profile.pieces).otherwise(1)
    )


def _prefilter_by_keys(table: DataFrame, df: DataFrame, on: list[str]) -> DataFrame:
    """Reduce a large table's shuffle with a broadcast semi-join. ``df`` must have few keys."""
    key_hashes = df.select(xxhash64(*on).alias("_wanted")).distinct()
    return table.join(
        broadcast(key_hashes), xxhash64(*on) == col("_wanted"), "left_semi"
    )
