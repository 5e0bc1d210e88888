"""A salted lookup join for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

_SALT = "_salt"


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt: Column, how: str
) -> DataFrame:
    """Join rows to a lookup table with one row per key, salting the join key to spread hot keys across partitions.

    A lookup row is replicated only for the salts that occur with its key, so rare keys add no overhead. Neither side
    has to be small. `how` is "inner" or "left".
    """
    salted = rows.withColumn(_SALT, salt)
    replicated_lookup = salted.select(*keys, _SALT).distinct().join(lookup, list(keys))
    return salted.join(replicated_lookup, [*keys, _SALT], how).drop(_SALT)
