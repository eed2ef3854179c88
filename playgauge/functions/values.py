"""Column helpers for literals, missing values, seeded hashes and sparse maps."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    map_values,
    map_zip_with,
    nanvl,
    shiftrightunsigned,
    xxhash64,
)


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested constant of the given SQL type. Catalyst folds it into a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. NaN denotes a missing value, but Spark orders it above every number."""
    return nanvl(value, lit(None).cast("double"))


def zero_if_missing(value: Column) -> Column:
    """Cast to double, replacing null and NaN with 0."""
    return coalesce(nan_to_null(value.cast("double")), lit(0.0))


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def seeded_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniformly distributed 64-bit hash that depends only on the key columns, seed and salt.

    Unlike ``rand``, it is stable across retries and repartitioning. Different salts give independent hashes.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def is_sampled(
    keys: Sequence[str], fraction: float | Column, seed: int, salt: str
) -> Column:
    """Return true for a deterministic sample of approximately ``fraction`` of the keys."""
    return shiftrightunsigned(seeded_hash(keys, seed, salt), 11) < fraction * 2**53


def map_to_dense_array(sparse_map: Column, names: Sequence[str]) -> Column:
    """Return a map's values in the order of ``names``, with null for missing keys. Other keys are dropped.

    Individual lookups would scan the map once per name. ``map_zip_with`` runs in linear time and preserves
    the key order of its first argument.
    """
    key_map = constant(dict.fromkeys(names, True), "map<string, boolean>")
    return F.slice(
        map_values(map_zip_with(key_map, sparse_map, lambda _, __, value: value)),
        1,
        len(names),
    )
