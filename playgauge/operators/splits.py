"""Folds, holdouts and samples. Sampling hashes a key, so it is deterministic across runs and retries."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, struct, try_divide, when

from playgauge.functions.values import is_sampled, seeded_hash
from playgauge.operators.rows import assign_row_numbers
from playgauge.session import run_concurrently
from playgauge.sources.schemas import LABEL

SEED = 0

_BITS_PER_STEP = 12
_SORTABLE_ROWS = 10_000


@dataclass(frozen=True)
class SplitFraction:
    """A fraction of the rows, with the rounding function that converts it to a row count."""

    share: float
    to_whole: Callable[[Fraction], int] = math.ceil

    def __call__(self, total: int) -> int:
        return self.to_whole(Fraction(str(self.share)) * total)


HOLDOUTS = {
    "holdout_25": SplitFraction(0.25),
    "holdout_5": SplitFraction(0.05),
    "dev": SplitFraction(0.1, math.floor),
}


def is_user_holdout(
    share: float = 0.05, seed: int = SEED, key: str = "installation_id"
) -> Column:
    """Return a predicate that selects all rows for approximately ``share`` of the installations."""
    return is_sampled([key], share, seed, "user holdout")


def random_bucket(keys: Sequence[str], buckets: int, seed: int = SEED) -> Column:
    """Hash each key uniformly into one of ``buckets`` buckets."""
    return pmod(seeded_hash(keys, seed, "bucket"), lit(buckets)).cast("int")


def with_user_folds(
    rows: DataFrame,
    folds: int = 5,
    validation_share: float | None = 0.1,
    seed: int = SEED,
    key: str = "installation_id",
) -> DataFrame:
    """Add each installation's ``bucket`` and the ``validation_fold`` in which it is held out.

    Each bucket holds about ``validation_share`` of the installations; ``None`` gives one bucket per fold.
    Buckets beyond the last fold have no validation fold and are always used for training.
    """
    buckets = (
        folds
        if validation_share is None
        else math.floor(1 / Fraction(str(validation_share)))
    )
    if buckets < folds:
        raise ValueError(
            f"{folds} folds cannot each validate on {validation_share} of the installations."
        )
    bucket = col("bucket")
    return rows.withColumn("bucket", random_bucket([key], buckets, seed)).withColumn(
        "validation_fold", when(bucket < folds, bucket)
    )


def exact_sample_condition(
    rows: DataFrame,
    keys: Sequence[str],
    size: Callable[[int], int],
    salt: str,
    seed: int = SEED,
) -> Column:
    """Return a predicate that uniformly samples exactly ``size(n)`` of the n rows. Keys must be unique.

    The rows with the lowest hashes are selected. The threshold is found by iteratively refining a histogram
    of hash prefixes, which avoids sorting or shuffling the full table.
    """
    sort_key = struct(seeded_hash(keys, seed, salt).alias("_hash"), *keys)
    candidates = rows.select(sort_key.alias("ticket"))
    remaining = None
    for shift in range(64 - _BITS_PER_STEP, 0, -_BITS_PER_STEP):
        prefix = shiftright("ticket._hash", shift)
        histogram = sorted(candidates.groupBy(prefix).count().collect())
        if remaining is None:
            total = sum(count for _, count in histogram)
            remaining = size(total)
            if not 0 < remaining < total:
                return lit(remaining > 0)
        for bucket, count in histogram:
            if remaining <= count:
                candidates = candidates.filter(prefix == bucket)
                break
            remaining -= count
        if count <= _SORTABLE_ROWS:
            break
    threshold = candidates.orderBy("ticket").offset(remaining - 1).first()["ticket"]
    fields = candidates.schema["ticket"].dataType.fields
    return sort_key <= struct(
        *[
            lit(threshold[field.name]).cast(field.dataType).alias(field.name)
            for field in fields
        ]
    )


def with_holdouts(
    rows: DataFrame,
    keys: Sequence[str],
    holdouts: Mapping[str, SplitFraction] = HOLDOUTS,
    seed: int = SEED,
) -> DataFrame:
    """Add one boolean column per holdout, each marking an independent sample of exact size."""
    conditions = run_concurrently(
        rows.sparkSession,
        lambda name: exact_sample_condition(rows, keys, holdouts[name], name, seed),
        holdouts,
    )
    return rows.withColumns(dict(zip(holdouts, conditions, strict=True)))


def sample_rows(
    rows: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    return rows.filter(
        exact_sample_condition(rows, keys, lambda _: size, "sample", seed)
    )


def with_plain_folds(
    rows: DataFrame, keys: Sequence[str], folds: int = 10
) -> DataFrame:
    """Add ``plain_fold`` as contiguous blocks in key order, spreading any remainder over the first folds."""
    numbered, total = assign_row_numbers(rows, keys, "plain_fold")
    fold_size, remainder = divmod(total, folds)
    row_number = col("plain_fold")
    in_larger_fold = row_number < remainder * (fold_size + 1)
    fold = when(in_larger_fold, row_number / (fold_size + 1)).otherwise(
        try_divide(row_number - remainder, lit(fold_size))
    )
    return numbered.withColumn("plain_fold", fold.cast("int"))


def with_stratified_folds(
    rows: DataFrame,
    keys: Sequence[str],
    folds: int = 5,
    seed: int = SEED,
    label: str = LABEL,
) -> DataFrame:
    """Add ``stratified_fold`` by randomly ordering the rows within each class and assigning folds round-robin."""
    numbered, _ = assign_row_numbers(
        rows, [label, seeded_hash(keys, seed, "strata"), *keys], "stratified_fold"
    )
    return numbered.withColumn(
        "stratified_fold", (col("stratified_fold") % folds).cast("int")
    )
