"""Row-level column expressions for strings and arrays."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    transform,
    translate,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Catalyst inlines an expression at every use, so inside a lambda it would otherwise be evaluated per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(word: Column) -> Column:
    """Lowercase only A-Z, using the faster ``lower`` when the input is pure ASCII."""
    fallback = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(fallback)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute cumulative sums or maxima over an array of non-negative integers.

    Each pass doubles the stride, so this takes O(n log n) steps, whereas appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), log2(F.size(items) + 1).cast("int"))
        return aggregate(
            transform(passes, lambda power: F.pow(2, power).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def binary_search_floor(sorted_values: Column, size: int, value: Column) -> Column:
    """Return the index of the last element <= ``value`` in an ascending array of length ``size``, or 0 if none."""
    strides = lit([1 << power for power in reversed(range(max(size, 1).bit_length()))])

    def search(target: Column) -> Column:
        def advance(idx: Column, stride: Column) -> Column:
            return when(
                get(sorted_values, idx + stride) <= target, idx + stride
            ).otherwise(idx)

        return aggregate(strides, lit(0), advance)

    return let(value, search)
