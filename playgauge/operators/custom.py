"""User-defined features, written as Python functions of an event history or of individual column values."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playgauge.functions.values import column
from playgauge.operators.slicing import SLICE, SlicePartitioner
from playgauge.session import ship_package
from playgauge.sources.schemas import TIME_ORDER

HistoryFunction = Callable[[str, pd.DataFrame], Mapping[str, Any]]

_RECORDS_PER_BATCH = 10_000


@dataclass(frozen=True)
class BatchedHistoryFunction:
    """A history function that consumes the full history as an iterator of batches to bound memory usage."""

    read: Callable[[str, Iterator[pd.DataFrame]], Mapping[str, Any]]

    def __call__(
        self, installation_id: str, history: pd.DataFrame
    ) -> Mapping[str, Any]:
        return self.read(installation_id, iter([history]))


@dataclass(frozen=True)
class MapReduceHistoryFunction:
    """A two-phase history function that lets multiple tasks process one long history in parallel.

    ``condense`` maps consecutive events to a small partial result. ``finish`` receives the installation ID
    and all partial results for its history in time order, and reduces them to the output record.
    """

    condense: Callable[[pd.DataFrame], Any]
    finish: Callable[[str, Iterable[Any]], Mapping[str, Any]]

    def __call__(
        self, installation_id: str, history: pd.DataFrame
    ) -> Mapping[str, Any]:
        return self.finish(installation_id, [self.condense(history)])


def apply_to_histories(
    events: DataFrame,
    func: HistoryFunction,
    columns_ddl: str,
    slice_rows: int | None = None,
) -> DataFrame:
    """Return one row per installation from ``func(id, events in time order)``, with the fields in ``columns_ddl``.

    Histories are never truncated. A plain function receives each as a single pandas DataFrame, which must fit
    in a task's memory. A :class:`BatchedHistoryFunction` receives it in batches. For a
    :class:`MapReduceHistoryFunction`, slices of about ``slice_rows`` events are mapped in parallel and the
    partial results are streamed to ``finish``; use this form when the log is skewed toward one installation.
    """
    ship_package(events.sparkSession)
    key_cols = ["installation_id"]
    schema = f"installation_id string, {columns_ddl}"

    def summarize_history(
        group_key: tuple, batches: Iterator[pd.DataFrame]
    ) -> Mapping[str, Any]:
        if isinstance(func, BatchedHistoryFunction):
            return func.read(group_key[0], batches)
        return func(group_key[0], pd.concat(batches, ignore_index=True))

    def map_slice(
        _group_key: tuple, batches: Iterator[pd.DataFrame]
    ) -> Mapping[str, Any]:
        return {
            "piece": pickle.dumps(
                func.condense(pd.concat(batches, ignore_index=True).drop(columns=SLICE))
            )
        }

    def reduce_partials(
        group_key: tuple, batches: Iterator[pd.DataFrame]
    ) -> Mapping[str, Any]:
        return func.finish(
            group_key[0],
            (pickle.loads(pickled) for batch in batches for pickled in batch["piece"]),
        )

    partitioner = (
        SlicePartitioner(events, slice_rows=slice_rows)
        if isinstance(func, MapReduceHistoryFunction)
        else None
    )
    if not (partitioner and partitioner.is_split):
        return _map_sorted_groups(
            events, key_cols, TIME_ORDER, summarize_history, schema
        )
    sliced = partitioner.assign(events)
    is_unsplit = col(SLICE) == 0
    unsplit_results = _map_sorted_groups(
        sliced.where(is_unsplit).drop(SLICE),
        key_cols,
        TIME_ORDER,
        summarize_history,
        schema,
    )
    partial_schema = f"installation_id string, {SLICE} int, piece binary"
    partials = _map_sorted_groups(
        sliced.where(~is_unsplit),
        [*key_cols, SLICE],
        TIME_ORDER,
        map_slice,
        partial_schema,
    )
    return unsplit_results.unionByName(
        _map_sorted_groups(partials, key_cols, [SLICE], reduce_partials, schema)
    )


def _map_sorted_groups(
    df: DataFrame,
    key_cols: list[str],
    sort_cols: list[str],
    func: Callable[[tuple, Iterator[pd.DataFrame]], Mapping],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows to ``func`` to get one record. Spark sorts, and small groups share a batch."""

    def map_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keyed_chunks = (
            keyed_chunk
            for batch in batches
            for keyed_chunk in batch.groupby(key_cols, sort=False)
        )
        records = (
            {
                **dict(zip(key_cols, group_key, strict=True)),
                **func(group_key, map(itemgetter(1), group_chunks)),
            }
            for group_key, group_chunks in groupby(keyed_chunks, itemgetter(0))
        )
        while output_batch := list(islice(records, _RECORDS_PER_BATCH)):
            yield pd.DataFrame(output_batch)

    return (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, *sort_cols)
        .mapInPandas(map_partition, schema)
    )


def apply_to_columns(
    df: DataFrame, func: Callable[[Column], Column], output_cols: Mapping[str, str]
) -> DataFrame:
    """Apply ``func`` to each input column; ``output_cols`` maps input column names to output column names.

    The function can be a built-in such as ``log1p``, any single-column expression, or a ``pandas_udf``.
    """
    return df.withColumns(
        {
            output_col: func(column(input_col))
            for input_col, output_col in output_cols.items()
        }
    )
