"""Example custom history function that measures how regularly an installation plays."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

from playgauge.operators.custom import MapReduceHistoryFunction

RHYTHM_INPUT_COLUMNS = ["installation_id", "client_time", "seq", "title"]
RHYTHM_SCHEMA = "event_rows bigint, longest_title_run bigint, median_gap_seconds double"


class _BoundaryRun(NamedTuple):
    micros: int
    title: str
    run: int


class _PartialSummary(NamedTuple):
    """Summary of one slice. The gap histogram stays small because distinct gaps sum to at most the time span."""

    rows: int
    first: _BoundaryRun
    last: _BoundaryRun
    longest_run: int
    gaps: Counter


def _summarize_slice(events: pd.DataFrame) -> _PartialSummary:
    micros = events["client_time"].to_numpy("datetime64[us]").astype(np.int64)
    titles = events["title"].to_numpy()
    run_lengths = np.diff(
        np.flatnonzero(titles[1:] != titles[:-1]) + 1, prepend=0, append=len(titles)
    )
    first, last = (
        _BoundaryRun(int(micros[index]), titles[index], int(run_lengths[index]))
        for index in (0, -1)
    )
    return _PartialSummary(
        len(titles),
        first,
        last,
        int(run_lengths.max()),
        Counter(np.diff(micros).tolist()),
    )


def _merge_summaries(_installation: str, pieces: Iterable[_PartialSummary]) -> dict:
    row_count = 0
    longest_run = 0
    gaps = Counter()
    previous_run = None
    for summary in pieces:
        prefix_length = (
            previous_run.run
            if previous_run and previous_run.title == summary.first.title
            else 0
        )
        if previous_run:
            gaps[summary.first.micros - previous_run.micros] += 1
        gaps.update(summary.gaps)
        row_count += summary.rows
        longest_run = max(
            longest_run, summary.longest_run, prefix_length + summary.first.run
        )
        is_single_run = summary.first.run == summary.rows
        previous_run = (
            summary.last._replace(run=prefix_length + summary.rows)
            if is_single_run
            else summary.last
        )
    return {
        "event_rows": row_count,
        "longest_title_run": longest_run,
        "median_gap_seconds": _median_gap_seconds(gaps),
    }


def _median_gap_seconds(gaps: Counter) -> float | None:
    if not gaps:
        return None
    values, counts = np.array(sorted(gaps.items())).T
    median_indices = np.searchsorted(
        np.cumsum(counts), [(counts.sum() - 1) // 2, counts.sum() // 2], side="right"
    )
    return values[median_indices].mean() / 1e6


play_rhythm = MapReduceHistoryFunction(_summarize_slice, _merge_summaries)
