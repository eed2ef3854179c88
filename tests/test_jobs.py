"""End-to-end job tests, from raw tables to predictions, using small models for speed."""

import csv
from pathlib import Path

import numpy as np
import pytest
from playgauge.jobs.backtest import build_backtest
from playgauge.jobs.features import SavedFeatures, find_training_anchors
from playgauge.sources.ledger import Ledger


def test_backtest_truncates_each_history_at_a_sampled_anchor(awkward, tmp_path):
    anchors = {
        row[:3]: (row["client_time"], row["seq"], row["accuracy_group"])
        for row in find_training_anchors(awkward).collect()
    }
    events = awkward["train_events"].collect()
    samples = []
    for seed in (0, 0, 1):
        rows = build_backtest(awkward, str(tmp_path), seed).collect()
        targets = {row["installation_id"]: row[-3:-1] for row in rows}
        cutoffs = {
            installation_id: anchors[(installation_id, *target)]
            for installation_id, target in targets.items()
        }
        expected_events = [
            row
            for row in events
            if (row["client_time"], row["seq"])
            <= cutoffs.get(row["installation_id"], ())[:2]
        ]
        assert sorted(rows) == sorted(
            (*row, *targets[row["installation_id"]], cutoffs[row["installation_id"]][2])
            for row in expected_events
        )
        samples.append(targets)
    assert samples[0] == samples[1] != samples[2] and set(samples[0]) == {
        key[0] for key in anchors
    }
