"""Tests for reports, using small tables with hand-calculated expected results."""

import math
from datetime import datetime
from statistics import NormalDist

import pytest

from playgauge.plans import labels, profiles, scores
from tests.support import write_table

QUIZ = "Quiz (Assessment)"
RIGHT = '{"correct":true}'
WRONG = '{"correct":false}'


def events(*rows):
    """Build events from ``(installation, session, payload)``: quiz attempts, or game events if there is no payload."""
    attempt_fields = {
        "event_id": "try",
        "event_code": 4100,
        "title": QUIZ,
        "media_type": "Assessment",
        "world": "HILL",
    }
    game_fields = {
        "event_id": "tap",
        "event_code": 3010,
        "title": "Ball",
        "media_type": "Game",
    }
    return [
        {
            **(attempt_fields if payload else game_fields),
            **{"seq": seq, "client_time": datetime(2024, 1, 1, 0, seq)},
            **{
                "installation_id": installation,
                "game_session": session,
                "event_data": payload,
            },
        }
        for seq, (installation, session, payload) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("by-hand")
    attempts = [
        ("a", "s1", RIGHT),
        ("a", "s2", WRONG),
        ("a", "s2", RIGHT),
        ("a", "s3", WRONG),
    ]
    write_table(
        folder, "train_events", events(*attempts, ("a", "g1", None), ("b", "g2", None))
    )
    write_table(folder, "test_events", events(("c", "s9", RIGHT)))
    write_table(
        folder,
        "assessment_rules",
        [{"title": QUIZ, "start_event_id": "go", "attempt_code": 4100}],
    )

    columns = ["seq", "game_session", "num_correct", "num_incorrect", "accuracy_group"]
    label_rows = [
        (1, "s1", 1, 0, 3),
        (2, "s1", 0, 1, 0),
        (3, "s2", 1, 2, 1),
        (4, "s4", 1, 0, 3),
    ]
    common_fields = {"installation_id": "a", "title": QUIZ}
    write_table(
        folder,
        "train_labels",
        [dict(zip(columns, row, strict=True), **common_fields) for row in label_rows],
    )

    columns = ["accuracy_group", "tree_score", "net_score"]
    score_rows = [
        (0, 0.5, 1.0),
        (0, 0.0, 0.0),
        (3, 2.5, 3.0),
        (3, math.nan, 1.0),
        (None, 1.0, 1.0),
    ]
    write_table(
        folder,
        "model_scores",
        [dict(zip(columns, row, strict=True)) for row in score_rows],
    )
    return str(folder)


def test_label_audit_reconciles_labels_with_event_log(spark, folder):
    assert sorted(
        labels.label_audit(spark, folder).drop("installation_id", "title").collect()
    ) == [
        ("s1", 2, 3, 3, "match"),
        ("s2", 1, 1, 2, "differs"),
        ("s3", 0, None, 0, "log_only"),
        ("s4", 1, 3, None, "label_only"),
    ]


def test_exploration_excludes_installations_without_assessments(spark, folder):
    result_df = (
        profiles.exploration_job(spark, folder)
        .filter("dimension <> 'title'")
        .drop("dimension")
    )
    assert sorted(result_df.collect()) == [
        ("test", "Assessment", 1, 1.0, 1, 0.8),
        ("test", "HILL", 1, 1.0, 1, 1.0),
        ("train", "Assessment", 4, 0.8, 1, 1.0),
        ("train", "Game", 1, 0.2, 2, 0.0),
        ("train", "HILL", 4, 1.0, 1, 1.0),
    ]


def test_frequency_density_matches_gaussian_kde_of_log_event_counts(spark, folder):
    rows = profiles.frequency_density(spark, folder).collect()
    bandwidth = math.log(5) / math.sqrt(2) * 2**-0.2
    expected_density = (
        sum(
            NormalDist(centre, bandwidth).pdf(-3 * bandwidth)
            for centre in (0, math.log(5))
        )
        / 2
    )
    (first_point,) = [
        row[2:] for row in rows if row[:2] == ("events_per_installation", 0)
    ]
    assert len(rows) == 200 and first_point == pytest.approx(
        (-3 * bandwidth, bandwidth, expected_density)
    )


def test_member_comparison_summarizes_scores_by_accuracy_group(spark, folder):
    group_0_stats, group_3_stats = sorted(
        scores.member_comparison(spark, folder).collect()
    )
    assert group_0_stats == pytest.approx((0, 2, 0.25, 0.5, 0.325, 1.0, 1, 2, 1, 1))
    assert group_3_stats == pytest.approx((3, 1, 2.5, 3.0, 2.65, None, 1, 0, 1, 1))


def test_cut_loss_grid_computes_loss_per_threshold_combination(spark, folder):
    losses = {
        row[:3]: row["loss"] for row in scores.cut_loss_grid(spark, folder).collect()
    }
    # Midpoint thresholds predict 0, 0, 2 for labels 0, 0, 3: a squared error of 1 versus 9 expected by chance.
    assert len(losses) == 165 and losses[0.5, 1.5, 2.5] == pytest.approx(1 / 9 - 1)
    assert losses[0.5, 1.5, 2.25] == -1 and losses[0.5, 0.5, 2.25] == 0
