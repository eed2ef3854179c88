"""Test point-in-time features against hand-computed values and check their physical plan."""

import re

import pytest
from pyspark.sql.functions import lit

from playgauge.functions.features import COUNTS_COL
from playgauge.jobs.features import find_training_anchors, build_training_histories
from playgauge.operators.anchors import find_anchors
from playgauge.operators.history import AnchorHistories, get_anchor_history
from playgauge.operators.labels import derive_labels
from playgauge.operators.rows import create_literal_df
from playgauge.sources.csv_lines import parse_lines

RIGHT = '"{""correct"":true}"'
WRONG = '"{""correct"":false}"'
EVENT_LOG_CSV = f"""\
c0,s1,2019-09-01T23:58:00.000Z,,u1,1,2000,0,Intro,Clip,LOBBY
c0,s2,2019-09-01T23:58:10.000Z,,u1,1,2000,0,"Big, Bigger",Clip,WOODS
g0,s3,2019-09-01T23:59:11.000Z,,u1,1,2000,0,Race,Game,WOODS
g1,s3,2019-09-02T00:00:11.500Z,{RIGHT},u1,2,4100,60500,Race,Game,WOODS
a0,s4,2019-09-02T00:05:00.000Z,,u1,1,2000,0,A (Assessment),Assessment,WOODS
a1,s4,2019-09-02T00:05:10.000Z,{WRONG},u1,2,4100,10000,A (Assessment),Assessment,WOODS
a1,s4,2019-09-02T00:05:20.250Z,{RIGHT},u1,3,4100,20250,A (Assessment),Assessment,WOODS
b0,s5,2019-09-05T10:00:00.000Z,,u1,1,2000,0,B (Assessment),Assessment,PEAK
b1,s5,2019-09-05T10:00:05.000Z,{WRONG},u1,2,4110,5000,B (Assessment),Assessment,PEAK
b2,s5,2019-09-05T10:00:09.000Z,{RIGHT},u1,3,4100,9000,B (Assessment),Assessment,PEAK
a0,s6,2019-09-03T08:00:00.000Z,,u2,1,2000,0,A (Assessment),Assessment,WOODS
a1,s6,2019-09-03T08:00:04.000Z,{RIGHT},u2,2,4100,4000,A (Assessment),Assessment,WOODS
c0,s7,2019-09-03T08:01:00.000Z,,u2,1,2000,0,"Big, Bigger",Clip,WOODS"""

# Expected values for sessions s4, s5 and s6, in that order.
EXPECTED_FEATURES = {
    "accuracy_group": [2, 0, 3],
    "total_event_count": [5, 8, 1],
    "unique_game_sessions": [4, 5, 1],
    "num_unique_days": [2, 3, 1],
    "elapsed_days": [1, 4, 0],
    "total_game_time": [60.5, 80.75, 0],
    "assessment_game_time": [0, 20.25, 0],
    "clip_game_time": [71, 71, 0],
    "clip_skip_rate": [0.5, 0.5, 0],
    "clip_avg_watch_length": [0.75, 0.75, 0],
    "last_world": ["WOODS", "PEAK", "WOODS"],
    "last_assessment": ["A (Assessment)", "B (Assessment)", "A (Assessment)"],
    "assessment_ct": [1, 2, 1],
    "big,_bigger_ct": [1, 1, 0],
    "event_4100_ct": [1, 3, 0],
    "non_zero_event_4100_ct": [1, 1, 0],
    "eid_c0_ct": [2, 2, 0],
    "B (Assessment)": [0, 1, 0],
}


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_features_match_hand_computed_values(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    events = parse_lines(
        create_literal_df(
            session,
            enumerate(EVENT_LOG_CSV.splitlines()),
            "seq bigint, raw_line string",
        )
    )
    rules = [("A (Assessment)", "a0", 4100), ("B (Assessment)", "b0", 4110)]
    rules = create_literal_df(
        session, rules, "title string, start_event_id string, attempt_code int"
    )
    clips = [("Intro", "Clip", 20.0), ("Big, Bigger", "Clip", 61.0)]
    catalog = create_literal_df(
        session, clips, "title string, media_type string, duration double"
    )

    anchors = find_anchors(
        events, derive_labels(events, rules).withColumn("seq", lit(0)), rules
    )
    rows = (
        AnchorHistories(events, anchors)
        .features(rules, catalog)
        .orderBy("game_session")
        .collect()
    )
    actual = [{**row.asDict(), **row[COUNTS_COL]} for row in rows]
    assert {
        name: [row.get(name, 0) for row in actual] for name in EXPECTED_FEATURES
    } == EXPECTED_FEATURES


def test_anchor_history_row_count_matches_history_size(awkward):
    for anchor in build_training_histories(awkward).sizes().orderBy("seq").take(3):
        assert (
            get_anchor_history(awkward["train_events"], anchor).count()
            == anchor["history_events"]
        )


def test_counts_plan_scales_partitions_with_input_and_uses_shuffled_hash_join(
    spark, sample, monkeypatch
):
    events = sample["train_events"]
    rules = sample["assessment_rules"]
    expected = sorted(build_training_histories(sample).counts(rules).collect())
    monkeypatch.setattr("playgauge.operators.rows._TASK_ROWS", 150)
    counts = AnchorHistories(
        events, find_training_anchors(sample), slice_rows=200
    ).counts(rules)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    num_partitions = max(
        events.count() // 150 + 1, spark.sparkContext.defaultParallelism
    )
    assert set(re.findall(r", (\d+)\), REPARTITION_BY", plan)) == {str(num_partitions)}
    assert re.search(r"\w+Join", plan)[0] == "ShuffledHashJoin"
    assert sorted(counts.collect()) == expected
