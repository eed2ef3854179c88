"""Small synthetic tables that cover the edge cases allowed by the declared schemas.

They include tied timestamps, overlapping sessions whose title and type change, decreasing or null counters,
start markers on clips, names that collide or differ only in case, and a skewed installation with over a third
of the events.
"""

import io
import math
import random
import zipfile
from datetime import datetime, timedelta

from playgauge.sources.csv_lines import HEADER
from tests.support import write_table

RULES = [("Quiz (Assessment)", "00001e10", 4100), ('The "Big", `Test`.', "m2", 4110)]
TITLES = [
    *[title for title, _, _ in RULES],
    "quiz (assessment)",
    "What Is an ASSESSMENT?",
    "Éclair Boats",
    " Two\nLines ",
    "Game",
    "Event 2000",
    "Non Zero Event 4100",
    "Unlisted",
]
DURATIONS = dict(
    zip(
        TITLES,
        [30.0, 0.0, math.nan, 45.5, 100_000.0, None, 2.0, -1.0, 10.0],
        strict=False,
    )
)
PAYLOADS = [
    '{"correct":true}',
    '{ "picks" : [1, [2]], "correct" :\ttrue }',
    '{"correct":false,"helper":{"correct":true,"n":null}}',
    '{"correct":"true","Correct":true,"fill":-2.5e-3,"":1}',
    '{"cue":" Voil\\u00e0 \\"x\\"\\n","debug":null,"big":12345678901234567890}',
    '{"correct":true',
    '{"correct":true} trailing',
    '[{"correct":true}]',
    "{}",
    "",
    None,
]
VALID_LINE = 'e1,s1,2024-03-01T08:15:30.250Z,"{""a"":1,""b"":""x""}",007,1,2000,0,"Drip, ""Drop""",Clip,W'
# Pairs of (line, expected status); None means that the line is skipped.
LINE_CASES = [
    (HEADER, None),
    (VALID_LINE, "ok"),
    (VALID_LINE + "\r", "ok"),
    ("", None),
    ("\r", None),
    (HEADER + "\r", None),
    (
        '1e3, s ,"2024-02-29T23:59:59.999Z","",u,,"0002147483647",9223372036854775807,É,Game,',
        "ok",
    ),
    (VALID_LINE.replace('""x""', '""x"",' * 20_000), "ok"),
    (VALID_LINE + ",spare", "malformed"),
    (VALID_LINE.removesuffix(",W"), "malformed"),
    (VALID_LINE[:45], "malformed"),
    (VALID_LINE.replace("Clip", 'Cl"ip'), "malformed"),
    (VALID_LINE.replace("Clip", '"Clip"s'), "malformed"),
    (VALID_LINE + ',"', "malformed"),
    (" ", "malformed"),
    (VALID_LINE.replace("007", '""').replace("03-01", "13-01"), "missing"),
    (VALID_LINE.replace("03-01", "02-30").replace("2000", "x"), "bad_time"),
    (VALID_LINE.replace(".250Z", "Z"), "bad_time"),
    (VALID_LINE.replace("08:15:30", "24:00:00"), "bad_time"),
    (VALID_LINE.replace("08:15:30", "23:59:60"), "bad_time"),
    (VALID_LINE.replace("2000", "2147483648"), "bad_number"),
    (VALID_LINE.replace("2000", " 2000"), "bad_number"),
    (VALID_LINE.replace("2000", "٢٠"), "bad_number"),
    (VALID_LINE.replace(",0,", ",-1,"), "bad_number"),
    (VALID_LINE.replace(",0,", ",9223372036854775808,"), "bad_number"),
]


def zipped(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(f"{name}.csv", text)
    return buffer.getvalue()


def _events(rng, prefix, num_events):
    events = []
    for seq in rng.sample(range(10 * num_events), num_events):
        if events and rng.random() < 0.1:
            events.append({**rng.choice(events), "seq": seq})
            continue
        time_offset = timedelta(
            days=rng.choice([0, 0, 1, 5]),
            seconds=rng.randrange(12) * rng.choice([2, 10.25]),
        )
        events.append(
            {
                "seq": seq,
                "event_id": rng.choice(
                    ["00001e10", "m2", "ab", "AB", f"{prefix}-only"]
                ),
                "game_session": f"s{rng.randrange(8)}",
                "client_time": datetime(2024, 3, 9, 23, 59) + time_offset,
                "event_data": rng.choice(PAYLOADS),
                "installation_id": f"{prefix}{int(rng.paretovariate(0.7)) % 40}",
                "event_count": rng.choice([None, rng.randrange(1, 50)]),
                "event_code": rng.choice([2000, 4100, 4110]),
                "game_time": rng.choice([None, rng.randrange(90_000)]),
                "title": rng.choice(TITLES + TITLES[:2] * 3),
                "media_type": rng.choice(
                    ["Clip", "Clip", "clip", "Game", "Activity", "Assessment", "Other"]
                ),
                "world": rng.choice([None, "", "missing", "NORTH", " north"]),
            }
        )
    return events


def _generate_labels(rng, events):
    for seq in rng.sample(range(1000), 150):
        event = rng.choice(events)
        yield {
            "seq": seq,
            "installation_id": rng.choice([event["installation_id"]] * 12 + ["absent"]),
            "game_session": rng.choice([event["game_session"]] * 12 + ["absent"]),
            "title": rng.choice([*TITLES[:2], "Quiz"]),
            "num_correct": rng.randrange(2),
            "num_incorrect": rng.randrange(3),
            "accuracy": rng.choice([None, 1 / 3, 1.0]),
            "accuracy_group": rng.randrange(4),
        }


def _generate_scores(rng):
    def sample_score():
        return rng.choice(
            [rng.uniform(-0.5, 3.5)] * 8
            + [None, math.nan, math.inf, 0.5, 1.5, 2.5, 40.0]
        )

    for _ in range(400):
        yield {
            "game_session": f"s{rng.randrange(300)}",
            "installation_id": "u",
            "title": rng.choice(TITLES),
            "scored_at": datetime(2024, 3, 9, 23) + timedelta(hours=rng.randrange(100)),
            "setting": f"depth={rng.randrange(12)}",
            "fold": rng.randrange(5),
            "accuracy_group": rng.choice([None, 0, 1, 3, 3]),
            **{name: sample_score() for name in ("tree_score", "net_score", "score")},
            **{
                f"p_above_{i}": rng.choice(
                    [0.25, 0.5, 0.75, rng.random(), None, math.nan]
                )
                for i in range(3)
            },
        }


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    train = _events(rng, "u", 500)
    test = _events(rng, "t", 200)
    args_json = '[{"name":"correct","type":"boolean","info":" a\\n"},{"name":"correct"},{"type":"int"},{"name":"x"}]'
    specs = {
        "00001e10": args_json,
        "m2": args_json[:30],
        "ab": "[]",
        "retired": args_json,
        "u-only": None,
    }
    lines = [
        ("a.csv", line_no, line)
        for line_no, line in enumerate(
            [*(line for line, _ in LINE_CASES), None], start=1
        )
    ]
    tables = {
        "train_events": train,
        "test_events": test,
        "train_labels": _generate_labels(rng, train),
        "submission_template": [{"installation_id": f"t{i % 45}"} for i in range(50)],
        "assessment_rules": [
            {"title": title, "start_event_id": event_id, "attempt_code": code}
            for title, event_id, code in RULES
        ],
        "media_catalog": [
            {"title": title, "media_type": "Clip", "duration": duration}
            for title, duration in DURATIONS.items()
        ],
        "event_specs": [
            {"event_id": event_id, "info": f'"{event_id}"\n', "args": args}
            for event_id, args in specs.items()
        ],
        "upload_lines": [
            {"file_name": name, "line_no": line_no, "raw_line": line}
            for name, line_no, line in lines * 2
        ],
        "model_scores": _generate_scores(rng),
        "trial_scores": _generate_scores(rng),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
