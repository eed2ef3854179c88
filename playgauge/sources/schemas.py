"""Declared schemas for all input tables. IDs are always strings, even when they look numeric."""

from __future__ import annotations

EXAMPLE_KEY = ["installation_id", "game_session", "title"]
SESSION_KEY = ["installation_id", "game_session"]
TIME_ORDER = ["client_time", "seq"]
LABEL = "accuracy_group"
# Imported feature rows keep their source row number, since their other keys may not be unique.
ROW_NUMBER = "row_no"
OUTCOME_COLUMNS = ["num_correct", "num_incorrect", "accuracy", LABEL]

EVENT_FIELDS = {
    "event_id": "string",
    "game_session": "string",
    "client_time": "timestamp_ntz",
    "event_data": "string",
    "installation_id": "string",
    "event_count": "bigint",
    "event_code": "int",
    "game_time": "bigint",
    "title": "string",
    "media_type": "string",
    "world": "string",
}

TABLE_SCHEMAS = {
    "train_events": {"seq": "bigint", **EVENT_FIELDS},
    "test_events": {"seq": "bigint", **EVENT_FIELDS},
    "train_labels": {
        "seq": "bigint",
        "game_session": "string",
        "installation_id": "string",
        "title": "string",
        "num_correct": "int",
        "num_incorrect": "int",
        "accuracy": "double",
        "accuracy_group": "int",
    },
    "submission_template": {"installation_id": "string", "accuracy_group": "int"},
    "assessment_rules": {
        "title": "string",
        "start_event_id": "string",
        "attempt_code": "int",
    },
    "media_catalog": {"title": "string", "media_type": "string", "duration": "double"},
    "event_specs": {"event_id": "string", "info": "string", "args": "string"},
    "upload_lines": {"file_name": "string", "line_no": "bigint", "raw_line": "string"},
    "upload_archives": {"archive_name": "string", "zip_bytes": "binary"},
    "table_files": {
        "file_no": "bigint",
        "table_name": "string",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "model_scores": {
        "game_session": "string",
        "installation_id": "string",
        "title": "string",
        "scored_at": "timestamp_ntz",
        "accuracy_group": "int",
        "tree_score": "double",
        "net_score": "double",
        "p_above_0": "double",
        "p_above_1": "double",
        "p_above_2": "double",
    },
    "trial_scores": {
        "setting": "string",
        "fold": "int",
        "game_session": "string",
        "accuracy_group": "int",
        "score": "double",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
