"""Tests for importing table and feature files. The corrupt files are synthetic test data."""

import csv

import pytest

from playgauge.cli import main
from playgauge.jobs.reports import read_report
from playgauge.plans.ingest import csv_table_import
from playgauge.sources.ledger import Ledger
from playgauge.sources.tables import Tables
from tests.awkward import zipped
from tests.support import write_table

CATALOG_CSV = (
    '\ufeff"duration",title,type\r\n'
    '5.0e-01," A, ""B""\r\n\nC\\",Clip\r\n'
    "\r\n"
    '"",1e3,Game\n'
    "1,too few\n"
    '1,"",Clip\n'
    "1e999,Long,Clip\n"
    "NaN,Odd,Clip\n"
    '2,"cut off\n3,D,Clip'
)
EXPECTED_STATUSES = [
    "ok",
    "ok",
    "malformed",
    "missing",
    "bad_number",
    "bad_number",
    "malformed",
]
TEMPLATE_CSV = "installation_id,accuracy_group\n007,\n008,2147483648\n009,3"


def test_import_assigns_status_to_records_and_bad_files_and_seq_to_valid_records(
    spark, tmp_path
):
    invalid_contents = [None, b"", b"title,type\n", CATALOG_CSV.encode() + b"\xff"]
    files = [
        (9, "media_catalog", "b.zip", zipped(only=CATALOG_CSV)),
        (3, "media_catalog", "a.csv", CATALOG_CSV.encode()),
        (3, "media_catalog", "a.csv", CATALOG_CSV.encode()),
        (5, "submission_template", "t.csv", TEMPLATE_CSV.encode()),
        (6, "event_specs", "headed.csv", b"event_id,info,args"),
        (10, "media_catalog", "cut.zip", zipped(only=CATALOG_CSV)[:-9]),
        *[
            (file_no, "media_catalog", "bad.csv", content)
            for file_no, content in enumerate(invalid_contents, start=11)
        ],
    ]
    columns = ["file_no", "table_name", "file_name", "file_bytes"]
    write_table(
        tmp_path,
        "table_files",
        [dict(zip(columns, file, strict=True)) for file in files],
    )
    result_df = csv_table_import(spark, str(tmp_path)).orderBy("file_no", "record_no")
    statuses_by_file = {
        3: EXPECTED_STATUSES,
        5: ["ok", "bad_number", "ok"],
        9: EXPECTED_STATUSES,
    }
    expected = [
        (file_no, *record)
        for file_no, statuses in statuses_by_file.items()
        for record in enumerate(statuses, start=1)
    ]
    assert result_df.select("file_no", "record_no", "status").collect() == expected + [
        (n, 0, "bad_file") for n in range(10, 15)
    ]
    catalog_rows = [
        (' A, "B"\r\n\nC\\', "Clip", 0.5, None, None),
        ("1e3", "Game", None, None, None),
    ]
    template_rows = [(None, None, None, "007", None), (None, None, None, "009", 3)]
    typed_df = result_df.select(
        "seq", "title", "media_type", "duration", "installation_id", "accuracy_group"
    ).dropna("all")
    assert typed_df.collect() == [
        (seq, *row)
        for seq, row in zip(
            [1, 2, 1, 2, 3, 4], catalog_rows + template_rows + catalog_rows, strict=True
        )
    ]


def test_import_tables_command_loads_directory_into_input_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("playgauge.sources.archives._LARGEST_CELL_BYTES", 60)
    (tmp_path / "in").mkdir()
    (tmp_path / "in/media_catalog_1.zip").write_bytes(zipped(only=CATALOG_CSV))
    (tmp_path / "in/media_catalog_2.csv").write_bytes(CATALOG_CSV.encode())
    (tmp_path / "in/submission_template.csv").write_text(TEMPLATE_CSV)
    (tmp_path / "in/notes.csv").write_text("not ours")
    main(["import-tables", f"{tmp_path}/in", f"{tmp_path}/out"])
    commit_log = Ledger(spark, f"{tmp_path}/out")
    tables = Tables(spark, commit_log.latest())
    tables.check_schemas(
        "train_labels", "event_specs", "media_catalog", "submission_template"
    )
    assert (
        tables["media_catalog"].count() == 4
        and commit_log.appended("quarantine").count() == 11
    )
    assert read_report(spark, tables.folder)["submission_template"] == {
        "rows": 2,
        "columns": 2,
    }


def write_csv(path, header, *records):
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *records])
    return str(path)
