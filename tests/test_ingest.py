"""Tests for file ingestion. The corrupt files are synthetic test data."""

import io
import zipfile

import pytest

from playgauge.jobs.importing import import_table
from playgauge.jobs.ingest import ingest_archives, ingest_csv_files, ingest_zip_files
from playgauge.operators.rows import create_literal_df
from playgauge.plans.ingest import CSV_EVENT_INGEST_SQL, zip_event_ingest
from playgauge.sources.archives import ARCHIVE_LINE_KEY
from playgauge.sources.csv_lines import HEADER, LINE_KEY, read_lines
from playgauge.sources.tables import Tables
from tests.awkward import VALID_LINE, LINE_CASES, zipped
from tests.support import assert_same_rows, run_sql, write_table

CSV_TEXT = "\n".join(line for line, _ in LINE_CASES)
EXPECTED_STATUSES = {
    line_no: status for line_no, (_, status) in enumerate(LINE_CASES, start=1) if status
}


def test_csv_ingestion_is_idempotent(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_bytes(CSV_TEXT.encode() + b"\n\xff\xfe")
    for _ in range(2):
        store = ingest_csv_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    line_statuses = store.verdicts(LINE_KEY).select("line_no", "status").collect()
    assert sorted(line_statuses) == [
        *EXPECTED_STATUSES.items(),
        (len(LINE_CASES) + 1, "malformed"),
    ]
    quarantined_lines = {row["raw_line"] for row in store.quarantine().collect()}
    assert quarantined_lines == {
        None,
        *(line for line, status in LINE_CASES if status not in (None, "ok")),
    }
    first = store.events().orderBy("line_no").first()
    assert (first["event_data"], first["installation_id"], first["title"]) == (
        '{"a":1,"b":"x"}',
        "007",
        'Drip, "Drop"',
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 1001))
        )
    lines_df = read_lines(session, str(tmp_path))
    assert (
        lines_df.count() == 2000
        and lines_df.filter("line_no <> CAST(raw_line AS BIGINT)").isEmpty()
    )


def test_corrupt_archives_are_quarantined_in_full(spark, tmp_path):
    valid_zip = zipped(first=CSV_TEXT, second=VALID_LINE + "\n")
    archives = {
        "good": valid_zip,
        "headers": zipped(only=HEADER + "\r\n"),
        "null": None,
        "cut": valid_zip[:-30],
        "flipped": valid_zip[:200] + bytes([valid_zip[200] ^ 0xFF]) + valid_zip[201:],
        "not_text": zipped(fine=VALID_LINE, broken=VALID_LINE.encode() + b"\xff"),
    }
    archives_df = create_literal_df(
        spark,
        [*archives.items(), ("good", valid_zip)],
        "archive_name string, zip_bytes binary",
    )
    for _ in range(2):
        store = ingest_archives(archives_df, str(tmp_path))
    expected = [
        ("good", "first.csv", *line_status) for line_status in EXPECTED_STATUSES.items()
    ] + [("good", "second.csv", 1, "ok")]
    expected += [
        (name, "", 0, "bad_archive") for name in ("null", "cut", "flipped", "not_text")
    ]
    assert sorted(
        store.verdicts(ARCHIVE_LINE_KEY).select(*ARCHIVE_LINE_KEY, "status").collect()
    ) == sorted(expected)


@pytest.mark.parametrize("largest_cell", [1 << 20, 100])
def test_large_zip_member_preserves_line_numbers_in_memory_or_streamed(
    spark, tmp_path, monkeypatch, largest_cell
):
    monkeypatch.setattr("playgauge.sources.archives._LARGEST_CELL_BYTES", largest_cell)
    lines = [
        VALID_LINE.replace(",007,1,", f",007,{line_no},")
        for line_no in range(1, 30_001)
    ]
    (tmp_path / "big one.zip").write_bytes(zipped(log="\n".join(lines)))
    events_df = ingest_zip_files(spark, str(tmp_path), f"{tmp_path}/_out").events()
    assert (
        events_df.count() == 30_000
        and events_df.filter("line_no <> event_count").isEmpty()
    )


def test_zip_ingestion_matches_csv_ingestion_of_extracted_lines(
    spark, larger_sample, tmp_path
):
    lines, corrupt_archives = [], set()
    for name, content in larger_sample["upload_archives"].collect():
        if not zipfile.is_zipfile(io.BytesIO(content)):
            corrupt_archives.add(name)
            continue
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for member in archive.namelist():
                numbered_lines = enumerate(
                    archive.read(member).decode().split("\n"), start=1
                )
                lines += [
                    {"file_name": name + member, "line_no": n, "raw_line": line}
                    for n, line in numbered_lines
                ]
    write_table(tmp_path, "upload_lines", lines)
    result_df = zip_event_ingest(spark, larger_sample.folder).selectExpr(
        "archive_name || member_name AS file_name",
        "* EXCEPT (archive_name, member_name)",
    )
    assert_same_rows(
        result_df.filter("status <> 'bad_archive'"),
        run_sql(CSV_EVENT_INGEST_SQL, tmp_path),
    )
    assert {
        row["file_name"] for row in result_df.filter("status = 'bad_archive'").collect()
    } == corrupt_archives


def test_csv_exports_are_imported_as_input_tables(spark, tmp_path):
    exports = {
        "event_specs": 'event_id,info,args\n1e10,"two\n""lines""",[]\n',
        "media_catalog": 'title,type,duration\r\n"A, B",Clip,19\r\nC,Game,\r\n',
        "train_labels": (
            "game_session,installation_id,title,num_correct,num_incorrect,accuracy,accuracy_group\n"
            "z,007,A,1,0,1.0,3\ny,007,A,0,2,0.0,0\n"
        ),
        "test_events": CSV_TEXT,
    }
    tables = Tables(spark, f"{tmp_path}/tables")
    for name, text in exports.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
        import_table(tables, name, f"{tmp_path}/{name}.csv")
    tables.check_schemas(*exports)
    assert tables["event_specs"].collect() == [("1e10", 'two\n"lines"', "[]")]
    assert tables["media_catalog"].collect() == [
        ("A, B", "Clip", 19.0),
        ("C", "Game", None),
    ]
    assert [
        row["game_session"] for row in tables["train_labels"].orderBy("seq").collect()
    ] == ["z", "y"]
    assert [
        row["event_id"] for row in tables["test_events"].orderBy("seq").collect()
    ] == ["e1", "e1", "1e3", "e1"]


def test_import_table_reads_zipped_labels_and_rejects_corrupt_archive(spark, tmp_path):
    header = "game_session,installation_id,title,num_correct,num_incorrect,accuracy,accuracy_group"
    (tmp_path / "labels.zip").write_bytes(
        zipped(labels=f'{header}\r\nz,007,"A, ""B""",1,0,,3\r\n')
    )
    (tmp_path / "cut.zip").write_bytes(b"PK")
    tables = Tables(spark, f"{tmp_path}/tables")
    import_table(tables, "train_labels", f"{tmp_path}/labels.zip", zipped=True)
    assert tables["train_labels"].collect() == [
        (0, "z", "007", 'A, "B"', 1, 0, None, 3)
    ]
    with pytest.raises(Exception, match="Damaged archive"):
        import_table(tables, "submission_template", f"{tmp_path}/cut.zip", zipped=True)
