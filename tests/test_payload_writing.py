import pyarrow.parquet as pq

from playgauge.jobs.inputs import extract_payloads
from playgauge.operators.rows import create_literal_df


def test_payload_fields_are_written_in_parse_order_without_sorting(spark, tmp_path):
    # The truncated payloads are synthetic test data.
    records = [(seq, "e", '{"a": 1' if seq % 2 else '{"a": 1}') for seq in range(6)]
    events_df = create_literal_df(
        spark, records, "seq long, event_id string, event_data string"
    ).coalesce(1)
    assert sorted(
        row["seq"] for row in extract_payloads(events_df, str(tmp_path)).collect()
    ) == [0, 2, 4]
    seqs_per_file = [
        pq.read_table(file)["seq"].to_pylist()
        for file in tmp_path.glob("**/parsed/**/*.parquet")
    ]
    assert seqs_per_file == [list(range(6))]
