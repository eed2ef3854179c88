import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from playgauge.llm.__main__ import main
from playgauge.operators.rows import create_literal_df
from playgauge.sources.ledger import Ledger
from tests.llm.corpus import documents, generate_text
from tests.llm.test_toxicity import make_labelled_corpus, generate_toxic_text

BENCHMARK_TEXT = generate_text(7000, 25)
INJECTED_DOCS = {
    1000: generate_toxic_text(1000),
    1001: generate_text(1, 120),
    1002: f"{generate_text(2, 120)} and a little more",
    1003: f"{generate_text(1003, 80)} {BENCHMARK_TEXT}",
    # Dummy password, not a real credential.
    1004: f"{generate_text(1004, 80)} password=made-up-42",
    1005: f"{generate_text(5000, 60)} {generate_text(1005, 80)}",
    1006: f"{generate_text(5000, 60)} {generate_text(1006, 80)}",
    1007: None,
    1008: "",
    1009: generate_text(1009, 50_000),
}
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "score",
    "redacted",
    "result",
    "term",
    "all",
    "place",
    "is_toxic",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir, (docs, labels) = tmp_path_factory.mktemp("corpus"), make_labelled_corpus(
        spark, 160
    )
    docs = docs.union(
        documents(spark, list(INJECTED_DOCS.values()), list(INJECTED_DOCS))
    ).union(docs.filter("doc_id = 3"))
    docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    create_literal_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, folder, tmp_path, stage):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert (
        stage(
            spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
        ).collect()
        == []
    )


def test_cli_writes_report(spark, folder, tmp_path):
    main(["secret_spans", folder, f"{tmp_path}/report"])
    assert [
        row["doc_id"]
        for row in spark.read.parquet(f"{tmp_path}/report")
        .filter("spans <> ''")
        .collect()
    ] == [1004]
