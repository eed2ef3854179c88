"""Convert raw documents to token ids: filter toxic text, deduplicate, decontaminate, redact and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents``,
``labels`` and ``benchmark``, and processes the full output of the previous stage. All stages except the last
preserve the input columns, regardless of their names. Null and empty texts pass through every stage and produce
no tokens, duplicate rows are removed, and an empty input produces an empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from playgauge.llm.decontamination import drop_contaminated
from playgauge.llm.jaccard import JaccardJoin
from playgauge.llm.queries import read_table, train_toxicity_model, with_bpe_tokens
from playgauge.llm.secret_scan import SecretScanner, labelled_samples
from playgauge.operators.rows import with_opaque_columns
from playgauge.session import build_session
from playgauge.sources.folders import create_scratch_dir
from playgauge.sources.ledger import Ledger


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``."""
    return train_toxicity_model(spark, sf_dir).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near duplicates (80% Jaccard similarity on five-word shingles)."""
    return JaccardJoin(shingle_words=5, percent=80).keep_one_per_group(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` where the text changed. No rows are dropped."""
    redacted_text = SecretScanner.fit(labelled_samples(docs)).redact("row.text")
    nested_df = with_opaque_columns(
        docs.select(struct("*").alias("row")), {"redacted": redacted_text}
    )
    row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        is_changed = col("redacted") != col("row.text")
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    return nested_df.select(row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids, with hashes of the ids and of the decoded text."""
    return with_bpe_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("secrets", redact_secrets),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet for the next stage to read.

    If ``output_dir`` is set, the results are retained and an interrupted run resumes after its last committed stage.
    """
    output_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        commit_log = Ledger(spark, f"{output_dir}/{name}")
        if not commit_log.latest():
            with commit_log.commit() as commit:
                commit.write("documents", stage(spark, docs, sf_dir))
        docs = spark.read.parquet(f"{commit_log.require_latest()}/documents")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="the folder to write each stage's result to")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.tables, arguments.output).count()} documents encoded"
    )
