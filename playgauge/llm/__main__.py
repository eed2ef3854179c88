"""``python -m playgauge.llm REPORT TABLES OUTPUT`` runs one of the built-in corpus reports."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from playgauge.llm import queries
from playgauge.session import build_session

REPORTS = [
    queries.benchmark_contamination,
    queries.byte_pair_digests,
    queries.hilbert_shards,
    queries.jaccard_groups,
    queries.language_model_scores,
    queries.language_predictions,
    queries.quality_verdicts,
    queries.secret_spans,
    queries.token_stream,
    queries.toxicity_scores,
]


def main(argv: Sequence[str] | None = None) -> None:
    reports_by_name = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="playgauge.llm", description="Report on every document of a corpus."
    )
    parser.add_argument("report", choices=reports_by_name)
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the report, as Parquet")
    args = parser.parse_args(argv)
    reports_by_name[args.report](build_session(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
