"""The command line: ``python -m playgauge COMMAND ...``."""

from __future__ import annotations

import argparse
import dataclasses
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from playgauge.jobs import features, importing, ingest, inputs, training, tuning
from playgauge.jobs.backtest import build_backtest
from playgauge.jobs.feature_import import import_feature_files
from playgauge.jobs.refresh import IncrementalFeatureTable
from playgauge.jobs.scoring import score_saved
from playgauge.jobs.submission import build_submission
from playgauge.jobs.table_import import import_table_folder
from playgauge.operators.counts import MAX_FEATURES
from playgauge.plans import all_queries
from playgauge.session import build_session
from playgauge.sources.ledger import Ledger
from playgauge.sources.schemas import TABLE_SCHEMAS
from playgauge.sources.tables import Tables
from playgauge.streaming import histories, monitors
from playgauge.streaming.live import watch_folder

# For each live table: the table whose rows arrive, how it is built, and the fixed tables it needs.
_STREAM_SPECS = {
    "events": ("upload_lines", monitors.live_events, []),
    "sessions": ("train_events", monitors.live_sessions, []),
    "activity": ("train_events", monitors.live_daily_activity, ["assessment_rules"]),
    "quality": ("model_scores", monitors.live_blend_quality, []),
    "labels": ("train_events", histories.live_labels, ["assessment_rules"]),
    "features": ("test_events", histories.live_features, ["media_catalog"]),
    "predictions": (
        "test_events",
        histories.live_predictions,
        ["assessment_rules", "media_catalog"],
    ),
}

_PATH_ARG_HELP = {
    "source": "a file, or a folder of files",
    "tables": "the folder of input tables",
    "features": "the output folder of the features or import-features command",
    "model": "the output folder of the train or tune command",
    "train": "a CSV file of training features, or a folder of them",
    "labels": "the CSV file or files of their labels, in the same order",
    "output": "the folder to write to",
}


def _import(spark: SparkSession, args: Namespace) -> None:
    """Create an input table from CSV files."""
    importing.import_table(
        Tables(spark, args.tables), args.table, args.source, args.zipped
    )


def _import_tables(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of label, spec, catalogue and template files, CSV or ZIP, setting bad ones aside."""
    import_table_folder(spark, args.source, args.output).groupBy(
        "table_name", "status"
    ).count().show()
    print(Ledger(spark, args.output).latest())


def _import_features(spark: SparkSession, args: Namespace) -> None:
    """Turn wide feature and label CSV files made elsewhere into saved features."""
    print(
        import_feature_files(
            spark, args.train, args.labels, args.output, args.test
        ).folder
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Add CSV event files to an event store, setting bad lines aside."""
    load = ingest.ingest_zip_files if args.zipped else ingest.ingest_csv_files
    load(spark, args.source, args.output).verdicts([]).groupBy("status").count().show()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Find the rows that would break or distort the features."""
    inputs.validate_inputs(Tables(spark, args.tables), args.output).show(truncate=False)


def _features(spark: SparkSession, args: Namespace) -> None:
    """Build and save the feature and label tables."""
    build = (
        features.build_worst_score_features
        if args.worst_score
        else features.build_features
    )
    print(build(Tables(spark, args.tables), args.output, args.max_features).folder)


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Cut the training log like a scoring log, and keep the true outcomes beside it."""
    build_backtest(Tables(spark, args.tables), args.output, args.seed)
    print(Ledger(spark, args.output).latest())


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply one delivery of training events and labels to a stored feature table."""
    tables = Tables(spark, args.tables)
    store = IncrementalFeatureTable(
        args.output, tables["assessment_rules"], tables["media_catalog"]
    )
    store.apply(args.batch, tables["train_events"], tables["train_labels"])


def _load_saved_features(
    spark: SparkSession, args: Namespace
) -> features.SavedFeatures:
    return features.SavedFeatures(spark, Ledger(spark, args.features).require_latest())


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on saved features, evaluate it on unseen installations and save it."""
    print(
        training.train_on_saved_features(
            _load_saved_features(spark, args),
            args.output,
            training.MODELS[args.model](),
        ).folder
    )


def _resolve_tuning_config(args: Namespace) -> tuning.Tuning:
    chosen = tuning.TUNINGS[args.search]()
    return dataclasses.replace(
        chosen,
        search=dataclasses.replace(chosen.search, grid=args.grid or chosen.search.grid),
    )


def _tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate a grid of settings on saved features."""
    chosen = _resolve_tuning_config(args)
    ranking = chosen.run(_load_saved_features(spark, args).examples(), args.output)
    ranking.orderBy(f"rank_{chosen.choose_by.name}", "position").show(10)


def _holdout(spark: SparkSession, args: Namespace) -> None:
    """Tune, or reuse a finished search; then refit one setting and report on the held-out installations."""
    examples = _load_saved_features(spark, args).examples()
    print(
        _resolve_tuning_config(args)
        .refit_for_holdout(examples, args.output, args.metric, args.place)
        .folder
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a saved feature table with a saved model."""
    table = _load_saved_features(spark, args).table(args.dataset)
    score_saved(training.SavedModel.find(spark, args.model), table, args.output)
    print(f"{Ledger(spark, args.output).latest()}/predictions")


def _submit(spark: SparkSession, args: Namespace) -> None:
    """Build features, train the blend and write the prediction file."""
    build_submission(Tables(spark, args.tables), args.output)
    print(f"{Ledger(spark, f'{args.output}/submission').latest()}/csv")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current from Parquet files that arrive in a folder."""
    arriving, build, fixed = _STREAM_SPECS[args.table]
    static = [Tables(spark, args.tables)[name] for name in fixed]
    if build is histories.live_predictions:
        static.append(training.SavedModel.find(spark, args.model).load())
    live = build(
        watch_folder(spark, args.source, arriving, args.files_per_batch), *static
    )
    live.start(
        args.output, **({"processingTime": args.every} if args.every else {})
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show or save its result."""
    result = all_queries()[args.name](spark, args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playgauge")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None],
        *paths: str,
        **choices: Sequence[str],
    ):
        added = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        for name, allowed in choices.items():
            added.add_argument(
                name, choices=sorted(allowed), metavar=name, help="one of %(choices)s"
            )
        for name in paths:
            added.add_argument(name, help=_PATH_ARG_HELP[name])
        return added.add_argument

    zipped = {"action": "store_true", "help": "the files are ZIP archives"}
    command(_import, "source", "tables", table=TABLE_SCHEMAS)("--zipped", **zipped)
    command(_ingest, "source", "output")("--zipped", **zipped)
    command(_validate, "tables", "output")
    command(_import_tables, "source", "output")
    command(_import_features, "train", "labels", "output")(
        "--test", help="the CSV file or files of rows to score"
    )
    feature_option = command(_features, "tables", "output")
    feature_option(
        "--worst-score", action="store_true", help="use each worst result only"
    )
    feature_option(
        "--max-features",
        type=int,
        default=MAX_FEATURES,
        help="stop if there are more count columns",
    )
    command(_backtest, "tables", "output")(
        "--seed", type=int, default=0, help="decides which assessments are drawn"
    )
    command(_refresh, "tables", "output")(
        "--batch", required=True, help="names the delivery; it is applied once"
    )
    command(_train, "features", "output")(
        "--model", choices=training.MODELS, default="blend"
    )
    grid = {"type": json.loads, "help": "the values of each setting, as a JSON object"}
    command(_tune, "features", "output", search=tuning.TUNINGS)("--grid", **grid)
    holdout_option = command(_holdout, "features", "output", search=tuning.TUNINGS)
    holdout_option("--grid", **grid)
    holdout_option("--metric", help="what ranks the settings: kappa, accuracy or mse")
    holdout_option(
        "--place",
        type=int,
        default=1,
        help="1 for the best setting, 2 for the next, and so on",
    )
    command(_score, "model", "features", "output")(
        "--dataset", choices=["test", "train"], default="test"
    )
    command(_submit, "tables", "output")
    command(_query, "tables", name=all_queries())(
        "--save", help="write the result here as Parquet"
    )
    stream_option = command(_stream, "source", "tables", "output", table=_STREAM_SPECS)
    stream_option(
        "--every",
        help="keep running at this interval, such as '1 minute'; by default catch up and stop",
    )
    stream_option("--files-per-batch", type=int)
    stream_option(
        "--model", help="for predictions: the output folder of the train command"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _stream and args.table == "predictions" and not args.model:
        parser.error("live predictions need --model")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("playgauge").setLevel(logging.INFO)
    args.run(build_session(), args)
