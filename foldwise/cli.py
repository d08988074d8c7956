"""The command line: fold a table, train on it, and predict with the saved models."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from foldwise.functions.metrics import METRICS
from foldwise.models.presets import PRESETS
from foldwise.operators.folds import STRATEGIES
from foldwise.plans import prediction, training
from foldwise.plans.folding import fold_files
from foldwise.runtime import get_session


def _table_options(args: argparse.Namespace) -> dict:
    return {
        "id_column": args.id_column,
        "schema": args.schema,
        "multiline": not args.one_line_records,
    }


def _run_fold(spark: SparkSession, args: argparse.Namespace) -> None:
    fold_files(
        spark,
        args.data,
        args.target,
        args.folds,
        args.output,
        strategy=args.strategy,
        **_table_options(args),
    )


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    train_args = (
        args.data,
        args.target,
        args.model,
        args.model_folder,
        args.folds,
        args.version,
        args.metric,
    )
    options = {
        name: getattr(args, name)
        for name in ("exclude", "classes", "fill_missing", "categories")
    }
    options |= _table_options(args)
    report = training.train_folds(
        spark,
        *train_args,
        **options,
        folds=args.fold,
        resume=args.resume,
        **dict(args.set),
    )
    report.drop("feature_names").show(args.folds, truncate=False)


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    predict_args = (
        args.data,
        args.model,
        args.model_folder,
        args.version,
        args.folds,
        args.output,
    )
    options = {
        "id_column": args.id_column,
        "quarantine_path": args.quarantine,
        "multiline": args.multiline,
    }
    prediction.predict(spark, *predict_args, **options)


def _parse_value(text: str):
    """Parse the text as JSON, such as a number or boolean, falling back to the raw string."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def _parse_setting(text: str) -> tuple:
    name, value = text.split("=", 1)
    return name, _parse_value(value)


def _parser() -> argparse.ArgumentParser:
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument(
        "--data",
        required=True,
        help="CSV with a header, or a path that ends in .parquet",
    )
    data.add_argument(
        "--folds", type=int, default=5, help="the number of folds (default: 5)"
    )
    data.add_argument(
        "--id-column",
        default="id",
        help="names each row; for training it is made if absent",
    )
    labelled = argparse.ArgumentParser(add_help=False)
    labelled.add_argument("--target", required=True)
    labelled.add_argument(
        "--schema",
        help="CSV columns and types, as in 'id bigint, x double'; saves inferring them",
    )
    labelled.add_argument(
        "--one-line-records",
        action="store_true",
        help="no CSV value holds a line break, which saves two scans",
    )
    model = argparse.ArgumentParser(add_help=False)
    model.add_argument("--model", required=True, choices=PRESETS)
    model.add_argument("--model-folder", required=True)
    model.add_argument("--version", required=True)

    parser = argparse.ArgumentParser(prog="foldwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    fold = subparsers.add_parser(
        "fold", parents=[data, labelled], help="add a kfold column"
    )
    fold.add_argument("--strategy", choices=STRATEGIES, default="auto")
    fold.add_argument(
        "--output", required=True, help="a folder for CSV, or one that ends in .parquet"
    )
    fold.set_defaults(run=_run_fold)

    train = subparsers.add_parser(
        "train",
        parents=[data, labelled, model],
        help="fit, evaluate and save fold models",
    )
    train.add_argument("--metric", required=True, choices=METRICS)
    train.add_argument(
        "--fold",
        type=int,
        action="append",
        help="fit only the model that holds this fold out",
    )
    train.add_argument(
        "--exclude", nargs="+", default=(), help="columns that are not features"
    )
    train.add_argument(
        "--classes",
        nargs=2,
        type=_parse_value,
        help="the two classes; rows of any other are skipped",
    )
    train.add_argument(
        "--fill-missing",
        action="store_true",
        help="replace missing features by their training mean",
    )
    train.add_argument(
        "--categories",
        nargs="+",
        default=(),
        help="columns to encode by their mean target; fills too",
    )
    train.add_argument(
        "--resume",
        action="store_true",
        help="keep the folds and boosted trees that are already saved",
    )
    train.add_argument(
        "--set",
        nargs="+",
        type=_parse_setting,
        default=(),
        metavar="NAME=VALUE",
        help="model settings",
    )
    train.set_defaults(run=_run_train)

    predict = subparsers.add_parser(
        "predict", parents=[data, model], help="average the saved fold models"
    )
    predict.add_argument(
        "--output", required=True, help="the folder for the CSV submission"
    )
    predict.add_argument(
        "--quarantine",
        help="the folder for refused lines (default: <output>-quarantine)",
    )
    predict.add_argument(
        "--multiline",
        action="store_true",
        help="quoted CSV values may hold line breaks",
    )
    predict.set_defaults(run=_run_predict)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    try:
        args.run(get_session(), args)
    except (ValueError, LookupError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
