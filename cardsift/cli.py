"""Run the jobs from a shell or through spark-submit. Spark settings come from the launcher."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from cardsift.functions.rules import transaction_rules
from cardsift.operators.evaluation import evaluate
from cardsift.plans.gold import build_gold
from cardsift.plans.ingestion import ingest, ingest_checked_csv
from cardsift.plans.production import Locations, production_summary, run_production
from cardsift.plans.selection import StudyDesign, run_study
from cardsift.plans.silver import rebuild_silver
from cardsift.plans.training import score_batch, train
from cardsift.schema import AMOUNT, LABEL
from cardsift.sources.configs import load_config
from cardsift.sources.tables import read_source

log = logging.getLogger("cardsift")

EXIT_FAILED = 1
EXIT_INTERRUPTED = 130


def _build_study_design(args: argparse.Namespace) -> StudyDesign:
    return StudyDesign(target=args.label, scaled=(args.amount,))


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> object:
    """Run the bronze, silver and gold stages and publish a model, resuming any interrupted run."""
    locations = Locations.under(args.output)
    stages = run_production(
        spark,
        args.source,
        args.config or _build_study_design(args),
        locations,
        args.schema,
        args.batch_id,
        args.amount,
    )
    return {"stages": stages, **production_summary(spark, locations).first().asDict()}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> object:
    """Append a source to bronze."""
    return {"loaded_rows": ingest(spark, args.source, args.output, args.schema)}


def _ingest_with_quarantine(spark: SparkSession, args: argparse.Namespace) -> object:
    """Append valid lines from a folder of CSV exports to bronze, and quarantine invalid lines."""
    return asdict(ingest_checked_csv(spark, args.source, args.output, args.quarantine))


def _rebuild_silver(spark: SparkSession, args: argparse.Namespace) -> object:
    """Rebuild silver from bronze."""
    return rebuild_silver(
        spark, args.source, args.output, transaction_rules(args.amount, args.label)
    )


def _build_gold(spark: SparkSession, args: argparse.Namespace) -> object:
    """Split silver, fit the scaler on the training split, and write gold and the fitted transform."""
    return vars(
        build_gold(
            spark,
            load_config(spark, args.config),
            args.source,
            args.output,
            args.transform,
        )
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> object:
    """Train on gold, and publish the model with its test metrics."""
    return train(
        spark, load_config(spark, args.config), args.source, args.output
    ).metrics


def _run_study(spark: SparkSession, args: argparse.Namespace) -> object:
    """Compare and tune classifiers on silver, and write a config for production."""
    study = run_study(spark, args.source, args.output, _build_study_design(args))
    return {
        "config": study.config_path,
        "models": [row.asDict() for row in study.summary.collect()],
    }


def _score(spark: SparkSession, args: argparse.Namespace) -> object:
    """Score transactions with a saved model."""
    return {
        "scored_rows": score_batch(
            read_source(spark, args.source, args.schema), args.model, args.output
        )
    }


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> object:
    """Compute evaluation metrics for a table with label and prediction columns."""
    return (
        evaluate(read_source(spark, args.source, args.schema), label=args.label)
        .first()
        .asDict()
    )


_ARGUMENTS = {
    "source": {
        "help": "a .csv file or folder, a stored layer, a Parquet folder or a catalog table"
    },
    "output": {"help": "the folder to write to"},
    "quarantine": {"help": "the folder for lines that cannot be loaded"},
    "model": {"help": "the folder of a published model"},
    "transform": {"help": "the folder for the fitted transform"},
    "config": {"help": "a JSON config, or the folder of a study"},
    "--config": {"help": "a JSON config; without one, a study selects the parameters"},
    "--schema": {
        "help": "the CSV columns, as in 'amount double, fraud_class int'; inferred if left out"
    },
    "--batch-id": {
        "help": "what this batch is known by, so that it is ingested once; by default its files"
    },
    "--amount": {"default": AMOUNT, "help": "the amount column (default: %(default)s)"},
    "--label": {
        "default": LABEL,
        "help": "the class column, unless a config names it (default: %(default)s)",
    },
}
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], object], Sequence[str]]
] = {
    "run": (
        _run_pipeline,
        [
            "source",
            "output",
            "--config",
            "--schema",
            "--batch-id",
            "--amount",
            "--label",
        ],
    ),
    "ingest": (_ingest, ["source", "output", "--schema"]),
    "ingest-checked": (_ingest_with_quarantine, ["source", "output", "quarantine"]),
    "clean": (_rebuild_silver, ["source", "output", "--amount", "--label"]),
    "gold": (_build_gold, ["source", "output", "transform", "config"]),
    "train": (_train, ["source", "output", "config"]),
    "study": (_run_study, ["source", "output", "--amount", "--label"]),
    "score": (_score, ["source", "model", "output", "--schema"]),
    "evaluate": (_evaluate, ["source", "--schema", "--label"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardsift", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    for name, (job, arguments) in _COMMANDS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def run_command(spark: SparkSession, argv: Sequence[str]) -> object:
    """Run one command in a given session, and return its report."""
    args = _build_parser().parse_args(argv)
    return args.job(spark, args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as JSON, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        report = args.job(
            SparkSession.builder.appName(f"cardsift {args.command}").getOrCreate(), args
        )
    except KeyboardInterrupt:
        log.warning("%s was interrupted", args.command)
        return EXIT_INTERRUPTED
    except Exception:
        log.exception("%s failed", args.command)
        return EXIT_FAILED
    print(json.dumps(report, indent=2))
    return 0
