"""CLI with one subcommand per job. Tables are Parquet paths; outputs are folders."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsieve.defaults import SEED, VAL_FRACTION
from flowsieve.features import ARTIFACTS, load_transformer
from flowsieve.models.detector import KINDS
from flowsieve.operators.file_checks import check_folder
from flowsieve.operators.reshape import union_with_source
from flowsieve.plans.baseline import score_baselines
from flowsieve.plans.featurize import fit_artifacts
from flowsieve.plans.ingest import heal, ingest
from flowsieve.plans.load import load_csv, read_loaded
from flowsieve.plans.merge import TrainingStore
from flowsieve.plans.prepare import prepare
from flowsieve.plans.profile import profile
from flowsieve.plans.rebuild import STAGES, Build
from flowsieve.plans.train import Experiment
from flowsieve.roles import RAW_FLOWS, STORED_FLOWS, ColumnRoles
from flowsieve.schemas import RAW_FLOW_SCHEMA
from flowsieve.session import start_session
from flowsieve.sources.folders import VersionedFolder, read_json
from flowsieve.sources.lineage import read_raw_files
from flowsieve.sources.split_store import SplitStore
from flowsieve.sources.tables import write_report

_PRESETS = {"raw-flows": RAW_FLOWS, "stored-flows": STORED_FLOWS}
_MAX_SHOW_ROWS = 100

_OPTIONS = {
    "expected": {"required": True, "help": "table of file_name, src and expected_rows"},
    "deliveries": {
        "required": True,
        "help": "table of delivery_id, file_name and content",
    },
    "raw": {"required": True, "help": "folder of raw CSV files"},
    "csv": {"required": True, "help": "CSV file, or folder of them"},
    "train": {
        "required": True,
        "help": "raw training rows: a table, or the output of load",
    },
    "test": {
        "required": True,
        "help": "raw hold-out rows: a table, or the output of load",
    },
    "feed": {"required": True, "help": "new raw rows: a table, or the output of load"},
    "splits": {
        "required": True,
        "help": "the output of prepare, or a table with a split column",
    },
    "artifacts": {"required": True, "help": "the output of fit"},
    "artifact": {"required": True, "choices": list(ARTIFACTS)},
    "kind": {"required": True, "choices": KINDS},
    "out": {"required": True, "help": "folder that the job publishes into"},
    "roles": {
        "default": "raw-flows",
        "help": f"{', '.join(_PRESETS)} or a JSON file of roles",
    },
    "seed": {
        "type": int,
        "help": f"by default that of the stored splits, or else {SEED}",
    },
    "val-fraction": {"type": float, "default": VAL_FRACTION},
    "through": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "the last stage to run",
    },
    "force": {
        "action": "store_true",
        "help": "take the latest delivery even of valid files",
    },
    "infer": {
        "action": "store_true",
        "help": "read any CSV files instead of expecting flows",
    },
    "types": {
        "help": "with --infer, columns that must fit a type: 'id bigint, share double'"
    },
    "compression": {"choices": ["gzip", "bz2", "zstd", "none"], "default": "gzip"},
}

# A command returns whether it found a problem.
_Command = Callable[[SparkSession, argparse.Namespace], bool | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    parser = argparse.ArgumentParser(prog="flowsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*options.split(), "out"]:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flowsieve").setLevel(logging.INFO)
    return int(bool(args.run(spark or start_session(), args)))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest delivered files into the raw folder; fails unless every expected file is ok."""
    expected = spark.read.parquet(args.expected)
    deliveries = spark.read.parquet(args.deliveries)
    report = ingest(expected, deliveries, args.raw, args.out, force=args.force)
    return _show_problems("files that are not in use", report.filter("status != 'ok'"))


def _repair(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Re-fetch missing, corrupt and invalid raw files; fails unless all are then valid."""
    expected = spark.read.parquet(args.expected)
    deliveries = spark.read.parquet(args.deliveries)
    compression = None if args.compression == "none" else args.compression
    report = heal(expected, deliveries, args.raw, args.out, compression=compression)
    return _show_problems(
        "files that are not in use", report.filter("action = 'failed'")
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Validate a folder of CSV files; fails unless every expected file is valid."""
    with VersionedFolder(spark, args.out).publish() as path:
        report = check_folder(spark.read.parquet(args.expected), args.raw)
        report = write_report(report, f"{path}/files")
    return _show_problems(
        "files that are not valid", report.filter("listed AND NOT valid")
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into a typed table and quarantine invalid lines."""
    schema, roles = (None, None) if args.infer else (RAW_FLOW_SCHEMA, RAW_FLOWS)
    loaded = load_csv(
        spark, args.csv, args.out, schema, roles, fingerprints=True, types=args.types
    )
    _show_problems("quarantined lines", loaded.quarantine.groupBy("reason").count())


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the raw train and test datasets."""
    _show(
        profile(
            _rows(spark, args.train),
            _rows(spark, args.test),
            args.out,
            _load_roles(spark, args),
        )
    )


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, deduplicate, remove hold-out overlap and write the train, val and test splits."""
    train = _rows(spark, args.train)
    test = _rows(spark, args.test)
    raw_files = {
        src: read_raw_files(spark, getattr(args, src)) for src in ("train", "test")
    }
    lineage = {
        src: files.drop("src") for src, files in raw_files.items() if files is not None
    }
    settings = _load_roles(spark, args), args.val_fraction, _resolve_seed(spark, args)
    store = prepare(
        train,
        test,
        args.out,
        *settings,
        union_with_source(**lineage) if lineage else None,
    )
    print(json.dumps(store.manifest(), indent=2))


def _fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit, validate and save the four transformers."""
    if args.seed is not None and _read_stored_seed(spark, args) not in (
        None,
        args.seed,
    ):
        raise ValueError(
            f"the splits were made with seed {_read_stored_seed(spark, args)}"
        )
    lineage = _resolve_seed(spark, args), read_raw_files(spark, args.splits)
    manifest = fit_artifacts(
        _read_splits(spark, args), args.out, _load_roles(spark, args), *lineage
    )
    print(json.dumps(manifest, indent=2))


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a saved transformer to the splits and write the resulting features."""
    transformer = load_transformer(spark, args.artifacts, args.artifact)
    manifest = {
        "artifact": args.artifact,
        "features": [f.name for f in transformer.features],
    }
    SplitStore(spark, args.out).write(
        transformer.transform(_read_splits(spark, args)), manifest
    )


def _baseline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the majority-class and stratified random baselines."""
    splits = _read_splits(spark, args)
    roles = _load_roles(spark, args)
    _show(
        score_baselines(
            splits, args.out, roles, _resolve_seed(spark, args), shared_ids=True
        )
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save a detector, and write its val and test scores and metrics."""
    splits = _read_splits(spark, args)
    roles = _load_roles(spark, args)
    experiment = Experiment(splits, args.artifacts, roles, _resolve_seed(spark, args))
    experiment.evaluate(
        experiment.train(args.kind, f"{args.out}/detector"), f"{args.out}/evaluation"
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new flows into the training store, creating it if needed."""
    store = TrainingStore(spark, args.out, _load_roles(spark, args))
    holdout = _rows(spark, args.test)
    store.create(_rows(spark, args.train), holdout)
    store.merge(_rows(spark, args.feed), holdout)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all stages from ingestion onward, resuming after the last completed stage."""
    expected = spark.read.parquet(args.expected)
    deliveries = spark.read.parquet(args.deliveries)
    build = Build(spark, args.out)
    build.run(
        expected,
        deliveries,
        args.val_fraction,
        _resolve_seed(spark, args),
        args.through,
    )
    _show_problems(
        "files that were left out", build.ingest_report.filter("status != 'ok'")
    )


_COMMANDS: dict[str, tuple[_Command, str]] = {
    "ingest": (_ingest, "expected deliveries raw force"),
    "heal": (_repair, "expected deliveries raw compression"),
    "check": (_check, "expected raw"),
    "load": (_load, "csv infer types"),
    "profile": (_profile, "train test roles"),
    "prepare": (_prepare, "train test roles seed val-fraction"),
    "fit": (_fit, "splits roles seed"),
    "transform": (_transform, "splits artifacts artifact"),
    "baseline": (_baseline, "splits roles seed"),
    "train": (_train, "splits artifacts kind roles seed"),
    "merge": (_merge, "train test feed roles"),
    "rebuild": (_rebuild, "expected deliveries seed val-fraction through"),
}


def _load_roles(spark: SparkSession, args: argparse.Namespace) -> ColumnRoles:
    return _PRESETS.get(args.roles) or ColumnRoles.from_dict(
        read_json(spark, args.roles)
    )


def _resolve_seed(spark: SparkSession, args: argparse.Namespace) -> int:
    """Return `--seed` if set, else the stored or default seed so that all stages share one."""
    return next(
        seed
        for seed in (args.seed, _read_stored_seed(spark, args), SEED)
        if seed is not None
    )


def _read_stored_seed(spark: SparkSession, args: argparse.Namespace) -> int | None:
    if "splits" in args and (store := SplitStore(spark, args.splits)).versions():
        return store.manifest().get("random_state")
    return None


def _rows(spark: SparkSession, path: str) -> DataFrame:
    if VersionedFolder(spark, path).versions():
        return read_loaded(spark, path).rows.drop("file_name")
    return spark.read.parquet(path)


def _read_splits(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = SplitStore(spark, args.splits)
    return store.read() if store.versions() else spark.read.parquet(args.splits)


def _show(df: DataFrame) -> None:
    df.show(_MAX_SHOW_ROWS, truncate=False)


def _show_problems(title: str, problems: DataFrame) -> bool:
    if problems.isEmpty():
        return False
    print(f"{title}:")
    _show(problems)
    return True
