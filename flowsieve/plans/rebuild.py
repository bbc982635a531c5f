"""End-to-end pipeline over the source files: ingest, load, profile, prepare, fit and baseline."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.defaults import SEED, VAL_FRACTION
from flowsieve.operators.baselines import ClassPrior
from flowsieve.operators.splitting import compute_split_balance
from flowsieve.plans.baseline import score_baselines
from flowsieve.plans.featurize import fit_artifacts
from flowsieve.plans.ingest import ingest
from flowsieve.plans.load import load_csv, read_loaded
from flowsieve.plans.prepare import prepare
from flowsieve.plans.profile import profile
from flowsieve.roles import RAW_FLOWS
from flowsieve.sources.folders import VersionedFolder
from flowsieve.sources.split_store import SplitStore

_log = logging.getLogger(__name__)

STAGES = ("ingest", "load", "profile", "splits", "artifacts", "baseline")


@dataclass(frozen=True)
class Build:
    """One build of the flow dataset: the `raw` files and a subfolder for each of the `STAGES`.

    Each stage reads only persisted upstream output and is skipped if its own output is complete.
    Rerunning therefore resumes the build; new source files require a new folder.
    """

    spark: SparkSession
    root: str

    def run(
        self,
        expected: DataFrame,
        deliveries: DataFrame,
        val_fraction: float = VAL_FRACTION,
        seed: int = SEED,
        through: str = STAGES[-1],
    ) -> None:
        """Run the incomplete stages in order, up to and including `through`.

        Raises `ValueError` if the stored splits used a different seed or validation fraction.
        """
        self._require_settings(val_fraction=val_fraction, random_state=seed)
        jobs: dict[str, Callable[[str], object]] = {
            "ingest": lambda out: ingest(expected, deliveries, self.folder("raw"), out),
            "load": self._load,
            "profile": lambda out: profile(*self._raw_pair(), out),
            "splits": lambda out: prepare(
                *self._raw_pair(), out, RAW_FLOWS, val_fraction, seed
            ),
            "artifacts": lambda out: fit_artifacts(
                self.splits, out, RAW_FLOWS, seed, self.files
            ),
            "baseline": lambda out: score_baselines(
                self.splits, out, RAW_FLOWS, seed, shared_ids=True
            ),
        }
        for stage in STAGES[: STAGES.index(through) + 1]:
            if VersionedFolder(self.spark, self.folder(stage)).versions():
                _log.info("%s is complete already", stage)
            else:
                _log.info("building %s", stage)
                jobs[stage](self.folder(stage))

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    @cached_property
    def ingest_report(self) -> DataFrame:
        """Every expected file with its `src`, `status` and fingerprint."""
        path = VersionedFolder(self.spark, self.folder("ingest")).latest()
        schema = "file_name string, src string, status string, fingerprint string"
        return self.spark.read.schema(schema).json(f"{path}/files")

    @property
    def files(self) -> DataFrame:
        """The successfully ingested files."""
        return self.ingest_report.filter("status = 'ok'").drop("status")

    @cached_property
    def raw_rows(self) -> DataFrame:
        """The rows loaded from the ingested files, with their `src`."""
        return read_loaded(self.spark, self.folder("load")).rows.drop("file_name")

    @cached_property
    def splits(self) -> DataFrame:
        return SplitStore(self.spark, self.folder("splits")).read()

    def summary(self) -> DataFrame:
        """Return each split's source file and raw row counts, size, and majority baseline F1."""
        prior = ClassPrior.fit(self.splits, RAW_FLOWS.target)
        file_counts = self.files.groupBy("src").agg(F.count("*").alias("n_files"))
        raw_row_counts = self.raw_rows.groupBy("src").agg(
            F.count("*").alias("raw_rows")
        )
        return (
            compute_split_balance(self.splits, RAW_FLOWS.target)
            .withColumn("src", F.expr("IF(split = 'test', 'test', 'train')"))
            .join(file_counts.join(raw_row_counts, "src"), "src")
            .select(
                "split",
                "n_files",
                "raw_rows",
                "n_rows",
                "attacks",
                F.lit(prior.majority).alias("majority_label"),
                prior.majority_outcome(F.col("n_rows"), F.col("attacks")).f1.alias(
                    "majority_f1"
                ),
            )
        )

    def _require_settings(self, **settings: float) -> None:
        store = SplitStore(self.spark, self.folder("splits"))
        stored = store.manifest() if store.versions() else settings
        if conflicts := {
            name: stored[name] for name in settings if stored[name] != settings[name]
        }:
            raise ValueError(
                f"{self.root} was built with {conflicts}; use those or a new folder"
            )

    def _load(self, out_dir: str) -> None:
        source_files = self.files.select("file_name", "src")
        load_csv(self.spark, self.folder("raw"), out_dir, listed=source_files)

    def _raw_pair(self) -> list[DataFrame]:
        return [
            self.raw_rows.filter(F.col("src") == src).drop("src")
            for src in ("train", "test")
        ]
