"""Train detectors on stored splits and saved transformers, without resplitting or refitting."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.defaults import SEED
from flowsieve.features.state import FittedState
from flowsieve.features.store import read_state
from flowsieve.functions.columns import explode_rows, column
from flowsieve.models.detector import (
    Detector,
    artifact_for,
    fit_classifier,
    read_classifier,
    training_examples,
)
from flowsieve.operators.baselines import ClassPrior
from flowsieve.operators.comparison import compare_to_baseline
from flowsieve.operators.evaluation import compute_average_precision, build_scorecard
from flowsieve.operators.splitting import get_evaluation_rows, get_training_rows
from flowsieve.roles import ColumnRoles
from flowsieve.session import run_concurrently
from flowsieve.sources.folders import (
    VersionedFolder,
    resolve_path,
    read_json,
    write_json,
)
from flowsieve.sources.tables import write_table

# PR-AUC values equal to this many decimal places are tied, ignoring floating-point error.
_TIE_DECIMALS = 12


@dataclass(frozen=True)
class Experiment:
    """Stored splits and the artifacts fitted on them. Each method publishes into `out_dir`."""

    splits: DataFrame
    artifacts_dir: str
    roles: ColumnRoles
    seed: int = SEED

    def train(self, kind: str, out_dir: str, **params: Any) -> Detector:
        """Train a detector without the leakage columns and save it for `load_detector`."""
        detector = self._fit(kind, False, **params)
        metadata = {
            "artifacts": resolve_path(self._spark, self._artifacts),
            "features_for": kind,
            "kind": detector.classifier.kind,
        }
        with VersionedFolder(self._spark, out_dir).publish() as path:
            detector.classifier.write(self._spark, f"{path}/classifier")
            write_json(self._spark, f"{path}/detector.json", metadata)
        return detector

    def evaluate(self, detector: Detector, out_dir: str) -> DataFrame:
        """Write and return the val and test `scores`, and write metrics against the baseline."""
        scored = detector.score(get_evaluation_rows(self.splits))
        with VersionedFolder(self._spark, out_dir).publish() as path:
            scores = write_table(
                self._identified(scored, "score", "prediction"), f"{path}/scores"
            )
            self._write_metrics(scores, ["split"], path)
        return scores

    def ablate(self, kind: str, out_dir: str) -> DataFrame:
        """Score val and test with two models that differ only in their use of leakage columns.

        `score` comes from the model without them, and `ttl_score` from the model with them.
        """
        primary, leaky = run_concurrently(
            self._spark, partial(self._fit, kind, False), partial(self._fit, kind, True)
        )
        renames = {"score": "ttl_score", "prediction": "ttl_prediction"}
        scored = primary.score(
            leaky.score(get_evaluation_rows(self.splits)).withColumnsRenamed(renames)
        )
        scored = self._identified(scored, *renames, *renames.values())
        runs = [
            {"is_primary": True, **{name: F.col(name) for name in renames}},
            {
                "is_primary": False,
                **{name: F.col(ttl_name) for name, ttl_name in renames.items()},
            },
        ]
        with VersionedFolder(self._spark, out_dir).publish() as path:
            scores = write_table(scored, f"{path}/scores")
            scores_by_run = scores.select("split", "label", explode_rows(runs))
            self._write_metrics(scores_by_run, ["is_primary", "split"], path)
        return scores

    def tune_forest(
        self, out_dir: str, depths: Sequence[int] = (4, 8, 12)
    ) -> DataFrame:
        """Tune the forest's maximum depth on val, then score test with the best model only.

        The model with the highest val PR-AUC is selected, with ties broken by smallest depth.
        """
        transformer = artifact_for("forest").build(self._state)
        examples = training_examples(
            get_training_rows(self.splits), transformer, self.roles
        )
        fit = partial(
            fit_classifier, "forest", examples, len(transformer.features), self.seed
        )
        forests = run_concurrently(
            self._spark, *(partial(fit, maxDepth=depth) for depth in depths)
        )

        def score_split(depth: int, split: str) -> DataFrame:
            detector = Detector(transformer, forests[depths.index(depth)])
            scored = detector.score(self.splits.filter(F.col("split") == split))
            return self._identified(scored, "score").select(
                F.lit(depth).alias("max_depth"), "*"
            )

        with VersionedFolder(self._spark, out_dir).publish() as path:
            candidates = reduce(
                DataFrame.union, (score_split(depth, "val") for depth in depths)
            )
            val_scores = write_table(candidates, f"{path}/val_scores")
            pr_aucs = {
                r.max_depth: r.pr_auc
                for r in compute_average_precision(val_scores, ["max_depth"]).collect()
            }
            best_depth = max(
                sorted(depths), key=lambda d: round(pr_aucs.get(d, 0.0), _TIE_DECIMALS)
            )
            write_json(
                self._spark,
                f"{path}/choice.json",
                {"val_pr_auc": pr_aucs, "chosen": best_depth},
            )
            test_scores = write_table(
                score_split(best_depth, "test"), f"{path}/test_scores"
            )
        return val_scores.union(test_scores).withColumn(
            "chosen", F.col("max_depth") == best_depth
        )

    @property
    def _spark(self) -> SparkSession:
        return self.splits.sparkSession

    @cached_property
    def _artifacts(self) -> str:
        """Path to the artifact version pinned for the whole experiment."""
        return VersionedFolder(self._spark, self.artifacts_dir).latest()

    @cached_property
    def _state(self) -> FittedState:
        return read_state(self._spark, self._artifacts)

    def _fit(self, kind: str, include_leaks: bool, **params: Any) -> Detector:
        transformer = artifact_for(kind, include_leaks).build(self._state)
        examples = training_examples(
            get_training_rows(self.splits), transformer, self.roles
        )
        n_features = len(transformer.features)
        return Detector(
            transformer, fit_classifier(kind, examples, n_features, self.seed, **params)
        )

    def _identified(self, scored: DataFrame, *output_cols: str) -> DataFrame:
        label = column(self.roles.target).alias("label")
        return scored.select(column(self.roles.row_id), "split", label, *output_cols)

    def _write_metrics(
        self, scores: DataFrame, group_cols: list[str], path: str
    ) -> None:
        scorecard = compare_to_baseline(
            build_scorecard(scores, group_cols),
            ClassPrior.fit(self.splits, self.roles.target),
        )
        rows = [row.asDict() for row in sorted(scorecard.collect())]
        write_json(self._spark, f"{path}/metrics.json", rows)


def load_detector(spark: SparkSession, model_dir: str) -> Detector:
    """Load the latest saved detector with the exact artifact version it was trained on."""
    path = VersionedFolder(spark, model_dir).latest()
    metadata = read_json(spark, f"{path}/detector.json")
    transformer = artifact_for(metadata["features_for"]).build(
        read_state(spark, metadata["artifacts"])
    )
    return Detector(
        transformer, read_classifier(spark, metadata["kind"], f"{path}/classifier")
    )
