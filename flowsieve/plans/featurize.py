"""Fit, validate and publish the four feature transformers with their lineage metadata."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flowsieve.defaults import SEED, SPLITS
from flowsieve.features.state import FittedState
from flowsieve.features.store import read_state, software_versions, write_state
from flowsieve.features.transformers import ARTIFACTS, FeatureTransformer
from flowsieve.features.validation import validate_transformers
from flowsieve.functions.columns import digest
from flowsieve.operators.splitting import get_training_rows
from flowsieve.roles import ColumnRoles
from flowsieve.sources.folders import VersionedFolder, write_json
from flowsieve.sources.lineage import RAW_FILES, write_raw_files


def fit_artifacts(
    splits: DataFrame,
    artifacts_dir: str,
    roles: ColumnRoles,
    seed: int = SEED,
    raw_files: DataFrame | None = None,
) -> dict[str, Any]:
    """Fit on the train split, publish the artifacts, and return their manifest.

    The fitted state is reloaded from disk and validated on all splits. If validation fails, the
    previous artifacts remain in use. `seed` (the split seed) and `raw_files` (the source file
    fingerprints) are recorded as lineage.
    """
    spark = splits.sparkSession
    fitted_state = FittedState.fit(get_training_rows(splits), roles)
    with VersionedFolder(spark, artifacts_dir).publish() as path:
        write_state(fitted_state, path)
        loaded_state = read_state(spark, path)
        transformers = {
            name: artifact.build(loaded_state) for name, artifact in ARTIFACTS.items()
        }
        # Summing row hashes makes the checksum independent of row order and file layout.
        checksum = F.sum(digest(splits.columns).cast("decimal(28)")).alias("checksum")
        validation_results = validate_transformers(splits, transformers, checksum)
        checksums = sorted(
            (row.split, int(row.checksum))
            for row in validation_results["preprocess_linear"]
        )

        manifest = {
            "versions": software_versions(spark),
            "random_state": seed,
            "split_fingerprints": {
                split: f"{value % 2**64:016x}" for split, value in checksums
            },
            "artifacts": {
                name: _describe_artifact(name, transformers, validation_results)
                for name in ARTIFACTS
            },
        }
        if raw_files is not None:
            manifest["raw_file_fingerprints"] = RAW_FILES
            write_raw_files(raw_files, path)
        feature_names = [
            feature.name for feature in transformers["preprocess_linear"].features
        ]
        write_json(spark, f"{path}/linear_features.json", feature_names)
        write_json(spark, f"{path}/manifest.json", manifest)
    return manifest


def _describe_artifact(
    name: str,
    transformers: Mapping[str, FeatureTransformer],
    validation_results: Mapping[str, list[Row]],
) -> dict[str, Any]:
    row_counts = {row.split: row.n_rows for row in validation_results[name]}
    return {
        "ttl_included": ARTIFACTS[name].ttl_included,
        "is_primary": not ARTIFACTS[name].ttl_included,
        "serves": list(ARTIFACTS[name].serves),
        "n_features_out": len(transformers[name].features),
        **{f"{split}_rows": row_counts.get(split, 0) for split in SPLITS},
        "missing_cells": sum(row.missing for row in validation_results[name]),
    }
