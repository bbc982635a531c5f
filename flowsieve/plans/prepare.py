"""Prepare and store train, val and test splits from raw tables, removing holdout overlap."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.defaults import REPORT_DECIMALS, SEED, SPLITS, VAL_FRACTION
from flowsieve.functions.columns import column, digest
from flowsieve.functions.metrics import safe_divide
from flowsieve.operators.cleaning import clean, select_features_and_target, nan_to_null
from flowsieve.operators.profile import CLASS_NAMES
from flowsieve.operators.reshape import apply_to_train_and_test
from flowsieve.operators.splitting import (
    count_rows_by_class,
    stratified_split,
    compute_train_quotas,
)
from flowsieve.operators.twins import deduplicate_and_mark_overlap, drop_marked_overlap
from flowsieve.roles import RAW_FLOWS, ColumnRoles
from flowsieve.session import run_concurrently
from flowsieve.sources.scratch import staged_table
from flowsieve.sources.split_store import SplitStore
from flowsieve.sources.tables import create_small_df


def prepare(
    train: DataFrame,
    test: DataFrame,
    store_dir: str,
    roles: ColumnRoles = RAW_FLOWS,
    val_fraction: float = VAL_FRACTION,
    seed: int = SEED,
    raw_files: DataFrame | None = None,
) -> SplitStore:
    """Clean, deduplicate, drop holdout overlap, split off val, and store splits and manifest.

    Duplicates across train and val would inflate validation scores, and holdout overlap would
    inflate test scores. Test is cleaned but keeps every row. Stored rows are keyed by `src` and
    row id. `raw_files` holds the source file fingerprints and is stored for downstream jobs.
    """
    train, test = roles.admit(train), roles.admit(test)
    store = SplitStore(train.sparkSession, store_dir)
    holdout = clean(test, roles)
    # Row ids may collide across files, so the sampling key also includes the record's values.
    split_key = digest([roles.row_id, *roles.record(train)])
    records = deduplicate_and_mark_overlap(
        clean(train, roles), holdout, roles
    ).withColumn("_key", split_key)

    with staged_table(records, "records") as marked:
        overlap_free = drop_marked_overlap(marked)
        counts, train_val = run_concurrently(
            store.spark,
            lambda: StageCounts.count(train, test, roles, val_fraction, marked),
            lambda: stratified_split(
                overlap_free, roles.target, F.col("_key"), val_fraction, seed
            ),
        )
        datasets = train_val.drop("_key"), holdout.withColumn("split", F.lit("test"))
        splits = apply_to_train_and_test(
            *datasets, lambda df: select_features_and_target(df, roles, keep=["split"])
        )
        store.write(
            splits,
            {**counts.manifest(seed), "splits": counts.split_shares()},
            raw_files,
        )
    return store


@dataclass(frozen=True)
class StageCounts:
    """Row counts per class after each preparation stage, computed without running the split."""

    stages: dict[str, dict[int, int]]
    flag_maxima: dict[str, Any]
    predictors: list[str]
    val_fraction: float

    @classmethod
    def count(
        cls,
        train: DataFrame,
        test: DataFrame,
        roles: ColumnRoles = RAW_FLOWS,
        val_fraction: float = VAL_FRACTION,
        marked: DataFrame | None = None,
    ) -> StageCounts:
        """Compute stage counts from the raw tables.

        Pass `marked` to reuse the materialized output of `deduplicate_and_mark_overlap`.
        """
        if marked is None:
            marked = deduplicate_and_mark_overlap(
                clean(train, roles), clean(test, roles), roles
            )
        counts_df = (
            select_features_and_target(marked, roles, keep=["copies", "twin_id"])
            .groupBy(column(roles.target).alias("label"))
            .agg(
                F.sum("copies").alias("raw_train"),
                F.count("*").alias("deduplicated"),
                F.count_if(F.col("twin_id").isNull()).alias("overlap_free"),
            )
        )
        flags = [name for name in roles.flags if name in train.columns]
        maxima_df = nan_to_null(train).agg(
            F.count("*"), *(F.max(column(name)) for name in flags)
        )
        count_rows, (_, *max_values), test_counts = run_concurrently(
            train.sparkSession,
            counts_df.collect,
            maxima_df.first,
            lambda: count_rows_by_class(test, roles.target),
        )

        stages = {
            name: {row.label: row[name] for row in count_rows}
            for name in counts_df.columns[1:]
        }
        remaining = stages["overlap_free"]
        stages["train"] = compute_train_quotas(remaining, val_fraction)
        stages["val"] = {
            label: remaining[label] - quota for label, quota in stages["train"].items()
        }
        stages["test"] = test_counts
        flag_maxima = dict(zip(flags, max_values, strict=True))
        return cls(stages, flag_maxima, roles.predictors(train), val_fraction)

    def manifest(self, seed: int = SEED) -> dict[str, Any]:
        """Return the removed and retained row counts, and the settings to reproduce the run."""
        totals = {stage: sum(counts.values()) for stage, counts in self.stages.items()}
        return {
            "raw_train_rows": totals["raw_train"],
            "raw_test_rows": totals["test"],
            **{
                f"{name}_max_before_clamp": value
                for name, value in self.flag_maxima.items()
            },
            "duplicates_removed": totals["raw_train"] - totals["deduplicated"],
            "overlap_removed": totals["deduplicated"] - totals["overlap_free"],
            "rows_left": totals["overlap_free"],
            "train_rows": totals["train"],
            "val_rows": totals["val"],
            "test_rows": totals["test"],
            "random_state": seed,
            "val_fraction": self.val_fraction,
            "feature_columns": self.predictors,
        }

    def split_shares(self) -> dict[str, dict[str, float]]:
        """Return the row count and rounded class proportions of each split."""
        shares = {}
        for split in SPLITS:
            n_rows = sum(self.stages[split].values())
            shares[split] = {"n_rows": n_rows}
            for label, name in CLASS_NAMES.items():
                share = self.stages[split].get(label, 0) / max(n_rows, 1)
                shares[split][f"{name}_share"] = round(share, REPORT_DECIMALS)
        return shares

    def balance(self, spark: SparkSession) -> DataFrame:
        """Return the row count and class balance of each stage."""
        rows = [
            (stage, sum(counts.values()), counts.get(0, 0), counts.get(1, 0))
            for stage, counts in self.stages.items()
        ]
        schema = "stage string, n_rows bigint, normal bigint, attacks bigint"
        counts_df = create_small_df(spark, rows, schema)
        return counts_df.withColumn("attack_share", safe_divide("attacks", "n_rows"))
