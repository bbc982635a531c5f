"""Multiclass classification of flows by attack family."""

from dataclasses import replace

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.defaults import SEED
from flowsieve.features.transformers import FeatureEncoder
from flowsieve.functions.columns import column
from flowsieve.functions.values import normalize_category
from flowsieve.models.detector import training_examples
from flowsieve.operators.splitting import count_rows_by_class
from flowsieve.operators.twins import deduplicate_and_mark_overlap, drop_marked_overlap
from flowsieve.roles import ColumnRoles
from flowsieve.sources.scratch import staged_table

MAX_FAMILIES = 10_000


def predict_families(
    train_df: DataFrame,
    holdout_df: DataFrame,
    roles: ColumnRoles,
    annotation_col: str,
    seed: int = SEED,
    max_families: int = MAX_FAMILIES,
) -> DataFrame:
    """Return each cleaned hold-out row's `family` (normalized annotation) and `predicted_family`.

    The encoder and random forest are fit only on deduplicated training records that have a family
    and no duplicate in the hold-out set. Leakage columns and the binary label are excluded. If no
    such record exists, predictions are null. More than `max_families` distinct values suggest a
    free-text column and are rejected.
    """
    family = normalize_category(column(annotation_col))
    base_cols = [column(roles.row_id), family.alias("family")]
    deduped_df = drop_marked_overlap(
        deduplicate_and_mark_overlap(
            train_df.filter(family.isNotNull()), holdout_df, roles
        )
    )
    with staged_table(
        deduped_df.withColumn(annotation_col, family), "family-records"
    ) as deduped_df:
        family_names = sorted(
            count_rows_by_class(deduped_df, annotation_col, max_families)
        )
        if not family_names:
            return holdout_df.select(
                *base_cols, F.lit(None).cast("string").alias("predicted_family")
            )
        encoder = FeatureEncoder("preprocess_tree", roles).fit(deduped_df)
        examples = training_examples(
            deduped_df, encoder, replace(roles, target=annotation_col)
        )

    # Declare the class count in metadata, since MLlib will not infer more than 100 classes.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(len(family_names), 2)}
    }
    label_index = (F.array_position(F.lit(family_names), F.col("label")) - 1).cast(
        "double"
    )
    examples = examples.select(
        array_to_vector("features").alias("features"),
        label_index.alias("label", metadata=label_metadata),
    )
    forest = RandomForestClassifier(numTrees=16, maxDepth=8, seed=seed).fit(examples)
    forest.setRawPredictionCol("").setProbabilityCol("")

    encoded_df = encoder.with_array(holdout_df).withColumn(
        "features", array_to_vector("features")
    )
    predicted_family = F.lit(family_names)[F.col("prediction").cast("int")]
    return forest.transform(encoded_df).select(
        *base_cols, predicted_family.alias("predicted_family")
    )
