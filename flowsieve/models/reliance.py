"""Permutation feature importance for attack detectors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.defaults import SEED
from flowsieve.features.transformers import TreeTransformer
from flowsieve.functions.columns import column
from flowsieve.functions.draws import random_bits
from flowsieve.models.detector import fit_classifier, training_examples
from flowsieve.operators.evaluation import compute_average_precision
from flowsieve.operators.splitting import get_training_rows
from flowsieve.roles import ColumnRoles
from flowsieve.sources.tables import create_small_df

# Values are permuted within random groups of about this many rows.
_ROWS_PER_GROUP = 1000
_UNPERMUTED = -1
_SCHEMA = "position int, column_name string, pr_auc_drop double, impurity_share double, pr_auc double"


def compute_permutation_importance(
    splits_df: DataFrame,
    transformer: TreeTransformer,
    roles: ColumnRoles,
    seed: int = SEED,
) -> DataFrame:
    """Train a random forest and rank features by the drop in validation PR-AUC when permuted.

    `impurity_share` is the forest's impurity-based importance. A high value with a small drop means
    that other columns carry the same signal; a large drop indicates a possible dataset artifact.
    """
    feature_names = [feature.column_name for feature in transformer.features]
    examples = training_examples(get_training_rows(splits_df), transformer, roles)
    if examples.isEmpty():
        return create_small_df(splits_df.sparkSession, [], _SCHEMA)
    forest = fit_classifier("forest", examples, len(feature_names), seed)

    val_df = transformer.with_array(splits_df.filter("split = 'val'"))
    permuted_df = _permute_features(val_df, len(feature_names), roles, seed)
    pr_auc_df = compute_average_precision(forest.score(permuted_df), ["scrambled"])
    pr_aucs = {row.scrambled: row.pr_auc for row in pr_auc_df.collect()}

    baseline = pr_aucs.get(_UNPERMUTED, 0.0)
    importances = forest.model.featureImportances.toArray().tolist()
    results = sorted(
        (
            (name, baseline - pr_aucs.get(i, 0.0), importances[i])
            for i, name in enumerate(feature_names)
        ),
        key=lambda result: (-result[1], -result[2]),
    )
    rows = [(rank, *result, baseline) for rank, result in enumerate(results, start=1)]
    return create_small_df(splits_df.sparkSession, rows, _SCHEMA)


def _permute_features(
    df: DataFrame, width: int, roles: ColumnRoles, seed: int
) -> DataFrame:
    """Return each row unchanged, plus one copy per feature with that feature randomly permuted.

    Each row takes the value from the next row in its random group, wrapping around at the end. This
    cyclic shift gives an exact permutation of every column without a global sort.
    """
    random_key = random_bits(column(roles.row_id), seed, "scramble")
    window = Window.partitionBy(
        F.pmod(random_key, F.lit(df.count() // _ROWS_PER_GROUP + 1))
    ).orderBy(random_key)
    donor = F.coalesce(
        F.lead("features").over(window), F.first("features").over(window)
    )
    permuted_features = F.expr(
        f"IF(scrambled = {_UNPERMUTED}, features, concat(slice(features, 1, scrambled), "
        f"array(donor[scrambled]), slice(features, scrambled + 2, {width})))"
    )
    return (
        df.select(column(roles.target).alias("label"), "features", donor.alias("donor"))
        .withColumn(
            "scrambled", F.explode(F.sequence(F.lit(_UNPERMUTED), F.lit(width - 1)))
        )
        .withColumn("features", permuted_features)
        .drop("donor")
    )
