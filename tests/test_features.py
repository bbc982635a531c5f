from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from flowsieve import STORED_FLOWS, ColumnRoles
from flowsieve.features import (
    ARTIFACTS,
    FeatureEncoder,
    VersionMismatchError,
    load_transformer,
)
from flowsieve.features.numeric import fit_numeric, scale
from flowsieve.features.one_hot import InfrequentLevelPolicy, level_counts
from flowsieve.features.ordinal import LevelCodes
from flowsieve.features.state import FittedState
from flowsieve.features.store import load_state
from flowsieve.features.validation import FeatureValidationError, feature_ranges
from flowsieve.plans.featurize import fit_artifacts
from flowsieve.queries import encoding
from flowsieve.queries.inputs import read_stored_splits
from flowsieve.sources.folders import VersionedFolder
from flowsieve.sources.tables import create_small_df
from tests.support import get_physical_plan, read_published_json, collect_sorted_rows

TOY_ROLES = ColumnRoles(row_id="id", target="label", categorical=("x",))


def make_indexed_df(spark, values, dtype="string"):
    return create_small_df(spark, enumerate(values), f"id int, x {dtype}")


@pytest.mark.parametrize(
    ("values", "scaled"),
    [
        ([1.0, 2.0, 3.0, 10.0, None], [-1.5, -0.5, 0.5, 7.5, 0]),
        ([0.0] * 7 + [1.0], [0] * 7 + [1]),
        ([None, float("nan")], [None, None]),
    ],
    ids=["quartiles follow imputation", "a rare flag survives", "no values"],
)
def test_robust_scaling_returns_expected_values(spark, values, scaled):
    df = make_indexed_df(spark, values, "double")
    assert [
        x for _, x in collect_sorted_rows(scale(df, ["x"], fit_numeric(df, ["x"])))
    ] == scaled


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(-1e9, 1e9, allow_subnormal=False), min_size=1),
    st.integers(0, 12),
)
def test_statistics_match_numpy(spark, values, n_missing):
    stats = fit_numeric(
        make_indexed_df(spark, values + [None] * n_missing, "double"), ["x"]
    )["x"]
    median = np.median(values)
    quartiles = np.quantile(values + [median] * n_missing, [0.25, 0.75])
    assert [stats.median, stats.q1, stats.q3] == pytest.approx([median, *quartiles])


@pytest.mark.parametrize(
    ("counts", "folding", "features", "rows"),
    [
        (
            {"a": 12, "b": 10, "c": 9},
            InfrequentLevelPolicy(),
            "x_a x_b x_infrequent",
            [(0, 0, 1), (0, 0, 1)],
        ),
        ({"a": 12, "b": 10}, InfrequentLevelPolicy(), "x_a x_b", [(0, 0), (0, 0)]),
        (
            dict.fromkeys("abc", 10),
            InfrequentLevelPolicy(10, 3),
            "x_b x_c x_infrequent",
            [(0, 1, 0), (0, 0, 1)],
        ),
    ],
    ids=["rare level", "no bucket", "too many levels"],
)
def test_one_hot_encoding_groups_infrequent_levels(
    spark, counts, folding, features, rows
):
    train = make_indexed_df(
        spark, [level for level, n in counts.items() for _ in range(n)]
    )
    transformer = FeatureEncoder("preprocess_linear", TOY_ROLES, folding).fit(train)
    encoded = transformer.to_columns(make_indexed_df(spark, ["c", "z"]))
    assert encoded.columns == ["id", *features.split()]
    assert [row[1:] for row in collect_sorted_rows(encoded)] == rows


def test_feature_ranges_are_empty_without_features(spark):
    transformer = FeatureEncoder("preprocess_linear", TOY_ROLES).fit(
        make_indexed_df(spark, [])
    )
    test = make_indexed_df(spark, ["a"]).selectExpr("*", "'test' AS split")
    assert feature_ranges(test, transformer).isEmpty()


def test_to_columns_rejects_name_collision_with_infrequent_bucket(spark):
    train = make_indexed_df(spark, ["infrequent"] * 10 + ["rare"])
    transformer = FeatureEncoder("preprocess_linear", TOY_ROLES).fit(train)
    assert collect_sorted_rows(transformer.transform(train))[-2:] == [
        (9, [1, 0]),
        (10, [0, 1]),
    ]
    with pytest.raises(ValueError, match="same name"):
        transformer.to_columns(train)


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 1 << 20])
def test_ordinal_codes_are_independent_of_broadcast_threshold(
    spark, no_broadcasts, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("flowsieve.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    rare_levels = [f"x{n:02d}" for n in range(50)]
    train = make_indexed_df(
        spark, ["udp", "-", None, *["tcp"] * 60, *["y" * 500] * 60, *rare_levels]
    )
    df = make_indexed_df(
        spark, ["udp", "tcp", "-", None, "x07", "y" * 500, *["z"] * 30]
    )
    encoded = LevelCodes.fit(level_counts(train, ["x"])).encode(df, {"x": "x"})
    assert [code for _, code in collect_sorted_rows(encoded)] == [
        3,
        2,
        0,
        1,
        11,
        54,
        *[-1] * 30,
    ]


def test_encoder_round_trips_in_saved_mllib_pipeline(spark, tmp_path):
    rows = [(n, "ab"[n % 2], None if n < 3 else n, n % 2) for n in range(20)]
    df = create_small_df(spark, rows, "id int, x string, size int, label int")
    stages = [
        FeatureEncoder("preprocess_tree", TOY_ROLES),
        VectorAssembler(inputCols=["size", "x"], outputCol="features"),
        DecisionTreeClassifier(),
    ]
    Pipeline(stages=stages).fit(df).save(f"{tmp_path}/model")
    model = PipelineModel.load(f"{tmp_path}/model")
    assert model.transform(df).filter("prediction != label").isEmpty()


@pytest.fixture(scope="module")
def artifacts_dir(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("artifacts"))
    fit_artifacts(read_stored_splits(spark, sample_dir), output_dir, STORED_FLOWS)
    return output_dir


def test_feature_columns_match_saved_transformer_array(
    spark, sample_dir, artifacts_dir
):
    transformer = load_transformer(spark, artifacts_dir, "preprocess_linear")
    encoded = transformer.with_array(read_stored_splits(spark, sample_dir))
    arrays = collect_sorted_rows(encoded, "flow_id", "features")
    features_df = encoding.linear_features(spark, sample_dir)
    assert features_df.columns[2:-1] == read_published_json(
        spark, artifacts_dir, "linear_features.json"
    )
    assert [
        (row[0], list(row[2:-1])) for row in collect_sorted_rows(features_df)
    ] == arrays


def test_fitted_state_is_independent_of_val_and_test(
    spark, sample_dir, artifacts_dir, tmp_path
):
    splits = read_stored_splits(spark, sample_dir)
    modified_splits = splits.filter("split != 'val'").union(
        splits.filter("split = 'test'")
    )
    manifest = fit_artifacts(
        modified_splits.repartition(5), str(tmp_path), STORED_FLOWS
    )
    before, after = (
        load_state(spark, folder) for folder in (artifacts_dir, str(tmp_path))
    )
    assert collect_sorted_rows(after.as_table()) == collect_sorted_rows(
        before.as_table()
    )

    old = read_published_json(spark, artifacts_dir, "manifest.json")[
        "split_fingerprints"
    ]
    new = manifest["split_fingerprints"]
    assert new["train"] == old["train"] and new["test"] != old["test"]


def test_lineage_records_train_fingerprint_for_every_artifact(
    spark, sample_dir, artifacts_dir
):
    fingerprint = read_published_json(spark, artifacts_dir, "manifest.json")[
        "split_fingerprints"
    ]["train"]
    lineage = encoding.lineage_manifest(spark, sample_dir)
    assert collect_sorted_rows(
        lineage, "artifact", "spark_version", "train_fingerprint"
    ) == [(name, spark.version, fingerprint) for name in ARTIFACTS]


@pytest.mark.parametrize("name", ARTIFACTS)
def test_transform_plan_has_no_shuffle_or_python_udf(
    spark, sample_dir, artifacts_dir, name
):
    transformer = load_transformer(spark, artifacts_dir, name)
    plan = get_physical_plan(
        transformer.transform(read_stored_splits(spark, sample_dir))
    )
    assert "partitioning" not in plan and "Python" not in plan


@pytest.mark.parametrize("changed", ["flowsieve", "spark"])
def test_load_transformer_rejects_version_mismatch(
    spark, artifacts_dir, monkeypatch, changed
):
    if changed == "spark":
        monkeypatch.setattr(spark, "version", "99.0.0")
    else:
        monkeypatch.setattr("flowsieve.__version__", "99.0.0")
    with pytest.raises(VersionMismatchError):
        load_transformer(spark, artifacts_dir, "preprocess_tree")


def test_missing_feature_values_block_publishing(
    spark, sample_dir, artifacts_dir, monkeypatch
):
    state = load_state(spark, artifacts_dir)
    splits = read_stored_splits(spark, sample_dir)
    nan_median_stats = state.stats["dur"]._replace(median=np.nan)
    invalid_state = replace(state, stats=state.stats | {"dur": nan_median_stats})
    with pytest.raises(FeatureValidationError, match="missing values"):
        feature_ranges(splits, ARTIFACTS["preprocess_linear"].build(invalid_state))

    active_version = VersionedFolder(spark, artifacts_dir).latest()
    monkeypatch.setattr(FittedState, "fit", lambda *_: invalid_state)
    with pytest.raises(FeatureValidationError, match="missing values"):
        fit_artifacts(splits, artifacts_dir, STORED_FLOWS)
    assert VersionedFolder(spark, artifacts_dir).latest() == active_version
