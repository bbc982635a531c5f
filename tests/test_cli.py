import hashlib
import json

import pytest

from flowsieve.cli import main
from flowsieve.sources.lineage import read_raw_files
from flowsieve.sources.split_store import SplitStore
from tests.awkward_tables import START
from tests.support import (
    make_csv_text,
    make_flow,
    read_published_json,
    collect_sorted_rows,
    write_tables,
)


def run(spark, base_dir, command):
    return main(command.replace("@", f"{base_dir}/").split(), spark)


def line_repeating_after_290(n):
    label = n % 2
    return (
        f"{n},{label * 50 + n % 290 / 9},{'Ab'[n % 5 % 2]},{31 + label * 223},{label}"
    )


def test_ingest_and_check_fail_until_every_expected_file_is_valid(spark, tmp_path):
    ingest_command = "ingest --expected @expected_files.parquet --deliveries @file_deliveries.parquet"
    check_command = "check --expected @expected_files.parquet --raw @raw --out @checks"
    for content, exit_code in [
        (make_csv_text([]), 1),
        (make_csv_text([make_flow(1)]), 0),
    ]:
        delivery = {
            "delivery_id": 1,
            "file_name": "a.csv",
            "fetched_at": START,
            "content": content,
        }
        expected_file = {"file_name": "a.csv", "src": "train", "expected_rows": 1}
        write_tables(
            tmp_path, {"expected_files": [expected_file], "file_deliveries": [delivery]}
        )
        assert (
            run(spark, tmp_path, f"{ingest_command} --raw @raw --out @report --force")
            == exit_code
        )
        assert run(spark, tmp_path, check_command) == exit_code


def test_pipeline_runs_end_to_end_with_custom_schema(spark, tmp_path):
    roles = {
        "row_id": "row.no",
        "target": "is bad",
        "categorical": ["kind`"],
        "leaks": ["hop.max"],
    }
    (tmp_path / "roles").write_text(json.dumps(roles))
    for name, row_ids in {"train": range(300), "test": range(280, 380)}.items():
        lines = [
            "row.no,bytes/s,kind`,hop.max,is bad",
            *map(line_repeating_after_290, row_ids),
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))

    for command in [
        "load --csv @train.csv --infer --out @train",
        "load --csv @test.csv --infer --out @test",
        "profile --train @train --test @test --roles @roles --out @profile",
        "prepare --train @train --test @test --roles @roles --val-fraction 0.25 --seed 7"
        " --out @splits",
        "fit --splits @splits --roles @roles --out @fitted",
        "transform --splits @splits --artifacts @fitted --artifact preprocess_tree --out @features",
        "baseline --splits @splits --roles @roles --out @baseline",
        "train --splits @splits --artifacts @fitted --kind logistic --roles @roles --out @model",
        "merge --train @train --test @test --feed @train --roles @roles --out @store",
    ]:
        assert run(spark, tmp_path, command) == 0

    manifest = SplitStore(spark, f"{tmp_path}/splits").manifest()
    count_keys = [
        "duplicates_removed",
        "overlap_removed",
        "train_rows",
        "val_rows",
        "test_rows",
    ]
    assert [manifest[key] for key in count_keys] == [10, 100, 142, 48, 100]
    features_df = SplitStore(spark, f"{tmp_path}/features").read("val")
    assert features_df.columns == [
        "src",
        "row.no",
        "split",
        "bytes/s",
        "kind`",
        "is bad",
    ]
    metrics = read_published_json(spark, tmp_path / "model/evaluation", "metrics.json")
    assert all(row["beats_baseline"] for row in metrics)

    assert (
        read_published_json(spark, tmp_path / "fitted", "manifest.json")["random_state"]
        == 7
    )
    assert collect_sorted_rows(read_raw_files(spark, f"{tmp_path}/fitted")) == [
        (
            f"{src}.csv",
            src,
            hashlib.sha256((tmp_path / f"{src}.csv").read_bytes()).hexdigest()[:16],
        )
        for src in ("test", "train")
    ]
    with pytest.raises(ValueError, match="made with seed 7"):
        run(
            spark,
            tmp_path,
            "fit --splits @splits --roles @roles --seed 42 --out @fitted",
        )


@pytest.mark.parametrize("name", ["src", "split", "Copies", "twin_id"])
def test_column_with_reserved_name_raises_instead_of_being_dropped(
    spark, tmp_path, name
):
    spark.range(4).selectExpr("id", f"id AS {name}", "id % 2 AS y").write.parquet(
        f"{tmp_path}/t"
    )
    for categorical_columns in ([], [name]):
        roles = {"row_id": "id", "target": "y", "categorical": categorical_columns}
        (tmp_path / "roles").write_text(json.dumps(roles))
        for command in ("prepare", "profile", "merge --feed @t"):
            with pytest.raises(ValueError, match=f"'{name}'.* reserved"):
                run(
                    spark,
                    tmp_path,
                    f"{command} --train @t --test @t --roles @roles --out @out",
                )
