"""Persist fitted state as two Parquet tables and JSON metadata, with a version check on load."""

from pyspark.sql import SparkSession

import flowsieve
from flowsieve.features.numeric import STATS_SCHEMA, NumericStats, stats_table
from flowsieve.features.one_hot import Vocabulary
from flowsieve.features.ordinal import CODES_SCHEMA, LevelCodes
from flowsieve.features.state import FittedState
from flowsieve.session import run_concurrently
from flowsieve.sources.folders import VersionedFolder, read_json, write_json


class VersionMismatchError(RuntimeError):
    """The state was saved by another flowsieve or Spark version, which may encode differently."""


def software_versions(spark: SparkSession) -> dict[str, str]:
    """Return the software versions recorded in saved state and manifests."""
    return {"flowsieve": flowsieve.__version__, "spark": spark.version}


def write_state(state: FittedState, path: str) -> None:
    """Write the state to a new folder."""
    spark = state.codes.table.sparkSession
    run_concurrently(
        spark,
        lambda: stats_table(spark, state.stats)
        .coalesce(1)
        .write.parquet(f"{path}/numbers"),
        lambda: state.codes.table.write.parquet(f"{path}/levels"),
    )
    metadata = {
        "versions": software_versions(spark),
        "numbers": state.numbers,
        "leaks": state.leaks,
        "vocabularies": [vocabulary._asdict() for vocabulary in state.vocabularies],
    }
    write_json(spark, f"{path}/state.json", metadata)


def read_state(spark: SparkSession, path: str) -> FittedState:
    """Read state written by `write_state`. All loaders go through this version check."""
    metadata = read_json(spark, f"{path}/state.json")
    saved_version, current_version = map(
        _spark_minor_version, (metadata["versions"], software_versions(spark))
    )
    if saved_version != current_version:
        raise VersionMismatchError(
            f"{path} was saved by {saved_version}, not {current_version}; fit it again"
        )
    stats_rows = spark.read.schema(STATS_SCHEMA).parquet(f"{path}/numbers").collect()
    return FittedState(
        numbers=metadata["numbers"],
        leaks=metadata["leaks"],
        stats={name: NumericStats(*values) for name, *values in stats_rows},
        vocabularies=[Vocabulary(**entry) for entry in metadata["vocabularies"]],
        codes=LevelCodes(spark.read.schema(CODES_SCHEMA).parquet(f"{path}/levels")),
    )


def save_state(state: FittedState, artifacts_dir: str) -> None:
    """Publish the state as the latest version in an artifacts folder."""
    with VersionedFolder(
        state.codes.table.sparkSession, artifacts_dir
    ).publish() as path:
        write_state(state, path)


def load_state(spark: SparkSession, artifacts_dir: str) -> FittedState:
    """Load the latest state from an artifacts folder. The training data is not needed."""
    return read_state(spark, VersionedFolder(spark, artifacts_dir).latest())


def _spark_minor_version(versions: dict[str, str]) -> str:
    """Format the versions without Spark's patch number, as patches keep expression semantics."""
    major, minor, *_ = versions["spark"].split(".")
    return f"flowsieve {versions['flowsieve']} on Spark {major}.{minor}"
