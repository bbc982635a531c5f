"""Track lineage by propagating raw file fingerprints from each job's output to the next."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.sources.folders import VersionedFolder, locate
from flowsieve.sources.tables import write_report

RAW_FILES = "raw_files"


def write_raw_files(files: DataFrame, version_path: str) -> None:
    """Write `file_name`, `fingerprint` and any other columns to the version being published."""
    write_report(files, f"{version_path}/{RAW_FILES}")


def read_raw_files(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Read the raw file lineage from a job's latest output, or return None if there is none."""
    versions = VersionedFolder(spark, out_dir).versions()
    if not versions:
        return None
    path = f"{versions[max(versions)]}/{RAW_FILES}"
    filesystem, hadoop_path = locate(spark, path)
    schema = "file_name string, src string, fingerprint string"
    return (
        spark.read.schema(schema).json(path) if filesystem.exists(hadoop_path) else None
    )
