"""Load a folder of CSV files into a typed table, quarantining invalid records."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.operators.file_checks import fingerprint_folder
from flowsieve.roles import RAW_FLOWS, ColumnRoles
from flowsieve.schemas import RAW_FLOW_SCHEMA
from flowsieve.sources.csv_lines import read_lines
from flowsieve.sources.csv_records import (
    MAX_COLUMNS,
    infer_schema,
    parse_records,
    read_records,
)
from flowsieve.sources.csv_rows import numbered_rows, parse_lines, rejected_lines
from flowsieve.sources.folders import VersionedFolder, read_json, write_json
from flowsieve.sources.lineage import write_raw_files
from flowsieve.sources.raw_folder import RawFolder


class LoadedFiles(NamedTuple):
    """The parsed and quarantined rows of a load, both with `file_name` and `line_no` columns."""

    numbered_rows: DataFrame
    quarantine: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The parsed rows without their line numbers."""
        return self.numbered_rows.drop("line_no")


def load_csv(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    schema: StructType | None = RAW_FLOW_SCHEMA,
    roles: ColumnRoles | None = RAW_FLOWS,
    listed: DataFrame | None = None,
    fingerprints: bool = False,
    max_columns: int = MAX_COLUMNS,
    types: str | None = None,
) -> LoadedFiles:
    """Parse each line once and write it to the `outcome=loaded` or `outcome=quarantined` partition.

    With a `schema`, files must be unquoted and their headers must list exactly its columns. With
    `roles`, every line also needs an ID and a valid label. Without a schema, files are parsed as
    standard CSV (see `csv_records`), and up to `max_columns` columns are inferred in a separate
    pass. In that mode, `types` (e.g. `"id bigint, share double"`) declares selected column types.
    Records that do not match are rejected instead of widening the type, which also keeps fragments
    of malformed records out of the table.

    A truncated or corrupt compressed file is quarantined in full.

    If a `listed` table of file names is given, only those files are loaded, and its other columns,
    such as `src`, become extra partition columns. `fingerprints` adds a pass that hashes the files.
    """
    folder = RawFolder(spark, csv_path, listed)
    if schema is None:
        declared_schema = StructType.fromDDL(types) if types else StructType()
        records = read_records(folder, declared_schema)
        parsed = parse_records(
            records, infer_schema(records, max_columns, declared_schema)
        )
    elif types:
        raise ValueError("types are declared only for files without a schema")
    else:
        parsed = parse_lines(read_lines(folder), schema, roles)
    partition_cols = [] if listed is None else listed.drop("file_name").columns
    outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined")
    parsed = parsed.withColumn("outcome", outcome)
    with VersionedFolder(spark, out_dir).publish() as path:
        parsed.write.partitionBy("outcome", *partition_cols).parquet(f"{path}/lines")
        write_json(spark, f"{path}/schema.json", parsed.schema.jsonValue())
        if fingerprints:
            write_raw_files(fingerprint_folder(folder), path)
    return read_loaded(spark, out_dir)


def read_loaded(spark: SparkSession, out_dir: str) -> LoadedFiles:
    """Read the tables written to `out_dir` by the latest `load_csv` run."""
    path = VersionedFolder(spark, out_dir).latest()
    schema = StructType.fromJson(read_json(spark, f"{path}/schema.json"))
    lines = spark.read.schema(schema).parquet(f"{path}/lines")
    return LoadedFiles(
        numbered_rows(lines.filter("outcome = 'loaded'").drop("outcome")),
        rejected_lines(lines.filter("outcome = 'quarantined'")),
    )
