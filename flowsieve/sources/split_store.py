"""Store dataset splits as Parquet partitioned by split, with features and label in each row."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.columns import quoted
from flowsieve.sources.folders import VersionedFolder, read_json, write_json
from flowsieve.sources.lineage import write_raw_files


@dataclass(frozen=True)
class SplitStore(VersionedFolder):
    """Versioned store of the train, val and test splits shared by all downstream jobs."""

    def write(
        self,
        splits: DataFrame,
        manifest: Mapping[str, Any] | None = None,
        raw_files: DataFrame | None = None,
    ) -> None:
        """Atomically replace the stored splits, their manifest and their raw file lineage."""
        with self.publish() as path:
            if raw_files is not None:
                write_raw_files(raw_files, path)
            splits.write.partitionBy("split").parquet(f"{path}/rows")
            write_json(self.spark, f"{path}/schema.json", splits.schema.jsonValue())
            write_json(self.spark, f"{path}/manifest.json", manifest or {})

    def read(self, split: str | None = None) -> DataFrame:
        """Read all splits, or a single split using partition pruning."""
        path = self.latest()
        schema = StructType.fromJson(read_json(self.spark, f"{path}/schema.json"))
        df = self.spark.read.schema(schema).parquet(f"{path}/rows")
        df = df.selectExpr(*map(quoted, schema.names))
        return df if split is None else df.filter(F.col("split") == split)

    def manifest(self) -> dict[str, Any]:
        """Read the manifest describing how the stored splits were generated."""
        return read_json(self.spark, f"{self.latest()}/manifest.json")
