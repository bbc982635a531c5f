"""Atomically published output folders on any file system that Spark supports."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMPLETE"


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and path, using Spark's own schemes and credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, including the scheme."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path refers to a single file."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    filesystem, hadoop_path = locate(spark, path)
    filesystem.mkdirs(hadoop_path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as a manifest, to a single new file."""
    filesystem, hadoop_path = locate(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write((json.dumps(document, indent=2) + "\n").encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    filesystem, hadoop_path = locate(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


@dataclass(frozen=True)
class VersionedFolder:
    """A job's output folder, with one numbered subfolder per write.

    A version is committed once its marker file exists, and the marker is written last. Readers
    therefore never see partial output from an interrupted run, a rerun atomically supersedes the
    previous version, and nothing is ever overwritten or deleted. Assumes one writer at a time.
    """

    spark: SparkSession
    root: str

    def versions(self) -> dict[int, str]:
        """Return the paths of committed versions, keyed by version number, oldest first."""
        return {
            int(name.split("-")[0]): f"{self.root}/{name}" for name in self._complete()
        }

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no complete output in {self.root}")
        return versions[max(versions)]

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the `with` block succeeds."""
        version = max(self.versions(), default=-1) + 1
        path = f"{self.root}/{version:09d}-{uuid.uuid4().hex[:8]}"
        yield path
        write_json(self.spark, f"{path}/{_COMMIT_MARKER}", {"version": version})

    def _complete(self) -> list[str]:
        filesystem, marker_glob = locate(
            self.spark, f"{self.root}/[0-9]*-*/{_COMMIT_MARKER}"
        )
        statuses = filesystem.globStatus(marker_glob) or []
        return sorted(status.getPath().getParent().getName() for status in statuses)
