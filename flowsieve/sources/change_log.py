"""Parquet tables backed by an append-only commit log, so each batch writes only its own changes.

Commits use tiered compaction: every eight commits are merged into one segment, every eight of those
into a larger one, and so on. A row is rewritten once per tier, and a read opens at most seven
segments per tier, or about fifty after a million commits. The commits directory is never listed.
"""

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import as_struct, quoted
from flowsieve.session import run_concurrently
from flowsieve.sources.folders import VersionedFolder, locate, read_json, write_json

FOLDED_AT_ONCE = 8

_COMMIT, _KEY = "_commit", "_key"


class Segment(NamedTuple):
    """A directory containing the changes for a range of commits starting at `first`."""

    first: int
    path: str


@dataclass(frozen=True)
class ChangeLog:
    """A set of tables updated atomically by a single writer, with consecutive commit IDs from 0.

    Tables listed in `keys` are upserted by key; all other tables are append-only. `still_needed`
    maps a table name to a retention filter that selects the rows to keep during compaction.

    Segments written by this instance are deleted one compaction after they are superseded, giving
    readers a grace period of several commits. Segments from earlier runs are not deleted.
    """

    spark: SparkSession
    root: str
    keys: Mapping[str, Sequence[str]]
    still_needed: Mapping[str, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )
    _own: set[str] = field(default_factory=set, init=False)
    _replaced: set[str] = field(default_factory=set, init=False)

    def has(self, commit_id: int) -> bool:
        """Return whether the given commit is complete."""
        return bool(self._folder("commits", commit_id).versions())

    def n_commits(self) -> int:
        """Return the number of commits, which is also the next commit ID."""
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda n: not self.has(n),
        )

    def commit(self, commit_id: int, **tables: DataFrame) -> None:
        """Atomically commit changes for every table in the log."""
        versioned_tables = {
            name: df.withColumn(_COMMIT, F.lit(commit_id))
            for name, df in tables.items()
        }
        self._write("commits", commit_id, commit_id, versioned_tables)
        span = 1
        while (commit_id + 1) % (span * FOLDED_AT_ONCE) == 0:
            span *= FOLDED_AT_ONCE
        if span > 1:
            self.compact(*tables, since=commit_id + 1 - span)

    def read(self, table: str) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._merged(table, self.segments()).drop(_COMMIT)

    def compact(self, *tables: str, since: int = 0) -> None:
        """Compact commits from `since` onward into one segment. `tables` must list every table."""
        segments = self.segments(since)
        compacted = {name: self._merged(name, segments) for name in tables}
        compacted |= {
            name: filter_fn(compacted[name])
            for name, filter_fn in self.still_needed.items()
        }
        self._write("folded", segments[0].first, self.n_commits() - 1, compacted)
        while self._replaced:
            fs, segment_path = locate(self.spark, self._replaced.pop())
            for name in tables:
                fs.delete(segment_path.suffix(f"/{name}"), True)
        self._replaced.update(self._own & {segment.path for segment in segments})
        self._own.difference_update(self._replaced)

    def segments(self, since: int = 0) -> list[Segment]:
        """Return the fewest segments that cover all commits from `since` onward, oldest first."""
        segments, last = [], self.n_commits() - 1
        if last < 0:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        while last >= since:
            if compacted_versions := self._folder("folded", last).versions():
                path = compacted_versions[max(compacted_versions)]
                segments.append(
                    Segment(read_json(self.spark, f"{path}/span.json")["first"], path)
                )
            else:
                segments.append(Segment(last, self._folder("commits", last).latest()))
            last = segments[-1].first - 1
        return segments[::-1]

    def _folder(self, kind: str, last: int) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{kind}/{last:09d}")

    def _write(
        self, kind: str, first: int, last: int, tables: Mapping[str, DataFrame]
    ) -> None:
        with self._folder(kind, last).publish() as path:
            writes = [
                partial(df.write.parquet, f"{path}/{name}")
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, *writes)
            write_json(self.spark, f"{path}/span.json", {"first": first, "last": last})
        self._own.add(path)

    def _merged(self, table: str, segments: Sequence[Segment]) -> DataFrame:
        base_path, *change_paths = (f"{segment.path}/{table}" for segment in segments)
        base_df = self.spark.read.parquet(base_path)
        if not change_paths:
            return base_df
        changes_df = self.spark.read.schema(base_df.schema).parquet(*change_paths)
        if table not in self.keys:
            return base_df.unionByName(changes_df)

        # Rank only the changes; the large base just needs an anti join to drop the updated keys.
        columns = [*map(quoted, base_df.columns)]
        merge_key = as_struct(self.keys[table])
        base_df = base_df.withColumn(_KEY, merge_key)
        changes_df = changes_df.withColumn(_KEY, merge_key)
        recency_rank = F.row_number().over(
            Window.partitionBy(_KEY).orderBy(F.desc(_COMMIT))
        )
        latest_df = changes_df.withColumn("_age", recency_rank).filter("_age = 1")
        unchanged_df = base_df.join(changes_df.select(_KEY), _KEY, "left_anti")
        return unchanged_df.selectExpr(*columns).union(latest_df.selectExpr(*columns))
