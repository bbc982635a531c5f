"""Distributed byte-for-byte reads and writes of a folder of raw files.

File names come from data, so characters that could allow path traversal, hide a file from Spark
or be rejected by a file system are percent-encoded on write and decoded on read.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.session import get_input_bytes, register_pickle_by_value
from flowsieve.sources.file_blocks import (
    Block,
    CorruptFileError,
    arrow_path,
    count_lines,
    count_valid_lines,
    open_blocks,
    align_chunks_to_lines,
)
from flowsieve.sources.folders import resolve_path, make_folder
from flowsieve.sources.scratch import checkpoint

register_pickle_by_value(__name__)

# Subfolders that Spark's readers ignore, for staged writes and archived files.
INCOMING, RETIRED = "_incoming", "_retired"

# Target size of a read task: about this many bytes, or this many small files.
BLOCK_BYTES, _TASK_FILES = 64 << 20, 2_000

_BLOCK_STATS_SCHEMA = "n_lines long, header string, damage string"
_UNSAFE_NAME_CHARS = re.compile(r'[\x00-\x1f\x7f/\\:%*?\[\]{}"<>|#=]|\A[._]|(?<=\.)_')


def encode_file_name(file_name: str) -> str:
    """Percent-encode unsafe characters in a file name. Non-ASCII characters are unchanged."""
    return _UNSAFE_NAME_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", file_name)


def decode_file_name(uri: Column) -> Column:
    """Extract the original file name from the URI of a stored file."""

    def percent_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    return percent_decode(percent_decode(F.substring_index(uri, "/", -1)))


@dataclass(frozen=True)
class RawFolder:
    """The files in a folder, including empty ones. The listing is cached on first use.

    If given, `listed` is inner-joined on `file_name` to filter the files and add its columns.
    """

    spark: SparkSession
    path: str
    listed: DataFrame | None = None

    def hashes(self) -> DataFrame:
        """Return each file's `n_bytes` and `sha256` as stored, without decompressing it."""
        files = self._dealt_out(self._files)
        return inspect_blocks(files, _hash_file, "n_bytes long, sha256 string").drop(
            "uri"
        )

    def outlines(self) -> DataFrame:
        """Return each file's `n_lines` and `header`, or its read error in `damage` if corrupt.

        Lines in large files are counted in parallel.
        """
        blocks = self._dealt_out(self._files.join(self._cuts, "uri", "left"))
        is_readable = F.min("damage").isNull()
        return (
            inspect_blocks(blocks, _compute_block_stats, _BLOCK_STATS_SCHEMA)
            .groupBy("file_name")
            .agg(
                F.when(is_readable, F.sum("n_lines")).alias("n_lines"),
                F.when(is_readable, F.max("header")).alias("header"),
                F.min("damage").alias("damage"),
            )
        )

    def digests(self) -> DataFrame:
        """Return each file's stats, stored `sha256` and, unless corrupt, `content_sha256`."""
        result_schema = f"sha256 string, content_sha256 string, {_BLOCK_STATS_SCHEMA}"
        return inspect_blocks(
            self._dealt_out(self._files), _compute_hash_and_stats, result_schema
        ).drop("uri")

    def blocks(
        self, place: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the blocks to read, each with its `uri`, `start`, `end` and `lines_before`.

        Only uncompressed multi-block files are pre-scanned for line offsets. `place` overrides
        that step: it receives their `uri`, `start` and `end`, and may adjust the block boundaries.
        """
        if self._large.isEmpty():
            null_offsets = dict.fromkeys(
                ["start", "end", "lines_before"], F.lit(None).cast("long")
            )
            return self._dealt_out(self._files.withColumns(null_offsets))
        byte_ranges = self._dealt_out(self._cuts.join(self._files, "uri", "left_semi"))
        uncompressed_df = (
            inspect_blocks(byte_ranges, _is_uncompressed, "plain boolean")
            .where("plain")
            .drop("plain")
        )
        offsets_df = checkpoint((place or _add_line_offsets)(uncompressed_df))
        return self._dealt_out(self._files.join(offsets_df, "uri", "left"))

    @cached_property
    def _listing(self) -> DataFrame:
        return self.spark.read.format("binaryFile").load(self.path)

    @cached_property
    def _uris(self) -> Any:
        """URIs from Spark's file index, kept in the JVM. A scan would skip empty files."""
        return self._listing._jdf.inputFiles()

    @property
    def _files(self) -> DataFrame:
        jvm = self.spark._jvm
        uris = self.spark._jsparkSession.createDataset(
            jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(self._uris),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        files = DataFrame(uris.toDF(), self.spark).toDF("uri")
        files = files.withColumn("file_name", decode_file_name(F.col("uri")))
        return files if self.listed is None else files.join(self.listed, "file_name")

    @property
    def _large(self) -> DataFrame:
        """Files larger than one block, identified from metadata without opening them."""
        size = F.col("_metadata.file_size")
        name = decode_file_name(F.col("_metadata.file_path"))
        return (
            self._listing.where(size > BLOCK_BYTES)
            .select(name, size)
            .toDF("file_name", "size")
        )

    @property
    def _cuts(self) -> DataFrame:
        """Byte ranges that split the large files into blocks."""
        start = F.col("start")
        starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(BLOCK_BYTES))
        return (
            self._large.join(self._files.select("file_name", "uri"), "file_name")
            .withColumn("start", F.explode(starts))
            .select("uri", start, (start + BLOCK_BYTES).alias("end"))
        )

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        partitions_by_size = get_input_bytes(self._listing) // BLOCK_BYTES
        parallelism = self.spark.sparkContext.defaultParallelism
        return df.repartition(
            max(parallelism, partitions_by_size, len(self._uris) // _TASK_FILES)
        )


def place_files(files: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write each row's `content` to its `file_name`, or archive the file if `content` is null.

    Files are staged and renamed once complete, and any previous version is archived in the
    `_retired` subfolder. Retrying the call or any of its tasks is idempotent for the active files.
    If `compression` is set (gzip, bz2 or zstd), contents are compressed with that codec.
    """
    spark = files.sparkSession
    for subfolder in (INCOMING, RETIRED):
        make_folder(spark, f"{folder}/{subfolder}")
    files.select("file_name", F.col("content").cast("binary")).mapInArrow(
        partial(_write_file_batches, resolve_path(spark, folder), compression),
        "file_name string",
    ).write.format("noop").mode("append").save()


def inspect_blocks(
    blocks: DataFrame, inspect_fn: Callable[[Block], tuple], result_schema: str
) -> DataFrame:
    """Apply `inspect_fn` to each row's block and append the results as `result_schema` columns."""
    result_fields = StructType.fromDDL(result_schema)
    arrow_type = pa.struct(to_arrow_schema(result_fields))

    def append_results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(
                [inspect_fn(block) for block in open_blocks(batch)], arrow_type
            )
            yield pa.record_batch(
                batch.columns + results.flatten(),
                batch.column_names + result_fields.names,
            )

    return blocks.mapInArrow(
        append_results, StructType([*blocks.schema, *result_fields])
    )


def _add_line_offsets(cuts: DataFrame) -> DataFrame:
    cumulative_lines = F.sum("n_lines").over(Window.partitionBy("uri").orderBy("start"))
    line_counts = inspect_blocks(
        cuts, lambda block: (sum(map(count_lines, block.texts())),), "n_lines long"
    )
    return line_counts.withColumn(
        "lines_before", cumulative_lines - F.col("n_lines")
    ).drop("n_lines")


def _is_uncompressed(block: Block) -> tuple[bool]:
    return (block.compression is None,)


def _hash_file(block: Block) -> tuple[int, str]:
    return block.file.size(), block.sha256()


def _compute_block_stats(block: Block, texts: Iterator[bytes] | None = None) -> tuple:
    try:
        n_lines = count_valid_lines(texts or block.texts())
        return n_lines, block.header().decode() if block.start == 0 else None, None
    except CorruptFileError as error:
        return None, None, str(error)


def _compute_hash_and_stats(block: Block) -> tuple:
    """Compute hashes and stats. A valid uncompressed file is read once, as both hashes match."""
    content_hash = hashlib.sha256()

    def read_and_hash_chunks() -> Iterator[bytes]:
        for chunk in block.content():
            content_hash.update(chunk)
            yield chunk

    n_lines, header, error = _compute_block_stats(
        block, align_chunks_to_lines(read_and_hash_chunks(), True)
    )
    stored_sha256 = (
        block.sha256() if error or block.compression else content_hash.hexdigest()
    )
    return (
        stored_sha256,
        None if error else content_hash.hexdigest(),
        n_lines,
        header,
        error,
    )


def _write_file_batches(
    folder: str, compression: str | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = arrow_path(folder)
    for batch in batches:
        for file in batch.to_pylist():
            _write_file_atomically(
                filesystem,
                root,
                encode_file_name(file["file_name"]),
                file["content"],
                compression,
            )
        yield batch.select(["file_name"])


def _write_file_atomically(
    filesystem: fs.FileSystem,
    root: str,
    name: str,
    content: bytes | None,
    compression: str | None,
) -> None:
    attempt_id = uuid.uuid4().hex
    target_path = f"{root}/{name}"
    staging_path = f"{root}/{INCOMING}/{attempt_id}"
    if filesystem.get_file_info(target_path).is_file:
        filesystem.create_dir(f"{root}/{RETIRED}/{attempt_id}")
        archive_file = filesystem.move if content is None else filesystem.copy_file
        archive_file(target_path, f"{root}/{RETIRED}/{attempt_id}/{name}")
    if content is not None:
        with filesystem.open_output_stream(
            staging_path, compression=compression
        ) as stream:
            stream.write(content)
        filesystem.move(staging_path, target_path)
