"""Read text files into a DataFrame of numbered lines, each with its own file's header.

Spark's CSV reader applies one header to all files and provides no line numbers, so it can neither
handle files with reordered columns nor report the location of a malformed line.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.functions.file_text import split_lines
from flowsieve.session import register_pickle_by_value, repartition_if_small
from flowsieve.sources.file_blocks import (
    CHUNK_BYTES,
    Block,
    CorruptFileError,
    sanitize_utf8,
    open_blocks,
)
from flowsieve.sources.raw_folder import RawFolder

register_pickle_by_value(__name__)

# A chunk of parsed items: (file header, line numbers relative to the block, items).
ParsedChunk = tuple[object, Sequence[int], list | pa.Array]


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode `content` into one row per line, with `header`, 1-based `line_no` and `line`."""
    keys = [name for name in files.columns if name != "content"]
    line_array = F.col("pieces")
    pos = F.col("place")
    line = F.col("line")
    is_trailing_empty = (line == "") & (pos > 0) & (pos == F.col("n_pieces") - 1)
    lines = (
        files.where(F.col("content") != "")
        .select(*keys, split_lines(F.col("content")).alias("pieces"))
        .select(
            *keys,
            line_array,
            line_array[0].alias("header"),
            F.size(line_array).alias("n_pieces"),
        )
        .select(
            *keys,
            "header",
            "n_pieces",
            F.posexplode_outer(line_array).alias("place", "line"),
        )
        .where(~is_trailing_empty)
        .select(*keys, "header", (pos.cast("long") + 1).alias("line_no"), line)
    )
    return repartition_if_small(lines, *keys, "line_no")


def read_lines(folder: RawFolder) -> DataFrame:
    """Read the folder's files into the `explode_lines` schema, keyed by `file_name`.

    No text is shuffled or persisted. Invalid UTF-8 is replaced with U+FFFD. A file that cannot be
    fully decompressed produces a single row, with `line_no` 1 and a null `line`.
    """
    lines = read_blocks(
        folder.blocks(), _read_block_lines, "header binary", "line binary"
    )
    return lines.withColumns(
        {name: F.col(name).cast("string") for name in ("header", "line")}
    )


def read_blocks(
    blocks: DataFrame,
    parse_block: Callable[[Block], Iterable[ParsedChunk]],
    header_ddl: str,
    item_ddl: str,
) -> DataFrame:
    """Return one row per item from `parse_block`: the file keys, header, `line_no` and item.

    `header_ddl` and `item_ddl` each define one column as a name and a type.
    """
    key_schema = blocks.drop("uri", "start", "end", "lines_before").schema
    schema = StructType(
        [*key_schema, *StructType.fromDDL(f"{header_ddl}, line_no long, {item_ddl}")]
    )
    header_type, _, item_type = to_arrow_schema(schema).types[-3:]

    def build_output_batch(
        batch: pa.RecordBatch, chunks: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, headers, line_numbers, items = zip(*chunks)
        chunk_indices = np.repeat(
            np.arange(len(chunks)), [len(chunk) for chunk in items]
        )
        metadata_columns = [
            pa.concat_arrays(headers).take(chunk_indices),
            np.concatenate(line_numbers),
        ]
        file_keys = (
            batch.select(key_schema.names).take(list(row_indices)).take(chunk_indices)
        )
        return pa.record_batch(
            [*file_keys.columns, *metadata_columns, pa.concat_arrays(items)],
            schema.names,
        )

    def iter_bounded_chunks(
        block: Block,
    ) -> Iterator[tuple[pa.Array, np.ndarray, pa.Array]]:
        """Yield items in chunks sized by header length, since every item repeats the header."""
        for header, line_numbers, items in parse_block(block):
            header = pa.array([header], header_type)
            items = pa.array(items, item_type)
            step = max(CHUNK_BYTES // header.nbytes, 1)
            for i in range(0, len(items), step):
                yield header, np.array(line_numbers[i : i + step], np.int64), items[
                    i : i + step
                ]

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = []
            buffered_bytes = 0
            line_offsets = batch["lines_before"].fill_null(0).to_numpy()
            for row_index, block in enumerate(open_blocks(batch)):
                for header, line_numbers, items in iter_bounded_chunks(block):
                    chunks.append(
                        (
                            row_index,
                            header,
                            line_offsets[row_index] + line_numbers,
                            items,
                        )
                    )
                    buffered_bytes += items.nbytes + header.nbytes * len(items)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield build_output_batch(batch, chunks)
                        chunks, buffered_bytes = [], 0
            if chunks:
                yield build_output_batch(batch, chunks)

    return blocks.mapInArrow(read_partition, schema)


def _read_block_lines(block: Block) -> Iterator[ParsedChunk]:
    if block.compression:
        # The checksum is at the end of the stream, so verify it before emitting any lines.
        try:
            deque(block.content(), maxlen=0)
        except CorruptFileError:
            yield b"", [1], [None]
            return
    header = sanitize_utf8(block.header())
    lines_read = 0
    for text in block.texts():
        lines = sanitize_utf8(text).splitlines()
        yield header, np.arange(lines_read + 1, lines_read + len(lines) + 1), lines
        lines_read += len(lines)
