"""Build packed training sequences from raw documents in five `flowsieve.llm` stages.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory,
and consumes the full output of the previous stage. All but the last preserve the document columns.

The first stage drops null, empty and short texts, and the second deduplicates rows. Rows are keyed
by id and text together, so those with a null or duplicate id are evaluated independently. When run
alone, each stage handles such rows as documented by its operator. Long texts are not truncated,
extra columns pass through regardless of name, and empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.decontamination import drop_contaminated
from flowsieve.llm.near_duplicates import drop_near_duplicates
from flowsieve.llm.packing import pack_documents
from flowsieve.llm.pii import redact_personal_data
from flowsieve.llm.quality import drop_low_quality
from flowsieve.llm.queries import END_ID, PACKING_TOKENIZER, SEQUENCE_LENGTH
from flowsieve.llm.tokens import tokenizer_file
from flowsieve.sources.scratch import scratch_path, staged_table
from flowsieve.sources.tables import read_table, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (five-word shingle similarity of at least 80%)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars` if the column exists."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences; return one row of token ids per chunk."""
    chunks = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_LENGTH, END_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared scratch storage.

    Each intermediate table is deleted as soon as the next one is written. The final table is kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    staged_table(stage(spark, docs, sf_dir), name)
                )
        return write_table(
            last_stage(spark, docs, sf_dir), scratch_path(spark, last_name)
        )
